"""Token ids of a corpus in files of wavelet matrices.

Documents are encoded in ascending order of their id.  Every task writes one compressed file, a shard, of
one row per segment: the segment's documents, their lengths, and all their ids as a wavelet matrix, which
gives access to single tokens, counts and occurrences without decoding the rest.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.byte_letters import byte_letters
from paddock.llm.hashing import text_slices
from paddock.llm.wavelet import WaveletMatrix

#: Ids after which a segment ends with the document.
SEGMENT_IDS = 1_000_000
#: Words whose ids a process remembers before it starts anew.
WORDS_KEPT = 300_000
#: Bytes of text encoded at once.
SLICE_BYTES = 1 << 20
SEGMENT = ("shard int, segment int, levels int, doc_ids array<long>, lengths array<long>, n_ids long, planes binary, ones binary")


class WordEncoder(dict):
    """The ids of words, as little-endian 32-bit integers, by a tokenizer that drops white space.

    Such a tokenizer never joins what white space parts, so the ids of a text are those of its words in turn, and
    a word is encoded once for all texts at hand.  If the tokenizer merges bytes up to a mark at the end of a word
    and takes small letters, single digits and runs of signs apart, which a few words tell, then plain words are
    encoded together by a faster library.  All others go through the tokenizer itself.
    """

    PROBES = ("plain", "Caf\u00e9", "\u00fcber", "word,", "na\u00efve***", "it's", "''s", "a_b-1234$", "unbelievably", "\u043c\u0438\u0440", "\u4f60\u597d!")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
    #: Capital letters up to here are made small alike everywhere.
    LATIN = "\u024f"

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        spaces = [c for c in map(chr, range(0x3001)) if c.isspace()]
        self.kept_spaces = re.compile("[" + "".join(c for c in spaces if self.whole([f"a{c}"]) != self.whole(["a"])) + "\0]")
        self.merger = self.merger_of(json.loads(tokenizer)["model"])
        if self.merger and self.together(list(self.PROBES)) != self.whole(list(self.PROBES)):
            self.merger = None

    def merger_of(self, model: dict) -> tiktoken.Encoding | None:
        """The same merges with a zero byte as the mark at the end of a word, if ids rise in the order of merges."""
        mark, ids = model.get("end_of_word_suffix"), model["vocab"]
        merged = [ids.get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in model.get("merges", [])]
        if not mark or not merged or merged != sorted(merged):
            return None
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token.removesuffix(mark)) + b"\0" * token.endswith(mark): i
                 for token, i in ids.items() if set(token.removesuffix(mark)) <= letters.keys() and i <= merged[-1]}
        return tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00", mergeable_ranks=ranks, special_tokens={})

    def whole(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def plain(self, word: str) -> bool:
        """Whether a word holds only letters that no normalisation takes apart, ASCII digits and ASCII signs."""
        if "<|" in word or self.kept_spaces.search(word):  # the first may be a special token
            return False
        if word.isascii():
            return True
        small = word.lower()
        return ((small == word or max(word) <= self.LATIN) and is_normalized("NFC", word)
                and "".join(c for c in small if c > "\x7f").isalpha())

    def together(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, all encoded at once."""
        parted = self.PARTS.sub("\\g<0>\0", " ".join(words).lower() + " ")
        ids = np.array(self.merger.encode_ordinary(parted), "<u4")
        data = np.frombuffer(parted.encode(), np.uint8)
        parts = np.cumsum(data == 0)[data == 32]  # parts up to the end of each word
        ends = np.append(0, np.flatnonzero(self.closing[ids]) + 1)[parts]
        row = ids.tobytes()
        return [row[4 * i:4 * j] for i, j in zip(np.append(0, ends).tolist(), ends.tolist())]

    @cached_property
    def closing(self) -> np.ndarray:
        """Which ids end a part of a word."""
        return np.array([self.merger.decode_single_token_bytes(i).endswith(b"\0") for i in range(self.merger.n_vocab)])

    def learn(self, words: Iterable[str]) -> None:
        plain, other = [], []
        for word in words:
            (plain if word.isascii() else other).append(word)
        if not self.merger or "<|" in (all_plain := " ".join(plain)) or self.kept_spaces.search(all_plain):
            plain, other = [], [*plain, *other]
        others, other = other, []
        for word in others:
            (plain if self.merger and self.plain(word) else other).append(word)
        if plain:
            self.update(zip(plain, self.together(plain)))
        self.update(zip(other, self.whole(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        # Python also splits at spaces that the tokenizer keeps.
        words = [[w for w in re.split(r"[ \t\n]", text) if w] if self.kept_spaces.search(text) else text.split() for text in texts]
        if len(self) > WORDS_KEPT:
            self.clear()
        self.learn(set(chain.from_iterable(words)).difference(self))
        return [b"".join(map(self.__getitem__, of_text)) for of_text in words]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``text`` with ``tokenizer``, the JSON text of one that drops white space, and write the ids to
    ``path`` in order of ``doc_id``.  Each document ends with ``end_id``; a NULL or empty text has no other.
    Rows that repeat a ``doc_id`` are all written, next to each other."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    levels = max(end_id, Tokenizer.from_str(tokenizer).get_vocab_size() - 1).bit_length()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(shared.value), np.array([end_id], "<u4").tobytes()
        shard, number = TaskContext.get().partitionId(), 0
        doc_ids, parts, held = [], [], 0

        def segment() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4").astype(np.uint16 if levels <= 16 else np.uint32), levels)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "segment": number, "levels": levels, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts],
                "n_ids": matrix.n, "planes": matrix.planes.tobytes(), "ones": matrix.ones.astype("<u4").tobytes()}], schema)

        for batch in batches:
            for first, texts in text_slices(batch["text"].fill_null(""), SLICE_BYTES):
                for doc_id, ids in zip(batch["doc_id"].slice(first, len(texts)).to_pylist(), encoder.encode(texts.to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= segment_ids:
                        yield segment()
                        doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield segment()

    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("levels", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("planes", pa.binary()), ("ones", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments in the files."""
    return spark.read.schema(SEGMENT).parquet(path)


def matrix_of(row: dict) -> WaveletMatrix:
    """The ids of one segment, for lookups."""
    return WaveletMatrix.from_bytes(row["n_ids"], row["planes"], row["ones"], row["levels"])


def describe_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (its end id
    included) and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch[name][k].as_py() for name in batch.schema.names}
                ids, ends = matrix_of(row).ids().astype("<u4"), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts), pa.array(row["lengths"], pa.int64()),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["shard", "segment", "doc_id", "start", "n_tokens", "ids_crc32"])

    segments = read_token_files(spark, path)
    # Running sums over the segments of a shard and then over the shards, so that no task sees all segments.
    within = (segments.select("shard", "segment", "n_ids")
              .withColumn("before", F.sum("n_ids").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n_ids")))
    shards = (segments.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("earlier")))
    offsets = within.join(shards, "shard").select("shard", "segment", (F.col("before") + F.col("earlier")).alias("offset"))
    decoded = segments.mapInArrow(documents, "shard int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return decoded.join(offsets, ["shard", "segment"]).select(
        "doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
