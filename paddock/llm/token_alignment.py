"""Where two tokenizers cut the same text at the same place.

Both tokenizers encode a text; the places where a token of each ends cut its tokens into groups that spell the
same bytes.  The last tokens of a group are linked.  Linked tokens end with the same bytes, so the vocabularies
bound how many different pairs can ever be linked, however large the corpus is.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.byte_letters import byte_letters
from paddock.llm.hashing import text_slices

#: How byte-level tokenizers part a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that one lane of the merge handles; longer documents take several.
LANE_BYTES = 512
#: Bytes of text aligned at once.
SLICE_BYTES = 1 << 18

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class ByteTokens:
    """A byte-level tokenizer from its JSON text: every token stands for the bytes that its characters encode."""

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)["model"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if ids != sorted(ids):
            raise ValueError("the ids of merged tokens must rise in the order of the merges")
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if set(token) <= letters.keys()}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.lengths = np.array([len(token) for token in self.bytes])
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A tokenizer of pieces from the bytes of its model, which itself puts a space before the text."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.pieces.get_piece_size()
        self.bytes = [bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self.pieces.id_to_piece, range(size)))]
        self.lengths = np.array([len(token) for token in self.bytes])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def tokenizers_of(byte_level: str, pieces: bytes) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers of this process, kept from one task to the next."""
    return ByteTokens(byte_level), PieceTokens(pieces)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the rising offsets ``a_ends`` are also in ``b_ends``, and the other way round.

    ``lanes`` parts the offsets: lane k merges those in ``(lanes[k], lanes[k + 1]]``.  All lanes take a step at
    a time, each past the nearer of its two next offsets, and leave when they have none left.
    """
    in_a, in_b = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    beyond = np.iinfo(np.int64).max
    a_next, b_next = np.append(a_ends, beyond), np.append(b_ends, beyond)
    i, j, last = np.searchsorted(a_ends, lanes[:-1], "right"), np.searchsorted(b_ends, lanes[:-1], "right"), lanes[1:]
    while len(i):
        a, b = a_next[i], b_next[j]
        going = np.minimum(a, b) <= last
        if not going.all():
            i, j, last, a, b = i[going], j[going], last[going], a[going], b[going]
        meet = a == b
        in_a[i[meet]] = True
        in_b[j[meet]] = True
        i, j = i + (a <= b), j + (b <= a)
    return in_a, in_b


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """One list per document from the values of all."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def align_slice(texts: list[str | None], a: ByteTokens, b: PieceTokens) -> list[pa.ListArray]:
    """Ids of both tokenizers and the sizes of their groups, for every text."""
    spelled = []
    for text, a_ids, b_ids in zip(texts, a.encode([t or "" for t in texts]), b.encode([t or "" for t in texts])):
        wanted = f" {text}".encode() if text else None
        exact = b"".join([a.bytes[i] for i in a_ids]) == wanted == b"".join([b.bytes[i] for i in b_ids])
        spelled.append((a_ids, b_ids, len(wanted)) if exact else ([], [], 0))
    ids, counts, ends = [], [], []
    for side, tokenizer in enumerate((a, b)):
        counts.append(np.array([len(s[side]) for s in spelled]))
        ids.append(np.fromiter((i for s in spelled for i in s[side]), np.int64, counts[side].sum()))
        ends.append(np.cumsum(tokenizer.lengths[ids[side]]))
    stops = np.cumsum([0, *(s[2] for s in spelled)])
    within = common_ends(*ends, np.union1d(stops, np.arange(0, stops[-1], LANE_BYTES)))
    out = [lists(i.astype(np.int32), n) for i, n in zip(ids, counts)]
    for cut, n in zip(within, counts):
        cuts = np.flatnonzero(cut)  # every document ends with one
        firsts = np.searchsorted(cuts, np.cumsum(n) - n)
        out.append(lists(np.diff(cuts, prepend=-1).astype(np.int32), np.diff(np.append(firsts, len(cuts)))))
    return out


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes,
                 then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, schema: str = ALIGNED) -> DataFrame:
    """Encode ``text`` with a leading space by two tokenizers and cut both into groups that spell the same.

    ``byte_level`` is the JSON text of a byte-level tokenizer (A), ``pieces`` the model of a tokenizer of pieces (B).
    Returns per row ``doc_id``, the ids ``a_ids`` and ``b_ids``, and how many of them each group holds, ``a_sizes``
    and ``b_sizes``.  Special tokens in a text are plain text.  A text that is NULL or empty, or that a tokenizer
    doesn't give back byte for byte, has empty lists.  Repeated rows are all returned; other columns are not used.

    All tokens take far more room than the texts.  To keep less, let ``then`` turn each small batch of these rows into
    rows of ``schema`` before they leave their task.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    names = [field.split(" ")[0] for field in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizers_of(*shared.value)
        for batch in batches:
            for first, texts in text_slices(batch["text"], SLICE_BYTES):
                rows = pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), *align_slice(texts.to_pylist(), a, b)], names)
                yield then(rows) if then else rows

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema)


def list_ends(column: pa.ListArray) -> np.ndarray:
    """Where each list of a column ends in the row of all values."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return offsets[1:] - offsets[0]


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list ends."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), list_ends(column)


def distinct_links(batch: pa.RecordBatch) -> tuple[pa.ListArray, pa.ListArray]:
    """The different links of each aligned document, as A id times 2**32 plus B id, and how often it has each."""
    a_sizes, ends = flat(batch["a_sizes"])
    links = flat(batch["a_ids"])[0][np.cumsum(a_sizes) - 1] << 32 | flat(batch["b_ids"])[0][np.cumsum(flat(batch["b_sizes"])[0]) - 1]
    document = np.repeat(np.arange(len(batch)), np.diff(ends, prepend=0))
    order = np.lexsort((links, document))
    links, document = links[order], document[order]
    new = np.flatnonzero((np.diff(links, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
    counts = np.bincount(document[new], minlength=len(batch))
    return lists(links[new], counts), lists(np.diff(np.append(new, len(links))).astype(np.int32), counts)


def count_links(documents: DataFrame) -> DataFrame:
    """How often each link occurs in the corpus: ``link`` and ``total``, from the ``links`` and ``times`` of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, place = np.unique(flat(batch["links"])[0], return_inverse=True)
            total = np.zeros(len(links), np.int64)
            np.add.at(total, place, flat(batch["times"])[0])
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(total)], ["link", "total"])

    return documents.select("links", "times").mapInArrow(count, "link long, total long").groupBy("link").agg(F.sum("total").alias("total"))


@lru_cache(maxsize=4)
def decimals(width: int) -> np.ndarray:
    """All numbers of up to ``width`` digits as text, with zero bytes in front."""
    numbers = np.arange(10 ** width)
    left = numbers[:, None] // 10 ** np.arange(width)[::-1]
    return np.where((left > 0) | (np.arange(width) == width - 1), left % 10 + ord("0"), 0).astype(np.uint8)


def spell_groups(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The groups of aligned documents as text, like ``a1,a2|b1;a3|b2,b3``, in one row of bytes, and where each ends
    (with the separator that follows it)."""
    sides = [(flat(batch[f"{side}_ids"])[0], flat(batch[f"{side}_sizes"])[0]) for side in "ab"]
    if not len(sides[0][0]):
        return np.zeros(0, np.uint8), np.zeros(len(batch), np.int64)
    both = sides[0][1] + sides[1][1]
    firsts = np.cumsum(both) - both
    order = np.zeros(both.sum(), np.int64)
    after = np.full(len(order), ord(","), np.uint8)
    for (ids, sizes), start, mark in zip(sides, (firsts, firsts + sides[0][1]), "|;"):
        order[np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))] = ids
        after[start + sizes - 1] = ord(mark)
    digits = np.column_stack([decimals(len(str(order.max())))[order], after])
    used = digits != 0
    lengths = np.append(0, np.cumsum(used.sum(1)))
    tokens = list_ends(batch["a_ids"]) + list_ends(batch["b_ids"])
    return digits[used], lengths[tokens]
