"""Phrases whose words occur together more often than their parts suggest.

Texts are parsed into chunks that overlap: a chunk begins at a few words whose hash marks them and ends with the next
such words, so that copies of a passage are cut alike wherever they stand.  Only a dictionary of the distinct chunks
is counted, each weighted by how often it occurs.  Chunks overlap by one word less than the longest phrase, and a
phrase belongs to the chunk in which it begins before the overlap, so that it counts once.

A phrase can only be frequent if its words, pairs and triples of words are.  Three passes over the dictionary note
these by their hashes in tables of bits of fixed size; the last counts the phrases that are left, as text.  A bit that
is set by chance only lets a rare phrase be counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.hashing import BASE, BASE_INVERSE, lower_case_bytes, mix, powers, text_bytes, text_slices
from paddock.llm.tables import stored

#: Words in the longest phrase.
LONGEST = 5
#: One in so many places in a text marks the end of a chunk.
SPACING = 64
#: Runs of up to so many words are first counted by their hashes.
NOTED = 3
#: Each of the tables of noted runs has two to the power of this many bits: 8 MB.
BITS = 26
#: Bytes of the dictionary in which equal runs are counted together before they leave their task.
SLICE_BYTES = 1 << 19

WORD, SPACE, BREAK = 0, 1, 2


def byte_kinds(spaces: bytes, breaks: bytes) -> np.ndarray:
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = SPACE, BREAK
    return kinds


KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")


class Words:
    """The words of many texts: where each begins and ends in ``data``, its text, its piece and its hash."""

    def __init__(self, texts: pa.Array, kinds: np.ndarray = KINDS):
        self.data, offsets = text_bytes(texts)
        kind = kinds[self.data]
        edge = np.ones(len(kind) + 1, bool)
        edge[1:-1] = (kind[1:] == WORD) != (kind[:-1] == WORD)
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        held = kind[edges[:-1]] == WORD if len(kind) else np.zeros(0, bool)
        self.starts, self.ends = edges[:-1][held], edges[1:][held]
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        piece = np.cumsum(kind == BREAK)[self.starts] + self.text  # rises at every break and every new text
        self.first = np.diff(piece, prepend=-1) != 0  # the first word of a piece
        with np.errstate(over="ignore"):
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((lower_case_bytes()[self.data].astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.data)), out=sums[1:])
            self.hashes = mix((sums[self.ends] - sums[self.starts]) * powers(BASE_INVERSE, len(self.data))[self.starts])

    def __len__(self) -> int:
        return len(self.starts)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; the last ``n - 1`` have none of their own."""
    padded = np.append(hashes, np.zeros(n, np.uint64))
    weights = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    with np.errstate(over="ignore"):
        return mix(sum(padded[k:k + len(hashes)] * weights[k] for k in range(n)))


def words_left(first: np.ndarray) -> np.ndarray:
    """How many words each word's piece still has, itself included."""
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(first))
    return np.repeat(ends, ends - starts) - np.arange(len(first))


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many stretches of ``data`` in a row."""
    return data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


def as_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def marks(words: Words) -> np.ndarray:
    """At which words a chunk begins within a piece, while the one before goes on up to the end of the overlap."""
    return (run_hashes(words.hashes, LONGEST - 1) % np.uint64(SPACING) == 0) & (words_left(words.first) >= LONGEST - 1)


def chunks_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks of all texts, in lower case with one space between words, and the text that each is from."""
    words = Words(texts)
    if not len(words):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    starts = np.flatnonzero(words.first | marks(words))
    own = np.diff(np.append(starts, len(words)))
    last = np.append(words.first[starts[1:]], True)  # the last chunk of its piece
    sizes = own + np.where(last, 0, LONGEST - 1)
    member = gather(np.arange(len(words)), starts, sizes)
    lengths = (words.ends - words.starts)[member] + 1
    ends = np.cumsum(lengths)
    # Whatever parts two words becomes one space; a chunk's last word has none.
    data = gather(np.append(lower_case_bytes()[words.data], np.uint8(32)), words.starts[member], lengths)
    data[ends - 1] = 32
    closing = np.cumsum(sizes) - 1
    keep = np.ones(len(data), bool)
    keep[ends[closing] - 1] = False
    return as_strings(data[keep], np.diff(ends[closing], prepend=0) - 1), words.text[starts]


def dictionary_of(docs: DataFrame) -> DataFrame:
    """Distinct chunks of the texts per ``lang``: ``chunk`` and ``copies``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"].fill_null("")):
                chunks, text = chunks_of(texts)
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(text + first)), chunks], ["lang", "chunk"])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(parse, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("copies"))


class Runs:
    """The words of chunks of the dictionary, and which runs of them count there."""

    def __init__(self, batch: pa.RecordBatch):
        words = self.words = Words(batch["chunk"], byte_kinds(b" ", b""))
        langs = batch["lang"].dictionary_encode()
        of_lang = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs.dictionary.to_pylist()], np.uint64)
        self.lang = langs.indices.to_numpy()[words.text]
        self.hashes = mix(words.hashes ^ of_lang[self.lang])
        self.left = words_left(words.first)
        # Marked words that end a chunk begin the next one too, and belong to that.  A chunk of nothing else is a piece's last.
        overlap = np.flatnonzero(marks(words) & (self.left == LONGEST - 1) & ~words.first)
        self.own = np.ones(len(words), bool)
        self.own[(overlap[:, None] + np.arange(LONGEST - 1)).ravel()] = False
        self.copies = batch["copies"].to_numpy()[words.text]

    def known(self, n: int, bits: np.ndarray) -> np.ndarray:
        """From which words on a run of ``n`` words is in a table of bits."""
        places = run_hashes(self.hashes, n) & np.uint64((1 << BITS) - 1)
        return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool) & (self.left >= n)

    def possible(self, n: int, noted: list[Broadcast]) -> np.ndarray:
        """From which words on a run of ``n`` words may be frequent, by the longest runs noted."""
        if not noted:
            return self.left >= n
        size = min(n, len(noted))
        known = np.append(self.known(size, noted[size - 1].value), np.zeros(n, bool))
        return np.logical_and.reduce([known[k:k + len(self.words)] for k in range(n - size + 1)])

    def counted(self, begins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different runs of ``n`` words from the words where ``begins`` is true: hash, first place, copies."""
        places = np.flatnonzero(begins & self.own & (self.left >= n))
        hashes = run_hashes(self.hashes, n)[places]
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        return hashes[new], places[order[new]], np.add.reduceat(self.copies[places[order]], new) if len(new) else np.zeros(0, np.int64)


def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the dictionary in batches of about ``SLICE_BYTES`` of text."""
    waiting, size = [], 0
    for batch in batches:
        for first, chunks in text_slices(batch["chunk"], SLICE_BYTES):
            waiting.append(batch.slice(first, len(chunks)))
            size += waiting[-1].nbytes
            if size >= SLICE_BYTES:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def frequent(dictionary: DataFrame, n: int, least: int, noted: list[Broadcast]) -> Broadcast:
    """A table of bits of the runs of ``n`` words that occur ``least`` times or more, given those of shorter ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            runs = Runs(batch)
            hashes, _, copies = runs.counted(runs.possible(n, noted), n)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(copies)], ["run", "copies"])

    counts = dictionary.mapInArrow(count, "run long, copies long").groupBy("run").agg(F.sum("copies").alias("copies"))
    place = F.col("run").bitwiseAND(F.lit((1 << BITS) - 1)) + 1
    # At most 2,048 rows of 4 KB, whatever the corpus holds.
    rows = (counts.where(F.col("copies") >= least).groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))).collect()
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(part):row["bucket"] * len(part)] = part
    return dictionary.sparkSession.sparkContext.broadcast(bits)


def count_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """Phrases of one to five words that occur ``least`` times or more: ``lang``, ``phrase``, ``words`` and ``times``.

    The phrase of no words stands for all words of its language."""
    names = ["lang", "phrase", "words", "times"]
    noted: list[Broadcast] = []
    for n in range(1, NOTED + 1):
        noted.append(frequent(dictionary, n, least, noted[:]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_of(batches):
            runs = Runs(part)
            langs, of_lang = np.unique(runs.lang, return_index=True)
            sizes = np.bincount(runs.lang[runs.own], runs.copies[runs.own], len(langs) and langs[-1] + 1).astype(np.int64)[langs]
            yield pa.RecordBatch.from_arrays(
                [part["lang"].take(pa.array(runs.words.text[of_lang])), pa.array([""] * len(langs), pa.string()),
                 pa.array(np.zeros(len(langs), np.int32)), pa.array(sizes)], names)
            for n in range(1, LONGEST + 1):
                _, places, copies = runs.counted(runs.possible(n, noted), n)
                starts = runs.words.starts[places]
                lengths = runs.words.ends[places + n - 1] - starts
                yield pa.RecordBatch.from_arrays(
                    [part["lang"].take(pa.array(runs.words.text[places])), as_strings(gather(runs.words.data, starts, lengths), lengths),
                     pa.array(np.full(len(places), n, np.int32)), pa.array(copies)], names)

    counts = dictionary.mapInArrow(count, "lang string, phrase string, words int, times long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where((F.col("times") >= least) | (F.col("words") == 0))


def mine_phrases(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of two to five words per language that stand out most.

    Words are parted by spaces and tabs, and phrases don't cross ``. , ; : ! ?`` or line ends; A-Z count as a-z.  With
    ``n`` words in a language, a phrase that occurs ``a`` times and whose two parts, cut after some word, occur ``l`` and
    ``r`` times has the score floor(1000 * a * n / (l * r)) at the cut where it is lowest, the first if several are.
    Phrases that occur fewer than ``least`` times are left out, and so are those that always stand in the same longer one.

    ``docs`` has ``text`` and ``lang``; a NULL text is empty and a NULL language is ``und``.  Rows that repeat count each.
    Returns ``lang``, ``rank`` from 1 by ``score``, ``a`` and ``phrase``, then ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    dictionary = stored(dictionary_of(docs), "chunks")
    phrases = stored(count_phrases(dictionary, least), "phrases")
    sizes = phrases.where("words = 0").select("lang", F.col("times").alias("n"))
    cuts = (phrases.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)")))
    parts = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("times").alias("t"))
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("t").alias(times)), ["lang", side])
    # Wide enough for a hundred trillion words; the products are exact.
    score = F.expr("1000BD * cast(times as decimal(15, 0)) * cast(n as decimal(16, 0)) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = (cuts.join(sizes, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", F.col("times").alias("a"), "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = phrases.where("words > 2").select("lang", F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"), F.col("times").alias("a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.join(longer, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", rank).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
