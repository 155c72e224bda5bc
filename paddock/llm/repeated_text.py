"""Removal of byte strings that also occur earlier in the corpus.

Every string of the given length has an anchor: the place in it where a short piece hashes lowest.  Equal strings
have equal anchors, so only places whose anchor piece occurs again can repeat.  All strings in a row that share an
anchor form a block.

1. Blocks meet by anchor.  One that equals an earlier block whole is a repeat throughout.
2. The others whose anchor occurs elsewhere, such as at the edges of a repeated passage, have their suffixes sorted,
   and each string but the first of its equals is a repeat.

Anchors that very many documents share are spread over many tasks in step 1 and matched in step 2 by the hash of
every string, which a plain aggregation gathers, so no task holds all places of a frequent line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.hashing import BASE, BASE_INVERSE, mix, powers, text_bytes, text_slices
from paddock.llm.suffixes import first_equal
from paddock.llm.tables import stored

#: Strings whose anchors are found at once.
STARTS = 1 << 16
#: Anchors are counted in so many buckets to find the frequent ones.
BUCKETS = 1 << 16
#: Blocks of one anchor that a task may hold, and blocks whose suffixes are sorted together.
CROWD, TOGETHER = 20_000, 4_000
#: A place is the first start of a run, shifted by these bits, and the number of starts in it.
RUN_BITS = 16


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def anchored_blocks(data: np.ndarray, offsets: np.ndarray, length: int, piece: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of the texts in ``data`` that begin at ``offsets``: hash of the anchor, hash of all bytes, first start
    and number of starts.  Strings that would cross the end of a text don't count."""
    within = np.uint64(2 * STARTS - 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for first in range(0, len(data) - length + 1, STARTS):
        part = data[first:first + STARTS + length - 1]
        with np.errstate(over="ignore"):
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(part)), out=sums[1:])
            inverse = powers(BASE_INVERSE, len(part))
            pieces = mix((sums[piece:] - sums[:-piece]) * inverse[:len(part) - piece + 1])
            low = lowest((pieces & ~within) | np.arange(len(pieces), dtype=np.uint64), length - piece + 1)
            anchor = (low & within).astype(np.int64)
            anchor[np.arange(first + length, first + length + len(anchor)) > ends[first:first + len(anchor)]] = -1
            starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            counts = np.diff(np.append(starts, len(anchor)))
            real = anchor[starts] >= 0
            starts, counts = starts[real], counts[real]
            whole = mix((sums[starts + counts + length - 1] - sums[starts]) * inverse[starts] + mix(counts.astype(np.uint64)))
        yield pieces[anchor[starts]].view(np.int64), whole.view(np.int64), starts + first, counts


def find_repeats(docs: DataFrame, length: int = 100, piece: int = 32) -> DataFrame:
    """Per document with repeats: ``doc_id`` and ``places``, the runs of starts of strings that occur earlier.

    ``docs`` has ``doc_id`` and ``text``.  Earlier means in a document with a smaller id, or further ahead in the same
    one.  Rows that repeat a ``doc_id`` count as one document; they must have equal texts.
    """
    assert piece < length < 1 << RUN_BITS

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                ids = batch["doc_id"].slice(at, len(texts)).to_numpy()
                data, offsets = text_bytes(texts)
                for anchor, whole, start, count in anchored_blocks(data, offsets, length, piece):
                    owner = np.searchsorted(offsets, start, "right") - 1
                    yield ids[owner], anchor, whole, (start - offsets[owner]) << RUN_BITS | count

    def bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, anchor, _, _ in blocks_of(batches):
            counts += np.bincount(anchor & (BUCKETS - 1), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.mapInArrow(bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    # A bucket far above the others holds a frequent anchor: it is spread over as many ways as it is too large.
    usual = 2_000 + 8 * counts.mean()
    ways = docs.sparkSession.sparkContext.broadcast(np.where(counts > usual, np.ceil(counts / usual), 0).astype(np.int64))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, anchor, whole, place in blocks_of(batches):
            spread = ways.value[anchor & (BUCKETS - 1)]
            way = np.where(spread > 0, 1 + (mix(ids.astype(np.uint64)) >> np.uint64(1)).astype(np.int64) % np.maximum(spread, 1), 0)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, anchor, whole, place, way.astype(np.int32))],
                                             ["doc_id", "anchor", "whole", "place", "way"])

    met = Window.partitionBy("anchor", "way")
    equal = Window.partitionBy("anchor", "way", "whole").orderBy("doc_id", "place")
    judged = (docs.mapInArrow(blocks, "doc_id long, anchor long, whole long, place long, way int")
              .withColumn("first", F.first(F.struct("doc_id", "place")).over(equal) == F.struct("doc_id", "place"))
              .withColumn("mixed", F.min("whole").over(met) != F.max("whole").over(met))
              .withColumn("crowded", (F.col("way") > 0) | (F.count(F.lit(1)).over(met) > CROWD)))
    unsure = F.col("first") & (F.col("mixed") | (F.col("way") > 0))
    per_doc = stored(judged.where(~F.col("first") | unsure).groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("first"), F.col("place"))).alias("places"),
        F.collect_list(F.when(unsure, F.struct("anchor", "place", "crowded"))).alias("unsure")), "blocks")
    more = repeated_suffixes(docs.join(per_doc.where(F.size("unsure") > 0).select("doc_id", "unsure"), "doc_id"), length)
    return (per_doc.select("doc_id", F.explode("places").alias("place")).union(more)
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def repeated_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Starts in the ``unsure`` blocks of ``docs`` whose string occurs earlier in one: ``doc_id`` and ``place``."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, unsure in zip(*(batch[c] for c in ("doc_id", "text", "unsure"))):
                text, rows = text.as_py().encode(), []
                for block in unsure.as_py():
                    start, n = block["place"] >> RUN_BITS, block["place"] & ((1 << RUN_BITS) - 1)
                    context = text[start:start + n + length - 1]
                    if not block["crowded"]:
                        rows.append((block["anchor"], None, block["place"], context))
                        continue
                    part = np.frombuffer(context, np.uint8).astype(np.uint64) + np.uint64(1)
                    with np.errstate(over="ignore"):
                        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(BASE, len(part)))])
                        hashes = mix((sums[length:] - sums[:-length]) * powers(BASE_INVERSE, n)).view(np.int64)
                    rows += [(block["anchor"], h, (start + k) << RUN_BITS | 1, None) for k, h in enumerate(hashes.tolist())]
                anchor, string, place, context = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()] * len(rows), pa.int64()), pa.array(anchor, pa.int64()), pa.array(string, pa.int64()),
                                                  pa.array(place, pa.int64()), pa.array(context, pa.binary())],
                                                 ["doc_id", "anchor", "string", "place", "context"])

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        ids, places = rows["doc_id"].to_numpy(), rows["place"].to_numpy()
        counts = places & ((1 << RUN_BITS) - 1)
        data = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint8)
        begins = np.cumsum(counts + length - 1) - (counts + length - 1)
        block = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
        place, doc = (places[block] >> RUN_BITS) + nth, ids[block]
        first = first_equal(data, begins[block] + nth, length)
        again = np.flatnonzero((doc[first] != doc) | (place[first] != place))
        if not len(again):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["doc_id", "place"])
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(again) != 1) | (np.diff(block[again]) != 0)]))
        sizes = np.diff(np.append(runs, len(again)))
        return pa.RecordBatch.from_arrays([pa.array(doc[again[runs]]), pa.array(place[again[runs]] << RUN_BITS | sizes)], ["doc_id", "place"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            news = np.flatnonzero(np.diff(anchors)) + 1
            if held and held[-1]["anchor"][-1].as_py() != anchors[0]:
                news = np.append(0, news)
            if len(news) and sum(map(len, held)) + news[-1] >= TOGETHER:  # the last anchor may go on in the next batch
                yield repeats(pa.Table.from_batches([*held, batch.slice(0, news[-1])]))
                held, batch = [], batch.slice(news[-1])
            held.append(batch)
        if held:
            yield repeats(pa.Table.from_batches(held))

    rows = stored(docs.select("doc_id", "text", "unsure").mapInArrow(
        contexts, "doc_id long, anchor long, string long, place long, context binary"), "contexts")
    narrow = (rows.where("string is null").select("doc_id", "anchor", "place", "context").repartition("anchor")
              .sortWithinPartitions("anchor", "doc_id", "place").mapInArrow(sort_suffixes, "doc_id long, place long"))
    crowded = rows.where("string is not null").select("doc_id", "anchor", "string", "place")
    # A frequent string is first looked for among a share of the documents; only the first of each share go on.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct("doc_id", "place")
    share = Window.partitionBy("anchor", "string", F.pmod(F.xxhash64("doc_id"), F.lit(shares))).orderBy("doc_id", "place")
    crowded = stored(crowded.withColumn("again", F.first(place).over(share) != place), "crowded")
    ahead = crowded.where("not again")
    firsts = ahead.groupBy("anchor", "string").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (narrow.union(crowded.where("again").select("doc_id", "place"))
            .union(ahead.join(firsts, ["anchor", "string"]).where(place != F.col("first")).select("doc_id", "place")))


def removed_spans(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each maximal run of bytes in the strings at ``places``."""
    places = np.sort(places)
    first, end = places >> RUN_BITS, (places >> RUN_BITS) + (places & ((1 << RUN_BITS) - 1)) + length - 1
    end = np.maximum.accumulate(end)
    new = np.concatenate([[True], first[1:] > end[:-1]])
    return first[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` of the text as UTF-8, ``spans`` (first byte and end) covered by a
    string of ``length`` bytes that occurs earlier, and ``kept``, the other bytes.

    All strings are judged on the texts as they are.  A NULL text is empty, and rows with a NULL ``doc_id`` are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")

    @F.arrow_udf("struct<n_bytes:bigint,spans:array<struct<first:bigint,end:bigint>>,kept:binary>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        sizes, spans, kept = [], [], []
        for text, found in zip(texts, places):
            data, at, parts, cuts = text.as_py().encode(), 0, [], []
            if found.is_valid:
                for first, end in zip(*(x.tolist() for x in removed_spans(found.values.to_numpy(), length))):
                    parts.append(data[at:first])
                    cuts.append({"first": first, "end": end})
                    at = end
            sizes.append(len(data))
            spans.append(cuts)
            kept.append(b"".join([*parts, data[at:]]))
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["n_bytes", "spans", "kept"])

    return (texts.join(find_repeats(texts, length), "doc_id", "left").select("doc_id", cut("text", "places").alias("cut"))
            .select("doc_id", "cut.*"))
