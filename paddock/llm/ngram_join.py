"""Similarity join of texts on the Jaccard similarity of their word n-grams.

Sets of n-grams are split recursively on sampled tokens: each level of each run has a min-hash token of its
own, so sets that share much go the same way.  Small nodes are compared exactly, and the whole is repeated
until a pair at the threshold has met with the wanted probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.hashing import byte_kinds, lower_case_bytes, mix, runs_of, text_slices, token_hashes
from paddock.llm.linking import bucket_of_each_run, comparisons, count_links, runs_needed
from paddock.llm.tables import stored


def ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, and how many it has.  Words are lower case, without punctuation."""
    return runs_of(*token_hashes(texts, byte_kinds(symbols=False), lower_case_bytes()), n)


def chosen_paths(grams: np.ndarray, firsts: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """The nodes of every run, level by level, for each set of ``grams``; the sets begin at ``firsts``.

    Runs share no token, so that a pair parted in one is no likelier to be parted in another."""
    tokens = np.empty((len(firsts), depth * runs), np.uint64)
    with np.errstate(over="ignore"):
        for k, (flip, factor) in enumerate(np.random.default_rng(11).integers(1, 1 << 63, (tokens.shape[1], 2), np.uint64)):
            tokens[:, k] = np.minimum.reduceat((grams ^ flip) * (factor | np.uint64(1)), firsts)
        out = np.empty((len(firsts), runs, depth), np.uint64)
        for run in range(runs):
            node = np.full(len(firsts), mix(np.array([run + 1], np.uint64))[0], np.uint64)
            for level in range(depth):
                node = mix(node * np.uint64(0x9E3779B97F4A7C15) + tokens[:, level * runs + run])
                out[:, run, level] = node | np.uint64(1)
    return out.reshape(len(firsts), -1).view(np.int64)


def similar_sets(threshold: float):
    """Whether the Jaccard similarity of two sets is ``threshold`` or more, for all pairs of two blocks."""

    def members(payload: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(payload.buffers()[1], np.int32)[payload.offset:payload.offset + len(payload) + 1]
        return np.frombuffer(payload.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view(np.uint64), np.diff(offsets) // 8

    def near(a: pa.Array, b: pa.Array) -> np.ndarray:
        (in_a, size_a), (in_b, size_b) = members(a), members(b)
        values, column = np.unique(np.concatenate([in_a, in_b]), return_inverse=True)
        row_a, row_b = np.repeat(np.arange(len(a)), size_a), np.repeat(np.arange(len(b)), size_b)
        col_a, col_b = column[:len(in_a)], column[len(in_a):]
        both = (np.bincount(col_a, minlength=len(values)) > 0) & (np.bincount(col_b, minlength=len(values)) > 0)
        if a is b:
            both = np.bincount(col_a, minlength=len(values)) > 1
        place = np.cumsum(both) - 1
        shared = np.zeros((len(a), len(b)), np.float32)
        for start in range(0, int(both.sum()), 4096):  # as products of 0/1 matrices, some columns at a time
            parts = []
            for rows, cols, n in ((row_a, col_a, len(a)), (row_b, col_b, len(b))):
                if parts and a is b:
                    parts.append(parts[0])
                    continue
                at = place[cols]
                here = both[cols] & (at >= start) & (at < start + 4096)
                matrix = np.zeros((n, min(4096, int(both.sum()) - start)), np.float32)
                matrix[rows[here], at[here] - start] = 1
                parts.append(matrix)
            shared += parts[0] @ parts[1].T
        return shared >= np.float64(threshold) * (size_a[:, None] + size_b[None, :] - shared.astype(np.float64)) - 1e-9

    return near


def link_similar_texts(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.995, depth: int = 3,
                       limit: int = 500, block: int = 500) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of word ``n``-grams have a Jaccard similarity of ``threshold`` or
    more; a text of fewer words counts as one n-gram.  ``n_links`` is the number of other documents linked to
    the document and ``class_id`` the smallest ``doc_id`` that links lead to, its own included.  Documents
    without a word, NULL texts too, link with nothing.  Rows with equal texts are copies, also if a row
    repeats whole; a row with a NULL ``doc_id`` is left out.
    """
    runs = runs_needed(recall, threshold, depth)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                ids = batch["doc_id"].slice(first, len(texts))
                words, counts = token_hashes(texts, byte_kinds(symbols=False), lower_case_bytes())
                grams, sizes = runs_of(words, counts, n)
                full = np.flatnonzero(sizes)
                whole, paths = np.zeros(len(texts), np.int64), np.zeros((len(full), runs * depth), np.int64)
                if len(full):
                    firsts = (np.cumsum(sizes) - sizes)[full]
                    place = np.arange(len(grams)) - np.repeat(firsts, sizes[full])
                    with np.errstate(over="ignore"):
                        whole[full] = np.add.reduceat(mix(grams + mix(place.astype(np.uint64))), firsts).view(np.int64)
                    paths = chosen_paths(grams, firsts, runs, depth)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], (sizes > 0) * (runs * depth)])), pa.int32()),
                                                 pa.array(paths.ravel()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(whole, mask=sizes == 0), lists], ["doc_id", "whole", "paths"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                grams, sizes = ngrams(texts, n)
                parts = [np.unique(x).tobytes() for x in np.split(grams, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, len(texts)) for c in ("item", "visits")), pa.array(parts, pa.binary())],
                                                 ["item", "visits", "payload"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = stored(docs.mapInArrow(signatures, "doc_id long, whole long, paths array<long>"), "signatures")
    # Equal texts are compared once: the smallest id stands for all of them.
    texts = (signed.where("whole is not null").groupBy("whole")
             .agg(F.min("doc_id").alias("item"), F.count(F.lit(1)).alias("weight"), F.first("paths").alias("paths")))
    texts = stored(texts, "texts")
    meeting = stored(bucket_of_each_run(texts, runs, depth, limit), "buckets")
    visits = comparisons(meeting, runs, block).groupBy("item").agg(
        F.collect_list(F.struct("weight", "met", "run", "node", "own", "blocks")).alias("visits"))
    # The items grow with the corpus, so they are never broadcast; each text moves once, and its set to where it is compared.
    members = (docs.withColumnRenamed("doc_id", "item").join(visits.hint("merge"), "item").dropDuplicates(["item"])
               .select("item", "text", "visits"))
    members = members.mapInArrow(sets, f"item long, visits {visits.schema['visits'].dataType.simpleString()}, payload binary")
    found = stored(count_links(members.select("item", "payload", F.inline("visits")), similar_sets(threshold)), "found")
    classes = connected_components(found.select("item", "root"))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    per_text = (texts.select("whole", "item", "weight").join(links, "item", "left").join(classes, "item", "left")
                .select("whole", F.coalesce("component", "item").alias("component"),
                        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links")))
    return signed.select("doc_id", "whole").join(per_text, "whole", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
