"""Quality classifier: logistic regression over hashed word n-grams.

Training runs follow-the-regularised-leader updates on a bounded sample of the labelled documents,
in parallel shards whose weights are averaged.  Scoring is one pass over the text with a weight
table of fixed size.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import byte_kinds, runs_of, text_slices, token_hashes

#: Weights, a power of two; the last is the intercept.
BUCKETS = 1 << 18
#: An n-gram's share of the text counts this many times, so that the intercept doesn't outweigh it.
SCALE = 30.0
#: Labelled rows used for training, about; more are thinned by a hash of their id.
TRAINING_ROWS = 20_000
#: Labelled rows that one task learns from.
SHARD_ROWS = 2_500


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, punctuation runs and pairs of them in each text, one text after another,
    and how many each text has.  Letter case counts: shouting is a sign of low quality."""
    hashes, counts = token_hashes(texts, byte_kinds(symbols=True), np.arange(256, dtype=np.uint8))
    pairs, pair_counts = runs_of(hashes, counts, 2)
    ends = np.repeat(np.cumsum(counts), pair_counts)
    at = ends - np.repeat(counts + np.cumsum(pair_counts) - pair_counts, pair_counts) + np.arange(len(pairs))
    for step in (1, 2):  # a word that soon follows itself is the same sign whatever the word
        again = np.minimum(at + step, len(hashes) - 1)
        pairs[(at + step < ends) & (hashes[at] == hashes[again])] = np.uint64(step)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), counts), np.repeat(np.arange(len(texts)), pair_counts)])
    buckets = (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS - 1)).astype(np.int32)
    return buckets[np.argsort(owner, kind="stable")], counts + pair_counts


def learn(examples: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 0.3, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.05) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over (buckets, label) examples."""
    z, n, weights = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    rows = []
    for buckets, label in examples:
        index, times = np.unique(buckets, return_counts=True)
        rows.append((np.append(index, np.int32(BUCKETS - 1)), np.append(times * (SCALE / max(len(buckets), 1)), 1.0).astype(np.float32), label))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            index, x, label = rows[k]
            zi, ni = z[index], n[index]
            w = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            gradient = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            squared = ni + gradient * gradient
            z[index] = zi + gradient - (np.sqrt(squared) - np.sqrt(ni)) / alpha * w
            n[index] = squared
    np.divide(np.where(np.abs(z) <= l1, 0.0, np.sign(z) * l1 - z), (beta + np.sqrt(n)) / alpha + l2, out=weights)
    return weights.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn ``label`` (0 or 1) of the rows of ``labels`` from the texts of ``docs``, by ``doc_id``.

    At most about ``training_rows`` rows take part; rows with a NULL id or label, or without a document,
    don't.  Without any, all weights are 0 and every score is 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    total = known.count()
    kept = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(1.0, training_rows / max(total, 1)) * (1 << 20)))
    shards = max(1, round(min(total, training_rows) / SHARD_ROWS))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []  # a shard's texts pass by; only their n-grams stay
        for batch in batches:
            ids, marks = batch["doc_id"].to_pylist(), batch["label"].to_pylist()
            for first, part in text_slices(batch["text"]):
                buckets, counts = ngram_buckets(part)
                examples += zip(ids[first:], np.split(buckets, np.cumsum(counts)[:-1]), marks[first:first + len(part)])
        examples.sort(key=lambda e: (e[0], e[2], e[1].tobytes()))
        out = io.BytesIO()
        np.save(out, learn([e[1:] for e in examples]))
        yield pa.RecordBatch.from_pydict({"weights": pa.array([out.getvalue()], pa.binary()), "n": pa.array([len(examples)], pa.int64())})

    # The kept labels are bounded by a parameter, so each task can hold them and no text is shuffled to find them.
    found = (docs.select("doc_id", "text").join(F.broadcast(kept), "doc_id")
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards))))
    parts = found.groupBy("shard").applyInArrow(fit, "weights binary, n long").collect()
    if not parts:
        return np.zeros(BUCKETS, np.float32)
    return np.average([np.load(io.BytesIO(p["weights"])) for p in parts], axis=0,
                      weights=[p["n"] for p in parts]).astype(np.float32)


def quality_score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """The chance (0 to 1) that a text has label 1.  A NULL or empty text gets that of the intercept."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value
        for texts in batches:
            out = []
            for _, part in text_slices(texts):
                buckets, counts = ngram_buckets(part)
                sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
                ends = np.cumsum(counts)
                out.append((sums[ends] - sums[ends - counts]) * SCALE / np.maximum(counts, 1) + float(table[-1]))
            yield pa.array(1.0 / (1.0 + np.exp(-np.clip(np.concatenate(out or [np.zeros(0)]), -35, 35))))

    return score(F.col(text))
