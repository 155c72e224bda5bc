"""Near copies among embeddings, by counting collisions of one-dimensional projections.

Vectors are projected on many random lines.  Around each vector, a window on every line collects its
neighbours; similar vectors fall into most windows.  Pairs that collide in as many windows as a pair at
the threshold does, but for a chance of ``miss``, are verified by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.linking import bucket_of_each_run, comparisons, count_links, runs_needed
from paddock.llm.tables import stored

#: Width of the cells that split crowded groups, in units of a projection's standard deviation.
CELL = 1.5


def lines(dimensions: int, n: int, seed: int) -> np.ndarray:
    """Directions of ``n`` random lines, each with a projection of variance 1 for unit vectors' coordinates."""
    return np.random.default_rng(seed).standard_normal((dimensions, n))


def least_collisions(n: int, chance: float, miss: float) -> int:
    """The largest count that a pair colliding on each of ``n`` lines with ``chance`` reaches, but for ``miss``."""
    below = 0.0
    for count in range(n + 1):
        below += math.comb(n, count) * chance ** count * (1 - chance) ** (n - count)
        if below > miss:
            return count
    return n


def similar_vectors(threshold: float, n_lines: int, miss: float) -> Callable[[pa.Array, pa.Array], np.ndarray]:
    """Which pairs of two blocks of vectors have a cosine of ``threshold`` or more."""
    spread = math.sqrt(max(2 - 2 * threshold, 1e-6))  # the distance of two unit vectors at the threshold
    window = 2.4 * spread
    least = least_collisions(n_lines, math.erf(2.4 / math.sqrt(2)), miss)

    def near(a: pa.Array, b: pa.Array) -> np.ndarray:
        of_a, of_b = (np.array([np.frombuffer(v.as_py(), np.float64) for v in x]) for x in (a, b))
        directions = lines(of_a.shape[1], n_lines, 3)
        on_a, on_b = of_a @ directions, of_b @ directions
        # On each line the window of a query is one run of the sorted projections.
        counts = np.zeros((len(a), len(b)), np.uint8)
        for k in range(n_lines):
            order = np.argsort(on_b[:, k])
            values = on_b[order, k]
            first, last = np.searchsorted(values, on_a[:, k] - window, "left"), np.searchsorted(values, on_a[:, k] + window, "right")
            place = np.empty(len(b), np.int32)
            place[order] = np.arange(len(b), dtype=np.int32)
            counts += (place >= first[:, None].astype(np.int32)) & (place < last[:, None].astype(np.int32))
        similar = np.zeros(counts.shape, bool)
        rows, cols = np.nonzero(counts >= least)
        for start in range(0, len(rows), 1 << 17):
            r, c = rows[start:start + (1 << 17)], cols[start:start + (1 << 17)]
            similar[r, c] = np.einsum("ij,ij->i", of_a[r], of_b[c]) >= threshold
        return similar

    return near


def cell_paths(dimensions: int, runs: int, depth: int):
    """A column of the nodes of every run: the group itself, then the cells on one more line at each level.

    No two runs share a node, so that a node holds each vector once."""

    @F.arrow_udf("array<long>")
    def paths(group: pa.Array, vectors: pa.Array) -> pa.Array:
        group = group.to_numpy(zero_copy_only=False)
        values = np.array([np.frombuffer(v.as_py(), np.float64) for v in vectors]).reshape(len(group), -1)
        out = np.empty((len(group), runs, depth), np.int64)
        out[:, :, 0] = (group[:, None] + np.arange(runs, dtype=np.int64) * 6364136223846793005) | 1
        if depth > 1:
            spots = values @ lines(values.shape[1], runs * (depth - 1), 5)
            shifts = np.random.default_rng(6).uniform(0, CELL, spots.shape[1])
            cells = np.floor((spots + shifts) / CELL).astype(np.int64).reshape(len(group), runs, depth - 1)
            with np.errstate(over="ignore"):
                for level in range(1, depth):
                    salt = np.arange(runs, dtype=np.int64) * 64 + level
                    out[:, :, level] = ((out[:, :, level - 1] ^ (cells[:, :, level - 1] + 1_000_003 * salt)) * 6364136223846793005 + 1442695040888963407) | 1
        return pa.ListArray.from_arrays(pa.array(np.arange(len(group) + 1) * (runs * depth), pa.int32()), pa.array(out.ravel()))

    return paths


def link_similar_vectors(embeddings: DataFrame, threshold: float = 0.93, recall: float = 0.999, n_lines: int = 24,
                         limit: int = 20_000, block: int = 1_000) -> DataFrame:
    """Per row of ``embeddings``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same ``label`` and length and a cosine of ``threshold`` or more.
    ``n_links`` is the number of other vectors linked to the vector, ``component_id`` the smallest ``vec_id``
    that links lead to, its own included, and ``kept`` whether that is its own.  A vector with a NULL label,
    and one that is NULL, empty or zero or that holds a NULL, NaN or infinite component, links with nothing.

    Labels of up to ``limit`` different vectors are compared whole.  Larger ones are first split into cells of
    random lines, in as many runs as ``recall`` asks for.  Rows with equal vectors and labels are compared once.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                             F.col("embedding").cast("array<double>").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col("label").isNotNull() & F.coalesce(length.between(1e-150, 1e150), F.lit(False))

    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            x = None if v.as_py() is None else np.array(v.as_py(), np.float64)
            out.append(None if x is None else (x / np.sqrt(x @ x)).tobytes())
        return pa.array(out, pa.binary())

    units = stored(rows.where("vec_id is not null").select("vec_id", "label", packed(F.when(usable, F.col("v"))).alias("payload")), "vectors")
    items = stored(units.where("payload is not null").groupBy("label", "payload")
                   .agg(F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("weight")), "distinct-vectors")
    group = F.xxhash64("label", F.length("payload"))
    most = items.groupBy(group).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n"), F.count(F.lit(1))).first()[0] or 0
    # A cell holds about 0.4 of a group; a pair at the threshold shares it with a chance of about 0.8.
    splits = max(0, math.ceil(math.log(max(most, 1) / limit) / math.log(1 / 0.4)))
    runs = runs_needed(recall, 1 - math.sqrt(2 / math.pi * (2 - 2 * threshold)) / CELL, splits)
    paths = items.select("item", "weight", cell_paths(0, runs, splits + 1)(group, "payload").alias("paths"))
    compared = comparisons(bucket_of_each_run(paths, runs, splits + 1, limit), runs, block)
    found = stored(count_links(compared.join(items.select("item", "payload"), "item"),
                               similar_vectors(threshold, n_lines, miss=1e-6)), "found")
    classes = connected_components(found.select("item", "root"))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    per_vector = (items.join(links, "item", "left").join(classes, "item", "left")
                  .select("label", "payload", F.coalesce("component", "item").alias("component"),
                          (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links")))
    return (units.join(per_vector, ["label", "payload"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
