"""Links between similar items, found in small buckets over repeated runs.

Every run sends each item down a path of ever smaller nodes.  An item stays at the first node that is
small enough to compare all its items; only crowded nodes are split further.  A pair that meets in
several runs counts once, in the first, which both items' buckets tell without listing pairs.  Buckets
that stay large at the end of their path are compared in blocks, by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored

#: Given the payloads of two blocks of items, which pairs are similar.
Near = Callable[[pa.Array, pa.Array], np.ndarray]


def runs_needed(recall: float, chance: float, depth: int) -> int:
    """Runs after which a pair has met with probability ``recall``, if each level keeps it together with
    probability ``chance``."""
    together = chance ** max(depth, 0)
    return 1 if together > recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def bucket_of_each_run(paths: DataFrame, runs: int, depth: int, limit: int) -> DataFrame:
    """Per item that shares a bucket: ``item``, ``weight`` and ``met``, its bucket in each run (0: alone).

    ``paths`` has ``item``, ``weight`` and ``paths``, an array of the ``depth`` nodes of each run in turn.
    """
    going = paths.select("item", "weight", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * depth + 1, depth))).alias("run", "path"))
    settled = []
    for level in range(depth):
        going = going.withColumn("node", F.element_at("path", level + 1))
        sizes = going.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        placed = stored(going.join(sizes, "node"), "nodes")
        last = level == depth - 1
        settled.append(placed if last else placed.where(F.col("size") <= limit))
        going = placed.where(F.col("size") > limit).drop("node", "size")
        if last or going.isEmpty():
            break
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.union(more)
    met = F.array(*(F.coalesce(F.max(F.when(F.col("run") == r, F.col("node"))), F.lit(0)) for r in range(runs)))
    return rows.groupBy("item", "weight").agg(met.alias("met"))


def comparisons(items: DataFrame, runs: int, block: int) -> DataFrame:
    """The buckets in which each item is compared: ``item``, ``weight``, ``met``, ``run``, ``node``, ``own`` (its
    block in the bucket) and ``blocks`` (how many there are).

    A bucket whose items were all together in an earlier run is left out.
    """
    rows = items.select("item", "weight", "met", F.posexplode("met").alias("run", "node")).where("node != 0")
    again = F.lit(False)
    for r in range(runs - 1):
        m = F.element_at("met", r + 1)
        again = again | ((F.min("run") > r) & (F.min(m) == F.max(m)) & (F.min(m) != 0))
    kept = (rows.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), again.alias("again"))
            .where("not again").drop("again"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    return rows.join(kept, "node").select("item", "weight", "met", "run", "node", own.alias("own"), "blocks")


def smallest_linked(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the items ``a`` and ``b`` of a link matrix, the smallest item that each reaches through it."""
    most = np.iinfo(np.int64).max
    while True:
        low_a = np.minimum(a, np.where(near, b, most).min(axis=1))
        low_b = np.minimum(b, np.where(near, low_a[:, None], most).min(axis=0))
        if (low_a == a).all() and (low_b == b).all():
            return a, b
        a, b = low_a, low_b


def count_links(rows: DataFrame, near: Near) -> DataFrame:
    """Compare all pairs of blocks in each bucket: ``item``, ``links`` (weight of the items first met there and
    similar) and ``root`` (the smallest item linked to it there).  ``rows`` are those of ``comparisons``
    with the item's ``payload``; items without a similar one have no row."""

    def compare(table: pa.Table) -> pa.Table:
        item, weight, own = (table[c].to_numpy() for c in ("item", "weight", "own"))
        run, low, high = (table[c][0].as_py() for c in ("run", "low", "high"))
        met = table["met"].combine_chunks().flatten().to_numpy().reshape(len(item), -1)[:, :run]
        payload = table["payload"].combine_chunks()
        if isinstance(payload, pa.ChunkedArray):
            payload = pa.concat_arrays(payload.chunks)
        a = np.flatnonzero(own == low)
        b = a if low == high else np.flatnonzero(own == high)
        if not len(a) or not len(b):
            return nothing
        of_a = payload.take(pa.array(a))
        similar = near(of_a, of_a if low == high else payload.take(pa.array(b)))
        if low == high:
            np.fill_diagonal(similar, False)
        first = similar.copy()
        for r in range(run):
            first &= (met[a, r][:, None] != met[b, r][None, :]) | (met[a, r] == 0)[:, None]
        root_a, root_b = smallest_linked(similar, item[a], item[b])
        links, roots = first @ weight[b], root_a
        if low == high:
            index, roots = a, np.minimum(root_a, root_b)
        else:
            index, links, roots = np.concatenate([a, b]), np.concatenate([links, weight[a] @ first]), np.concatenate([root_a, root_b])
        linked = (links > 0) | (roots < item[index])
        return pa.table({"item": item[index][linked], "links": links[linked].astype(np.int64), "root": roots[linked]}, schema)

    schema = pa.schema({"item": pa.int64(), "links": pa.int64(), "root": pa.int64()})
    nothing = schema.empty_table()
    pairs = (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other"))
    return pairs.groupBy("node", "low", "high").applyInArrow(compare, "item long, links long, root long")
