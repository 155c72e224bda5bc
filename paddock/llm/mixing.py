"""Mixing of sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored

#: Draws to choose from for each source.
DRAWS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, NULL last, get ``weights`` in turn
    and share the total size by them.  No target exceeds ``most_repeats`` times its source's size; what
    exceeds it goes to the other sources by weight, until none exceeds it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so these windows sort a small table.
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighed = (sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                                         F.pmod(place - 1, F.lit(len(weights))) + 1))
               .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats))))
    every = Window.partitionBy()
    # In order of cap per weight, the capped sources come first.  What is left after them, per weight, is
    # largest just behind the last capped one, and that is the level which all others reach.
    after = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def one_more(draw: Column, rate: Column) -> Column:
    """1 with probability equal to the fraction of the rate, decided by the document's id and the draw."""
    chance = F.pmod(F.xxhash64(F.col("doc_id"), draw), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return (chance < rate - F.floor(rate)).cast("int")


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3.0) -> DataFrame:
    """Per source: ``source``, ``source_size``, ``target``, ``rate`` (copies per document) and ``draw``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  Of a few seeded draws, each source uses the one whose
    words come closest to its target, so that a source of few or uneven documents isn't far off by chance.
    """
    rates = stored(source_targets(sizes, weights, most_repeats).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))), "rates")
    drawn = sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))).select(
        "r.source", "r.rate", "r.target", "d.doc_id", "d.size")
    sums = drawn.groupBy("source", "rate", "target").agg(
        *(F.sum(F.col("size") * (F.floor("rate") + one_more(F.lit(k), F.col("rate")))).alias(f"taken_{k}") for k in range(DRAWS)))
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"), F.lit(k).alias("draw"))
                                 for k in range(DRAWS))))["draw"]
    chosen = sums.select("source", best.alias("draw"))
    return stored(rates.alias("r").join(chosen.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
                  .select("r.*", "c.draw"), "mixing-plan")


def copies_of_each(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``d``, each with its source's plan as ``p``."""
    return docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")), "left")


def copies() -> Column:
    """How often the mix takes a document: the whole part of the rate, and one more by chance."""
    rate = F.col("p.rate")
    return F.coalesce(F.floor(rate).cast("int") + one_more(F.col("p.draw"), rate), F.lit(0))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3.0) -> DataFrame:
    """``docs`` with each row left out, kept or repeated so that every source comes near its target.

    The columns stay as they are; ``doc_id``, ``source`` and ``text`` are used.  NULL is a source of its own,
    a NULL text has no words, and rows that repeat a ``doc_id`` are drawn alike.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    plan = mixing_plan(sizes, weights, most_repeats)
    times = F.when(copies() > 0, F.sequence(F.lit(1), copies()))
    return copies_of_each(docs, plan).select("d.*", F.explode(times).alias("nth copy")).drop("nth copy")
