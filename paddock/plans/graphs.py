"""Graph analyses over race entries: team-mate networks and a beat-rank score.

Neither job emits the pairs of drivers within a race.  Team-mate components link each driver to
the (race, team) groups it drove in and propagate the smallest driver id through that bipartite
graph, with pointer jumping so the rounds grow with the logarithm of the network's diameter.  The
beat-rank score is a random walk over "finished behind" edges; each race's contribution to a driver
is a suffix sum over the race's finishing order, a window per race.  Both loops cut lineage every
round with a reliable checkpoint to the cluster's checkpoint folder, so a lost executor recomputes
one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import global_rank
from paddock.plans.race_analysis import best_entry_per_race


class NotConverged(RuntimeError):
    """An iterative job reached its round limit before converging."""


def teammate_components(results: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Per driver: the smallest driver id in its team-mate network and the network's size."""
    member = (results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
              .select("driver_id", "race_id", "constructor_id").distinct().checkpoint())
    labels = member.select("driver_id").distinct().withColumn("label", F.col("driver_id")).checkpoint()
    for _ in range(max_rounds):
        group_min = (member.join(labels, "driver_id")
                     .groupBy("race_id", "constructor_id").agg(F.min("label").alias("group_label")))
        offered = (member.join(group_min, ["race_id", "constructor_id"])
                   .groupBy("driver_id").agg(F.min("group_label").alias("offered")))
        stepped = (labels.join(offered, "driver_id", "left")
                   .select("driver_id", F.least("label", "offered").alias("label")))
        parent = stepped.select(F.col("driver_id").alias("label"), F.col("label").alias("parent_label"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("driver_id", F.least("label", "parent_label").alias("label"))).checkpoint()
        changed = (jumped.alias("n").join(labels.alias("o"), "driver_id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
            return labels.join(sizes, "label").select("driver_id", F.col("label").alias("component"), "size")
    raise NotConverged(f"team-mate components did not converge in {max_rounds} rounds")


def beat_rank(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              max_rounds: int = 300) -> DataFrame:
    """Stationary score of a random walk from each driver to the drivers who finished ahead of it
    (weighted by how often), jumping uniformly with probability ``1 - damping`` or from a driver
    never beaten.  Scores sum to 1; rank is 1 + the number of drivers with a higher score."""
    entries = (best_entry_per_race(results).where(F.col("position_order").isNotNull())
               .select("race_id", "driver_id", F.col("position_order").alias("po")))
    ahead = Window.partitionBy("race_id").orderBy("po").rangeBetween(Window.unboundedPreceding, -1)
    out_weight = (entries.withColumn("w", F.count(F.lit(1)).over(ahead))
                  .groupBy("driver_id").agg(F.sum("w").alias("out_w")))
    entries = entries.checkpoint()
    drivers = out_weight.checkpoint()
    n = drivers.count()
    behind = Window.partitionBy("race_id").orderBy("po").rangeBetween(1, Window.unboundedFollowing)
    scores = drivers.select("driver_id", "out_w", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = scores.where(F.col("out_w") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        share = entries.join(scores.where(F.col("out_w") > 0)
                             .select("driver_id", (F.col("score") / F.col("out_w")).alias("x")), "driver_id", "left")
        inflow = (share.withColumn("got", F.sum(F.coalesce("x", F.lit(0.0))).over(behind))
                  .groupBy("driver_id").agg(F.sum(F.coalesce("got", F.lit(0.0))).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = (scores.join(inflow, "driver_id", "left")
               .select("driver_id", "out_w",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
                       F.col("score").alias("prev"))).checkpoint()
        stats = nxt.agg(F.sum(F.abs(F.col("score") - F.col("prev"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("out_w") == 0, F.col("score"))), F.lit(0.0))
                        .alias("dangling")).first()
        scores, dangling = nxt.drop("prev"), stats["dangling"]
        if stats["delta"] < tolerance:
            return global_rank(scores.select("driver_id", "score"), "score", "rank")
    raise NotConverged(f"beat rank did not converge in {max_rounds} rounds")
