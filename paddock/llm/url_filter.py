"""URL filter: rules by host and path, and a character language model for URLs without a rule.

Two smoothed Markov models of variable order, of the URLs that rules allow and of those that they block,
score every other URL by the mean difference of their log-likelihoods per character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored

#: Characters of context at most.
ORDER = 3
#: Counts that the next shorter context is worth.
SMOOTHING = 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for NULL and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules, each a host and the start of a path, that fits; hosts fit their subdomains."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        out = F.when(fits, rule).otherwise(out)
    return out


def character_grams(urls: DataFrame) -> DataFrame:
    """Each character of every ``url`` with the ``ORDER`` characters before it, as ``gram``."""
    padded = F.concat(F.lit("\x02" * ORDER), F.lower("url"))
    return urls.withColumn("gram", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("url"), F.lit(1))), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))))


def gram_scores(grams: DataFrame) -> DataFrame:
    """Per ``gram``: ``lean``, the log of how much likelier allowed URLs are to continue so than blocked ones.

    ``grams`` holds every gram that is to be scored, with its counts ``allow`` and ``block``, perhaps 0.
    """
    totals = grams.agg(F.sum("allow"), F.sum("block")).first()
    counted, chances = grams, {}
    for side, total in zip(("allow", "block"), totals):
        last = Window.partitionBy(F.substring("gram", ORDER + 1, 1))
        chance = (F.sum(side).over(last) + 1) / F.lit(float(total or 0) + 256)
        for k in range(1, ORDER + 1):
            seen = F.sum(side).over(Window.partitionBy(F.substring("gram", ORDER + 1 - k, k + 1)))
            context = F.sum(side).over(Window.partitionBy(F.substring("gram", ORDER + 1 - k, k)))
            chance = (seen + SMOOTHING * chance) / (context + SMOOTHING)
        chances[side] = chance
    return counted.select("gram", (F.log(chances["allow"]) - F.log(chances["block"])).alias("lean"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block), which replace such columns.

    The verdict is that of the longest rule that fits.  Other URLs are judged by the models, at the score that
    best parts a fifth of the URLs with a rule, which the models don't learn from.  Where there is nothing to
    learn or to judge from, as with a NULL or empty URL, the verdict is allow.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
    ruled = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isin(*block), "block")
    urls = stored(judged.where(F.col("url") != "").select("url", ruled.alias("side")).distinct(), "urls")

    test = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    learned = F.when(~test, F.col("side"))
    grams = stored(character_grams(urls).groupBy("gram").agg(
        *(F.count(F.when(learned == side, 1)).alias(side) for side in ("allow", "block"))), "url-grams")
    scores = stored(character_grams(urls.where(F.col("side").isNull() | test)).join(gram_scores(grams), "gram")
                    .groupBy("url", "side").agg(F.avg("lean").alias("score")), "url-scores")
    low, high = scores.agg(F.percentile_approx(F.when(F.col("side") == "allow", F.col("score")), 0.05, 1000),
                           F.percentile_approx(F.when(F.col("side") == "block", F.col("score")), 0.95, 1000)).first()
    least = 0.0 if low is None or high is None else (low + high) / 2
    bad = scores.where(F.col("side").isNull() & (F.col("score") < least)).select(F.col("url").alias("bad url"))
    return (judged.join(bad, F.col("url") == F.col("bad url"), "left")
            .withColumn("verdict", F.coalesce(ruled, F.when(F.col("bad url").isNotNull(), "block"), F.lit("allow")))
            .drop("bad url"))
