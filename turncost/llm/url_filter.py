"""URL filtering by rules and by character models of accepted and rejected URLs.

Host and path rules decide the URLs they fit. These also train two Markov models of
variable order, one on accepted URLs and one on rejected ones. Any other URL is judged by
the difference of its mean log-likelihoods, against a threshold calibrated on URLs that
were held out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch
from turncost.llm.words import let

# A byte is judged after none to ORDERS - 1 bytes before it.
ORDERS = 6
SMOOTHING = 4.0
HELD_OUT = 8
SCORE_BINS, SCORE_LIMIT = 400, 4.0
# Log-likelihoods are added up as whole multiples of 1 / UNIT, so their order doesn't matter.
UNIT = float(1 << 32)


@dataclass(frozen=True)
class UrlRule:
    """Decides the URLs of a host and its subdomains whose path begins with ``path``."""

    allow: bool
    host: str
    path: str

    @property
    def written(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def ruled(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest fitting rule as (rule, allow); null if none fits."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.written)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.written).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """Every byte of a URL with the bytes before it, ORDERS in all; zero bytes stand before the URL."""
    padded = F.concat(F.lit(bytes(ORDERS - 1)), F.encode(url, "UTF-8"))
    return let(padded, lambda p: F.when(F.length(p) >= ORDERS, F.transform(
        F.sequence(F.lit(1), F.length(p) - (ORDERS - 1)), lambda i: F.substring(p, i, F.lit(ORDERS)))))


def likelihood_ratios(grams: DataFrame) -> DataFrame:
    """gram and ratio, in units of 1 / UNIT, from the uses of each gram in ``accepted`` and ``rejected`` URLs.

    The ratio is the log-likelihood of the gram's last byte after the others under the accepted
    model less that under the rejected one. Each order's estimate is smoothed towards that of the
    next shorter context, the shortest towards equal chances. Counts are exact for every context.
    """
    sides = ("accepted", "rejected")
    shorter = None
    for order in range(ORDERS):
        context = F.substring("gram", 1, order)
        level = grams.groupBy(F.substring("gram", ORDERS - order, order + 1).alias("gram")).agg(
            *(F.sum(side).alias(side) for side in sides)).withColumn("context", context)
        seen = level.groupBy("context").agg(*(F.sum(side).alias(f"{side}_seen") for side in sides))
        level = level.join(seen, "context")
        if shorter is None:
            level = level.withColumns({f"{side}_before": F.lit(1 / 256) for side in sides})
        else:
            level = level.withColumn("end", F.substring("gram", 2, order)).join(shorter, "end")
        chance = {side: (F.col(side) + SMOOTHING * F.col(f"{side}_before")) / (F.col(f"{side}_seen") + SMOOTHING)
                  for side in sides}
        shorter = level.select(F.col("gram").alias("end"), *(chance[side].alias(f"{side}_before") for side in sides))
    ratio = F.log("accepted_before") - F.log("rejected_before")
    return shorter.select(F.col("end").alias("gram"), F.round(ratio * UNIT).cast("long").alias("ratio"))


def scores(urls: DataFrame, scratch: Scratch) -> DataFrame:
    """url and score of all different URLs in ``urls`` (url, allow) that aren't empty.

    The score is the mean likelihood ratio of the URL's bytes. URLs with a verdict in ``allow``
    train the models, except for those held out.
    """
    known = scratch.save(urls.filter("url <> ''").groupBy("url").agg(
        F.first("allow").alias("allow"), F.count(F.lit(1)).alias("n")).withColumn(
            "id", F.monotonically_increasing_id()), "known")
    trains = lambda allow: F.sum(F.when((F.col("allow") == allow) & ~F.col("held"), F.col("n")).otherwise(0))
    grams = scratch.save(known.select("allow", "n", held_out(F.col("url")).alias("held"), F.explode(
        _grams(F.col("url"))).alias("gram")).groupBy("gram").agg(
            trains(True).alias("accepted"), trains(False).alias("rejected")), "grams")
    ratios = scratch.save(likelihood_ratios(grams), "ratios")
    means = known.select("id", F.explode(_grams(F.col("url"))).alias("gram")).join(ratios, "gram").groupBy("id").agg(
        (F.sum("ratio") / F.count(F.lit(1)) / UNIT).alias("score"))
    return scratch.save(known.select("id", "url").join(means, "id").select("url", "score"), "scores")


def held_out(url: Column) -> Column:
    """Whether a URL is kept from training, to calibrate on: an eighth of them, chosen by hash."""
    return F.pmod(F.xxhash64(url), F.lit(HELD_OUT)) == 0


def threshold(labelled: DataFrame) -> float:
    """The score from which a URL is accepted, by held-out URLs (score, allow).

    It is the one with the best mean of both classes' hit rates, the middle one of equals;
    without URLs of both kinds it is 0.
    """
    limited = F.greatest(F.least(F.col("score"), F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT))
    rows = (labelled.groupBy("allow", F.floor(
        (limited + SCORE_LIMIT) * (SCORE_BINS / 2 / SCORE_LIMIT)).cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")).collect())
    found = np.zeros((2, SCORE_BINS + 1))
    for row in rows:
        found[int(row["allow"]), row["bin"]] += row["n"]
    if not found.sum(axis=1).all():
        return 0.0
    # Below bin k all is rejected, from it on all is accepted.
    below = np.concatenate([np.zeros((2, 1)), found.cumsum(axis=1)], axis=1) / found.sum(axis=1, keepdims=True)
    right = below[0] + 1 - below[1]
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(best[len(best) // 2] * 2 * SCORE_LIMIT / SCORE_BINS - SCORE_LIMIT)


def judged_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """page_id, host, path, rule, score and verdict of every page's URL.

    The longest fitting rule decides; without one, the models do, and the URL is allowed if its
    score reaches the threshold. Rules see host and path only, the models the whole URL. Null URLs
    and those without ``://`` have no host and path; null and empty ones score 0. Repeated rows are judged alike and all count in training.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("url"))
    scratch = Scratch(pages.sparkSession, "urls")
    found = scratch.save(
        parts.withColumn("found", ruled(F.col("host"), F.col("path"), rules)), "urls")
    known = scores(found.select("url", F.col("found.allow").alias("allow")), scratch)
    scored = found.join(known, "url", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    least = threshold(scored.filter(F.col("found").isNotNull() & held_out(F.col("url"))).select(
        "score", F.col("found.allow").alias("allow")))
    allowed = F.coalesce("found.allow", F.col("score") >= least)
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), "score",
                         F.when(allowed, "allow").otherwise("block").alias("verdict"))
