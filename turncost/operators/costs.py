"""Hourly turn costs (A1), the history blend (J3, A2) and the preview (L1).

Aggregation happens before the join with history: passages are reduced to one row per
(link pair, hour) with partial (map-side) aggregation, so even a link pair that carries a
large share of all trips costs one small row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turncost.schemas import COST_KEY

PAIR_HOUR = ["in_link", "out_link", "hour_of_day"]


def valid_passages(passages: DataFrame) -> DataFrame:
    return passages.where(F.col("cost_s").isNotNull())


def hourly_costs(passages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean cost and count of valid passages per entry link, exit link and hour of day."""
    keys = keys or PAIR_HOUR
    return (valid_passages(passages).groupBy(*keys)
            .agg(F.avg("cost_s").alias("mean_cost_s"), F.count(F.lit(1)).alias("passages_n")))


def blend_costs(history: DataFrame, hourly: DataFrame, insert_new: bool = False,
                moves: DataFrame | None = None) -> DataFrame:
    """Blend observed hourly means 50/50 into stored costs.

    Each stored key takes the mean of its (in_link, out_link, hour_of_day); the
    intersection id is not part of the match. Without an observation the stored value
    stays; a NULL stored value stays NULL. With ``insert_new`` a NULL stored value is
    filled with the mean, and every movement of ``moves`` with an observed hour but no
    stored row is added at its mean.
    """
    h = history.select(*COST_KEY, F.col("cost_s").alias("_old"))
    m = hourly.select(*PAIR_HOUR, F.col("mean_cost_s").alias("_m"))
    j = h.join(m, PAIR_HOUR, "left")
    if insert_new:
        new = F.when(F.col("_m").isNull(), F.col("_old")).when(F.col("_old").isNull(), F.col("_m")) \
            .otherwise((F.col("_old") + F.col("_m")) / 2)
    else:
        new = F.when(F.col("_m").isNull(), F.col("_old")).otherwise((F.col("_old") + F.col("_m")) / 2)
    out = j.select(*COST_KEY, new.alias("cost_s"))
    if insert_new:
        if moves is None:
            raise ValueError("insert_new needs the current movements")
        # Passages without a GPS time have no hour, so no key to store them under.
        observed = (moves.select("intersection_id", "in_link", "out_link").distinct()
                    .join(m.where(F.col("hour_of_day").isNotNull()), ["in_link", "out_link"]))
        added = (observed.join(h, COST_KEY, "left_anti")
                 .select(*COST_KEY, F.col("_m").alias("cost_s")))
        out = out.unionByName(added)
    return out.select(F.col("intersection_id").cast("bigint"), F.col("in_link").cast("bigint"),
                      F.col("out_link").cast("bigint"), F.col("hour_of_day").cast("int"),
                      F.col("cost_s").cast("double"))


def join_history(history: DataFrame, hourly: DataFrame) -> DataFrame:
    """Stored rows with the observed mean and count of their link pair and hour."""
    return history.join(hourly, PAIR_HOUR, "left")


def preview(costs: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (L1)."""
    return costs.orderBy(*COST_KEY).limit(n)


def change_report(history: DataFrame, refreshed: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per stored key whose cost changed: old, new, delta and the observed mean used."""
    old = history.select(*COST_KEY, F.col("cost_s").alias("old_cost_s"))
    new = refreshed.select(*COST_KEY, F.col("cost_s").alias("new_cost_s"))
    m = hourly.select(*PAIR_HOUR, F.col("mean_cost_s").alias("observed_mean_s"))
    j = old.join(new, COST_KEY).where(
        F.col("old_cost_s").isNotNull() & F.col("new_cost_s").isNotNull()
        & (F.col("old_cost_s") != F.col("new_cost_s")))
    return j.join(m, PAIR_HOUR, "left").select(
        *COST_KEY, "old_cost_s", "new_cost_s",
        (F.col("new_cost_s") - F.col("old_cost_s")).alias("delta_s"), "observed_mean_s")


def coverage_gaps(history: DataFrame, hourly: DataFrame, moves: DataFrame) -> DataFrame:
    """Stored keys never observed ('unobserved') and observed movement-hours not stored ('unstored')."""
    unobserved = (history.join(hourly.select(*PAIR_HOUR), PAIR_HOUR, "left_anti")
                  .select(F.lit("unobserved").alias("gap"), *COST_KEY,
                          F.col("cost_s").alias("stored_cost_s"), F.lit(0).cast("bigint").alias("passages_n")))
    observed = (moves.select("intersection_id", "in_link", "out_link").distinct()
                .join(hourly.select(*PAIR_HOUR, "passages_n"), ["in_link", "out_link"]))
    unstored = (observed.join(history.select(*COST_KEY), COST_KEY, "left_anti")
                .select(F.lit("unstored").alias("gap"), *COST_KEY,
                        F.lit(None).cast("double").alias("stored_cost_s"), "passages_n"))
    return unobserved.unionByName(unstored)


def signal_effect(passages: DataFrame, signals: DataFrame) -> DataFrame:
    """Per hour of day, number and mean cost of passages with and without lights, and the difference of the means.

    ``signals`` has the ``signal`` of each movement, '1' for lights; passages of other movements are left out.
    """
    timed = valid_passages(passages).where("hour_of_day is not null").join(signals, ["intersection_id", "in_link", "out_link"])
    lit, unlit = (F.when(F.col("signal") == value, F.col("cost_s")) for value in ("1", "0"))
    return timed.groupBy("hour_of_day").agg(
        F.count(lit).alias("signal_n"), F.avg(lit).alias("signal_mean_s"), F.count(unlit).alias("no_signal_n"),
        F.avg(unlit).alias("no_signal_mean_s"), (F.avg(lit) - F.avg(unlit)).alias("effect_s"))


def backtest_weights(passages: DataFrame, history: DataFrame, test_from_s: int, weights_pct: tuple[int, ...]) -> DataFrame:
    """Error of predicting passages from ``test_from_s`` on (epoch seconds) by stored costs blended with earlier means.

    One row per weight of the new mean, in percent: ``passages_n``, ``mae_s`` and ``rmse_s`` over the later passages
    whose movement and hour have a stored cost. Where no earlier passage gives a mean, the stored cost predicts alone.
    """
    timed = valid_passages(passages).where("gps_ts is not null").checkpoint(eager=True)
    means = hourly_costs(timed.where(F.col("gps_ts") < test_from_s)).select(*PAIR_HOUR, "mean_cost_s")
    stored = history.where("cost_s is not null").select(*COST_KEY, F.col("cost_s").alias("stored_s"))
    known = stored.join(means, PAIR_HOUR, "left").select(*COST_KEY, "stored_s", F.coalesce("mean_cost_s", "stored_s").alias("mean_s"))
    tested = timed.where(F.col("gps_ts") >= test_from_s).join(known, COST_KEY)
    missed = {w: F.col("stored_s") * (1 - w / 100) + F.col("mean_s") * (w / 100) - F.col("cost_s") for w in weights_pct}
    errors = tested.agg(F.count(F.lit(1)).alias("passages_n"), *(F.struct(
        F.lit(w).alias("weight_pct"), F.avg(F.abs(e)).alias("mae_s"), F.sqrt(F.avg(e * e)).alias("rmse_s")).alias(f"w{w}")
        for w, e in missed.items()))
    rows = errors.select("passages_n", F.explode(F.array(*(f"w{w}" for w in weights_pct))).alias("w"))
    return rows.select("w.weight_pct", "passages_n", "w.mae_s", "w.rmse_s")
