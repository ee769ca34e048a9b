"""The refresh as a scheduled job: every load day's trips are blended into the stored costs once, in order.

A load day is a UTC date on which trips rows reached the warehouse. All load days that
are not done yet are blended in one scan of their trips and one new version of the cost
table. The version's log record names the days, so they are done exactly when their costs
are visible: a job that stops before that starts again from the same stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turncost.functions.timeutil import utc_date
from turncost.operators.costs import PAIR_HOUR, hourly_costs
from turncost.plans import passages as P
from turncost.sources.warehouse import Warehouse

DAYS_RUN = "load-days:"


def finished_load_days(wh: Warehouse, table: str = "turn_costs") -> dict[dt.date, int]:
    """The load days already blended into the cost table, and the version that took each in."""
    return {dt.date.fromisoformat(day): record["version"] for record in wh.log(table)
            if record["status"] == "committed" and (record["run_id"] or "").startswith(DAYS_RUN)
            for day in record["run_id"].removeprefix(DAYS_RUN).split(",")}


def blend_in_order(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored costs after moving each half way to the mean of every day that has one, in order of ``load_day``.

    Only stored keys are returned, and a NULL cost stays NULL. ``daily`` has a mean for each
    load day, link pair and hour; what is gathered for a key is one number a day.
    """
    means = daily.groupBy(*PAIR_HOUR).agg(F.array_sort(F.collect_list(F.struct("load_day", "mean_cost_s"))).alias("_means"))
    blended = F.aggregate(F.coalesce("_means", F.array()), F.col("cost_s"), lambda cost, day: (cost + day["mean_cost_s"]) / 2)
    return history.join(means, PAIR_HOUR, "left").select(
        *[blended.alias(c) if c == "cost_s" else F.col(c) for c in history.columns])


def blend_load_days(wh: Warehouse, crossing_lines: DataFrame, trips: DataFrame, links: DataFrame,
                    table: str = "turn_costs", until: dt.date | None = None, gate_m: float = 50.0,
                    tolerance_m: float = 5.0, tz: str = "UTC") -> DataFrame:
    """Blend all load days that aren't done, up to ``until`` where given, into ``table``; its rows afterwards.

    Repeated and re-delivered trips rows count on the day of their own ``loaded_at``. A day
    once done stays done, also if more of its rows turn up later.
    """
    base = wh.current(table)
    if base is None:
        raise LookupError(f"cost table {table} does not exist; load it first")
    history = wh.read(table, base)
    dated = trips.withColumn("load_day", utc_date("loaded_at"))
    days = {r[0] for r in dated.select("load_day").distinct().collect() if r[0] and (until is None or r[0] <= until)}
    days = sorted(days - finished_load_days(wh, table).keys())
    if not days:
        return history
    new = dated.where(F.col("load_day").isin(days))
    passages = P.passages_with(crossing_lines, new, links, ["load_day"], tz, gate_m=gate_m, tolerance_m=tolerance_m)
    daily = hourly_costs(passages, ["load_day", *PAIR_HOUR])
    record = wh.publish(table, blend_in_order(history, daily), base_version=base["version"],
                        run_id=DAYS_RUN + ",".join(map(str, days)))
    return wh.read(table, record)
