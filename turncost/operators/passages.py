"""Passage costs: gate-to-gate seconds for one trip through one movement.

Per side, with d the distance from the fix to the movement's anchor and lag the time
the vehicle needs, at the fix's speed, to cover the distance from the fix to the gate:

                 d > gate + tol     d < gate - tol     otherwise
    entry time   t + lag            t - lag            t
    exit time    t - lag            t + lag            t

where t is the fix's device time. The cost is exit time minus entry time. All of it is
column arithmetic in one projection after the trip-movement join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost.functions.geo import haversine_m
from turncost.functions.settle import settled
from turncost.functions.timeutil import hour_of_day

PASSAGE_COLUMNS = ["trip_id", "intersection_id", "in_link", "out_link", "gps_ts", "hour_of_day", "cost_s",
                   "reject_reason"]


def _lag(gate_m: Column, speed: Column) -> Column:
    """Seconds to cover ``gate_m`` metres at ``speed`` km/h; NULL unless speed > 0."""
    return F.when(speed > 0, gate_m / (speed / 3.6))


def _gate_time(t: Column, d: Column, lag: Column, gate_m: float, tol_m: float, entry: bool) -> Column:
    ahead = d > gate_m + tol_m
    behind = d < gate_m - tol_m
    plus, minus = (t + lag, t - lag)
    return (F.when(ahead, plus if entry else minus)
            .when(behind, minus if entry else plus)
            .otherwise(t.cast("double")))


def with_gate_details(matches: DataFrame, gate_m: float = 50.0, tolerance_m: float = 5.0) -> DataFrame:
    """Add distances, lags and gate times to ``match_movements`` rows joined with gates."""
    e, x = F.col("entry_fix"), F.col("exit_fix")
    ig, og = F.col("in_gate"), F.col("out_gate")
    df = settled(
        matches,
        in_anchor_m=haversine_m(F.col("in_lon"), F.col("in_lat"), e["lon"], e["lat"]),
        in_gate_m=haversine_m(ig["lon"], ig["lat"], e["lon"], e["lat"]),
        out_anchor_m=haversine_m(F.col("out_lon"), F.col("out_lat"), x["lon"], x["lat"]),
        out_gate_m=haversine_m(og["lon"], og["lat"], x["lon"], x["lat"]),
    )
    df = df.select("*",
                   _lag(F.col("in_gate_m"), e["speed_kmh"]).alias("in_lag_s"),
                   _lag(F.col("out_gate_m"), x["speed_kmh"]).alias("out_lag_s"))

    def band(d: Column) -> Column:
        return (d > gate_m + tolerance_m) | (d < gate_m - tolerance_m)

    reason = (F.when(e.isNull() | e["lon"].isNull() | e["lat"].isNull(), F.lit("no entry fix"))
              .when(x.isNull() | x["lon"].isNull() | x["lat"].isNull(), F.lit("no exit fix"))
              .when(e["dev_ts"].isNull(), F.lit("no entry time"))
              .when(x["dev_ts"].isNull(), F.lit("no exit time"))
              .when(ig.isNull(), F.lit("no entry gate"))
              .when(og.isNull(), F.lit("no exit gate"))
              .when(band(F.col("in_anchor_m")) & F.col("in_lag_s").isNull(), F.lit("bad entry speed"))
              .when(band(F.col("out_anchor_m")) & F.col("out_lag_s").isNull(), F.lit("bad exit speed")))
    df = df.select("*", reason.alias("reject_reason"))
    entry_t = _gate_time(e["dev_ts"], F.col("in_anchor_m"), F.col("in_lag_s"), gate_m, tolerance_m, True)
    exit_t = _gate_time(x["dev_ts"], F.col("out_anchor_m"), F.col("out_lag_s"), gate_m, tolerance_m, False)
    return df.select("*",
                     F.when(ig.isNotNull(), entry_t).alias("entry_time"),
                     F.when(og.isNotNull(), exit_t).alias("exit_time"))


def passage_costs(details: DataFrame, tz: str = "UTC", extra: list[str] | None = None) -> DataFrame:
    """Flat passages: trip_id, intersection, links, entry GPS time, hour, cost_s, reject_reason.

    ``extra`` names further trip columns carried through ``match_movements``.
    """
    ok = F.col("reject_reason").isNull()
    gps = F.col("entry_fix.gps_ts")
    return settled(details, cost_s=F.when(ok, F.col("exit_time") - F.col("entry_time"))).select(
        "trip_id", *(extra or []), "intersection_id", "in_link", "out_link",
        gps.alias("gps_ts"),
        hour_of_day(gps, tz).alias("hour_of_day"),
        "cost_s",
        "reject_reason",
    )


def gate_detail_columns() -> list[str]:
    return ["trip_id", "intersection_id", "in_link", "out_link", "in_anchor_m", "in_gate_m", "in_lag_s",
            "entry_time", "out_anchor_m", "out_gate_m", "out_lag_s", "exit_time"]
