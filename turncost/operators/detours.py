"""Detours: how long each trip's driven route takes against the fastest one between its ends.

Times come from link lengths at one speed and from the stored turn costs of the hour in
which the trip starts. The fastest routes of all trips that leave the same link in the same
hour come from one search, which gives up every way that takes longer than the slowest of
those trips did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turncost.functions.timeutil import hour_of_day
from turncost.operators.graph import least_ways, link_lengths
from turncost.operators.quality import latest_delivery
from turncost.plans.sizing import broadcast_if_small
from turncost.session import checkpoint_root


def timed_turns(links: DataFrame, turn_costs: DataFrame, speed_kmh: float, covered_m: float) -> DataFrame:
    """Each link with each that can follow it: ``came_from``, ``link_id``, ``drive_s`` of the latter, ``turn_s`` by hour.

    A stored cost covers ``covered_m`` metres of driving, so only what exceeds their time is added.
    """
    free_s = covered_m / (speed_kmh / 3.6)
    extra_s = F.greatest(F.avg("cost_s") - free_s, F.lit(0.0))
    hourly = turn_costs.where("cost_s is not null").groupBy("in_link", "out_link", "hour_of_day").agg(extra_s.alias("s"))
    by_pair = hourly.groupBy(F.col("in_link").alias("came_from"), F.col("out_link").alias("link_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "s"))).alias("turn_s"))
    roads = link_lengths(links)
    before = roads.select(F.col("link_id").alias("came_from"), F.col("to_node").alias("node"))
    after = roads.select(F.col("from_node").alias("node"), "link_id", (F.col("length_m") / (speed_kmh / 3.6)).alias("drive_s"))
    return before.join(after, "node").drop("node").join(by_pair, ["came_from", "link_id"], "left")


def driven_routes(trips: DataFrame, links: DataFrame, turns: DataFrame, speed_kmh: float) -> DataFrame:
    """Distinct trips whose links are all known and join: ``hour``, ``origin``, ``dest`` and ``driven_s``."""
    latest = latest_delivery(trips.select("trip_id", "loaded_at", "start_time", "roadid"), ["start_time", "roadid"])
    ids = F.transform(F.split("roadid", ","), lambda text: F.trim(text).try_cast("bigint"))
    routes = latest.where("roadid is not null").select(
        "trip_id", hour_of_day(F.unix_seconds("start_time")).alias("hour"), ids.alias("ids"))
    steps = F.transform("ids", lambda link, i: F.struct(i.alias("i"), F.get("ids", i - 1).alias("came_from"), link.alias("link_id")))
    steps = routes.select("trip_id", "hour", F.get("ids", F.lit(0)).alias("origin"),
                          F.try_element_at("ids", F.lit(-1)).alias("dest"), F.explode(steps).alias("step")).select("*", "step.*")
    alone = link_lengths(links).select("link_id", (F.col("length_m") / (speed_kmh / 3.6)).alias("alone_s"))
    timed = steps.join(broadcast_if_small(alone), "link_id", "left").join(turns, ["came_from", "link_id"], "left")
    seconds = F.when(F.col("i") == 0, F.col("alone_s")).otherwise(
        F.col("drive_s") + F.coalesce(F.try_element_at("turn_s", F.col("hour")), F.lit(0.0)))
    return timed.groupBy("trip_id", "hour", "origin", "dest").agg(
        F.sum(seconds).alias("driven_s"), F.bool_and(seconds.isNotNull()).alias("whole")).where("whole").drop("whole")


def trip_detours(trips: DataFrame, links: DataFrame, turn_costs: DataFrame, speed_kmh: float = 30.0,
                 covered_m: float = 100.0) -> DataFrame:
    """Per distinct trip: ``driven_s``, ``fastest_s`` between its first and last link, and their ratio.

    Left out are trips without links, with a link missing from the network, or with
    successive links that don't join. ``ratio`` is NULL if the fastest way takes no time.
    """
    checkpoint_root(links.sparkSession)
    turns = broadcast_if_small(timed_turns(links, turn_costs, speed_kmh, covered_m).checkpoint(eager=True))
    routes = driven_routes(trips, links, turns, speed_kmh).checkpoint(eager=True)
    alone = link_lengths(links).select(F.col("link_id").alias("origin"), (F.col("length_m") / (speed_kmh / 3.6)).alias("cost"))
    starts = routes.groupBy("origin", "hour").agg(F.collect_set("dest").alias("ends"), F.max("driven_s").alias("limit")).join(
        alone, "origin").withColumnRenamed("origin", "start")
    arcs = turns.select(F.col("came_from").alias("src"), F.col("link_id").alias("dst"), F.col("link_id").alias("link"),
                        F.col("drive_s").alias("cost"), F.col("turn_s").alias("by_hour"))
    # A link is timed whole when it is entered, so its place is its end.
    last = F.try_element_at("shape", F.lit(-1))
    places = links.select(F.col("link_id").alias("node"), last["lon"].alias("lon"), last["lat"].alias("lat"))
    fastest = least_ways(starts, arcs, places).select(
        F.col("start").alias("origin"), "hour", F.col("node").alias("dest"), F.col("cost").alias("time_s"))
    # The driven route is a way too; no row here means that none is faster.
    least = F.least("driven_s", "time_s")
    return routes.join(fastest, ["origin", "hour", "dest"], "left").select("trip_id", "driven_s", least.alias("fastest_s")).withColumn(
        "ratio", F.when(F.col("fastest_s") > 0, F.col("driven_s") / F.col("fastest_s")))
