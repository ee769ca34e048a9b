"""Trip archive: flattening, lookups (P3-P6), key ranges (M4), road lookup copy (M5) and fix reports.

The archive has a five-part text key (day_hour, year, lonlat, ternimated, route_id) and
three column groups stored as structs: ``track`` (the fix), ``travel`` (the route
summary, repeated on each fix) and ``original``. It is partitioned by day_hour, so
filters on day_hour prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turncost import schemas
from turncost.functions.geo import haversine_m
from turncost.functions.parse import lonlat_point, number, wall_time

KEY = schemas.ARCHIVE_KEY
LOOKUP_COLUMNS = [*KEY, "track_kicattime", "track_road_id", "travel_name"]


def flatten(archive: DataFrame) -> DataFrame:
    """Every key column, then each group field as ``<group>_<field>``."""
    cols = [F.col(k) for k in KEY]
    for g, st in schemas.ARCHIVE_GROUPS.items():
        if g in archive.columns:
            cols += [F.col(f"{g}.{f.name}").alias(f"{g}_{f.name}") for f in st.fields]
    return archive.select(*cols)


def by_route(archive: DataFrame, route_id: str) -> DataFrame:
    """Rows of one route id, exact text equality on the key column."""
    return flatten(archive.where(F.col("route_id") == F.lit(route_id))).select(*LOOKUP_COLUMNS)


def by_road(archive: DataFrame, road_id: str) -> DataFrame:
    """Rows whose matched road id equals ``road_id`` as a whole, case-sensitive (P5)."""
    return flatten(archive.where(F.col("track.road_id") == F.lit(road_id))).select(*LOOKUP_COLUMNS)


def by_road_like(archive: DataFrame, pattern: str) -> DataFrame:
    """Rows whose matched road id fits a case-sensitive SQL LIKE pattern, no escape."""
    # '\u0000' never occurs in road ids, so it disables LIKE's default backslash escape.
    cond = F.expr(f"track.road_id LIKE {_sql_text(pattern)} ESCAPE '\u0000'")
    return flatten(archive.where(cond)).select(*LOOKUP_COLUMNS)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def day_hour_split_points() -> list[str]:
    """The project's 93 split points: ddHH for days 01-31 at hours 08, 16 and 23, in order."""
    return [f"{d:02d}{h}" for d in range(1, 32) for h in ("08", "16", "23")]


def range_id(day_hour: Column, splits: list[str] | None = None) -> Column:
    """Number of split points <= day_hour in string order (0..len(splits))."""
    splits = splits or day_hour_split_points()
    arr = F.array(*[F.lit(s) for s in splits])
    return F.size(F.filter(arr, lambda s: s <= day_hour)).cast("int")


def with_range_id(archive: DataFrame, splits: list[str] | None = None) -> DataFrame:
    return archive.withColumn("range_id", range_id(F.col("day_hour"), splits))


def range_summary(ranged: DataFrame) -> DataFrame:
    return (ranged.groupBy("range_id")
            .agg(F.count(F.lit(1)).alias("rows_n"), F.min("day_hour").alias("min_day_hour"),
                 F.max("day_hour").alias("max_day_hour")))


def road_lookup(archive: DataFrame) -> DataFrame:
    """The narrow covering copy: five keys and the matched road id (M5)."""
    return archive.select(*KEY, F.col("track.road_id").alias("road_id"))


def hourly_activity(archive: DataFrame) -> DataFrame:
    """Fixes, distinct routes and distinct terminals per (year, day_hour)."""
    return (archive.groupBy("year", "day_hour")
            .agg(F.count(F.lit(1)).alias("fixes_n"), F.countDistinct("route_id").alias("routes_n"),
                 F.countDistinct("ternimated").alias("terminals_n")))


def _speed_ok(speed: Column) -> Column:
    v = number(speed)
    return v.isNotNull() & (v >= 0)


def poor_fixes(archive: DataFrame, max_hdop: float = 5.0) -> DataFrame:
    """Rows with at least one problem, ``problems`` the sorted list of those that apply."""
    p = lonlat_point(F.col("lonlat"))
    road = F.trim(F.col("track.road_id"))
    probs = F.array(
        F.when(~_speed_ok(F.col("track.speed")), F.lit("bad_speed")),
        F.when(number(F.col("track.hdop")) > max_hdop, F.lit("hdop")),
        F.when(road.isNull() | (road == ""), F.lit("no_road")),
        F.when((p["lon"] == 0) & (p["lat"] == 0), F.lit("zero_point")),
    )
    out = archive.select(*KEY, F.array_sort(F.array_compact(probs)).alias("problems"))
    return out.where(F.size("problems") > 0)


def _fix_rows(archive: DataFrame) -> DataFrame:
    p = lonlat_point(F.col("lonlat"))
    return archive.select(*KEY, wall_time(F.col("track.kicattime")).alias("t"), number(F.col("track.speed")).alias(
        "speed"), p["lon"].alias("lon"), p["lat"].alias("lat"), F.col("travel.max_speed").alias("max_speed"))


def route_summary_check(archive: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Per route: fixes, time span, top fix speed against the stated top speed."""
    f = _fix_rows(archive)
    g = f.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("fixes_n"), F.min("t").alias("first_time"), F.max("t").alias("last_time"),
        F.max(F.when(F.col("speed") >= 0, F.col("speed"))).alias("max_fix_speed"),
        F.max(number(F.col("max_speed"))).alias("stated_max_speed"))
    mismatch = F.coalesce(F.abs(F.col("max_fix_speed") - F.col("stated_max_speed")) > tolerance, F.lit(False))
    return g.withColumn("speed_mismatch", mismatch)


def route_stops(archive: DataFrame, max_kmh: float = 5.0, min_s: int = 60) -> DataFrame:
    """Runs of consecutive fixes below ``max_kmh`` lasting at least ``min_s`` seconds, per route.

    One window pass per route (routes are bounded in size) labels runs by a running sum
    of slow/fast changes; the runs are then aggregated.
    """
    f = _fix_rows(archive).where(F.col("t").isNotNull() & F.col("speed").isNotNull() & (F.col("speed") >= 0))
    w = Window.partitionBy("route_id").orderBy("t", "lonlat")
    slow = F.col("speed") < max_kmh
    f = f.withColumn("_slow", slow)
    change = F.when(F.lag("_slow").over(w).isNull() | (F.lag("_slow").over(w) != F.col("_slow")), 1).otherwise(0)
    f = f.withColumn("_run", F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = (f.where("_slow").groupBy("route_id", "_run")
            .agg(F.min("t").alias("start_time"), F.max("t").alias("end_time"), F.count(F.lit(1)).alias("fixes_n"),
                 F.avg("lon").alias("lon"), F.avg("lat").alias("lat")))
    dur = F.expr("timestampdiff(SECOND, start_time, end_time)")
    return runs.where(dur >= min_s).select("route_id", "start_time", "end_time", "fixes_n", "lon", "lat")


def terminal_daily_distance(archive: DataFrame) -> DataFrame:
    """Kilometres each terminal drove per day, summed over its routes' consecutive fixes."""
    f = _fix_rows(archive).where(F.col("t").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
                                 & ~((F.col("lon") == 0) & (F.col("lat") == 0)))
    w = Window.partitionBy("ternimated", "route_id").orderBy("t", "lonlat")
    f = f.select("ternimated", "route_id", "t",
                 haversine_m(F.lag("lon").over(w), F.lag("lat").over(w), F.col("lon"), F.col("lat"), None).alias("m"))
    per_route = f.groupBy("ternimated", "route_id").agg(
        F.coalesce(F.sum("m"), F.lit(0.0)).alias("m"), F.to_date(F.min("t")).alias("day"))
    return per_route.groupBy("ternimated", "day").agg(
        (F.sum("m") / 1000).alias("km"), F.count(F.lit(1)).alias("routes_n"))
