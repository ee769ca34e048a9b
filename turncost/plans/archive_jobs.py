"""Jobs over the trip archive, each a function of (spark, folder).

Maintenance jobs load the given archive into a fresh warehouse (partitioned by
day_hour, keyed by its five text columns) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turncost import schemas
from turncost.operators import archive as A
from turncost.operators.matching import matched_routes
from turncost.plans.cost_jobs import new_warehouse
from turncost.plans.refresh import load_costs
from turncost.sources.inputs import read_input
from turncost.sources.warehouse import Warehouse

KEY = schemas.ARCHIVE_KEY


def _archive(spark, folder):
    return read_input(spark, folder, "travel_archive")


def load_archive(wh: Warehouse, batch: DataFrame, table: str = "travel_archive") -> DataFrame:
    """Create the archive if absent (partitioned by day_hour) and upsert ``batch`` by its key.

    Rows with a NULL key part are rejected; a key given twice in one batch keeps one row.
    """
    wh.create_if_absent(table, schemas.TRAVEL_ARCHIVE, partition_by=["day_hour"])
    ok = F.lit(True)
    for k in KEY:
        ok = ok & F.col(k).isNotNull()
    clean = batch.where(ok).dropDuplicates(KEY).select(*[f.name for f in schemas.TRAVEL_ARCHIVE.fields])
    wh.upsert(table, clean, KEY, partition_by=["day_hour"])
    return wh.read(table)


def archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archive into an empty keyed table twice; the second load changes nothing."""
    wh = new_warehouse(spark, "archive", catalog=True)
    load_archive(wh, _archive(spark, folder))
    return load_archive(wh, _archive(spark, folder))


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole archive with every group field flattened."""
    return A.flatten(_archive(spark, folder))


def busiest_route(spark: SparkSession, folder: str) -> str:
    row = _archive(spark, folder).groupBy("route_id").count().orderBy(F.desc("count"), "route_id").first()
    return row["route_id"]


def archive_by_route(spark: SparkSession, folder: str, route_id: str | None = None) -> DataFrame:
    """Rows of one route (default: the route with the most rows)."""
    return A.by_route(_archive(spark, folder), route_id if route_id is not None else busiest_route(spark, folder))


def busiest_road(spark: SparkSession, folder: str) -> str:
    row = (_archive(spark, folder).where(F.col("track.road_id").isNotNull() & (F.col("track.road_id") != ""))
           .groupBy("track.road_id").count().orderBy(F.desc("count"), "road_id").first())
    return row["road_id"]


def archive_by_road(spark: SparkSession, folder: str, road_id: str | None = None) -> DataFrame:
    """Rows whose matched road id equals a text exactly (default: the most frequent road id)."""
    return A.by_road(_archive(spark, folder), road_id if road_id is not None else busiest_road(spark, folder))


def archive_road_like(spark: SparkSession, folder: str, pattern: str = "%rd12%") -> DataFrame:
    """Rows whose matched road id fits a case-sensitive LIKE pattern."""
    return A.by_road_like(_archive(spark, folder), pattern)


def archive_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive grouped into 94 day_hour key ranges, sorted by key within each; summarise.

    Rows are range-partitioned on (range_id, key), so a large range is spread over many
    tasks, each holding a contiguous, sorted slice of it; files land in one folder per range.
    """
    wh = new_warehouse(spark, "ranges")
    ranged = A.with_range_id(_archive(spark, folder))
    rec = wh.publish("travel_archive_ranged", ranged, partition_by=["range_id"],
                     range_by=["range_id", *KEY], sort_within=["range_id", *KEY])
    return A.range_summary(wh.read("travel_archive_ranged", rec))


def road_lookup_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the archive, then its narrow road lookup copy, and return the copy."""
    wh = new_warehouse(spark, "lookup", catalog=True)
    load_archive(wh, _archive(spark, folder))
    return build_road_lookup(wh)


def build_road_lookup(wh: Warehouse, archive: str = "travel_archive", name: str = "road_lookup") -> DataFrame:
    """(Re)build the covering copy from the current archive version, which the copy records."""
    source = wh.current(archive)
    wh.publish(name, A.road_lookup(wh.read(archive, source)), partition_by=["day_hour"], base_version=source and source["version"])
    return wh.read(name)


def read_road_lookup(wh: Warehouse, archive: str = "travel_archive", name: str = "road_lookup") -> DataFrame:
    """The covering copy, first brought up to date with the archive.

    Only day_hours whose archive files changed since the copy was last written are copied again.
    """
    copy, source = wh.current(name), wh.current(archive)
    if source is None:
        raise LookupError(f"table {archive} does not exist")
    since = copy and next((r for r in wh.log(archive) if r["status"] == "committed" and r["version"] == copy["base_version"]), None)
    if since is None:
        return build_road_lookup(wh, archive, name)
    if since["version"] != source["version"]:
        changed = wh.changed_partitions(archive, since, source)
        rows = A.road_lookup(wh.read(archive, source).where(wh.in_partitions(archive, source, changed)))
        wh.publish(name, rows, base_version=source["version"], kept={
            p: at for p, at in copy["partitions"].items() if p not in changed})
    return wh.read(name)


def busiest_day_hour(spark: SparkSession, folder: str) -> str:
    return _archive(spark, folder).groupBy("day_hour").count().orderBy(F.desc("count"), "day_hour").first()[0]


def archive_delete_day_hour(spark: SparkSession, folder: str, day_hour: str | None = None) -> DataFrame:
    """Delete one day_hour from the stored archive; rows per remaining day_hour."""
    v = day_hour if day_hour is not None else busiest_day_hour(spark, folder)
    wh = new_warehouse(spark, "delete", catalog=True)
    load_archive(wh, _archive(spark, folder))
    delete_where(wh, "travel_archive", F.col("day_hour") == F.lit(v))
    return wh.read("travel_archive").groupBy("day_hour").agg(F.count(F.lit(1)).alias("rows_n"))


def delete_where(wh: Warehouse, table: str, predicate) -> dict:
    """Remove rows where ``predicate`` is true, rewriting only the partitions that have some (M6)."""
    return wh.delete(table, predicate)


def correct_archive(wh: Warehouse, deleted: Column, delivery: DataFrame, archive: str = "travel_archive") -> DataFrame:
    """Delete rows from the stored archive, upsert a late delivery, and bring the road lookup copy up to date.

    In both tables only the day_hours that change are written. Applying the same corrections
    again ends in the same rows, so a job that stopped is simply run again.
    """
    delete_where(wh, archive, deleted)
    load_archive(wh, delivery, archive)
    return read_road_lookup(wh, archive)


def drop_column_group(wh: Warehouse, table: str, group: str) -> dict:
    """Remove one column group and its data (M10); an unknown group raises and changes nothing."""
    cols = wh.schema(table).fieldNames()
    if group not in schemas.ARCHIVE_GROUPS or group not in cols:
        raise ValueError(f"unknown column group {group!r}; known: {[g for g in schemas.ARCHIVE_GROUPS if g in cols]}")
    return wh.rewrite(table, lambda df: df.drop(group))


def archive_drop_column_group(spark: SparkSession, folder: str, group: str = "travel") -> DataFrame:
    """The archive after removing one column group."""
    wh = new_warehouse(spark, "dropgroup", catalog=True)
    load_archive(wh, _archive(spark, folder))
    drop_column_group(wh, "travel_archive", group)
    return wh.read("travel_archive")


def recompress(wh: Warehouse, table: str, codec: str = "snappy") -> dict:
    """Rewrite a table with ``codec``, keeping rows, schema and partitioning (M9)."""
    return wh.rewrite(table, compression=codec)


def archive_recompress(spark: SparkSession, folder: str, codec: str = "snappy") -> DataFrame:
    """Store the archive, traffic readings and cost tables, rewrite each with ``codec``; row counts.

    Each table is stored as given (keyed, the archive partitioned by day_hour) and then
    rewritten as a new version with the codec, same rows, schema and partitioning.
    """
    wh = new_warehouse(spark, "recompress", catalog=True)
    load_archive(wh, _archive(spark, folder))
    readings = read_input(spark, folder, "traffic_readings")
    wh.create_if_absent("traffic_readings", schemas.TRAFFIC_READINGS)
    wh.upsert("traffic_readings", readings.dropDuplicates(schemas.TRAFFIC_KEY), schemas.TRAFFIC_KEY)
    load_costs(wh, read_input(spark, folder, "turn_costs"))
    counts = []
    for n in ("travel_archive", "traffic_readings", "turn_costs"):
        recompress(wh, n, codec)
        counts.append(wh.read(n).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_n")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def road_lookup_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Build archive and lookup, drop the lookup then the archive; list what remains of them."""
    wh = new_warehouse(spark, "droplookup", catalog=True)
    load_archive(wh, _archive(spark, folder))
    build_road_lookup(wh)
    wh.drop("road_lookup")
    wh.drop("travel_archive")
    wh.drop("road_lookup")
    left = [t for t in wh.catalog_tables() if t in ("road_lookup", "travel_archive")]
    schema = T.StructType([T.StructField("table_name", T.StringType())])
    return spark.createDataFrame([(t,) for t in left], schema)


def archive_map_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match the archived routes to the road network, store them as trips, and return what was driven.

    The stored table has ``roadid`` and ``matgps`` as the refresh reads them.
    """
    wh = new_warehouse(spark, "matching")
    wh.publish("archived_trips", matched_routes(_archive(spark, folder), read_input(spark, folder, "road_links")))
    return wh.read("archived_trips").select("route_id", "fixes_n", "match_m", "roadid")


def archive_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes, routes and terminals per archive (year, day_hour)."""
    return A.hourly_activity(_archive(spark, folder))


def poor_fix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive fixes unfit for matching, with the sorted list of their problems."""
    return A.poor_fixes(_archive(spark, folder))


def route_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Stops of at least a minute at walking pace within archived routes."""
    return A.route_stops(_archive(spark, folder))


def route_summary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated route summary against what the route's fixes show."""
    return A.route_summary_check(_archive(spark, folder))


def terminal_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres per terminal and day from archived fixes."""
    return A.terminal_daily_distance(_archive(spark, folder))


# Expected-result SQL (DuckDB dialect, over views named after the tables) stating what some
# archive jobs return; tests compare the jobs with them.
ARCHIVE_SCAN_SQL = """
SELECT day_hour, year, lonlat, ternimated, route_id,
       track.lonlat AS track_lonlat, track.kicattime AS track_kicattime, track.speed AS track_speed,
       track.hdop AS track_hdop, track.direction AS track_direction, track.altitude AS track_altitude,
       track.road_id AS track_road_id,
       travel.name AS travel_name, travel.distance AS travel_distance, travel.time AS travel_time,
       travel.avg_speed AS travel_avg_speed, travel.max_speed AS travel_max_speed,
       travel.up_speed AS travel_up_speed, travel.brake_times AS travel_brake_times,
       travel.nost AS travel_nost, travel.noa AS travel_noa, original.route_id AS original_route_id
FROM travel_archive
"""

ARCHIVE_BY_BUSIEST_ROUTE_SQL = """
WITH busiest AS (
  SELECT route_id FROM travel_archive GROUP BY route_id ORDER BY count(*) DESC, route_id LIMIT 1)
SELECT day_hour, year, lonlat, ternimated, route_id, track.kicattime AS track_kicattime,
       track.road_id AS track_road_id, travel.name AS travel_name
FROM travel_archive WHERE route_id = (SELECT route_id FROM busiest)
"""

ARCHIVE_BY_BUSIEST_ROAD_SQL = """
WITH busiest AS (
  SELECT track.road_id AS road_id FROM travel_archive
  WHERE track.road_id IS NOT NULL AND track.road_id <> ''
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT day_hour, year, lonlat, ternimated, route_id, track.kicattime AS track_kicattime,
       track.road_id AS track_road_id, travel.name AS travel_name
FROM travel_archive WHERE track.road_id = (SELECT road_id FROM busiest)
"""

ARCHIVE_ROAD_LIKE_SQL = """
SELECT day_hour, year, lonlat, ternimated, route_id, track.kicattime AS track_kicattime,
       track.road_id AS track_road_id, travel.name AS travel_name
FROM travel_archive WHERE track.road_id LIKE '%rd12%'
"""

ARCHIVE_HOURLY_ACTIVITY_SQL = """
SELECT year, day_hour, count(*) AS fixes_n, count(DISTINCT route_id) AS routes_n,
       count(DISTINCT ternimated) AS terminals_n
FROM travel_archive GROUP BY year, day_hour
"""

ARCHIVE_KEY_RANGES_SQL = """
WITH splits AS (
  SELECT lpad(CAST(d AS VARCHAR), 2, '0') || h AS s
  FROM range(1, 32) t(d), (VALUES ('08'), ('16'), ('23')) v(h)),
ranged AS (
  SELECT a.day_hour, (SELECT count(*) FROM splits WHERE s <= a.day_hour) AS range_id FROM travel_archive a)
SELECT CAST(range_id AS INTEGER) AS range_id, count(*) AS rows_n, min(day_hour) AS min_day_hour,
       max(day_hour) AS max_day_hour
FROM ranged GROUP BY range_id
"""

ARCHIVE_AFTER_DELETE_SQL = """
WITH busiest AS (
  SELECT day_hour FROM travel_archive GROUP BY day_hour ORDER BY count(*) DESC, day_hour LIMIT 1)
SELECT day_hour, count(*) AS rows_n FROM travel_archive
WHERE day_hour IS DISTINCT FROM (SELECT day_hour FROM busiest) GROUP BY day_hour
"""

POOR_FIX_REPORT_SQL = """
WITH f AS (
  SELECT day_hour, year, lonlat, ternimated, route_id,
         TRY_CAST(trim(track.speed) AS DOUBLE) AS speed, TRY_CAST(trim(track.hdop) AS DOUBLE) AS hdop,
         trim(track.road_id) AS road,
         CASE WHEN len(string_split(lonlat, ',')) = 2 THEN TRY_CAST(trim(string_split(lonlat, ',')[1]) AS DOUBLE) END
           AS lon,
         CASE WHEN len(string_split(lonlat, ',')) = 2 THEN TRY_CAST(trim(string_split(lonlat, ',')[2]) AS DOUBLE) END
           AS lat
  FROM travel_archive),
p AS (
  SELECT day_hour, year, lonlat, ternimated, route_id, list_sort(list_filter([
    CASE WHEN speed IS NULL OR isnan(speed) OR speed < 0 THEN 'bad_speed' END,
    CASE WHEN hdop > 5 AND NOT isnan(hdop) THEN 'hdop' END,
    CASE WHEN road IS NULL OR road = '' THEN 'no_road' END,
    CASE WHEN lon = 0 AND lat = 0 THEN 'zero_point' END], lambda x: x IS NOT NULL)) AS problems
  FROM f)
SELECT * FROM p WHERE len(problems) > 0
"""

_KEYS_PRESENT = ("day_hour IS NOT NULL AND year IS NOT NULL AND lonlat IS NOT NULL AND ternimated IS NOT NULL"
                 " AND route_id IS NOT NULL")
ARCHIVE_LOAD_SQL = f"""
SELECT day_hour, year, lonlat, ternimated, route_id, track, travel, original FROM travel_archive
WHERE {_KEYS_PRESENT}
"""
ROAD_LOOKUP_BUILD_SQL = f"""
SELECT day_hour, year, lonlat, ternimated, route_id, track.road_id AS road_id FROM travel_archive WHERE {_KEYS_PRESENT}
"""
ARCHIVE_DROP_COLUMN_GROUP_SQL = f"""
SELECT day_hour, year, lonlat, ternimated, route_id, track, original FROM travel_archive WHERE {_KEYS_PRESENT}
"""
ROAD_LOOKUP_DROP_SQL = "SELECT CAST(NULL AS VARCHAR) AS table_name WHERE false"
ARCHIVE_RECOMPRESS_SQL = f"""
SELECT 'travel_archive' AS table_name, count(*) AS rows_n FROM travel_archive WHERE {_KEYS_PRESENT}
UNION ALL SELECT 'traffic_readings', count(*) FROM (SELECT DISTINCT road_id, traffic_time FROM traffic_readings)
UNION ALL SELECT 'turn_costs', count(*) FROM turn_costs
"""
