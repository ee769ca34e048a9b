"""Runnable jobs over a folder of input tables, one function of (spark, folder) each.

``folder`` holds the project's Parquet tables (road_links, crossing_lines, trips,
turn_costs, travel_archive, traffic_readings) as ``<folder>/<name>.parquet``. Each job
returns a DataFrame; jobs that write tables write under a fresh folder inside the
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from turncost.operators import costs as C
from turncost.operators.crossings import movement_signals, movements, parse_crossings, undefined_turns
from turncost.operators.network import movement_gates, offset_along_network, offsets_from_points
from turncost.operators.passages import gate_detail_columns
from turncost.operators.tracks import entry_exit_columns, match_movements, track_fixes, trips_mentioning
from turncost.plans import passages as P
from turncost.plans.sizing import fits_broadcast
from turncost.sources.inputs import read_input

MOVE_KEY = ["intersection_id", "in_link", "out_link"]


def _in(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def _moves(spark, folder):
    return movements(parse_crossings(_in(spark, folder, "crossing_lines")))


def _passages(spark, folder, tz="UTC", extra=None):
    lines, trips, links = (_in(spark, folder, n) for n in ("crossing_lines", "trips", "road_links"))
    if extra:
        return P.passages_with(lines, trips, links, extra, tz)
    return P.passages(lines, trips, links, tz=tz)


# ---- crossings and tracks -------------------------------------------------------------

def crossing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing lines parsed into intersection, signal and link shapes, bad lines with a reason."""
    return parse_crossings(_in(spark, folder, "crossing_lines"))


def movements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movements of the good crossing lines."""
    return _moves(spark, folder)


def trip_track_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed GPS fixes, one row per trips row, link key and fix position."""
    return track_fixes(_in(spark, folder, "trips"))


def _matches(spark, folder, keep=("trip_id",)):
    moves = _moves(spark, folder)
    return match_movements(_in(spark, folder, "trips"), moves, keep=list(keep), broadcast_moves=fits_broadcast(moves))


def trip_movement_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each trips row paired with every movement whose two links are both track keys."""
    return _matches(spark, folder).select("trip_id", *MOVE_KEY)


def entry_exit_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Last fix on the entry link and first fix on the exit link of each match."""
    return _matches(spark, folder).select("trip_id", *MOVE_KEY, *entry_exit_columns())


def hot_movement(spark: SparkSession, folder: str) -> tuple[int, int]:
    """(in_link, out_link) of the movement matched by the most trips rows."""
    row = (_matches(spark, folder).groupBy("in_link", "out_link").count()
           .orderBy(F.desc("count"), "in_link", "out_link").first())
    return int(row["in_link"]), int(row["out_link"])


def trips_mentioning_links(spark: SparkSession, folder: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Trips whose roadid text contains both link ids (default: the busiest movement's links)."""
    if a is None or b is None:
        a, b = hot_movement(spark, folder)
    return trips_mentioning(_in(spark, folder, "trips"), a, b)


def driven_turns_without_crossing(spark: SparkSession, folder: str) -> DataFrame:
    """Turns that trips make but no crossing line defines, to extend the crossing lines where traffic needs costs."""
    return undefined_turns(crossing_ingest(spark, folder), _in(spark, folder, "trips"), _in(spark, folder, "road_links"))


# ---- network ----------------------------------------------------------------------------

def network_offset(spark: SparkSession, folder: str, distances=(-50, 50), max_hops: int = 16) -> DataFrame:
    """Every path a signed distance along the network from each link, for each distance."""
    links = _in(spark, folder, "road_links")
    out = None
    for s in distances:
        df = offset_along_network(links, s, max_hops)
        out = df if out is None else out.unionByName(df)
    return out


def network_offset_points(spark: SparkSession, folder: str, distances=(-50, 50), max_hops: int = 16) -> DataFrame:
    """Every path a signed distance along the network from each place where a trip was seen, for each distance."""
    seen = track_fixes(_in(spark, folder, "trips")).where("lon is not null and lat is not null")
    return offsets_from_points(_in(spark, folder, "road_links"), seen, distances, max_hops)


def movement_gates_job(spark: SparkSession, folder: str, gate_m: float = 50.0) -> DataFrame:
    """Entry and exit gate of every movement."""
    return movement_gates(_moves(spark, folder), _in(spark, folder, "road_links"), gate_m)


# ---- passages and their aggregates -----------------------------------------------------

def passage_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Gate-to-gate seconds per trips row and movement, or the reason none was computed."""
    return _passages(spark, folder)


def passage_gate_details(spark: SparkSession, folder: str) -> DataFrame:
    """Distances, lags and gate times behind each passage cost."""
    lines, trips, links = (_in(spark, folder, n) for n in ("crossing_lines", "trips", "road_links"))
    return P.passage_details(lines, trips, links).select(*gate_detail_columns())


def hourly_turn_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid passage cost per entry link, exit link and UTC hour."""
    return C.hourly_costs(_passages(spark, folder))


def hourly_turn_costs_local(spark: SparkSession, folder: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """As hourly_turn_costs with hours on the wall clock of ``tz``."""
    return C.hourly_costs(_passages(spark, folder, tz=tz))


def intersection_hourly_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid passage cost per intersection and UTC hour, all movements pooled."""
    return C.hourly_costs(_passages(spark, folder), ["intersection_id", "hour_of_day"])


def weekday_hour_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid passage cost per link pair, weekday or weekend, and UTC hour."""
    p = _passages(spark, folder)
    dow = F.dayofweek(F.date_from_unix_date(F.floor(F.col("gps_ts") / 86400).cast("int")))
    p = p.withColumn("day_kind", F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")))
    return C.hourly_costs(p, ["in_link", "out_link", "day_kind", "hour_of_day"])


def intersection_signal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid passage cost with and without traffic lights per UTC hour."""
    return C.signal_effect(_passages(spark, folder), movement_signals(crossing_ingest(spark, folder)))


def _movement_means(p: DataFrame) -> DataFrame:
    return (C.valid_passages(p).groupBy(*MOVE_KEY)
            .agg(F.count(F.lit(1)).alias("passages_n"), F.avg("cost_s").alias("mean_cost_s")))


def busiest_movements_top20(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` movements with the most valid passages (a top-k report)."""
    m = _movement_means(_passages(spark, folder))
    top = m.orderBy(F.desc("passages_n"), *MOVE_KEY).limit(n)
    w = Window.orderBy(F.desc("passages_n"), *MOVE_KEY)
    return top.select(F.row_number().over(w).cast("int").alias("rank_n"), *MOVE_KEY, "passages_n", "mean_cost_s")


def slowest_movement_per_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Per intersection, the movement with the highest mean cost (ties: smaller links)."""
    m = _movement_means(_passages(spark, folder))
    best = (m.groupBy("intersection_id")
            .agg(F.max(F.struct("mean_cost_s", (-F.col("in_link")).alias("ni"), (-F.col("out_link")).alias("no"),
                                "passages_n")).alias("b")))
    return best.select("intersection_id", (-F.col("b.ni")).alias("in_link"), (-F.col("b.no")).alias("out_link"),
                       F.col("b.mean_cost_s").alias("mean_cost_s"), F.col("b.passages_n").alias("passages_n"))


def passage_outliers(spark: SparkSession, folder: str, max_s: float = 600.0) -> DataFrame:
    """Passages with a negative cost or one over ``max_s`` seconds."""
    p = C.valid_passages(_passages(spark, folder))
    kind = F.when(F.col("cost_s") < 0, F.lit("negative")).when(F.col("cost_s") > max_s, F.lit("too_long"))
    return (p.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("trip_id", *MOVE_KEY, "gps_ts", "hour_of_day", "cost_s", "kind"))


def cost_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid costs per link pair and hour."""
    p = C.valid_passages(_passages(spark, folder))
    q = F.percentile_approx("cost_s", [0.5, 0.9], accuracy)
    return (p.groupBy(*C.PAIR_HOUR).agg(q.alias("q"), F.count(F.lit(1)).alias("passages_n"))
            .select(*C.PAIR_HOUR, F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), "passages_n"))


def distinct_vehicles_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per movement (HyperLogLog++)."""
    m = _matches(spark, folder, keep=("trip_id", "vehicle_id"))
    return (m.groupBy(*MOVE_KEY).agg(F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_est")))


def movement_hour_support(spark: SparkSession, folder: str) -> DataFrame:
    """Per movement and UTC hour: valid and rejected passages and distinct vehicles."""
    p = _passages(spark, folder, extra=["vehicle_id"])
    return (p.groupBy(*MOVE_KEY, "hour_of_day")
            .agg(F.count(F.col("cost_s")).alias("passages_n"),
                 F.sum(F.when(F.col("cost_s").isNull(), 1).otherwise(0)).cast("bigint").alias("rejected_n"),
                 F.countDistinct("vehicle_id").alias("vehicles_n")))


def turn_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Share of matched trips entering on each link that leave by each exit."""
    m = trip_movement_match(spark, folder)
    per = m.groupBy(*MOVE_KEY).agg(F.count(F.lit(1)).alias("trips_n"))
    tot = per.groupBy("intersection_id", "in_link").agg(F.sum("trips_n").alias("total_n"))
    return per.join(tot, ["intersection_id", "in_link"]).select(
        *MOVE_KEY, "trips_n", (F.col("trips_n") / F.col("total_n")).alias("share"))


def passage_sample_per_movement(spark: SparkSession, folder: str, k: int = 50, seed: int = 17) -> DataFrame:
    """At most ``k`` valid passages per movement, chosen by a seeded hash (a sampling report).

    The filter on ``row_number`` becomes a partial window-group limit before the shuffle,
    so a movement with a huge number of passages ships only ``k`` rows per task.
    """
    p = C.valid_passages(_passages(spark, folder))
    cols = ["trip_id", *MOVE_KEY, "gps_ts", "hour_of_day", "cost_s"]
    p = p.select(*cols, F.xxhash64(F.lit(seed), *cols).alias("_r"))
    w = Window.partitionBy(*MOVE_KEY).orderBy("_r")
    return p.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).select(*cols)


def movement_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each movement as a '(a,b,...)' text line into a new folder and read the lines back."""
    from turncost.session import work_dir
    from turncost.sources.text import export_movements

    out = work_dir(spark, "movement-lines")
    export_movements(_moves(spark, folder), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def road_snapping(spark: SparkSession, folder: str) -> DataFrame:
    """Snap every archive fix to the nearest road link within tiered radii."""
    from turncost.functions.parse import lonlat_point
    from turncost.operators.snapping import snap_to_links

    arc = _in(spark, folder, "travel_archive")
    pts = arc.select("day_hour", "year", "lonlat", "ternimated", "route_id", lonlat_point(F.col("lonlat")).alias("pt"))
    return snap_to_links(pts, _in(spark, folder, "road_links")).drop("pt")


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weak and strong components of the road network and node degrees."""
    from turncost.operators.graph import network_components as components

    return components(_in(spark, folder, "road_links"))


def fastest_paths_from_node(spark: SparkSession, folder: str, source_node: int | None = None,
                            speed_kmh: float = 30.0, hour_of_day: int = 8) -> DataFrame:
    """Fastest driving time from one node (default: the node with most outgoing links) to all nodes."""
    from turncost.operators.graph import fastest_paths

    links = _in(spark, folder, "road_links")
    if source_node is None:
        source_node = (links.groupBy("from_node").count().orderBy(F.desc("count"), "from_node").first()[0])
    return fastest_paths(links, _in(spark, folder, "turn_costs"), int(source_node), speed_kmh, hour_of_day)


def turn_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted cost of every movement and UTC hour from geometry, hour and traffic."""
    from turncost.operators.model import feature_rows, fit_and_predict, training_rows
    from turncost.operators.traffic import link_feed_by_utc_hour, typed_readings

    feed = link_feed_by_utc_hour(typed_readings(_in(spark, folder, "traffic_readings")))
    features = feature_rows(_moves(spark, folder), _in(spark, folder, "road_links"), feed)
    preds, _rmse, _base = fit_and_predict(features, training_rows(_passages(spark, folder)))
    return preds


# Expected-result SQL (DuckDB dialect, over views named after the tables) for the
# movements of the good crossing lines; tests compare ``movements_job`` with it.
MOVEMENTS_CTES = r"""
WITH l AS (SELECT regexp_replace(line, '\s+$', '') AS s FROM crossing_lines),
f AS (SELECT string_split(s, '->') AS p FROM l WHERE s IS NOT NULL AND s <> ''),
g AS (SELECT p[1] AS id, string_split(p[3], ' ') AS toks FROM f
      WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL),
ok AS (
  SELECT CAST(id AS BIGINT) AS intersection_id, toks FROM g
  WHERE len(toks) >= 2 AND list_bool_and(list_transform(toks, lambda t:
    len(string_split(t, ':')) = 2 AND regexp_full_match(string_split(t, ':')[1], '[0-9]+')
    AND TRY_CAST(string_split(t, ':')[1] AS BIGINT) IS NOT NULL
    AND len(string_split(string_split(t, ':')[2], ';')) >= 2
    AND list_bool_and(list_transform(string_split(string_split(t, ':')[2], ';'), lambda v:
      len(string_split(v, ',')) = 2
      AND coalesce(NOT isnan(TRY_CAST(string_split(v, ',')[1] AS DOUBLE)), false)
      AND coalesce(NOT isnan(TRY_CAST(string_split(v, ',')[2] AS DOUBLE)), false)))))),
m AS (
  SELECT intersection_id,
         CAST(string_split(toks[1], ':')[1] AS BIGINT) AS in_link,
         string_split(string_split(string_split(toks[1], ':')[2], ';')[-1], ',') AS a,
         CAST(string_split(toks[-1], ':')[1] AS BIGINT) AS out_link,
         string_split(string_split(string_split(toks[-1], ':')[2], ';')[1], ',') AS b
  FROM ok),
anchors AS (
  SELECT intersection_id, in_link, out_link,
         min({'in_lon': CAST(a[1] AS DOUBLE), 'in_lat': CAST(a[2] AS DOUBLE),
              'out_lon': CAST(b[1] AS DOUBLE), 'out_lat': CAST(b[2] AS DOUBLE)}) AS x
  FROM m GROUP BY intersection_id, in_link, out_link)
"""
MOVEMENTS_SELECT = """
SELECT intersection_id, in_link, x.in_lon AS in_lon, x.in_lat AS in_lat, out_link, x.out_lon AS out_lon,
       x.out_lat AS out_lat
FROM anchors
"""
MOVEMENTS_SQL = MOVEMENTS_CTES + MOVEMENTS_SELECT

# Expected-result SQL (DuckDB dialect): turns of distinct trips that no good crossing line defines.
DRIVEN_TURNS_WITHOUT_CROSSING_SQL = MOVEMENTS_CTES + """,
ids AS (SELECT intersection_id, list_transform(toks, lambda t: CAST(string_split(t, ':')[1] AS BIGINT)) AS ids FROM ok),
defined AS (SELECT ids[i] AS a, ids[i + 1] AS b FROM (SELECT ids, unnest(range(1, len(ids))) AS i FROM ids)
            UNION SELECT ids[1], ids[-1] FROM ids),
latest AS (SELECT trip_id, list_transform(string_split(roadid, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)) AS ids FROM (
             SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, roadid DESC NULLS LAST) = 1)),
driven AS (SELECT DISTINCT trip_id, ids[i] AS a, ids[i + 1] AS b FROM (SELECT trip_id, ids, unnest(range(1, len(ids))) AS i FROM latest)),
entered AS (SELECT l.to_node AS node_id, min(intersection_id) AS intersection_id FROM ids JOIN road_links l ON l.link_id = ids[1] GROUP BY 1)
SELECT a AS in_link, b AS out_link, f.to_node AS node_id, count(*) AS trips_n, any_value(e.intersection_id) AS intersection_id
FROM driven JOIN road_links f ON f.link_id = a JOIN road_links g ON g.link_id = b AND g.from_node = f.to_node
LEFT JOIN entered e ON e.node_id = f.to_node
WHERE NOT EXISTS (SELECT 1 FROM defined d WHERE d.a = driven.a AND d.b = driven.b)
GROUP BY 1, 2, 3
"""

# Expected-result SQL (DuckDB dialect) for every crossing line, parsed or set aside.
CROSSING_INGEST_SQL = r"""
WITH l AS (SELECT line AS raw, regexp_replace(line, '\s+$', '') AS s FROM crossing_lines),
f AS (SELECT raw, s, string_split(s, '->') AS p FROM l),
g AS (SELECT raw, s, p, CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS iid,
             string_split(p[3], ' ') AS toks FROM f),
v AS (
  SELECT *, list_bool_and(list_transform(toks, lambda t:
    len(string_split(t, ':')) = 2 AND regexp_full_match(string_split(t, ':')[1], '[0-9]+')
    AND TRY_CAST(string_split(t, ':')[1] AS BIGINT) IS NOT NULL
    AND len(string_split(string_split(t, ':')[2], ';')) >= 2
    AND list_bool_and(list_transform(string_split(string_split(t, ':')[2], ';'), lambda x:
      len(string_split(x, ',')) = 2
      AND coalesce(NOT isnan(TRY_CAST(string_split(x, ',')[1] AS DOUBLE)), false)
      AND coalesce(NOT isnan(TRY_CAST(string_split(x, ',')[2] AS DOUBLE)), false))))) AS links_ok
  FROM g),
r AS (
  SELECT *, CASE WHEN raw IS NULL OR s = '' THEN 'blank'
                 WHEN len(p) < 3 THEN 'missing field'
                 WHEN iid IS NULL THEN 'bad id'
                 WHEN len(p) > 3 OR len(toks) < 2 OR NOT links_ok THEN 'bad link' END AS reject_reason
  FROM v)
SELECT raw, iid AS intersection_id, CASE WHEN len(p) >= 3 THEN p[2] END AS signal,
       CASE WHEN reject_reason IS NULL THEN list_transform(toks, lambda t: {
         'link_id': CAST(string_split(t, ':')[1] AS BIGINT),
         'shape': list_transform(string_split(string_split(t, ':')[2], ';'), lambda x: {
           'lon': CAST(string_split(x, ',')[1] AS DOUBLE), 'lat': CAST(string_split(x, ',')[2] AS DOUBLE)})}) END
         AS links,
       reject_reason
FROM r
"""

# Expected-result SQL (DuckDB dialect) for the decoded fixes of every trips row.
# Common table expressions naming each trips row (rid) and its integer track keys (v).
TRACK_KEY_CTES = r"""
t AS (
  SELECT row_number() OVER () AS rid, trip_id, vehicle_id, loaded_at, matgps FROM trips
  WHERE matgps IS NOT NULL AND json_valid(matgps) AND json_type(matgps) = 'OBJECT'),
k AS (SELECT rid, trip_id, matgps, unnest(json_keys(matgps)) AS key FROM t),
kd AS (SELECT DISTINCT rid, trip_id, matgps, key FROM k WHERE TRY_CAST(trim(key) AS BIGINT) IS NOT NULL),
v AS (SELECT rid, trip_id, TRY_CAST(trim(key) AS BIGINT) AS link_id,
             json_extract(matgps, '$."' || key || '"') AS val FROM kd)
"""

TRIP_TRACK_DECODE_SQL = "WITH " + TRACK_KEY_CTES + r""",
o AS (SELECT rid, trip_id, link_id,
             CASE WHEN json_type(val) = 'OBJECT' THEN val
                  WHEN json_type(val) = 'VARCHAR' AND json_valid(json_extract_string(val, '$'))
                    THEN json(json_extract_string(val, '$')) END AS obj FROM v),
a AS (SELECT rid, trip_id, link_id, json_extract(obj, '$.lonlat') AS arr FROM o
      WHERE json_type(json_extract(obj, '$.lonlat')) = 'ARRAY'),
f AS (SELECT rid, trip_id, link_id, unnest(CAST(arr AS JSON[])) AS fx,
             generate_subscripts(CAST(arr AS JSON[]), 1) AS pos FROM a)
SELECT trip_id, link_id, CAST(pos AS INTEGER) AS pos,
       TRY_CAST(trim(json_extract_string(fx, '$.lon')) AS DOUBLE) AS lon,
       TRY_CAST(trim(json_extract_string(fx, '$.lat')) AS DOUBLE) AS lat,
       TRY_CAST(trim(json_extract_string(fx, '$.DEVtimestamp')) AS BIGINT) AS dev_ts,
       TRY_CAST(trim(json_extract_string(fx, '$.GPStimestamp')) AS BIGINT) AS gps_ts,
       TRY_CAST(trim(json_extract_string(fx, '$.speed')) AS DOUBLE) AS speed_kmh
FROM f
"""

# Expected-result SQL (DuckDB dialect): trips rows paired with movements whose two links are keys.
TRIP_MOVEMENT_MATCH_SQL = MOVEMENTS_CTES + ", moves AS (" + MOVEMENTS_SELECT + "), " + TRACK_KEY_CTES + """
SELECT a.trip_id, m.intersection_id, m.in_link, m.out_link
FROM v a JOIN moves m ON a.link_id = m.in_link JOIN v b ON b.rid = a.rid AND b.link_id = m.out_link
"""

TURN_RATIOS_SQL = "WITH mt AS (" + TRIP_MOVEMENT_MATCH_SQL + """),
per AS (SELECT intersection_id, in_link, out_link, count(*) AS trips_n FROM mt GROUP BY ALL)
SELECT intersection_id, in_link, out_link, trips_n,
       trips_n / sum(trips_n) OVER (PARTITION BY intersection_id, in_link) AS share
FROM per
"""

# Expected-result SQL (DuckDB dialect): last fix on the entry link, first fix on the exit link.
_FIX_FIELDS = """
       TRY_CAST(trim(json_extract_string({f}, '$.lon')) AS DOUBLE) AS {p}_lon,
       TRY_CAST(trim(json_extract_string({f}, '$.lat')) AS DOUBLE) AS {p}_lat,
       TRY_CAST(trim(json_extract_string({f}, '$.DEVtimestamp')) AS BIGINT) AS {p}_dev_ts,
       TRY_CAST(trim(json_extract_string({f}, '$.GPStimestamp')) AS BIGINT) AS {p}_gps_ts,
       TRY_CAST(trim(json_extract_string({f}, '$.speed')) AS DOUBLE) AS {p}_speed_kmh"""

ENTRY_EXIT_FIXES_SQL = MOVEMENTS_CTES + ", moves AS (" + MOVEMENTS_SELECT + "), " + TRACK_KEY_CTES + """,
o AS (SELECT rid, trip_id, link_id,
             CASE WHEN json_type(val) = 'OBJECT' THEN val
                  WHEN json_type(val) = 'VARCHAR' AND json_valid(json_extract_string(val, '$'))
                    THEN json(json_extract_string(val, '$')) END AS obj FROM v),
e AS (SELECT rid, trip_id, link_id,
             CASE WHEN json_type(json_extract(obj, '$.lonlat')) = 'ARRAY'
                  THEN json_extract(obj, '$.lonlat[0]') END AS first_fix,
             CASE WHEN json_type(json_extract(obj, '$.lonlat')) = 'ARRAY'
                  THEN json_extract(obj, '$.lonlat[#-1]') END AS last_fix FROM o)
SELECT a.trip_id, m.intersection_id, m.in_link, m.out_link,""" + _FIX_FIELDS.format(f="a.last_fix", p="in") + "," + \
    _FIX_FIELDS.format(f="b.first_fix", p="out") + """
FROM e a JOIN moves m ON a.link_id = m.in_link JOIN e b ON b.rid = a.rid AND b.link_id = m.out_link
"""


def passage_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per movement and reject reason: passages that could not be costed, and their share.

    Shows which gates, fixes or speeds starve a movement of costs. share is the reason's
    count over all passages of the movement, costed or not.
    """
    p = _passages(spark, folder)
    per = p.groupBy(*MOVE_KEY).agg(F.count(F.lit(1)).alias("_all"))
    bad = (p.where(F.col("reject_reason").isNotNull()).groupBy(*MOVE_KEY, "reject_reason")
           .agg(F.count(F.lit(1)).alias("passages_n")))
    return bad.join(per, MOVE_KEY).select(*MOVE_KEY, "reject_reason", "passages_n",
                                          (F.col("passages_n") / F.col("_all")).alias("share"))


def gate_coverage(spark: SparkSession, folder: str, gate_m: float = 50.0) -> DataFrame:
    """Per movement: whether each gate was reached, and the chosen path and its length in links.

    Movements whose gate is not reached (short dead-end stubs, links missing from the
    network) can never be costed; this report names them and shows how far the walk went.
    """
    from turncost.operators.network import offsets_from

    moves = _moves(spark, folder).select(*MOVE_KEY)
    starts = (moves.select(F.col("in_link").alias("link_id"), F.lit(-float(gate_m)).alias("distance_m"))
              .unionByName(moves.select(F.col("out_link").alias("link_id"), F.lit(float(gate_m)).alias("distance_m")))
              .distinct())
    paths = (offsets_from(_in(spark, folder, "road_links"), starts, keep_distance=True).where("reached")
             .groupBy("start_link", "distance_m").agg(F.min("path").alias("path")))
    g_in = paths.where(F.col("distance_m") < 0).select(F.col("start_link").alias("in_link"),
                                                        F.col("path").alias("in_path"))
    g_out = paths.where(F.col("distance_m") > 0).select(F.col("start_link").alias("out_link"),
                                                         F.col("path").alias("out_path"))
    j = moves.join(g_in, "in_link", "left").join(g_out, "out_link", "left")
    return j.select(*MOVE_KEY, F.col("in_path").isNotNull().alias("in_reached"), "in_path",
                    F.size("in_path").cast("int").alias("in_hops"),
                    F.col("out_path").isNotNull().alias("out_reached"), "out_path",
                    F.size("out_path").cast("int").alias("out_hops"))


def hourly_costs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid passage cost per link pair, UTC date and UTC hour, before dates are pooled."""
    from turncost.functions.timeutil import unix_day

    p = _passages(spark, folder).withColumn("day", unix_day(F.col("gps_ts")))
    return C.hourly_costs(p, ["in_link", "out_link", "day", "hour_of_day"])
