"""Expected-result SQL (DuckDB dialect) for passage costs, hourly means and the refresh.

The SQL states the same rules as the Spark jobs from scratch: the gate walk is a
recursive query over oriented links, distances are the haversine formula written out,
and the blend is a left join. Tests compare the Spark jobs with it.
"""

from turncost.plans.jobs import MOVEMENTS_CTES, MOVEMENTS_SELECT, TRACK_KEY_CTES


def _hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    h = (f"(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))")
    return f"(2 * 6378137.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


def _round4(x: str) -> str:
    return f"(floor(({x}) * 10000 + 0.5) / 10000)"


_SEG = "list_transform(range(1, len(pts)), lambda i: " + _hav("pts[i].lon", "pts[i].lat", "pts[i + 1].lon",
                                                              "pts[i + 1].lat") + ")"

_FIX = """
       TRY_CAST(trim(json_extract_string({f}, '$.lon')) AS DOUBLE) AS {p}_lon,
       TRY_CAST(trim(json_extract_string({f}, '$.lat')) AS DOUBLE) AS {p}_lat,
       TRY_CAST(trim(json_extract_string({f}, '$.DEVtimestamp')) AS BIGINT) AS {p}_dev,
       TRY_CAST(trim(json_extract_string({f}, '$.GPStimestamp')) AS BIGINT) AS {p}_gps,
       TRY_CAST(trim(json_extract_string({f}, '$.speed')) AS DOUBLE) AS {p}_speed"""


def passage_sql(gate_m: float = 50.0, tol_m: float = 5.0, max_hops: int = 16) -> str:
    """The WITH clause ending in CTE ``passages`` (no final SELECT)."""
    hi, lo = gate_m + tol_m, gate_m - tol_m
    d_in = _round4(_hav("in_lon", "in_lat", "e_lon", "e_lat"))
    g_in = _round4(_hav("in_gate.lon", "in_gate.lat", "e_lon", "e_lat"))
    d_out = _round4(_hav("out_lon", "out_lat", "x_lon", "x_lat"))
    g_out = _round4(_hav("out_gate.lon", "out_gate.lat", "x_lon", "x_lat"))
    return MOVEMENTS_CTES.replace("WITH", "WITH RECURSIVE", 1) + ", moves AS (" + MOVEMENTS_SELECT + "), " + \
        TRACK_KEY_CTES + f""",
oriented AS (
  SELECT 1 AS dir, link_id, from_node AS near, to_node AS far, shape AS pts FROM road_links
  UNION ALL SELECT -1, link_id, to_node, from_node, list_reverse(shape) FROM road_links),
starts AS (SELECT DISTINCT in_link AS link_id, -1 AS dir FROM moves
           UNION SELECT DISTINCT out_link, 1 FROM moves),
walk AS (
  SELECT s.link_id AS start_link, s.dir, [s.link_id] AS path, [o.near, o.far] AS visited, o.pts, o.far AS node,
         CAST({gate_m} AS DOUBLE) AS remaining, 1 AS hop
  FROM starts s JOIN oriented o ON o.link_id = s.link_id AND o.dir = s.dir
  UNION ALL
  SELECT w.start_link, w.dir, list_append(w.path, c.link_id), list_append(w.visited, c.far), c.pts, c.far,
         w.remaining - list_sum({_SEG.replace("pts", "w.pts")}), w.hop + 1
  FROM walk w JOIN oriented c ON c.dir = w.dir AND c.near = w.node AND NOT list_contains(w.visited, c.far)
  WHERE coalesce(list_sum({_SEG.replace("pts", "w.pts")}), 0) < w.remaining AND w.hop < {max_hops}),
segs AS (SELECT *, {_SEG} AS seg FROM walk),
cums AS (SELECT *, list_transform(range(1, len(seg) + 1), lambda i: list_sum(seg[1:i])) AS cum FROM segs),
located AS (
  SELECT *, list_position(list_transform(cum, lambda c: c >= remaining), true) AS idx FROM cums),
reached AS (
  SELECT start_link, dir, path,
         (remaining - CASE WHEN idx = 1 THEN 0.0 ELSE cum[idx - 1] END) / seg[idx] AS f,
         pts[idx] AS a, pts[idx + 1] AS b
  FROM located WHERE idx > 0),
gates AS (
  SELECT start_link, dir, arg_min({{'lon': a.lon + f * (b.lon - a.lon), 'lat': a.lat + f * (b.lat - a.lat)}}, path)
         AS g
  FROM reached GROUP BY start_link, dir),
o AS (SELECT rid, trip_id, link_id,
             CASE WHEN json_type(val) = 'OBJECT' THEN val
                  WHEN json_type(val) = 'VARCHAR' AND json_valid(json_extract_string(val, '$'))
                    THEN json(json_extract_string(val, '$')) END AS obj FROM v),
ends AS (SELECT rid, trip_id, link_id,
                CASE WHEN json_type(json_extract(obj, '$.lonlat')) = 'ARRAY'
                     THEN json_extract(obj, '$.lonlat[0]') END AS first_fix,
                CASE WHEN json_type(json_extract(obj, '$.lonlat')) = 'ARRAY'
                     THEN json_extract(obj, '$.lonlat[#-1]') END AS last_fix FROM o),
pf AS (
  SELECT a.rid, a.trip_id, m.intersection_id, m.in_link, m.out_link, m.in_lon, m.in_lat, m.out_lon, m.out_lat,
         gi.g AS in_gate, go.g AS out_gate, {_FIX.format(f="a.last_fix", p="e")}, {_FIX.format(f="b.first_fix", p="x")}
  FROM ends a JOIN moves m ON a.link_id = m.in_link JOIN ends b ON b.rid = a.rid AND b.link_id = m.out_link
  LEFT JOIN gates gi ON gi.start_link = m.in_link AND gi.dir = -1
  LEFT JOIN gates go ON go.start_link = m.out_link AND go.dir = 1),
dist AS (
  SELECT *, {d_in} AS d_in, {g_in} AS g_in, {d_out} AS d_out, {g_out} AS g_out FROM pf),
lags AS (
  SELECT *, CASE WHEN e_speed > 0 THEN g_in / (e_speed / 3.6) END AS lag_in,
            CASE WHEN x_speed > 0 THEN g_out / (x_speed / 3.6) END AS lag_out FROM dist),
why AS (
  SELECT *, CASE WHEN e_lon IS NULL OR e_lat IS NULL THEN 'no entry fix'
                 WHEN x_lon IS NULL OR x_lat IS NULL THEN 'no exit fix'
                 WHEN e_dev IS NULL THEN 'no entry time'
                 WHEN x_dev IS NULL THEN 'no exit time'
                 WHEN in_gate IS NULL THEN 'no entry gate'
                 WHEN out_gate IS NULL THEN 'no exit gate'
                 WHEN (d_in > {hi} OR d_in < {lo}) AND lag_in IS NULL THEN 'bad entry speed'
                 WHEN (d_out > {hi} OR d_out < {lo}) AND lag_out IS NULL THEN 'bad exit speed' END AS reject_reason
  FROM lags),
passages AS (
  SELECT rid, trip_id, intersection_id, in_link, out_link, e_gps AS gps_ts,
         CAST(floor((((e_gps % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour_of_day,
         CASE WHEN reject_reason IS NULL THEN
           (CASE WHEN d_out > {hi} THEN x_dev - lag_out WHEN d_out < {lo} THEN x_dev + lag_out ELSE x_dev END)
           - (CASE WHEN d_in > {hi} THEN e_dev + lag_in WHEN d_in < {lo} THEN e_dev - lag_in ELSE e_dev END)
         END AS cost_s,
         reject_reason
  FROM why)
"""


PASSAGE_COSTS_SQL = passage_sql() + """
SELECT trip_id, intersection_id, in_link, out_link, gps_ts, hour_of_day, cost_s, reject_reason FROM passages
"""

HOURLY_TURN_COSTS_SQL = passage_sql() + """
SELECT in_link, out_link, hour_of_day, avg(cost_s) AS mean_cost_s, count(*) AS passages_n
FROM passages WHERE cost_s IS NOT NULL GROUP BY in_link, out_link, hour_of_day
"""

TURN_COST_REFRESH_SQL = passage_sql() + """,
hourly AS (SELECT in_link, out_link, hour_of_day, avg(cost_s) AS m FROM passages WHERE cost_s IS NOT NULL
           GROUP BY ALL)
SELECT c.intersection_id, c.in_link, c.out_link, c.hour_of_day,
       CASE WHEN h.m IS NULL THEN c.cost_s ELSE (c.cost_s + h.m) / 2 END AS cost_s
FROM turn_costs c LEFT JOIN hourly h USING (in_link, out_link, hour_of_day)
"""

# Each stored cost halves its distance to the mean of every load day that has one, in order.
TURN_COST_DAILY_SQL = passage_sql() + """,
daily AS (SELECT p.in_link, p.out_link, p.hour_of_day, CAST(t.loaded_at AS DATE) AS load_day, avg(p.cost_s) AS m
          FROM passages p JOIN t USING (rid) WHERE p.cost_s IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY in_link, out_link, hour_of_day ORDER BY load_day DESC) AS k,
                  count(*) OVER (PARTITION BY in_link, out_link, hour_of_day) AS n FROM daily),
weighed AS (SELECT in_link, out_link, hour_of_day, sum(m / pow(2, k)) AS part, 1 / pow(2, max(n)) AS rest
            FROM placed GROUP BY ALL)
SELECT c.intersection_id, c.in_link, c.out_link, c.hour_of_day,
       c.cost_s * coalesce(w.rest, 1) + coalesce(w.part, 0) AS cost_s
FROM turn_costs c LEFT JOIN weighed w USING (in_link, out_link, hour_of_day)
"""

_VALID = "passages WHERE cost_s IS NOT NULL"
_HOURLY = ",\nhourly AS (SELECT in_link, out_link, hour_of_day, avg(cost_s) AS m, count(*) AS n FROM " + _VALID + \
    " GROUP BY ALL)"
_KEY = "intersection_id, in_link, out_link, hour_of_day"

INTERSECTION_HOURLY_DELAY_SQL = passage_sql() + f"""
SELECT intersection_id, hour_of_day, avg(cost_s) AS mean_cost_s, count(*) AS passages_n
FROM {_VALID} GROUP BY intersection_id, hour_of_day
"""

WEEKDAY_HOUR_COSTS_SQL = passage_sql() + f"""
SELECT in_link, out_link,
       CASE WHEN dayofweek(make_timestamp(gps_ts * 1000000)) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       hour_of_day, avg(cost_s) AS mean_cost_s, count(*) AS passages_n
FROM {_VALID} GROUP BY ALL
"""

BUSIEST_MOVEMENTS_TOP20_SQL = passage_sql() + f""",
per AS (SELECT intersection_id, in_link, out_link, count(*) AS passages_n, avg(cost_s) AS mean_cost_s
        FROM {_VALID} GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY passages_n DESC, intersection_id, in_link, out_link) AS r FROM per)
SELECT CAST(r AS INTEGER) AS rank_n, intersection_id, in_link, out_link, passages_n, mean_cost_s
FROM ranked WHERE r <= 20
"""

SLOWEST_MOVEMENT_PER_INTERSECTION_SQL = passage_sql() + f""",
per AS (SELECT intersection_id, in_link, out_link, avg(cost_s) AS mean_cost_s, count(*) AS passages_n
        FROM {_VALID} GROUP BY ALL)
SELECT intersection_id, in_link, out_link, mean_cost_s, passages_n FROM per
QUALIFY row_number() OVER (PARTITION BY intersection_id ORDER BY mean_cost_s DESC, in_link, out_link) = 1
"""

PASSAGE_OUTLIERS_SQL = passage_sql() + f"""
SELECT trip_id, intersection_id, in_link, out_link, gps_ts, hour_of_day, cost_s,
       CASE WHEN cost_s < 0 THEN 'negative' ELSE 'too_long' END AS kind
FROM {_VALID} AND (cost_s < 0 OR cost_s > 600)
"""

PASSAGE_APPEND_SQL = passage_sql() + f"""
SELECT intersection_id, in_link, out_link, gps_ts, cost_s FROM {_VALID}
"""

TURN_COST_REFRESH_COLD_START_SQL = passage_sql() + _HOURLY + f""",
observed AS (SELECT DISTINCT m.intersection_id, m.in_link, m.out_link, h.hour_of_day, h.m
             FROM moves m JOIN hourly h USING (in_link, out_link))
SELECT c.intersection_id, c.in_link, c.out_link, c.hour_of_day,
       CASE WHEN h.m IS NULL THEN c.cost_s WHEN c.cost_s IS NULL THEN h.m ELSE (c.cost_s + h.m) / 2 END AS cost_s
FROM turn_costs c LEFT JOIN hourly h USING (in_link, out_link, hour_of_day)
UNION ALL
SELECT o.intersection_id, o.in_link, o.out_link, o.hour_of_day, o.m
FROM observed o ANTI JOIN turn_costs c USING ({_KEY})
"""

COST_CHANGE_REPORT_SQL = passage_sql() + _HOURLY + f""",
blended AS (SELECT c.*, h.m, CASE WHEN h.m IS NULL THEN c.cost_s ELSE (c.cost_s + h.m) / 2 END AS new_cost_s
            FROM turn_costs c LEFT JOIN hourly h USING (in_link, out_link, hour_of_day))
SELECT {_KEY}, cost_s AS old_cost_s, new_cost_s, new_cost_s - cost_s AS delta_s, m AS observed_mean_s
FROM blended WHERE cost_s IS NOT NULL AND new_cost_s IS NOT NULL AND cost_s <> new_cost_s
"""

COST_COVERAGE_GAPS_SQL = passage_sql() + _HOURLY + f""",
observed AS (SELECT DISTINCT m.intersection_id, m.in_link, m.out_link, h.hour_of_day, h.n
             FROM moves m JOIN hourly h USING (in_link, out_link))
SELECT 'unobserved' AS gap, {_KEY}, cost_s AS stored_cost_s, CAST(0 AS BIGINT) AS passages_n
FROM turn_costs c ANTI JOIN hourly h USING (in_link, out_link, hour_of_day)
UNION ALL
SELECT 'unstored', {_KEY}, CAST(NULL AS DOUBLE), n FROM observed o ANTI JOIN turn_costs c USING ({_KEY})
"""

COST_PREVIEW_SQL = "SELECT * FROM (" + TURN_COST_REFRESH_SQL + f") ORDER BY {_KEY} LIMIT 20"

MOVEMENT_HOUR_SUPPORT_SQL = passage_sql() + """
SELECT p.intersection_id, p.in_link, p.out_link, p.hour_of_day, count(p.cost_s) AS passages_n,
       CAST(sum(CASE WHEN p.cost_s IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rejected_n,
       count(DISTINCT t.vehicle_id) AS vehicles_n
FROM passages p JOIN t USING (rid) GROUP BY ALL
"""

HOURLY_TURN_COSTS_LOCAL_SQL = passage_sql() + f"""
SELECT in_link, out_link, CAST(floor(((((gps_ts + 8 * 3600) % 86400) + 86400) % 86400) / 3600) AS INTEGER)
         AS hour_of_day, avg(cost_s) AS mean_cost_s, count(*) AS passages_n
FROM {_VALID} GROUP BY ALL
"""

MOVEMENT_GATES_SQL = passage_sql() + """
SELECT m.intersection_id, m.in_link, m.out_link, gi.g.lon AS in_gate_lon, gi.g.lat AS in_gate_lat,
       go.g.lon AS out_gate_lon, go.g.lat AS out_gate_lat
FROM moves m LEFT JOIN gates gi ON gi.start_link = m.in_link AND gi.dir = -1
LEFT JOIN gates go ON go.start_link = m.out_link AND go.dir = 1
"""

PASSAGE_GATE_DETAILS_SQL = passage_sql() + """
SELECT trip_id, intersection_id, in_link, out_link, d_in AS in_anchor_m, g_in AS in_gate_m, lag_in AS in_lag_s,
       CASE WHEN in_gate IS NOT NULL THEN
         CASE WHEN d_in > 55 THEN e_dev + lag_in WHEN d_in < 45 THEN e_dev - lag_in ELSE e_dev END END AS entry_time,
       d_out AS out_anchor_m, g_out AS out_gate_m, lag_out AS out_lag_s,
       CASE WHEN out_gate IS NOT NULL THEN
         CASE WHEN d_out > 55 THEN x_dev - lag_out WHEN d_out < 45 THEN x_dev + lag_out ELSE x_dev END END AS exit_time
FROM why
"""

TRIPS_MENTIONING_HOT_LINKS_SQL = passage_sql() + """,
hot AS (SELECT in_link, out_link FROM passages GROUP BY ALL ORDER BY count(*) DESC, in_link, out_link LIMIT 1)
SELECT trips.trip_id, trips.vehicle_id, trips.start_time, trips.roadid, trips.matgps, trips.loaded_at
FROM trips, hot
WHERE contains(trips.roadid, CAST(hot.in_link AS VARCHAR)) AND contains(trips.roadid, CAST(hot.out_link AS VARCHAR))
"""

PASSAGE_REJECT_SUMMARY_SQL = passage_sql() + """,
per AS (SELECT intersection_id, in_link, out_link, count(*) AS n FROM passages GROUP BY ALL)
SELECT p.intersection_id, p.in_link, p.out_link, p.reject_reason, count(*) AS passages_n,
       count(*) / any_value(per.n) AS share
FROM passages p JOIN per USING (intersection_id, in_link, out_link)
WHERE p.reject_reason IS NOT NULL GROUP BY ALL
"""

GATE_COVERAGE_SQL = passage_sql() + """,
best AS (SELECT start_link, dir, min(path) AS path FROM reached GROUP BY ALL)
SELECT m.intersection_id, m.in_link, m.out_link, bi.path IS NOT NULL AS in_reached, bi.path AS in_path,
       CAST(len(bi.path) AS INTEGER) AS in_hops, bo.path IS NOT NULL AS out_reached, bo.path AS out_path,
       CAST(len(bo.path) AS INTEGER) AS out_hops
FROM moves m LEFT JOIN best bi ON bi.start_link = m.in_link AND bi.dir = -1
LEFT JOIN best bo ON bo.start_link = m.out_link AND bo.dir = 1
"""

HOURLY_COSTS_BY_DAY_SQL = passage_sql() + f"""
SELECT in_link, out_link, CAST(make_timestamp(gps_ts * 1000000) AS DATE) AS day, hour_of_day,
       avg(cost_s) AS mean_cost_s, count(*) AS passages_n
FROM {_VALID} GROUP BY ALL
"""

INTERSECTION_SIGNAL_EFFECT_SQL = passage_sql() + """,
lines AS (SELECT string_split(regexp_replace(line, '\\s+$', ''), '->')[2] AS signal, CAST(id AS BIGINT) AS intersection_id, toks
          FROM (SELECT line, string_split(regexp_replace(line, '\\s+$', ''), '->')[1] AS id,
                       string_split(string_split(regexp_replace(line, '\\s+$', ''), '->')[3], ' ') AS toks FROM crossing_lines)
          WHERE (TRY_CAST(id AS BIGINT), toks) IN (SELECT (intersection_id, toks) FROM ok)),
lights AS (SELECT intersection_id, CAST(string_split(toks[1], ':')[1] AS BIGINT) AS in_link,
                  CAST(string_split(toks[-1], ':')[1] AS BIGINT) AS out_link, max(trim(signal)) AS signal
           FROM lines WHERE trim(signal) IN ('0', '1') GROUP BY ALL)
SELECT hour_of_day, count(*) FILTER (signal = '1') AS signal_n, avg(cost_s) FILTER (signal = '1') AS signal_mean_s,
       count(*) FILTER (signal = '0') AS no_signal_n, avg(cost_s) FILTER (signal = '0') AS no_signal_mean_s,
       avg(cost_s) FILTER (signal = '1') - avg(cost_s) FILTER (signal = '0') AS effect_s
FROM passages JOIN lights USING (intersection_id, in_link, out_link)
WHERE cost_s IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY hour_of_day
"""

BLEND_WEIGHT_BACKTEST_SQL = passage_sql() + """,
timed AS (SELECT *, gps_ts >= epoch(TIMESTAMP '2026-03-22 16:00:00') AS later FROM passages
          WHERE cost_s IS NOT NULL AND gps_ts IS NOT NULL),
means AS (SELECT in_link, out_link, hour_of_day, avg(cost_s) AS m FROM timed WHERE NOT later GROUP BY ALL),
tested AS (SELECT p.cost_s, c.cost_s AS stored, coalesce(m, c.cost_s) AS m
           FROM timed p JOIN turn_costs c USING (intersection_id, in_link, out_link, hour_of_day)
           LEFT JOIN means USING (in_link, out_link, hour_of_day) WHERE later AND c.cost_s IS NOT NULL),
weights AS (SELECT CAST(range AS INTEGER) AS weight_pct FROM range(0, 101, 10))
SELECT weight_pct, count(cost_s) AS passages_n, avg(abs(stored * (1 - weight_pct / 100) + m * weight_pct / 100 - cost_s)) AS mae_s,
       sqrt(avg(pow(stored * (1 - weight_pct / 100) + m * weight_pct / 100 - cost_s, 2))) AS rmse_s
FROM weights LEFT JOIN tested ON true GROUP BY weight_pct
"""
