"""Declared schemas of every stored table and intermediate frame."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
SHAPE = T.ArrayType(POINT)

ROAD_LINKS = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("from_node", T.LongType()),
    T.StructField("to_node", T.LongType()),
    T.StructField("shape", SHAPE),
])

CROSSING_LINES = T.StructType([T.StructField("line", T.StringType())])

CROSSING_LINK = T.StructType([T.StructField("link_id", T.LongType()), T.StructField("shape", SHAPE)])

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("roadid", T.StringType()),
    T.StructField("matgps", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FIX = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("dev_ts", T.LongType()),
    T.StructField("gps_ts", T.LongType()),
    T.StructField("speed_kmh", T.DoubleType()),
])

# Leaves of a fix are read as text and cast afterwards, so quoted numbers decode too.
RAW_FIX_DDL = "lon STRING, lat STRING, DEVtimestamp STRING, GPStimestamp STRING, speed STRING"
RAW_LEG_DDL = f"lonlat ARRAY<STRUCT<{RAW_FIX_DDL}>>"

COST_KEY = ["intersection_id", "in_link", "out_link", "hour_of_day"]
TURN_COSTS = T.StructType([
    T.StructField("intersection_id", T.LongType()),
    T.StructField("in_link", T.LongType()),
    T.StructField("out_link", T.LongType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("cost_s", T.DoubleType()),
])

PASSAGE_TABLE = T.StructType([
    T.StructField("intersection_id", T.LongType()),
    T.StructField("in_link", T.LongType()),
    T.StructField("out_link", T.LongType()),
    T.StructField("gps_ts", T.LongType()),
    T.StructField("cost_s", T.DoubleType()),
])

TRACK_GROUP = T.StructType([T.StructField(n, T.StringType()) for n in
                            ["lonlat", "kicattime", "speed", "hdop", "direction", "altitude", "road_id"]])
TRAVEL_GROUP = T.StructType([T.StructField(n, T.StringType()) for n in
                             ["name", "distance", "time", "avg_speed", "max_speed", "up_speed",
                              "brake_times", "nost", "noa"]])
ORIGINAL_GROUP = T.StructType([T.StructField("route_id", T.StringType())])

ARCHIVE_KEY = ["day_hour", "year", "lonlat", "ternimated", "route_id"]
ARCHIVE_GROUPS = {"track": TRACK_GROUP, "travel": TRAVEL_GROUP, "original": ORIGINAL_GROUP}
TRAVEL_ARCHIVE = T.StructType(
    [T.StructField(k, T.StringType()) for k in ARCHIVE_KEY]
    + [T.StructField(g, s) for g, s in ARCHIVE_GROUPS.items()]
)

TRAFFIC_GROUP = T.StructType([T.StructField(n, T.StringType()) for n in
                              ["cf1", "cf2", "cf3", "cf4", "track_time", "road_id"]])
TRAFFIC_KEY = ["road_id", "traffic_time"]
TRAFFIC_READINGS = T.StructType([
    T.StructField("road_id", T.StringType()),
    T.StructField("traffic_time", T.StringType()),
    T.StructField("traffic", TRAFFIC_GROUP),
])
TRAFFIC_TABLE = T.StructType([
    T.StructField("road_id", T.StringType()),
    T.StructField("traffic_time", T.StringType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("travel_s", T.DoubleType()),
    T.StructField("probes", T.IntegerType()),
    T.StructField("measured_at", T.TimestampNTZType()),
])

INPUTS = {
    "road_links": ROAD_LINKS,
    "crossing_lines": CROSSING_LINES,
    "trips": TRIPS,
    "turn_costs": TURN_COSTS,
    "travel_archive": TRAVEL_ARCHIVE,
    "traffic_readings": TRAFFIC_READINGS,
}
