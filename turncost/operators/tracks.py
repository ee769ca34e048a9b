"""Map-matched trip tracks: decode (T1), filter (P2), match to movements (J1), pick fixes.

``matgps`` is a JSON object keyed by link id text; each value is ``{"lonlat": [fix,...]}``
or a string holding such an object. Decoding is a single projection: the document is
parsed once, straight into typed fixes, and repeated keys keep their first value. Only a
document that doesn't fit these types is parsed leniently, link by link: its leaves are read
as text and cast with ``try_cast``, so bad leaves become NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost import schemas
from turncost.plans.sizing import fits_broadcast

TRACK_TYPE = ("array<struct<link_id:bigint,fixes:array<struct<lon:double,lat:double,"
              "dev_ts:bigint,gps_ts:bigint,speed_kmh:double>>>>")

# A track as most documents hold it. Spark fills the last field where a value doesn't fit.
PLAIN_TRACK_DDL = ("tracks ARRAY<MAP<STRING, STRUCT<lonlat: ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE, "
                   "DEVtimestamp: BIGINT, GPStimestamp: BIGINT, speed: DOUBLE>>>>>, misfit STRING")
# A JSON value that is a number in quotes, written as JSON would write the bare number.
QUOTED_NUMBER = r':"(-?[1-9][0-9]*(?:\.[0-9]+)?|-?0\.[0-9]+|0)"'


def _typed_fix(f: Column) -> Column:
    return F.struct(
        F.trim(f["lon"]).try_cast("double").alias("lon"),
        F.trim(f["lat"]).try_cast("double").alias("lat"),
        F.trim(f["DEVtimestamp"]).try_cast("bigint").alias("dev_ts"),
        F.trim(f["GPStimestamp"]).try_cast("bigint").alias("gps_ts"),
        F.trim(f["speed"]).try_cast("double").alias("speed_kmh"),
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _link_id(entry: Column) -> Column:
    return F.trim(entry["key"]).try_cast("bigint").alias("link_id")


def _first_of_each_link(legs: Column) -> Column:
    """``legs`` without those that have no link id or one that an earlier leg has."""
    return _once(legs, lambda all_legs: F.filter(
        all_legs, lambda leg, i: F.array_position(all_legs["link_id"], leg["link_id"]) == i + 1))


def track_expr(matgps: Column) -> Column:
    """array<struct<link_id, fixes>> in document order; first value wins for a repeated key.

    NULL for NULL or invalid JSON; keys that are not integer link ids are dropped.
    """
    bare = F.when(matgps.contains(':"'), F.regexp_replace(matgps, QUOTED_NUMBER, ":$1")).otherwise(matgps)
    parsed = F.from_json(F.concat(F.lit('{"tracks":['), bare, F.lit("]}")), PLAIN_TRACK_DDL,
                         {"columnNameOfCorruptRecord": "misfit"})

    def typed(doc: Column) -> Column:
        legs = F.transform(F.map_entries(F.get(doc["tracks"], F.lit(0))),
                           lambda e: F.struct(_link_id(e), e["value"]["lonlat"].alias("fixes")))
        plain = doc["misfit"].isNull() & (F.size(doc["tracks"]) == 1)
        return F.when(plain, _first_of_each_link(legs).cast(TRACK_TYPE)).otherwise(_lenient_track(matgps))

    return _once(parsed, typed)


def _lenient_track(matgps: Column) -> Column:
    """``track_expr`` for any document, at several times the cost: every value is read as text first."""
    # In an array, text after the object is either invalid or a second element.
    listed = F.from_json(F.concat(F.lit("["), matgps, F.lit("]")), "array<map<string,string>>")
    entries = _once(listed, lambda tracks: F.when(F.size(tracks) == 1, F.map_entries(F.get(tracks, F.lit(0)))))
    firsts = _first_of_each_link(F.transform(entries, lambda e: F.struct(_link_id(e), e["value"].alias("value"))))
    legs = F.transform(firsts, lambda leg: F.struct(
        leg["link_id"].alias("link_id"),
        F.transform(F.from_json(leg["value"], schemas.RAW_LEG_DDL)["lonlat"], _typed_fix).alias("fixes"),
    ))
    return legs.cast(TRACK_TYPE)


def decode_tracks(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trips with a typed ``track`` column replacing the JSON text."""
    keep = keep if keep is not None else [c for c in trips.columns if c != "matgps"]
    return trips.select(*keep, track_expr(F.col("matgps")).alias("track"))


def track_fixes(trips: DataFrame) -> DataFrame:
    """One row per trips row, integer link key and fix: trip_id, link_id, pos, fix fields.

    ``pos`` is the 1-based position in the link's fix array; empty arrays give no rows.
    """
    legs = (decode_tracks(trips, ["trip_id"]).select("trip_id", F.explode_outer("track").alias("leg"))
            .where(F.col("leg").isNotNull()))
    return legs.select(
        "trip_id", F.col("leg.link_id").alias("link_id"),
        F.posexplode("leg.fixes").alias("p", "fix"),
    ).select("trip_id", "link_id", (F.col("p") + 1).cast("int").alias("pos"), "fix.lon", "fix.lat",
             "fix.dev_ts", "fix.gps_ts", "fix.speed_kmh")


def trips_mentioning(trips: DataFrame, a, b) -> DataFrame:
    """Trips whose ``roadid`` text contains both link ids as substrings, either order.

    This is the warehouse's historical filter; note that 101 also matches 1012.
    """
    ta, tb = str(a), str(b)
    return trips.where(F.col("roadid").contains(ta) & F.col("roadid").contains(tb))


def _leg_ends(track: Column) -> Column:
    return F.transform(track, lambda leg: F.struct(
        leg["link_id"].alias("link_id"),
        F.try_element_at(leg["fixes"], F.lit(1)).alias("first_fix"),
        F.try_element_at(leg["fixes"], F.lit(-1)).alias("last_fix"),
    ))


def trip_ends(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each trips row reduced to ``ends``: one (link, first fix, last fix) per track key.

    This is the only place the JSON is decoded for matching. The result is far smaller
    than the raw track and can be materialised once and shared (matching, quarantine).
    Also carries ``no_track`` (matgps NULL) and ``no_roadid`` (roadid NULL).
    """
    keep = keep if keep is not None else ["trip_id"]
    return trips.select(*keep, F.col("matgps").isNull().alias("no_track"), F.col("roadid").isNull().alias("no_roadid"),
                        _leg_ends(track_expr(F.col("matgps"))).alias("ends"))


def match_ends(ends: DataFrame, moves: DataFrame, keep: list[str] | None = None,
               broadcast_moves: bool = False) -> DataFrame:
    """``match_movements`` over the output of ``trip_ends``."""
    keep = keep if keep is not None else ["trip_id"]
    if not broadcast_moves:
        # Pairs of link ids can be broadcast long after whole movements can't. What is shuffled then
        # is one small row per turn, not a copy of the whole trip for each of its links.
        turns = moves.select("in_link", "out_link").distinct()
        if fits_broadcast(turns):
            made = match_ends(ends, turns, keep, broadcast_moves=True).join(moves, ["in_link", "out_link"])
            return made.select(*keep, "in_link", *(c for c in moves.columns if c != "in_link"), "entry_fix", "exit_fix")
    # explode_outer plus a filter on the generated column: a filter on ``ends`` itself
    # (explicit, or the one Spark infers for explode) would be pushed below the scan-side
    # exchange and repeat the whole decode there.
    legs = ends.select(*keep, "ends", F.explode_outer("ends").alias("leg")).where(F.col("leg").isNotNull())
    legs = legs.select(*keep, "ends", F.col("leg.link_id").alias("in_link"), F.col("leg.last_fix").alias("entry_fix"))
    right = F.broadcast(moves) if broadcast_moves else moves
    # The exit leg is generated too: Spark can't move filters on what is computed from it into the
    # join, where they would be evaluated for every movement of the link, or below the decode.
    place = F.array_position("ends.link_id", F.col("out_link")).cast("int")
    exits = F.when(place > 0, F.slice("ends", place, 1))
    move_cols = [c for c in moves.columns if c != "in_link"]
    j = legs.join(right, "in_link").select(*keep, "in_link", *move_cols, "entry_fix", F.explode_outer(exits).alias("_exit"))
    return j.where(F.col("_exit").isNotNull()).select(
        *keep, "in_link", *move_cols, "entry_fix", F.col("_exit.first_fix").alias("exit_fix"))


def match_movements(trips: DataFrame, moves: DataFrame, keep: list[str] | None = None,
                    broadcast_moves: bool = False) -> DataFrame:
    """Pair each movement with every trips row having both its links as track keys.

    Each trip is reduced to one (link, first fix, last fix) entry per key, exploded once
    and equi-joined to movements on the entry link; the exit link is then looked up in
    the trip's own reduced array, so no trip id or second shuffle is needed. Returns the
    ``keep`` trip columns, all movement columns, ``entry_fix`` (last fix on in_link) and
    ``exit_fix`` (first fix on out_link). Repeated trips rows give repeated rows.
    """
    return match_ends(trip_ends(trips, keep), moves, keep, broadcast_moves)


def entry_exit_columns() -> list[Column]:
    """Flat entry and exit fix columns of ``match_movements`` output."""
    cols = []
    for side, c in (("in", "entry_fix"), ("out", "exit_fix")):
        for f in ("lon", "lat", "dev_ts", "gps_ts", "speed_kmh"):
            cols.append(F.col(f"{c}.{f}").alias(f"{side}_{f}"))
    return cols
