"""Crossing definitions: parse text lines (S1) and derive movements.

A crossing line is ``<intersection id>-><signal>-><link> <link> ...`` where each
``<link>`` is ``<link id>:<lon>,<lat>;<lon>,<lat>;...``. The first link enters
the intersection and the last leaves it. Parsing is one narrow projection with
higher-order functions, so it scales with the number of lines and never fails on
a bad line: bad lines keep a ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost import schemas
from turncost.functions.settle import settled
from turncost.operators.quality import latest_delivery

_INT_RX = r"^[0-9]+$"


def _vertex_ok(v: Column) -> Column:
    xy = F.split(v, ",")
    return (F.size(xy) == 2) & F.forall(xy, lambda s: s.rlike(r"^\s*\S+\s*$") & s.try_cast("double").isNotNull()
                                        & ~F.isnan(s.try_cast("double")))


def _link_ok(tok: Column) -> Column:
    parts = F.split(tok, ":")
    verts = F.split(F.try_element_at(parts, F.lit(2)), ";")
    return ((F.size(parts) == 2)
            & F.try_element_at(parts, F.lit(1)).rlike(_INT_RX)
            & F.try_element_at(parts, F.lit(1)).try_cast("bigint").isNotNull()
            & (F.size(verts) >= 2)
            & F.forall(verts, _vertex_ok))


def _link_struct(tok: Column) -> Column:
    parts = F.split(tok, ":")
    verts = F.split(F.try_element_at(parts, F.lit(2)), ";")
    return F.struct(
        F.try_element_at(parts, F.lit(1)).try_cast("bigint").alias("link_id"),
        F.transform(verts, lambda v: F.struct(
            F.try_element_at(F.split(v, ","), F.lit(1)).try_cast("double").alias("lon"),
            F.try_element_at(F.split(v, ","), F.lit(2)).try_cast("double").alias("lat"),
        )).alias("shape"),
    )


def parse_crossings(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per input line: raw, intersection_id, signal, links, reject_reason.

    Trailing blanks and carriage returns are stripped first. A line is good when
    the id and every link id are integers, every coordinate is a number, and it
    has at least two links of at least two vertices each.
    """
    raw = F.col(column)
    s = F.regexp_replace(raw, r"[\s]+$", "")
    fields = F.col("_fields")
    id_txt = F.try_element_at(fields, F.lit(1))
    signal = F.try_element_at(fields, F.lit(2))
    links_txt = F.try_element_at(fields, F.lit(3))
    toks = F.split(links_txt, " ")
    iid = F.when(id_txt.rlike(_INT_RX), id_txt.try_cast("bigint"))
    reason = (F.when(F.col("_line").isNull() | (F.col("_line") == ""), F.lit("blank"))
              .when(F.size(fields) < 3, F.lit("missing field"))
              .when(iid.isNull(), F.lit("bad id"))
              .when(F.size(fields) > 3, F.lit("bad link"))
              .when(F.size(toks) < 2, F.lit("bad link"))
              .when(~F.forall(toks, _link_ok), F.lit("bad link")))
    out = settled(lines.select(raw.alias("raw"), s.alias("_line")), **{"_fields": F.split("_line", "->")})
    out = settled(out, reject_reason=reason, _iid=iid, _signal=signal, _toks=toks, _nf=F.size(fields))
    good = F.col("reject_reason").isNull()
    return out.select(
        "raw",
        F.col("_iid").alias("intersection_id"),
        F.when(F.col("_nf") >= 3, F.col("_signal")).alias("signal"),
        F.when(good, F.transform("_toks", _link_struct)).cast(
            "array<struct<link_id:bigint,shape:array<struct<lon:double,lat:double>>>>").alias("links"),
        "reject_reason",
    )


def good_crossings(crossings: DataFrame) -> DataFrame:
    return crossings.where(F.col("reject_reason").isNull())


def movements(crossings: DataFrame) -> DataFrame:
    """Distinct movements of the good lines of ``parse_crossings``.

    in_link is the first link with its last vertex as anchor; out_link the last link
    with its first vertex as anchor; inner links are ignored. Repeated lines give one
    row per (intersection_id, in_link, out_link).
    """
    first = F.try_element_at("links", F.lit(1))
    last = F.try_element_at("links", F.lit(-1))
    in_anchor = F.try_element_at(first["shape"], F.lit(-1))
    out_anchor = F.try_element_at(last["shape"], F.lit(1))
    m = good_crossings(crossings).select(
        "intersection_id",
        first["link_id"].alias("in_link"), in_anchor["lon"].alias("in_lon"), in_anchor["lat"].alias("in_lat"),
        last["link_id"].alias("out_link"), out_anchor["lon"].alias("out_lon"), out_anchor["lat"].alias("out_lat"),
    )
    # One anchor per key even if two lines of one movement disagree on coordinates.
    return (m.groupBy("intersection_id", "in_link", "out_link")
            .agg(F.min(F.struct("in_lon", "in_lat", "out_lon", "out_lat")).alias("a"))
            .select("intersection_id", "in_link", "a.in_lon", "a.in_lat", "out_link", "a.out_lon", "a.out_lat"))


def driven_turns(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Turns between successive links of the network that meet: ``in_link``, ``out_link``, ``node_id``, ``trips_n``.

    Each distinct trip counts once for a turn, however often it makes it.
    """
    latest = latest_delivery(trips.select("trip_id", "loaded_at", "roadid"), ["roadid"]).where("roadid is not null")
    ids = F.transform(F.split("roadid", ","), lambda text: F.trim(text).try_cast("bigint"))
    turns = latest.select(ids.alias("ids")).select(F.explode(_successive(F.col("ids"))).alias("turn"))
    counted = turns.groupBy("turn.in_link", "turn.out_link").agg(F.count(F.lit(1)).alias("trips_n"))
    arriving = links.select(F.col("link_id").alias("in_link"), F.col("to_node").alias("node_id"))
    leaving = links.select(F.col("link_id").alias("out_link"), F.col("from_node").alias("node_id"))
    return counted.join(arriving, "in_link").join(leaving, ["out_link", "node_id"]).select("in_link", "out_link", "node_id", "trips_n")


def _successive(ids: Column) -> Column:
    """The distinct pairs of neighbours in an array of link ids."""
    pairs = F.transform(ids, lambda link, i: F.struct(F.get(ids, i - 1).alias("in_link"), link.alias("out_link")))
    return F.array_distinct(F.slice(pairs, 2, F.greatest(F.size(ids) - 1, F.lit(0))))


def undefined_turns(crossings: DataFrame, trips: DataFrame, links: DataFrame) -> DataFrame:
    """``driven_turns`` that no good crossing line defines, with the intersection they probably belong to.

    A line defines the turns between its successive links and the one from its first to its
    last. ``intersection_id`` is the smallest id among lines that enter at the turn's node.
    """
    lines = good_crossings(crossings).select("intersection_id", F.col("links.link_id").alias("ids"))
    whole = F.array(F.struct(F.get("ids", F.lit(0)).alias("in_link"), F.try_element_at("ids", F.lit(-1)).alias("out_link")))
    defined = lines.select(F.explode(F.array_union(_successive(F.col("ids")), whole)).alias("turn")).select("turn.*").distinct()
    entered = (lines.select("intersection_id", F.get("ids", F.lit(0)).alias("link_id")).join(links, "link_id")
               .groupBy(F.col("to_node").alias("node_id")).agg(F.min("intersection_id").alias("intersection_id")))
    return driven_turns(trips, links).join(defined, ["in_link", "out_link"], "left_anti").join(entered, "node_id", "left").select(
        "in_link", "out_link", "node_id", "trips_n", "intersection_id")


def movement_signals(crossings: DataFrame) -> DataFrame:
    """Whether each movement has lights: ``signal`` '1' if any of its good lines says so, else '0'; others are left out."""
    signal = F.trim("signal")
    return good_crossings(crossings).where(signal.isin("0", "1")).groupBy(
        "intersection_id", F.get("links", F.lit(0))["link_id"].alias("in_link"),
        F.try_element_at("links", F.lit(-1))["link_id"].alias("out_link")).agg(F.max(signal).alias("signal"))


def read_crossings(spark, path: str) -> DataFrame:
    """Load a folder of crossing text files (S1) and parse them."""
    return parse_crossings(spark.read.text(path), "value")


MOVEMENT_COLUMNS = ["intersection_id", "in_link", "in_lon", "in_lat", "out_link", "out_lon", "out_lat"]
CROSSING_LINK_TYPE = schemas.CROSSING_LINK
# Field order of an exported movement line.
MOVEMENT_ORDER = ["in_link", "in_lon", "in_lat", "out_link", "out_lon", "out_lat", "intersection_id"]
