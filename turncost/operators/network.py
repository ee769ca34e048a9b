"""Road-network operators: signed offsets along directed links (G2) and movement gates.

The network walk is a bounded loop of frontier joins, one per hop. Each frontier
is checkpointed to the shared checkpoint folder, which cuts lineage and survives
lost executors; the loop runs at most ``max_hops`` times whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost.functions.geo import (flat_segment, half_chord_square, haversine_m, part_way, running_sum, segment_lengths,
                                    segment_numbers, share_along)
from turncost.functions.settle import settled
from turncost.plans.sizing import broadcast_if_small, fits_broadcast
from turncost.session import checkpoint_root


def _locate(frontier: DataFrame) -> DataFrame:
    """``frontier`` with the segment of ``pts``, from 1, on which ``remaining`` metres end (``_idx``), and its lengths."""
    ev = settled(frontier, _seg=segment_lengths(F.col("pts")))
    ev = settled(ev, _cum=running_sum(F.col("_seg")))
    idx = F.array_position(F.transform("_cum", lambda c: c >= F.col("remaining")), F.lit(True)).cast("int")
    return settled(ev, _idx=idx, _total=F.coalesce(F.try_element_at("_cum", F.lit(-1)), F.lit(0.0)))


def _interpolate(pts: str, seg: str, cum: str, idx: str, remaining: str) -> Column:
    i = F.col(idx)
    before = F.when(i == 1, F.lit(0.0)).otherwise(F.try_element_at(F.col(cum), F.greatest(i - 1, F.lit(1))))
    length = F.try_element_at(F.col(seg), i)
    f = F.when(length > 0, (F.col(remaining) - before) / length).otherwise(F.lit(0.0))
    a = F.try_element_at(F.col(pts), i)
    b = F.try_element_at(F.col(pts), i + 1)
    return F.struct((a["lon"] + f * (b["lon"] - a["lon"])).alias("lon"),
                    (a["lat"] + f * (b["lat"] - a["lat"])).alias("lat"))


def _onward(net: DataFrame) -> DataFrame:
    """Every link as the next one of a walk downstream (``c_dir`` 1) and upstream (-1)."""
    fwd = net.select(F.lit(1).alias("c_dir"), F.col("link_id").alias("c_link"), F.col("from_node").alias("c_near"),
                     F.col("to_node").alias("c_far"), F.col("shape").alias("c_pts"))
    back = net.select(F.lit(-1).alias("c_dir"), F.col("link_id").alias("c_link"), F.col("to_node").alias("c_near"),
                      F.col("from_node").alias("c_far"), F.reverse("shape").alias("c_pts"))
    return broadcast_if_small(fwd.unionByName(back))


def offset_along_network(links: DataFrame, distance_m: float, max_hops: int = 16,
                         start_links: DataFrame | None = None) -> DataFrame:
    """Every path from a link's start (s > 0) or end (s < 0) that goes |s| metres along the roads.

    For s > 0 the walk starts at the link's first vertex and continues downstream through
    links whose ``from_node`` is the current node; for s < 0 it starts at the last vertex and
    goes upstream through links whose ``to_node`` is the current node. Every branch is
    followed and no node is visited twice. Returns start_link, distance_m, path, link_id,
    lon, lat, reached; a dead end or the hop limit gives the last vertex with reached false.
    ``start_links`` (one column of link ids) restricts the starting links.
    """
    if distance_m == 0:
        raise ValueError("distance_m must be non-zero")
    ids = links.select("link_id") if start_links is None else \
        start_links.select(F.col(start_links.columns[0]).alias("link_id"))
    return offsets_from(links, ids.distinct().withColumn("distance_m", F.lit(float(distance_m))), max_hops)


def offsets_from(links: DataFrame, starts: DataFrame, max_hops: int = 16, keep_distance: bool = False) -> DataFrame:
    """``offset_along_network`` for many (link_id, distance_m) starts at once, in one hop loop.

    Each frontier row carries its own direction, so upstream and downstream walks share
    every join and checkpoint. ``distance_m`` is returned as an integer unless
    ``keep_distance`` asks for the double as given.
    """
    checkpoint_root(links.sparkSession)
    net = links.select("link_id", "from_node", "to_node", "shape")
    down = F.col("distance_m") > 0
    first = starts.where(F.col("distance_m") != 0).join(net, "link_id")
    frontier = first.select(
        F.col("link_id").alias("start_link"), F.col("distance_m").cast("double").alias("distance_m"),
        F.when(down, F.lit(1)).otherwise(F.lit(-1)).alias("dir"),
        F.array("link_id").alias("path"),
        F.when(down, F.array("from_node", "to_node")).otherwise(F.array("to_node", "from_node")).alias("visited"),
        "link_id",
        F.when(down, F.col("shape")).otherwise(F.reverse("shape")).alias("pts"),
        F.when(down, F.col("to_node")).otherwise(F.col("from_node")).alias("node"),
        F.abs(F.col("distance_m")).cast("double").alias("remaining"),
    ).checkpoint(eager=True)
    candidates = _onward(net)
    out_cols = ["start_link", "distance_m", "path", "link_id", "lon", "lat", "reached"]
    finished: list[DataFrame] = []
    for hop in range(1, max_hops + 1):
        ev = _locate(frontier)
        done = ev.where(F.col("_idx") > 0).withColumn(
            "_p", _interpolate("pts", "_seg", "_cum", "_idx", "remaining"))
        finished.append(done.select("start_link", "distance_m", "path", "link_id", "_p.lon", "_p.lat",
                                    F.lit(True).alias("reached")))
        rest = ev.where(F.coalesce(F.col("_idx"), F.lit(0)) == 0).withColumn(
            "remaining", F.col("remaining") - F.col("_total"))
        last_vertex = F.try_element_at(F.col("pts"), F.lit(-1))
        stop_cols = ["start_link", "distance_m", "path", "link_id", last_vertex["lon"].alias("lon"),
                     last_vertex["lat"].alias("lat"), F.lit(False).alias("reached")]
        if hop == max_hops:
            finished.append(rest.select(*stop_cols))
            break
        step = rest.join(candidates, (rest["dir"] == candidates["c_dir"]) & (rest["node"] == candidates["c_near"])
                         & ~F.array_contains(rest["visited"], candidates["c_far"]), "left")
        finished.append(step.where(F.col("c_link").isNull()).select(*stop_cols))
        frontier = step.where(F.col("c_link").isNotNull()).select(
            "start_link", "distance_m", "dir",
            F.concat("path", F.array("c_link")).alias("path"),
            F.concat("visited", F.array("c_far")).alias("visited"),
            F.col("c_link").alias("link_id"),
            F.col("c_pts").alias("pts"),
            F.col("c_far").alias("node"),
            "remaining",
        ).checkpoint(eager=True)
        if frontier.isEmpty():
            break
    result = finished[0]
    for f in finished[1:]:
        result = result.unionByName(f)
    dist = F.col("distance_m") if keep_distance else F.col("distance_m").cast("int")
    return result.select("start_link", dist.alias("distance_m"), *out_cols[2:])


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0.0), lambda total, x: total + x)


def ways_beyond(links: DataFrame, starts: DataFrame, limit_m: float, max_hops: int = 16) -> DataFrame:
    """The ways over each start link and on from both its ends, as far as ``limit_m`` metres past that end.

    One row per start link, direction (``dir`` 1 downstream, -1 upstream) and way: ``path``
    with the start link first, its last link ``link_id`` with vertices ``pts`` in walking
    order, and the metres past the start link at which that link begins and ends, ``enter_m``
    and ``leave_m``; the start link itself ends at 0. Where a way ends early, at a dead end or the hop limit, another row with
    ``open`` false covers all metres from there on. No way visits a node twice.
    """
    checkpoint_root(links.sparkSession)
    net = links.select("link_id", "from_node", "to_node", "shape")
    candidates = _onward(net)
    ends = starts.select("link_id").distinct().join(net, "link_id")
    columns = ["start_link", "dir", "path", "link_id", "pts", "enter_m", "leave_m"]

    def from_end(direction: int, node: str, pts: Column) -> DataFrame:
        return ends.select(F.col("link_id").alias("start_link"), F.lit(direction).alias("dir"), F.array("link_id").alias("path"),
                           "link_id", pts.alias("pts"), (-_total(segment_lengths(pts))).alias("enter_m"), F.lit(0.0).alias("leave_m"),
                           F.col(node).alias("node"), F.array("from_node", "to_node").alias("visited"))

    frontier = from_end(1, "to_node", F.col("shape")).unionByName(from_end(-1, "from_node", F.reverse("shape")))
    frontier = frontier.checkpoint(eager=True)
    found = [frontier.select(*columns, F.lit(True).alias("open"))]
    for hop in range(1, max_hops + 1):
        short = frontier.where(F.col("leave_m") < limit_m)
        step = short.join(candidates, (short["dir"] == candidates["c_dir"]) & (short["node"] == candidates["c_near"])
                          & ~F.array_contains(short["visited"], candidates["c_far"]) & F.lit(hop < max_hops), "left")
        found.append(step.where(F.col("c_link").isNull()).withColumns(
            {"enter_m": F.col("leave_m"), "leave_m": F.lit(float("inf"))}).select(*columns, F.lit(False).alias("open")))
        frontier = step.where(F.col("c_link").isNotNull()).select(
            "start_link", "dir", F.concat("path", F.array("c_link")).alias("path"), F.col("c_link").alias("link_id"),
            F.col("c_pts").alias("pts"), F.col("leave_m").alias("enter_m"),
            (F.col("leave_m") + _total(segment_lengths(F.col("c_pts")))).alias("leave_m"), F.col("c_far").alias("node"),
            F.concat("visited", F.array("c_far")).alias("visited")).checkpoint(eager=True)
        if frontier.isEmpty():
            break
        found.append(frontier.select(*columns, F.lit(True).alias("open")))
    ways = found[0]
    for more in found[1:]:
        ways = ways.unionByName(more)
    return ways


def offsets_from_points(links: DataFrame, points: DataFrame, distances_m: tuple[float, ...] = (-50.0, 50.0),
                        max_hops: int = 16) -> DataFrame:
    """Every path that goes a signed distance along the roads from points on or beside links.

    ``points`` has ``link_id``, ``lon`` and ``lat``. Each distinct point starts at the nearest
    place on its link (of equally near ones, the first in driving order); points whose link is
    missing give no rows. The rules and results are those of ``offset_along_network``, measured
    from that place. The roads are walked once per link, and all points on it share the walk.
    """
    # Whatever depends on a road alone is worked out once for each road, not for each point.
    roads = links.select(F.col("link_id").alias("start_link"), "shape", segment_lengths(F.col("shape")).alias("lengths"))
    segments = F.transform(segment_numbers(F.col("shape")), lambda i: F.struct(
        i.alias("i"), _total(F.slice("lengths", 1, i - 1)).alias("before_m"), *flat_segment(F.get("shape", i - 1), F.get("shape", i))))
    roads = broadcast_if_small(roads.select(
        "start_link", _total(F.col("lengths")).alias("length_m"), segments.alias("segments")).checkpoint(eager=True))
    ways = ways_beyond(links, links.select("link_id"), max(abs(d) for d in distances_m), max_hops)
    ways = settled(ways.withColumnRenamed("start_link", "way_start"), lengths=segment_lengths(F.col("pts")))
    ways = ways.withColumn("ends_m", running_sum(F.col("lengths"))).drop("lengths")
    # Each way comes with the distances that may end on it, so that a point meets the ways in one row, whatever the distances.
    ways = ways.select("*", F.explode(F.array(*[F.lit(float(d)) for d in distances_m])).alias("distance_m")).where(
        (F.signum("distance_m") == F.col("dir")) & (F.col("enter_m") < F.abs("distance_m")))
    ways = broadcast_if_small(ways.checkpoint(eager=True))

    starts = points.select(F.col("link_id").alias("start_link"), F.col("lon").alias("start_lon"),
                           F.col("lat").alias("start_lat")).distinct().join(roads, "start_link")
    # The nearest segment is chosen within the row: a row for each segment would have to be sorted by point.
    lon, lat = F.col("start_lon"), F.col("start_lat")
    off = F.zip_with("segments", F.transform("segments", lambda s: share_along(lon, lat, s)), lambda s, share: F.struct(
        half_chord_square(lon, lat, *part_way(s["a"], s["b"], share)).alias("off"), s["i"].alias("i"), share.alias("share"), s.alias("s")))
    starts = settled(starts, nearest=F.array_min(off))
    a, b = F.col("nearest.s.a"), F.col("nearest.s.b")
    along_m = F.when(F.col("nearest.off").isNotNull(), F.col("nearest.s.before_m") + haversine_m(
        a["lon"], a["lat"], *part_way(a, b, F.col("nearest.share")), None))
    starts = starts.select("start_link", "start_lon", "start_lat", "length_m", F.coalesce(along_m, F.lit(0.0)).alias("along_m"))
    beyond_m = F.abs("distance_m") - F.when(F.col("distance_m") > 0, F.col("length_m") - F.col("along_m")).otherwise(F.col("along_m"))
    there = starts.join(ways, (F.col("start_link") == F.col("way_start")) & (beyond_m > F.col("enter_m")) & (beyond_m <= F.col("leave_m")))

    rest_m = beyond_m - F.col("enter_m")
    # Rounding must not carry a place past the last segment.
    segment = F.least(F.size(F.filter("ends_m", lambda end: end < rest_m)), F.size("ends_m") - 1)
    there = there.withColumn("rest_m", rest_m).withColumn("segment", segment)
    a, b = F.get("pts", F.col("segment")), F.get("pts", F.col("segment") + 1)
    begin_m = F.coalesce(F.get("ends_m", F.col("segment") - 1), F.lit(0.0))
    part = F.least((F.col("rest_m") - begin_m) / (F.get("ends_m", F.col("segment")) - begin_m), F.lit(1.0))
    last = F.try_element_at("pts", F.lit(-1))
    return there.select(
        "start_link", "start_lon", "start_lat", F.col("distance_m").cast("int").alias("distance_m"), "path", "link_id",
        *(F.when(F.col("open"), a[c] + part * (b[c] - a[c])).otherwise(last[c]).alias(c) for c in ("lon", "lat")),
        F.col("open").alias("reached"))


def best_gate(offsets: DataFrame) -> DataFrame:
    """Per start link and distance, the reached point of the path whose link-id list sorts first."""
    return (offsets.where("reached")
            .groupBy("start_link", "distance_m")
            .agg(F.min_by(F.struct("lon", "lat"), F.col("path")).alias("gate")))


def with_gates(moves: DataFrame, links: DataFrame, gate_m: float = 50.0, max_hops: int = 16) -> DataFrame:
    """Movements with ``in_gate`` (gate_m upstream of the entry) and ``out_gate`` (downstream of the exit).

    One walk serves every distinct entry link (upstream) and exit link (downstream),
    not every trip. A gate is NULL when no path reaches the distance or the link is
    missing from the network.
    """
    starts = (moves.select(F.col("in_link").alias("link_id"), F.lit(-float(gate_m)).alias("distance_m"))
              .unionByName(moves.select(F.col("out_link").alias("link_id"), F.lit(float(gate_m)).alias("distance_m")))
              .distinct())
    gates = best_gate(offsets_from(links, starts, max_hops, keep_distance=True)).checkpoint(eager=True)
    g_in = gates.where(F.col("distance_m") < 0).select(F.col("start_link").alias("in_link"),
                                                        F.col("gate").alias("in_gate"))
    g_out = gates.where(F.col("distance_m") > 0).select(F.col("start_link").alias("out_link"),
                                                         F.col("gate").alias("out_gate"))
    small = fits_broadcast(gates)
    pick = F.broadcast if small else (lambda d: d)
    return moves.join(pick(g_in), "in_link", "left").join(pick(g_out), "out_link", "left")


def movement_gates(moves: DataFrame, links: DataFrame, gate_m: float = 50.0) -> DataFrame:
    """Flat per-movement gate coordinates."""
    return with_gates(moves, links, gate_m).select(
        "intersection_id", "in_link", "out_link",
        F.col("in_gate.lon").alias("in_gate_lon"), F.col("in_gate.lat").alias("in_gate_lat"),
        F.col("out_gate.lon").alias("out_gate_lon"), F.col("out_gate.lat").alias("out_gate_lat"))
