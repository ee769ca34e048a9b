"""Walks from points on links, and detours, against plain Python."""

import contextlib
import datetime as dt
import heapq
import io
import math

import pytest

from tests import brute
from tests.test_network import LINKS, _plain
from turncost import schemas
from turncost.operators.detours import trip_detours
from turncost.operators.network import offset_along_network, offsets_from_points
from turncost.plans import jobs


def place_on(shape, lon, lat):
    """Metres from the start of a shape to its place nearest to a point, and the shape's length."""
    best, before = None, 0.0
    for a, b in zip(shape, shape[1:]):
        k = math.cos(math.radians(a["lat"]))
        dx, dy = (b["lon"] - a["lon"]) * k, b["lat"] - a["lat"]
        square = dx * dx + dy * dy
        t = ((lon - a["lon"]) * k * dx + (lat - a["lat"]) * dy) / square if square else 0.0
        t = min(max(t, 0.0), 1.0)
        x, y = a["lon"] + t * (b["lon"] - a["lon"]), a["lat"] + t * (b["lat"] - a["lat"])
        off = brute.hav(lon, lat, x, y, None)
        if best is None or off < best[0]:
            best = off, before + brute.hav(a["lon"], a["lat"], x, y, None)
        before += brute.hav(a["lon"], a["lat"], b["lon"], b["lat"], None)
    return best[1], before


def walked(links, point, distance):
    """The walk from a point is the walk from its link's end, longer by the stretch behind the point."""
    link, lon, lat = point
    along, length = place_on(next(r["shape"] for r in links if r["link_id"] == link), lon, lat)
    behind = along if distance > 0 else length - along
    far = math.copysign(abs(distance) + behind, distance)
    return {tuple(path): (to, x, y, reached) for path, to, x, y, reached in brute.offsets(links, link, far)}


def check_points(spark, links_frame, links, points, distances):
    frame = spark.createDataFrame(points, "link_id bigint, lon double, lat double")
    got = {}
    for r in offsets_from_points(links_frame, frame, distances).collect():
        rows = got.setdefault((r.start_link, r.start_lon, r.start_lat, r.distance_m), {})
        assert tuple(r.path) not in rows
        rows[tuple(r.path)] = r.link_id, r.lon, r.lat, r.reached
    assert got.keys() == {(*p, d) for p in points for d in distances}
    for (*point, distance), rows in got.items():
        want = walked(links, point, distance)
        assert rows.keys() == want.keys()
        for path, (link, lon, lat, reached) in want.items():
            assert rows[path][0] == link and rows[path][3] == reached
            assert rows[path][1:3] == pytest.approx((lon, lat), abs=1e-9)


def test_points_on_a_small_network(spark):
    points = [(10, 0.0003, 0.0001), (10, 0.00095, 0.0), (11, 0.0012, -0.0001), (13, 0.0011, 0.0), (15, 0.0015, 0.0002), (16, -1.0, 0.0)]
    check_points(spark, spark.createDataFrame(LINKS, schemas.ROAD_LINKS), _plain(), points, (-50, 50, 150, -400))


def test_points_of_tracks(spark, sf0001):
    links = brute.rows(sf0001, "road_links")
    known = {r["link_id"] for r in links}
    points = {(link, f["lon"], f["lat"]) for t in brute.rows(sf0001, "trips") for link, fixes in brute.decode(t["matgps"]) or ()
              for f in fixes if link in known and f["lon"] is not None and f["lat"] is not None}
    check_points(spark, spark.read.parquet(f"{sf0001}/road_links.parquet"), links, sorted(points), (-50, 50))


def test_points_at_link_ends_give_the_walks_of_links(spark, sf0001):
    links = spark.read.parquet(f"{sf0001}/road_links.parquet")
    for distance, end in ((50, 0), (-50, -1)):
        points = links.selectExpr("link_id", f"element_at(shape, {end or 1}).lon lon", f"element_at(shape, {end or 1}).lat lat")
        rows = lambda df: sorted((r.start_link, r.path, r.link_id, round(r.lon, 8), round(r.lat, 8), r.reached) for r in df.collect())
        assert rows(offsets_from_points(links, points, (distance,))) == rows(offset_along_network(links, distance))


def plain_detours(links, trips, costs, kmh=30.0):
    """Driven and least seconds of each usable trip, by Dijkstra's search over links."""
    roads = {r["link_id"]: r for r in links}
    drive = {k: sum(brute.hav(a["lon"], a["lat"], b["lon"], b["lat"], None) for a, b in zip(r["shape"], r["shape"][1:])) * 3.6 / kmh
             for k, r in roads.items()}
    leaving, stored = {}, {}
    for r in links:
        leaving.setdefault(r["from_node"], []).append(r["link_id"])
    for c in costs:
        if c["cost_s"] is not None:
            stored.setdefault((c["in_link"], c["out_link"], c["hour_of_day"]), []).append(c["cost_s"])
    turn = {k: max(0.0, sum(v) / len(v) - 12.0) for k, v in stored.items()}
    latest = {}
    for t in trips:
        if t["trip_id"] not in latest or t["loaded_at"] > latest[t["trip_id"]]["loaded_at"]:
            latest[t["trip_id"]] = t

    def least(first, last, hour):
        heap, done = [(drive[first], first)], set()
        while heap:
            time, link = heapq.heappop(heap)
            if link == last:
                return time
            if link not in done:
                done.add(link)
                for after in leaving.get(roads[link]["to_node"], []):
                    heapq.heappush(heap, (time + drive[after] + turn.get((link, after, hour), 0.0), after))

    result = {}
    for t in latest.values():
        route = [int(x) if x.strip().isdigit() else None for x in t["roadid"].split(",")] if t["roadid"] is not None else [None]
        joined = all(x in roads for x in route) and all(roads[a]["to_node"] == roads[b]["from_node"] for a, b in zip(route, route[1:]))
        if joined:
            hour = t["start_time"].hour
            driven = sum(drive[x] for x in route) + sum(turn.get((a, b, hour), 0.0) for a, b in zip(route, route[1:]))
            result[t["trip_id"]] = driven, least(route[0], route[-1], hour)
    return result


def check_detours(spark, links, trips, costs, frames):
    want = plain_detours(links, trips, costs)
    got = {r.trip_id: r for r in trip_detours(*frames).collect()}
    assert got.keys() == want.keys()
    for trip, (driven, fastest) in want.items():
        r = got[trip]
        assert (r.driven_s, r.fastest_s) == pytest.approx((driven, fastest), abs=1e-6) and r.fastest_s <= r.driven_s
        assert r.ratio == (pytest.approx(driven / fastest) if fastest else None)
    return got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_detours_match_dijkstra(spark, request, which):
    folder = request.getfixturevalue(which)
    names = "road_links", "trips", "turn_costs"
    links, trips, costs = (brute.rows(folder, n) for n in names)
    check_detours(spark, links, trips, costs, [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("trips", "road_links", "turn_costs")])


def test_detours_of_odd_trips(spark):
    # Made-up trips: the loop 11, 14, 15 before 12, one link, a link twice, and unusable ones.
    routes = ["10,11,14,15,12", "10", "11,14,15,11", "10,14", "10,99", "x", "", None]
    day = dt.datetime(2026, 3, 2, 8, 30)
    trips = [(i, "V", day, route, None, day) for i, route in enumerate(routes)]
    costs = [(1, 10, 12, 8, 500.0), (2, 10, 12, 8, None), (1, 10, 11, 8, 3.0)]
    rows = [dict(zip(("trip_id", "vehicle_id", "start_time", "roadid", "matgps", "loaded_at"), t)) for t in trips]
    stored = [dict(zip(("intersection_id", "in_link", "out_link", "hour_of_day", "cost_s"), c)) for c in costs]
    frames = [spark.createDataFrame(trips, schemas.TRIPS), spark.createDataFrame(LINKS, schemas.ROAD_LINKS),
              spark.createDataFrame(costs, schemas.TURN_COSTS)]
    got = check_detours(spark, _plain(), rows, stored, frames)
    assert got.keys() == {0, 1, 2} and got[2].ratio > 1


def test_points_are_placed_on_their_links_by_compiled_expressions(spark, sf0001):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        jobs.network_offset_points(spark, sf0001).explain("extended")
    optimized = plan.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    distances = [line for line in optimized.splitlines() if "ASIN" in line]
    assert distances and not any("lambdafunction" in line for line in distances)


def chain(n, metres=300.0):
    """Made-up two-way street of ``n`` blocks going east: links 1 to n ahead, 1001 and on back."""
    step = metres / 111_319.49
    at = [{"lon": 10.0 + i * step, "lat": 0.0} for i in range(n + 1)]
    return [(i + 1, i, i + 1, at[i:i + 2]) for i in range(n)] + [(1001 + i, i + 1, i, at[i:i + 2][::-1]) for i in range(n)]


def test_detours_on_a_long_street_take_no_more_jobs(spark):
    day, jobs_n = dt.datetime(2026, 3, 2, 8, 30), []
    costs = spark.createDataFrame([], schemas.TURN_COSTS)
    for n in (6, 40):
        # To the end, back, and on to the end again.
        there, back = range(1, n + 1), range(1000 + n, 1000, -1)
        route = ",".join(str(x) for x in [*there, *back, *there])
        trips = spark.createDataFrame([(1, "V", day, route, None, day)], schemas.TRIPS)
        spark.sparkContext.setJobGroup(f"street-{n}", "detours")
        rows = trip_detours(trips, spark.createDataFrame(chain(n), schemas.ROAD_LINKS), costs).collect()
        jobs_n.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"street-{n}")))
        assert rows[0].fastest_s == pytest.approx(n * 36, rel=1e-4) and rows[0].ratio == pytest.approx(3)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_n[1] < 2 * jobs_n[0]


def test_points_are_placed_without_sorting_them(spark, sf0001):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        jobs.network_offset_points(spark, sf0001).explain()
    assert "HashAggregate" in plan.getvalue() and "SortAggregate" not in plan.getvalue()


def test_odd_points_and_links(spark):
    # Made-up links: 20 goes 111 m east and back over the same line, 21 comes twice, 22 and 23 have no segment.
    at = [{"lon": x, "lat": 0.0} for x in (0.0, 0.001, 0.0)]
    links = [(20, 1, 2, at), (21, 3, 4, at[:2]), (21, 3, 4, at[1:]), (22, 5, 6, None), (23, 7, 8, at[:1])]
    points = [(20, 0.0005, 0.0001), (20, None, 0.0), (20, math.nan, 0.0), (21, 0.0002, 0.0), (21, 0.0002, 0.0), (22, 0.0, 0.0),
              (23, 0.0, 0.0), (None, 0.0, 0.0), (99, 0.0, 0.0)]
    frames = spark.createDataFrame(links, schemas.ROAD_LINKS), spark.createDataFrame(points, "link_id long, lon double, lat double")
    found = {}
    for r in offsets_from_points(*frames, (-50, 50)).collect():
        found.setdefault((r.start_link, str(r.start_lon), r.distance_m), []).append((None if r.lon is None else round(r.lon, 6), r.reached))
    # A point beside the doubled line starts on its first pass; one without a place, at the link's start.
    assert {k: sorted(v) for k, v in found.items()} == {
        (20, "0.0005", -50): [(0.000051, True)], (20, "0.0005", 50): [(0.000949, True)],
        (20, "None", -50): [(0.0, False)], (20, "None", 50): [(0.000449, True)],
        (20, "nan", -50): [(0.000551, True)], (20, "nan", 50): [(0.000551, True)],
        (21, "0.0002", -50): [(0.0, False), (0.000351, True), (0.000649, True), (0.001, False)],
        (21, "0.0002", 50): [(0.0, False), (0.000351, True), (0.000649, True), (0.001, False)],
        (22, "0.0", -50): [(None, False)], (22, "0.0", 50): [(None, False)],
        (23, "0.0", -50): [(0.0, False)], (23, "0.0", 50): [(0.0, False)]}
