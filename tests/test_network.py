import pytest

from turncost import schemas
from turncost.operators.network import best_gate, offset_along_network
from tests.brute import offsets

# A small made-up network on the equator (0.001 deg of longitude is about 111 m):
# 1 -> 2 -> 3 with a fork at 2 (to 4), a 20 m stub 2 -> 5, a cycle 3 -> 6 -> 2,
# and a dead end 7 -> 1.
LINKS = [
    (10, 1, 2, [(0.0, 0.0), (0.0005, 0.0), (0.001, 0.0)]),
    (11, 2, 3, [(0.001, 0.0), (0.002, 0.0)]),
    (12, 2, 4, [(0.001, 0.0), (0.001, 0.001)]),
    (13, 2, 5, [(0.001, 0.0), (0.00118, 0.0)]),
    (14, 3, 6, [(0.002, 0.0), (0.002, 0.0003)]),
    (15, 6, 2, [(0.002, 0.0003), (0.001, 0.0)]),
    (16, 7, 1, [(-0.0002, 0.0), (0.0, 0.0)]),
]


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(LINKS, schemas.ROAD_LINKS)


def _plain():
    return [dict(link_id=a, from_node=b, to_node=c, shape=[dict(lon=x, lat=y) for x, y in s]) for a, b, c, s in LINKS]


@pytest.mark.parametrize("s", [50, -50, 150, -150, 400, -400])
def test_matches_plain_walk(spark, links, s):
    got = {(r.start_link, tuple(r.path)): (r.link_id, round(r.lon, 9), round(r.lat, 9), r.reached)
           for r in offset_along_network(links, s).collect()}
    want = {}
    for lk in LINKS:
        for path, link, lon, lat, reached in offsets(_plain(), lk[0], s):
            want[(lk[0], tuple(path))] = (link, round(lon, 9), round(lat, 9), reached)
    assert got == want


def test_short_stub_is_a_dead_end(spark, links):
    rows = [r for r in offset_along_network(links, 50).collect() if r.start_link == 13]
    assert len(rows) == 1 and not rows[0].reached and (rows[0].lon, rows[0].lat) == (0.00118, 0.0)


def test_hop_limit(spark, links):
    rows = offset_along_network(links, 10_000, max_hops=2).collect()
    assert all(len(r.path) <= 2 for r in rows)
    assert not any(r.reached for r in rows)


def test_gate_takes_first_sorting_reached_path(spark, links):
    g = {r.start_link: r.gate for r in best_gate(offset_along_network(links, 150)).collect()}
    assert g[10].lon == pytest.approx(0.001 + (150 - 111.3195) / 111319.4908 * 1, abs=2e-6)
