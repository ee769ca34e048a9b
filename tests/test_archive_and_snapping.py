import contextlib
import datetime as dt
import io

import pytest

from turncost import schemas
from turncost.operators.archive import route_stops, range_id
from tests import brute


def _fix_rows(spark, fixes):
    # Made-up fixes of one route: (time text, speed text, lonlat).
    rows = []
    for t, sp, ll in fixes:
        track = (ll, t, sp, "1", "0", "0", "RD1")
        rows.append((t[8:10] + t[11:13], "2026", ll, "T1", "R1", track, (None,) * 9, ("R1",)))
    return spark.createDataFrame(rows, schemas.TRAVEL_ARCHIVE)


def test_stops(spark):
    df = _fix_rows(spark, [
        ("2026-03-01 10:00:00", "30", "1.0,1.0"),
        ("2026-03-01 10:00:10", "2", "1.0,2.0"),
        ("2026/03/01 10:00:40", "0", "3.0,4.0"),
        ("2026-03-01 10:01:10", "4.9", "2.0,0.0"),
        ("2026-03-01 10:01:20", "-1", "9.0,9.0"),
        ("2026-03-01 10:01:30", "20", "1.0,1.0"),
        ("2026-03-01 10:02:00", "1", "1.0,1.0"),
        ("2026-03-01 10:02:30", "1", "1.0,1.0"),
        ("bad time", "1", "1.0,1.0"),
    ])
    got = [tuple(r) for r in route_stops(df).collect()]
    assert got == [("R1", dt.datetime(2026, 3, 1, 10, 0, 10), dt.datetime(2026, 3, 1, 10, 1, 10), 3, 2.0, 2.0)]


def test_range_ids(spark):
    df = spark.createDataFrame([("0107",), ("0108",), ("3123",), ("1516",), (None,)], "day_hour string")
    assert [r[0] for r in df.select(range_id(df.day_hour)).collect()] == [0, 1, 93, 44, 0]


def _nearest_plain(pt, links, max_m=100.0):
    import math
    best = None
    for lk in links:
        sh = lk["shape"]
        for a, b in zip(sh, sh[1:]):
            k = math.cos(math.radians(a["lat"]))
            dx, dy = (b["lon"] - a["lon"]) * k, b["lat"] - a["lat"]
            den = dx * dx + dy * dy
            t = (((pt[0] - a["lon"]) * k) * dx + (pt[1] - a["lat"]) * dy) / den if den > 0 else 0.0
            t = min(max(t, 0.0), 1.0)
            q = (a["lon"] + t * (b["lon"] - a["lon"]), a["lat"] + t * (b["lat"] - a["lat"]))
            d = brute.hav(pt[0], pt[1], q[0], q[1])
            cand = (d, lk["link_id"])
            if best is None or cand < best:
                best = cand
    return best if best and best[0] <= max_m else None
