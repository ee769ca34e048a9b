"""The Spark jobs against the plain-Python versions on the given small tables."""

import collections

import pytest

from turncost.plans import jobs
from tests import brute


def _norm(rows):
    return collections.Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_passage_costs(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _norm(tuple(r) for r in jobs.passage_costs(spark, folder).collect())
    assert got == _norm(brute.passages(folder))


def test_hourly_means(spark, sf0001):
    got = {(r.in_link, r.out_link, r.hour_of_day): (round(r.mean_cost_s, 6), r.passages_n)
           for r in jobs.hourly_turn_costs(spark, sf0001).collect()}
    groups = collections.defaultdict(list)
    for p in brute.passages(sf0001):
        if p[6] is not None:
            groups[(p[2], p[3], p[5])].append(p[6])
    assert got == {k: (round(sum(v) / len(v), 6), len(v)) for k, v in groups.items()}


def test_movements(spark, odd):
    got = {(r.intersection_id, r.in_link, r.out_link): (r.in_lon, r.in_lat, r.out_lon, r.out_lat)
           for r in jobs.movements_job(spark, odd).collect()}
    assert got == brute.movements(odd)


def test_crossing_reasons(spark, odd):
    got = collections.Counter(r.reject_reason for r in jobs.crossing_ingest(spark, odd).collect())
    want = collections.Counter(brute.parse_line(r["line"])[1] for r in brute.rows(odd, "crossing_lines"))
    assert got == want
