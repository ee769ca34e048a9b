"""From crossing lines, trips and the road network to per-passage costs.

Plan shape: crossing lines are parsed and reduced to movements; gates are placed by one
network walk per distinct link (network-sized, checkpointed); the gated movements are
broadcast when their measured size allows and equi-joined to the trips' exploded track
keys in the same stage that decodes the JSON. The trip table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from turncost.operators.crossings import movements, parse_crossings
from turncost.operators.network import with_gates
from turncost.operators.passages import passage_costs, with_gate_details
from turncost.operators.tracks import match_ends, trip_ends
from turncost.plans.sizing import fits_broadcast
from turncost.session import checkpoint_root


def gated_movements(crossing_lines: DataFrame, links: DataFrame, gate_m: float = 50.0,
                    line_column: str = "line") -> DataFrame:
    """Distinct movements with their entry and exit gates, materialised once."""
    checkpoint_root(links.sparkSession)
    # The walk and both gate joins read the movements; the lines are parsed once for all of them.
    moves = movements(parse_crossings(crossing_lines, line_column)).checkpoint(eager=True)
    return with_gates(moves, links, gate_m).checkpoint(eager=True)


def passage_details(crossing_lines: DataFrame, trips: DataFrame | None, links: DataFrame, gate_m: float = 50.0,
                    tolerance_m: float = 5.0, keep: list[str] | None = None,
                    gated: DataFrame | None = None, ends: DataFrame | None = None) -> DataFrame:
    """Every trips row and movement it made, with fixes, distances, lags and gate times.

    ``ends`` may hold the already reduced trips (``trip_ends``) to avoid decoding twice.
    """
    keep = keep or ["trip_id"]
    gated = gated if gated is not None else gated_movements(crossing_lines, links, gate_m)
    ends = ends if ends is not None else trip_ends(trips, keep)
    matches = match_ends(ends, gated, keep=keep, broadcast_moves=fits_broadcast(gated))
    return with_gate_details(matches, gate_m, tolerance_m)


def passages(crossing_lines: DataFrame, trips: DataFrame | None, links: DataFrame, gate_m: float = 50.0,
             tolerance_m: float = 5.0, tz: str = "UTC", gated: DataFrame | None = None,
             ends: DataFrame | None = None) -> DataFrame:
    """Per trips row and movement: gps_ts, hour_of_day, cost_s or a reject_reason."""
    return passage_costs(passage_details(crossing_lines, trips, links, gate_m, tolerance_m, gated=gated, ends=ends),
                         tz)


def passages_with(crossing_lines: DataFrame, trips: DataFrame, links: DataFrame, extra: list[str],
                  tz: str = "UTC", gated: DataFrame | None = None, gate_m: float = 50.0,
                  tolerance_m: float = 5.0) -> DataFrame:
    """``passages`` carrying extra trips columns (such as vehicle_id) along."""
    d = passage_details(crossing_lines, trips, links, gate_m, tolerance_m, keep=["trip_id", *extra], gated=gated)
    return passage_costs(d, tz, extra)
