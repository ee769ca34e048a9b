"""Great-circle geometry as Spark column expressions.

Everything here builds JVM-side expressions (no Python UDF), so it stays inside
whole-stage code generation or the higher-order-function evaluator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by every distance of the project, in metres.
EARTH_RADIUS_M = 6378137.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def half_chord_square(lon1, lat1, lon2, lat2) -> Column:
    """The square of half the straight line between two points on a unit sphere.

    It grows with their distance and needs no root or arcsine, so it does to compare distances.
    """
    lon1, lat1, lon2, lat2 = (_c(v) for v in (lon1, lat1, lon2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    return F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)


def haversine_m(lon1, lat1, lon2, lat2, digits: int | None = 4) -> Column:
    """Great-circle metres between two points given in degrees.

    ``digits`` rounds half up to that many decimals (the project's distance
    convention); ``None`` returns the unrounded value. NULL in, NULL out.
    """
    return metres(half_chord_square(lon1, lat1, lon2, lat2), digits)


def metres(h: Column, digits: int | None = 4) -> Column:
    """The distance that ``half_chord_square`` stands for, rounded as ``haversine_m`` does."""
    # least() would skip NULLs, so clamp explicitly; asin(>1) is NaN.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    d = F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))
    if digits is None:
        return d
    scale = float(10 ** digits)
    return F.floor(d * scale + 0.5) / scale


def point_distance_m(a: Column, b: Column, digits: int | None = 4) -> Column:
    """``haversine_m`` between two struct<lon, lat> columns."""
    return haversine_m(a["lon"], a["lat"], b["lon"], b["lat"], digits)


def segment_lengths(shape: Column) -> Column:
    """array<double> of unrounded segment lengths of a struct<lon, lat> array; empty below two vertices."""
    return F.transform(segment_numbers(shape), lambda i: point_distance_m(shape[i - 1], shape[i], None))


def segment_numbers(shape: Column) -> Column:
    """1 to the number of segments of a vertex array; ``sequence`` alone would count down from 1 to 0."""
    return F.when(F.size(shape) > 1, F.sequence(F.lit(1), F.size(shape) - 1)).otherwise(F.array().cast("array<int>"))


def running_sum(values: Column) -> Column:
    """Inclusive running sum of a double array (arrays here have a handful of elements)."""
    return F.transform(
        values,
        lambda _x, i: F.aggregate(F.slice(values, 1, i + 1), F.lit(0.0), lambda acc, y: acc + y),
    )


def project_on_segment(p: Column, a: Column, b: Column) -> Column:
    """Projection of point ``p`` on segment ``a``-``b`` in a local flat frame.

    Longitudes are scaled by cos(latitude of ``a``); the result is a struct<lon, lat>
    in degrees, clamped to the segment.
    """
    k = F.cos(F.radians(a["lat"]))
    ax, ay = a["lon"] * k, a["lat"]
    bx, by = b["lon"] * k, b["lat"]
    px, py = p["lon"] * k, p["lat"]
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    t = F.when(den > 0, ((px - ax) * dx + (py - ay) * dy) / den).otherwise(F.lit(0.0))
    t = F.when(t < 0, F.lit(0.0)).when(t > 1, F.lit(1.0)).otherwise(t)
    return F.struct(
        (a["lon"] + t * (b["lon"] - a["lon"])).alias("lon"),
        (a["lat"] + t * (b["lat"] - a["lat"])).alias("lat"),
    )


def flat_segment(a: Column, b: Column, k: Column | None = None) -> list[Column]:
    """Fields of the segment ``a``-``b`` for ``share_along``: all that doesn't depend on the point.

    ``k`` is the cosine of the latitude of ``a``, where it's known already.
    """
    k = F.cos(F.radians(a["lat"])) if k is None else k
    dx, dy = b["lon"] * k - a["lon"] * k, b["lat"] - a["lat"]
    return [a.alias("a"), b.alias("b"), k.alias("k"), (a["lon"] * k).alias("ax"), dx.alias("dx"), dy.alias("dy"),
            (dx * dx + dy * dy).alias("den")]


def share_along(lon: Column, lat: Column, s: Column) -> Column:
    """How far along a segment, from 0 to 1, ``project_on_segment`` puts a point; ``s`` has the fields of ``flat_segment``."""
    along = ((lon * s["k"] - s["ax"]) * s["dx"] + (lat - s["a"]["lat"]) * s["dy"]) / s["den"]
    return F.when(s["den"] > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))).otherwise(F.lit(0.0))


def part_way(a: Column, b: Column, share: Column) -> tuple[Column, Column]:
    """Longitude and latitude of the place on a segment after a share of it."""
    return a["lon"] + share * (b["lon"] - a["lon"]), a["lat"] + share * (b["lat"] - a["lat"])


def with_distance(df, a: str, b: str, name: str, digits: int | None = 4):
    """``df`` with column ``name``: metres between struct<lon, lat> columns ``a`` and ``b`` (G1)."""
    return df.withColumn(name, point_distance_m(F.col(a), F.col(b), digits))
