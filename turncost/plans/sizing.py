"""Size-checked broadcast decisions.

A side is broadcast only after its bytes have been measured and found under a limit;
above the limit the join stays a shuffle join (with AQE skew handling). Measuring a
network-sized frame is cheap next to the trip scan it spares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes under which a dimension frame (movements, links, gates) is broadcast.
BROADCAST_BYTE_LIMIT = 256 << 20


def measured_bytes(df: DataFrame) -> int:
    """The rows' size as JSON text, nested values included: about what they take in memory or more."""
    row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.select(F.sum(F.octet_length(row))).head()[0] or 0


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` takes at most ``limit`` bytes."""
    return measured_bytes(df) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its measured size allows it, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df
