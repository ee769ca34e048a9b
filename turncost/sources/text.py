"""Text export of movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turncost.operators.crossings import MOVEMENT_ORDER


def movement_lines(moves: DataFrame) -> DataFrame:
    """One '(in_link,in_lon,in_lat,out_link,out_lon,out_lat,intersection_id)' line per movement.

    Integers print in plain decimal and doubles in their shortest round-trip form.
    """
    parts = [F.col(c).cast("string") for c in MOVEMENT_ORDER]
    return moves.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("line"))


def export_movements(moves: DataFrame, path: str) -> None:
    """Write the movement lines into a folder of text files."""
    movement_lines(moves).write.mode("errorifexists").text(path)
