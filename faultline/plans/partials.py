"""Reading partial rollups: add up partials of separate loads per key and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.rollups import merge_rollups
from faultline.schemas import MEASURES


def merge_partials_daily(partials: DataFrame) -> DataFrame:
    """Daily marginal rollup from hourly partial sums of any number of loads:
    one row per (dimension, value, UTC day), each measure summed over all
    partials and hours of the day."""
    daily = partials.select("dimension", "value", F.to_date("hour").alias("day"), *MEASURES)
    return merge_rollups(daily, ["dimension", "value", "day"]).select("dimension", "value", "day", *MEASURES)
