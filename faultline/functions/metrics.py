"""Column expressions for the revenue identity and its ratios.

revenue = requests x fill_rate x render_rate x eCPM / 1000

Ratios are always computed late, as a sum divided by a sum, never stored in
rollups and never averaged.  A ratio whose denominator is 0 is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL (no error, no NaN)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


# Numerator and denominator of each named metric over the additive measures.
# rpm is revenue per thousand requests.
_TERMS = {
    "fill_rate": (lambda: F.col("fills").cast("double"), "requests"),
    "render_rate": (lambda: F.col("impressions").cast("double"), "fills"),
    "ctr": (lambda: F.col("clicks").cast("double"), "impressions"),
    "ecpm": (lambda: F.col("revenue") * 1000.0, "impressions"),
    "rpm": (lambda: F.col("revenue") * 1000.0, "requests"),
}

SCAN_METRICS = ("fill_rate", "render_rate", "ecpm", "rpm")


def metric_terms(metric: str) -> tuple[Column, Column]:
    """(numerator, denominator) columns of a named metric; unknown names raise."""
    try:
        num, den = _TERMS[metric]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(_TERMS)}") from None
    return num(), F.col(den).cast("double")


def derive_metrics() -> list[Column]:
    """fill_rate, render_rate, ctr, ecpm and rpr from summed measures."""
    return [
        ratio("fills", "requests").alias("fill_rate"),
        ratio("impressions", "fills").alias("render_rate"),
        ratio("clicks", "impressions").alias("ctr"),
        ratio(F.col("revenue") * 1000.0, "impressions").alias("ecpm"),
        ratio("revenue", "requests").alias("rpr"),
    ]


def measure_sums() -> list[Column]:
    """The five additive measures of a group of ad requests; duplicates count."""
    return [
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("is_filled").cast("long")).alias("fills"),
        F.sum(F.col("is_impression").cast("long")).alias("impressions"),
        F.sum(F.col("is_click").cast("long")).alias("clicks"),
        F.sum("revenue").alias("revenue"),
    ]


def resum(names: list[str]) -> list[Column]:
    """Sums of already summed measures, keeping their names and types."""
    return [F.sum(n).alias(n) for n in names]


def round_even(c: str | Column, places: int) -> Column:
    """Round half to even, as money and scores are reported."""
    return F.bround(col(c), places)


def severity(abs_z: Column, p1: float, p2: float) -> Column:
    return F.when(abs_z >= p1, "P1").when(abs_z >= p2, "P2").otherwise("P3")


def upper_median(c: str) -> Column:
    """Aggregate: the value at 0-based position floor(n/2) of the sorted values.

    Of 0.1, 0.2, 0.3, 0.4 this is 0.3.  A descending discrete percentile gives
    exactly that position and needs no collected list.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}` DESC)")


def log_mean(a: Column, b: Column) -> Column:
    """Logarithmic mean L(a, b) = (a - b) / ln(a / b), with L(a, a) = a.

    NULL when either value is not positive.
    """
    return (
        F.when((a <= 0) | (b <= 0), F.lit(None).cast("double"))
        .when(a == b, a)
        .otherwise((a - b) / F.ln(a / b))
    )


def day_of(ts: str | Column) -> Column:
    """UTC date of a timestamp (the session zone is UTC)."""
    return F.to_date(col(ts))


def hour_of(ts: str | Column) -> Column:
    return F.date_trunc("hour", col(ts))


def is_weekday(day: str | Column) -> Column:
    """Monday to Friday.  weekday() is 0 for Monday, unlike dayofweek()."""
    return F.weekday(col(day)) < 5


def month_of(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyyMM")
