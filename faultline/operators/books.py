"""Books: the normal rate of each driver cell, learned on a training window.

A rate depends on a few drivers -- fill and render on publisher tier x ad
format, price on country x ad format.  Scoring a segment against the book
rate of each of its own events makes the expectation follow the segment's
traffic mix, so a shift in mix alone never raises an alert.

Books are learned under the labels valid at event time.  A failed driver
lookup gives '?' on both the book side and the event side, so those rows still
join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.metrics import day_of, is_weekday, ratio, upper_median
from faultline.operators.enrich import Dimensions, attach_labels
from faultline.schemas import MISSING_DRIVER


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def day_start(day: str | dt.date, days_later: int = 0) -> dt.datetime:
    """Midnight UTC of a date."""
    return dt.datetime.combine(_as_date(day) + dt.timedelta(days=days_later), dt.time(), dt.timezone.utc)


def in_window(start: str | dt.date, end: str | dt.date, time_col: str = "event_time") -> Column:
    """Events on UTC dates start..end inclusive.

    Written as a timestamp range so the predicate reaches the Parquet scan.
    """
    t = F.col(time_col)
    return (t >= F.lit(day_start(start))) & (t < F.lit(day_start(end, 1)))


def training_window(events: DataFrame, start: str | dt.date, end: str | dt.date, weekdays_only: bool = True) -> DataFrame:
    """Events of an inclusive date range, Monday to Friday unless told otherwise."""
    out = events.where(in_window(start, end))
    if weekdays_only:
        out = out.where(is_weekday(day_of("event_time")))
    return out


def with_country_driver(events: DataFrame, dims: Dimensions, name: str = "country") -> DataFrame:
    """Country valid at event time, '?' when the profile id is NULL or unmatched."""
    return attach_labels(events, dims, "geo_devices", ["country"], default=MISSING_DRIVER, rename={"country": name})


def with_tier_driver(events: DataFrame, dims: Dimensions, name: str = "tier") -> DataFrame:
    """Publisher tier valid at event time, '?' when the app id is unmatched."""
    return attach_labels(events, dims, "apps", ["publisher_tier"], default=MISSING_DRIVER, rename={"publisher_tier": name})


def training_cells(events: DataFrame, dims: Dimensions, start: str, end: str) -> DataFrame:
    """Training weekdays summed per (day, tier, country, ad_format): requests,
    fills, impressions and the revenue of impression rows.

    Both books are read from this small table, so the training window is
    scanned and labelled once.  Its size is bounded by days x driver values,
    whatever the traffic.
    """
    train = with_tier_driver(with_country_driver(training_window(events, start, end), dims), dims)
    return train.groupBy(day_of("event_time").alias("day"), "tier", "country", "ad_format").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("is_filled").cast("long")).alias("fills"),
        F.sum(F.col("is_impression").cast("long")).alias("impressions"),
        F.sum(F.when(F.col("is_impression") == 1, F.col("revenue")).otherwise(F.lit(0.0))).alias("imp_revenue"),
    )


def price_book_from_cells(cells: DataFrame) -> DataFrame:
    """Pooled eCPM per country x ad format: 1000 x revenue / impressions over
    the impression rows of the training weekdays.  Columns: country, ad_format, ecpm."""
    agg = cells.groupBy("country", "ad_format").agg(F.sum("imp_revenue").alias("_rev"), F.sum("impressions").alias("_imps"))
    return agg.where(F.col("_imps") > 0).select("country", "ad_format", (F.col("_rev") * 1000.0 / F.col("_imps")).alias("ecpm"))


def fill_book_from_cells(cells: DataFrame) -> DataFrame:
    """Fill and render rates per tier x ad format: the upper median of the daily rates.

    Daily fill = fills / requests, daily render = impressions / fills (no value
    on a day without fills).  The median of daily rates, unlike a pooled rate,
    shrugs off an incident that hit a few training days.
    Columns: tier, ad_format, fill_rate, render_rate.
    """
    daily = cells.groupBy("tier", "ad_format", "day").agg(
        ratio(F.sum("fills"), F.sum("requests")).alias("fill"),
        ratio(F.sum("impressions"), F.sum("fills")).alias("render"),
    )
    return daily.groupBy("tier", "ad_format").agg(
        upper_median("fill").alias("fill_rate"), upper_median("render").alias("render_rate")
    )


def price_book(events: DataFrame, dims: Dimensions, start: str, end: str) -> DataFrame:
    """The price book alone: only impressions are read, and only their country looked up."""
    shown = with_country_driver(training_window(events, start, end).where(F.col("is_impression") == 1), dims)
    return price_book_from_cells(
        shown.groupBy("country", "ad_format").agg(F.sum("revenue").alias("imp_revenue"), F.count("*").alias("impressions"))
    )


def fill_book(events: DataFrame, dims: Dimensions, start: str, end: str) -> DataFrame:
    """The fill book alone: only the publisher tier is looked up."""
    train = with_tier_driver(training_window(events, start, end), dims)
    return fill_book_from_cells(
        train.groupBy("tier", "ad_format", day_of("event_time").alias("day")).agg(
            F.count("*").alias("requests"),
            F.sum(F.col("is_filled").cast("long")).alias("fills"),
            F.sum(F.col("is_impression").cast("long")).alias("impressions"),
        )
    )


def ctr_book(events: DataFrame, dims: Dimensions, start: str, end: str) -> DataFrame:
    """Click-through rate per tier x ad format: upper median of daily clicks/impressions,
    days without impressions skipped.  Columns: tier, ad_format, ctr."""
    train = with_tier_driver(training_window(events, start, end), dims)
    daily = train.groupBy("tier", "ad_format", day_of("event_time").alias("day")).agg(
        ratio(F.sum("is_click"), F.sum("is_impression")).alias("daily_ctr")
    )
    return daily.groupBy("tier", "ad_format").agg(upper_median("daily_ctr").alias("ctr"))
