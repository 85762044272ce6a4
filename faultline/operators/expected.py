"""Expected values: what each day's observed traffic should have produced at book rates.

The expectation is summed over the observed events of a segment and day, each
at the book rate of its own driver cell, so the traffic mix cancels: a segment
that simply received more low-priced countries is not flagged for price.

Both tables fan each event out to the TOTAL row and every segment dimension in
one unpivot-and-sum pass.  Events whose driver cell is missing from the book are
left out of every sum (see ``unbooked_traffic`` for what that drops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.metrics import day_of
from faultline.operators.enrich import Dimensions, attach_book, attach_labels
from faultline.operators.rollups import marginal_sums
from faultline.schemas import DIMENSIONS, FILL_DIMENSIONS, MISSING_DRIVER, TOTAL_DIMENSION


def _geo_with_driver(events: DataFrame, dims: Dimensions) -> DataFrame:
    out = attach_labels(events, dims, "geo_devices", matched_col="_geo_hit")
    return out.withColumn(
        "_drv_country", F.when(F.col("_geo_hit"), F.col("country")).otherwise(F.lit(MISSING_DRIVER))
    )


def _apps_with_driver(events: DataFrame, dims: Dimensions) -> DataFrame:
    out = attach_labels(events, dims, "apps", matched_col="_app_hit")
    return out.withColumn(
        "_drv_tier", F.when(F.col("_app_hit"), F.col("publisher_tier")).otherwise(F.lit(MISSING_DRIVER))
    )


def priced_impressions(events: DataFrame, dims: Dimensions, book: DataFrame) -> DataFrame:
    """Impression rows with their nine labels and the book eCPM of their cell.

    Labels are those valid at event time, 'unknown' when missing; here an empty
    advertiser id is simply unmatched ('unknown').
    """
    imps = events.where(F.col("is_impression") == 1)
    lab = _geo_with_driver(imps, dims)
    lab = attach_labels(lab, dims, "apps")
    lab = attach_labels(lab, dims, "advertisers")
    side = book.select(F.col("country").alias("_drv_country"), "ad_format", F.col("ecpm").alias("book_ecpm"))
    return attach_book(lab, side, ["_drv_country", "ad_format"])


def expected_revenue_1d(events: DataFrame, dims: Dimensions, book: DataFrame) -> DataFrame:
    """Per (day, dimension, value), TOTAL plus nine dimensions: impressions,
    revenue, and revenue_expected = sum of book eCPM / 1000."""
    priced = priced_impressions(events, dims, book)
    return marginal_sums(
        priced,
        {"day": day_of("event_time")},
        DIMENSIONS,
        total=True,
        aggs={
            "impressions": F.count(F.lit(1)),
            "revenue": F.sum("revenue"),
            "revenue_expected": F.sum(F.col("book_ecpm") / 1000.0),
        },
        inputs=["revenue", "book_ecpm"],
    ).select("day", "dimension", "value", "impressions", "revenue", "revenue_expected")


def scored_requests(events: DataFrame, dims: Dimensions, book: DataFrame) -> DataFrame:
    """All requests with the seven non-advertiser labels and their cell's book rates."""
    lab = _apps_with_driver(events, dims)
    lab = attach_labels(lab, dims, "geo_devices")
    side = book.select(F.col("tier").alias("_drv_tier"), "ad_format", "fill_rate", "render_rate")
    return attach_book(lab, side, ["_drv_tier", "ad_format"])


def expected_fills_1d(events: DataFrame, dims: Dimensions, book: DataFrame) -> DataFrame:
    """Per (day, dimension, value), TOTAL plus seven dimensions (advertiser ones
    excluded: their unfilled bucket has a fill rate of 0 by construction):
    requests, fills, fills_expected = sum of book fill rates, impressions,
    imps_expected = sum of fill x render, revenue."""
    scored = scored_requests(events, dims, book)
    return marginal_sums(
        scored,
        {"day": day_of("event_time")},
        FILL_DIMENSIONS,
        total=True,
        aggs={
            "requests": F.count(F.lit(1)),
            "fills": F.sum(F.col("is_filled").cast("long")),
            "fills_expected": F.sum("fill_rate"),
            "impressions": F.sum(F.col("is_impression").cast("long")),
            "imps_expected": F.sum(F.col("fill_rate") * F.col("render_rate")),
            "revenue": F.sum("revenue"),
        },
        inputs=["is_filled", "is_impression", "revenue", "fill_rate", "render_rate"],
    ).select(
        "day", "dimension", "value", "requests", "fills", "fills_expected", "impressions", "imps_expected", "revenue"
    )


def expected_clicks_1d(events: DataFrame, dims: Dimensions, book: DataFrame) -> DataFrame:
    """Per (day, dimension, value), TOTAL plus nine dimensions, over impression
    rows whose tier x format cell has a click-through book value: impressions,
    clicks and clicks_expected = sum of book rates."""
    imps = events.where(F.col("is_impression") == 1)
    lab = _apps_with_driver(imps, dims)
    lab = attach_labels(lab, dims, "geo_devices")
    lab = attach_labels(lab, dims, "advertisers")
    side = book.where(F.col("ctr").isNotNull()).select(F.col("tier").alias("_drv_tier"), "ad_format", F.col("ctr").alias("book_ctr"))
    booked = attach_book(lab, side, ["_drv_tier", "ad_format"])
    return marginal_sums(
        booked,
        {"day": day_of("event_time")},
        DIMENSIONS,
        total=True,
        aggs={
            "impressions": F.count(F.lit(1)),
            "clicks": F.sum(F.col("is_click").cast("long")),
            "clicks_expected": F.sum("book_ctr"),
        },
        inputs=["is_click", "book_ctr"],
    ).select("day", "dimension", "value", "impressions", "clicks", "clicks_expected")


def expected_daily(events: DataFrame, dims: Dimensions, price: DataFrame, fill: DataFrame) -> DataFrame:
    """Both expected-value tables from one labelled pass over the events.

    Every event is labelled once and looked up in both books (left joins; a
    book has one row per driver cell).  Conditional sums then give, per (day, dimension, value) for TOTAL
    and the nine dimensions, the fill-side sums (rows whose tier x format cell
    is in the fill book) and the price-side sums (impression rows whose
    country x format cell is in the price book), plus ``rows``, every event of
    the segment-day.  ``split_expected`` turns it into the two tables.
    """
    lab = _apps_with_driver(events, dims)
    lab = _geo_with_driver(lab, dims)
    lab = attach_labels(lab, dims, "advertisers")
    pside = price.select(F.col("country").alias("_drv_country"), "ad_format", F.col("ecpm").alias("book_ecpm"), F.lit(True).alias("_pb"))
    fside = fill.select(F.col("tier").alias("_drv_tier"), "ad_format", "fill_rate", "render_rate", F.lit(True).alias("_fb"))
    booked = lab.join(pside, ["_drv_country", "ad_format"], "left").join(fside, ["_drv_tier", "ad_format"], "left")
    src = booked.select(
        "event_time", *DIMENSIONS, "is_filled", "is_impression", "revenue", "fill_rate", "render_rate", "book_ecpm",
        F.coalesce(F.col("_fb"), F.lit(False)).alias("_f"),
        (F.coalesce(F.col("_pb"), F.lit(False)) & (F.col("is_impression") == 1)).alias("_p"),
    )
    f, p = F.col("_f"), F.col("_p")
    zero = F.lit(0).cast("long")
    aggs = {
        "rows": F.count(F.lit(1)),
        "f_rows": F.sum(F.when(f, F.lit(1).cast("long")).otherwise(zero)),
        "f_fills": F.sum(F.when(f, F.col("is_filled").cast("long")).otherwise(zero)),
        "fills_expected": F.sum(F.when(f, F.col("fill_rate"))),
        "f_impressions": F.sum(F.when(f, F.col("is_impression").cast("long")).otherwise(zero)),
        "imps_expected": F.sum(F.when(f, F.col("fill_rate") * F.col("render_rate"))),
        "f_revenue": F.sum(F.when(f, F.col("revenue"))),
        "p_rows": F.sum(F.when(p, F.lit(1).cast("long")).otherwise(zero)),
        "p_revenue": F.sum(F.when(p, F.col("revenue"))),
        "revenue_expected": F.sum(F.when(p, F.col("book_ecpm") / 1000.0)),
    }
    return marginal_sums(
        src,
        {"day": day_of("event_time")},
        DIMENSIONS,
        total=True,
        aggs=aggs,
        inputs=["is_filled", "is_impression", "revenue", "fill_rate", "render_rate", "book_ecpm", "_f", "_p"],
    )


def split_expected(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(expected_revenue_1d, expected_fills_1d) from ``expected_daily``'s table."""
    revenue = daily.where(F.col("p_rows") > 0).select(
        "day", "dimension", "value", F.col("p_rows").alias("impressions"), F.col("p_revenue").alias("revenue"), "revenue_expected"
    )
    fills = daily.where((F.col("f_rows") > 0) & F.col("dimension").isin([TOTAL_DIMENSION, *FILL_DIMENSIONS])).select(
        "day", "dimension", "value", F.col("f_rows").alias("requests"), F.col("f_fills").alias("fills"), "fills_expected",
        F.col("f_impressions").alias("impressions"), "imps_expected", F.col("f_revenue").alias("revenue"),
    )
    return revenue, fills
