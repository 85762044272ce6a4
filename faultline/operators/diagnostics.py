"""Checks on the baselines themselves: labels, books and coverage.

These answer "can the detector be trusted here?" rather than "did a metric
move?": how much a relabelling changed, whether a traffic shift is only
relabelling, which drivers a rate really depends on, how well the books
predict days they were not trained on, whether an incident leaked into the
training window, which traffic no book can score, and which ids find no label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import day_of, ratio, upper_median
from faultline.operators.books import training_window, with_country_driver, with_tier_driver
from faultline.operators.enrich import Dimensions, attach_labels
from faultline.operators.rca import Windows, event_terms
from faultline.schemas import DIMENSION_TABLES, FILL_DIMENSIONS, TOTAL_DIMENSION


def dimension_drift(dims: Dimensions, cut: dt.datetime) -> DataFrame:
    """Per table and label, the share of ids whose label changed across the cut.

    Older snapshot: rows valid just before ``cut``; newer: today's rows.  Labels
    are compared exactly ('' is a value).  Attribute 'any' counts ids with at
    least one changed label.
    """
    parts = []
    for table, (key, labels) in DIMENSION_TABLES.items():
        snap = dims.tables[table]
        old = snap.where((F.col("valid_from") < F.lit(cut)) & (F.col("valid_until").isNull() | (F.col("valid_until") >= F.lit(cut))))
        new = dims.current(table)
        o = old.select(F.col(key).alias("_id"), *[F.col(c).alias(f"o_{c}") for c in labels], F.lit(True).alias("_in_old"))
        n = new.select(F.col(key).alias("_id"), *[F.col(c).alias(f"n_{c}") for c in labels], F.lit(True).alias("_in_new"))
        j = o.join(n, "_id", "full")
        both = F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull()
        diffs = {c: ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in labels}
        any_diff = None
        for c in labels:
            any_diff = diffs[c] if any_diff is None else (any_diff | diffs[c])
        aggs = [
            F.count(F.when(both, 1)).alias("ids_both"),
            F.count(F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNull(), 1)).alias("only_old"),
            F.count(F.when(F.col("_in_new").isNotNull() & F.col("_in_old").isNull(), 1)).alias("only_new"),
        ] + [F.count(F.when(both & d, 1)).alias(f"ch_{c}") for c, d in diffs.items()] + [F.count(F.when(both & any_diff, 1)).alias("ch_any")]
        counts = j.agg(*aggs)
        attrs = labels + ["any"]
        parts.append(
            counts.select(
                F.inline(F.array(*[F.struct(F.lit(table).alias("source"), F.lit(a).alias("attribute"), F.col(f"ch_{a}").alias("changed")) for a in attrs])),
                "ids_both",
                "only_old",
                "only_new",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        "attribute",
        F.col("ids_both").cast("long"),
        F.col("changed").cast("long"),
        ratio("changed", "ids_both").alias("changed_share"),
        F.col("only_old").cast("long"),
        F.col("only_new").cast("long"),
    )


def compare_baselines(as_of: DataFrame, restated: DataFrame, win: Windows) -> DataFrame:
    """Traffic shares under as-of and restated labels against the test window.

    ``as_of`` and ``restated`` are hourly marginal rollups (the restated one
    under today's labels).  test_share and base_share_as_is come from the as-of
    rollup, base_share_restated from the restated one.  A shift that vanishes
    under restated labels was relabelling, not traffic.
    """

    def shares(rollup: DataFrame, in_win: Column, name: str) -> DataFrame:
        per = rollup.where(in_win).groupBy("dimension", "value").agg(F.sum("requests").alias("_r"))
        return per.select("dimension", "value", (F.col("_r") / F.sum("_r").over(Window.partitionBy("dimension"))).alias(name))

    test = shares(as_of, win.in_test_time("hour"), "test_share")
    base = shares(as_of, win.in_base_time("hour") & ~win.in_test_time("hour"), "base_share_as_is")
    rest = shares(restated, win.in_base_time("hour") & ~win.in_test_time("hour"), "base_share_restated")
    j = test.join(base, ["dimension", "value"], "full").join(rest, ["dimension", "value"], "full")
    z = F.lit(0.0)
    t, b, r = (F.coalesce(F.col(c), z) for c in ("test_share", "base_share_as_is", "base_share_restated"))
    return j.select(
        "dimension", "value", t.alias("test_share"), b.alias("base_share_as_is"), r.alias("base_share_restated"),
        F.abs(t - b).alias("err_as_is"), F.abs(t - r).alias("err_restated"),
    )


def driver_discovery(labelled: DataFrame, metric: str, dims: list[str] = FILL_DIMENSIONS) -> DataFrame:
    """For each ordered pair (fixed f, varied v): the traffic-weighted spread of
    v's pooled rates inside each value of f, averaged over f's values.

    A rate that depends on v shows spread whatever is held fixed; a rate that
    only seemed to depend on v (through its mix of f) goes flat once f is fixed.
    'none' as fixed means no grouping.  Events are first summed per combination
    of labels; one grouping-sets pass over those sums every unordered pair of dimensions; each pair cell then serves both orders, and
    the totals of an f value are window sums over its cells.
    """
    num, den = event_terms(metric)
    src = labelled.groupBy(*dims).agg(F.sum(num).alias("_n"), F.sum(den).alias("_d"))
    pairs = [(a, b) for i, a in enumerate(dims) for b in dims[i + 1:]]
    sets = [[a, b] for a, b in pairs] + [[v] for v in dims]
    grouped = src.groupingSets(sets, *dims).agg(F.grouping_id().alias("_gid"), F.sum("_n").alias("n"), F.sum("_d").alias("d"))
    k = len(dims)
    every = (1 << k) - 1

    def gid(members: list[str]) -> int:
        g = every
        for m in members:
            g ^= 1 << (k - 1 - dims.index(m))
        return g

    def role(f: str, v: str, fval: Column) -> Column:
        return F.struct(F.lit(f).alias("fixed_dim"), F.lit(v).alias("varied_dim"), fval.cast("string").alias("_f"), F.col(v).cast("string").alias("_v"))

    roles = F.when(F.lit(False), F.lit(None))
    for a, b in pairs:
        roles = roles.when(F.col("_gid") == gid([a, b]), F.array(role(a, b, F.col(a)), role(b, a, F.col(b))))
    for v in dims:
        roles = roles.when(F.col("_gid") == gid([v]), F.array(role("none", v, F.lit("all"))))
    cells = grouped.select(F.explode(roles).alias("_r"), "n", "d").select("_r.*", "n", "d")
    w = Window.partitionBy("fixed_dim", "varied_dim", "_f")
    cells = cells.select("*", F.sum("n").over(w).alias("gn"), F.sum("d").over(w).alias("gd")).where(F.col("d") > 0)
    sq = F.col("d") / F.col("gd") * F.pow(F.col("n") / F.col("d") - F.col("gn") / F.col("gd"), 2)
    per_f = cells.groupBy("fixed_dim", "varied_dim", "_f").agg(F.sqrt(F.sum(sq)).alias("spread_f"), F.first("gd").alias("gd"))
    return per_f.groupBy("fixed_dim", "varied_dim").agg((F.sum(F.col("spread_f") * F.col("gd")) / F.sum("gd")).alias("spread"))


def validate_book(expected_fills: DataFrame, expected_revenue: DataFrame, holdout: Column) -> DataFrame:
    """TOTAL expected against actual fills, impressions and revenue on holdout days.

    ``holdout`` is a predicate on ``day``.  Errors are percent; NULL when an
    expected value is 0.
    """
    f = expected_fills.where((F.col("dimension") == TOTAL_DIMENSION) & holdout)
    r = expected_revenue.where((F.col("dimension") == TOTAL_DIMENSION) & holdout).select(
        "day", F.col("revenue").alias("_rev"), "revenue_expected"
    )
    j = f.join(r, "day")

    def pct(a: str, b: str) -> Column:
        return F.lit(100.0) * (ratio(a, b) - F.lit(1.0))

    return j.select(
        "day",
        pct("fills", "fills_expected").alias("fill_err_pct"),
        pct("impressions", "imps_expected").alias("imps_err_pct"),
        pct("_rev", "revenue_expected").alias("price_err_pct"),
    )


def baseline_contamination(events: DataFrame, dims: Dimensions, start: str, end: str) -> DataFrame:
    """Each book cell's pooled training rate against the upper median of its
    daily rates.  A large gap means an incident sat inside the training window."""
    train = training_window(events, start, end)
    tiered = with_tier_driver(train, dims, "driver")
    daily_f = tiered.groupBy("driver", "ad_format", day_of("event_time").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("req"),
        F.sum("is_filled").cast("double").alias("fil"),
        F.sum("is_impression").cast("double").alias("imp"),
    )
    fill = daily_f.select("driver", "ad_format", F.lit("fill_rate").alias("metric"), F.col("fil").alias("num"), F.col("req").alias("den"))
    render = daily_f.select("driver", "ad_format", F.lit("render_rate").alias("metric"), F.col("imp").alias("num"), F.col("fil").alias("den"))
    priced = with_country_driver(train.where(F.col("is_impression") == 1), dims, "driver")
    daily_p = priced.groupBy("driver", "ad_format", day_of("event_time").alias("day")).agg(
        (F.sum("revenue") * 1000.0).alias("num"), F.count(F.lit(1)).cast("double").alias("den")
    )
    price = daily_p.select("driver", "ad_format", F.lit("ecpm").alias("metric"), "num", "den")
    daily = fill.unionByName(render).unionByName(price).withColumn("rate", ratio("num", "den"))
    out = daily.groupBy("metric", "driver", "ad_format").agg(
        ratio(F.sum("num"), F.sum("den")).alias("pooled"),
        upper_median("rate").alias("median_daily"),
        F.count("rate").alias("days"),
    )
    return out.select(
        "metric", "driver", "ad_format", "pooled", "median_daily",
        (F.lit(100.0) * (F.try_divide(F.col("pooled"), F.col("median_daily")) - F.lit(1.0))).alias("gap_pct"),
        F.col("days").cast("long"),
    )


def unbooked_traffic(events: DataFrame, dims: Dimensions, price_book: DataFrame, fill_book: DataFrame) -> DataFrame:
    """Per day, the traffic whose driver cell is missing from a book: what the
    expected-value tables silently leave out."""
    shown = F.col("is_impression") == 1
    cells = with_tier_driver(with_country_driver(events, dims), dims).groupBy(
        day_of("event_time").alias("day"), "tier", "country", "ad_format"
    ).agg(
        F.count("*").alias("rows"), F.sum("revenue").alias("revenue"),
        F.count_if(shown).alias("shown"), F.sum(F.when(shown, F.col("revenue"))).alias("shown_revenue"),
    )

    def missing(book: str, known: DataFrame, driver: str, rows: str, revenue: str) -> DataFrame:
        """Events are summed by then, so the book is compared with cells, not with traffic."""
        left_out = cells.where(F.col(rows) > 0).join(known.select(driver, "ad_format"), [driver, "ad_format"], "left_anti")
        return left_out.groupBy("day", F.lit(book).alias("book"), F.col(driver).alias("driver"), "ad_format").agg(
            F.sum(rows).alias("rows"), F.sum(revenue).alias("revenue")
        )

    return missing("price", price_book, "country", "shown", "shown_revenue").unionByName(
        missing("fill", fill_book, "tier", "rows", "revenue")
    )


def unmatched_ids_daily(events: DataFrame, dims: Dimensions) -> DataFrame:
    """Per day and dimension table: requests, those whose id finds no label
    valid at event time, the distinct unmatched ids and their share.

    For advertisers only rows with a non-empty id (filled-looking) count, but
    every day with events still gets a row.
    """
    seen, ids = events.select("event_time", *[key for key, _ in DIMENSION_TABLES.values()]), []
    for table, (key, labels) in DIMENSION_TABLES.items():
        hit = f"_{table}_hit"
        seen = attach_labels(seen, dims, table, [labels[0]], matched_col=hit).drop(labels[0])
        counted = F.lit(True) if table != "advertisers" else (F.col(key) != "")
        miss = counted & ~F.col(hit)
        ids.append(
            F.struct(F.lit(table).alias("source"), counted.alias("counted"), miss.alias("miss"), F.when(miss, F.col(key)).alias("id"))
        )
    # One narrow row per event and table; ids are kept only where they are missing.
    out = (
        seen.select(day_of("event_time").alias("day"), F.inline(F.array(*ids)))
        .groupBy("day", "source")
        .agg(
            F.count(F.when(F.col("counted"), 1)).alias("requests"),
            F.count(F.when(F.col("miss"), 1)).alias("unmatched_requests"),
            F.countDistinct("id").alias("unmatched_ids"),
        )
    )
    return out.select(
        "day", "source", F.col("requests").cast("long"), F.col("unmatched_requests").cast("long"),
        F.col("unmatched_ids").cast("long"), ratio("unmatched_requests", "requests").alias("share"),
    )
