"""Root-cause analysis: which factor moved, which dimension and segment caused it.

Everything compares a base window with a test window of inclusive UTC dates;
an hour or event in both counts as test.  Both windows are read in one scan
with conditional sums, never a self-join.  A metric is a numerator over a
denominator (fill_rate, render_rate, ecpm, rpm), and every rate is a sum over
a sum, so segments are weighted by their traffic.

Rollup-based analyses (``rca_scan``, ``rca_seg``, ``rca_volume``) read the
hourly marginal rollup, which is a tiny fraction of the raw events; the
event-level checks read labelled events but aggregate map-side first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from faultline.functions.metrics import log_mean, metric_terms, ratio, round_even
from faultline.operators.books import in_window
from faultline.operators.rollups import marginal_sums
from faultline.schemas import ADVERTISER_DIMENSIONS, DIMENSIONS
from faultline.session import cut_lineage


@dataclass(frozen=True)
class Windows:
    """Inclusive base and test date ranges."""

    base_start: str
    base_end: str
    test_start: str
    test_end: str

    def _d(self, s: str) -> dt.date:
        return dt.date.fromisoformat(s)

    def base_days(self) -> int:
        """Calendar days of the base window that the test window does not claim."""
        days = {self._d(self.base_start) + dt.timedelta(i) for i in range((self._d(self.base_end) - self._d(self.base_start)).days + 1)}
        test = {self._d(self.test_start) + dt.timedelta(i) for i in range(self.test_days())}
        return len(days - test)

    def test_days(self) -> int:
        return (self._d(self.test_end) - self._d(self.test_start)).days + 1

    def in_test_time(self, time_col: str) -> Column:
        return in_window(self.test_start, self.test_end, time_col)

    def in_base_time(self, time_col: str) -> Column:
        return in_window(self.base_start, self.base_end, time_col)

    def in_test_day(self, day_col: str) -> Column:
        return F.col(day_col).between(F.lit(self._d(self.test_start)), F.lit(self._d(self.test_end)))

    def in_base_day(self, day_col: str) -> Column:
        return F.col(day_col).between(F.lit(self._d(self.base_start)), F.lit(self._d(self.base_end)))


def tag_windows(df: DataFrame, win: Windows, time_col: str = "event_time") -> DataFrame:
    """Rows in either window, with ``_t`` true for test rows (test wins an overlap)."""
    t = win.in_test_time(time_col)
    return df.where(t | win.in_base_time(time_col)).withColumn("_t", t)


def _pair_aggs(num: Column, den: Column) -> dict[str, Column]:
    t = F.col("_t")
    zero = F.lit(0.0)
    return {
        "n0": F.sum(F.when(~t, num).otherwise(zero)),
        "n1": F.sum(F.when(t, num).otherwise(zero)),
        "d0": F.sum(F.when(~t, den).otherwise(zero)),
        "d1": F.sum(F.when(t, den).otherwise(zero)),
    }


def event_terms(metric: str) -> tuple[Column, Column]:
    """Numerator and denominator of a metric on one event row."""
    rows = {
        "fill_rate": (F.col("is_filled").cast("double"), F.lit(1.0)),
        "render_rate": (F.col("is_impression").cast("double"), F.col("is_filled").cast("double")),
        "ctr": (F.col("is_click").cast("double"), F.col("is_impression").cast("double")),
        "ecpm": (F.col("revenue") * 1000.0, F.col("is_impression").cast("double")),
        "rpm": (F.col("revenue") * 1000.0, F.lit(1.0)),
    }
    if metric not in rows:
        raise ValueError(f"unknown metric {metric!r}")
    return rows[metric]


def event_pair_sums(labelled: DataFrame, metric: str, win: Windows, dims: list[str]) -> DataFrame:
    """(dimension, value, n0, n1, d0, d1) over labelled events of both windows.

    One fan-out pass; a value with no rows in either window has no row.
    """
    num, den = event_terms(metric)
    tagged = tag_windows(labelled, win).select(*dims, "_t", num.alias("_num"), den.alias("_den"))
    aggs = _pair_aggs(F.col("_num"), F.col("_den"))
    return marginal_sums(tagged, {}, dims, aggs=aggs, inputs=["_t", "_num", "_den"])


def rollup_pair_sums(rollup_1h: DataFrame, metric: str, win: Windows, dims: list[str] | None = None) -> DataFrame:
    """(dimension, value, n0, n1, d0, d1) from the hourly marginal rollup."""
    num, den = metric_terms(metric)
    src = rollup_1h if dims is None else rollup_1h.where(F.col("dimension").isin(dims))
    tagged = tag_windows(src, win, "hour")
    return tagged.groupBy("dimension", "value").agg(*[a.alias(k) for k, a in _pair_aggs(num, den).items()])


def compare_rates(pairs: DataFrame, group: list[str]) -> DataFrame:
    """Keep values with a denominator in both windows and add r0, r1, d = r1 - r0,
    shares w0, w1 and the group's pooled rates tot_r0, tot_r1 and change tot_d."""
    kept = pairs.where((F.col("d0") > 0) & (F.col("d1") > 0))
    w = Window.partitionBy(*group)
    return kept.select(
        "*",
        (F.col("n0") / F.col("d0")).alias("r0"),
        (F.col("n1") / F.col("d1")).alias("r1"),
        (F.col("d0") / F.sum("d0").over(w)).alias("w0"),
        (F.col("d1") / F.sum("d1").over(w)).alias("w1"),
        (F.sum("n0").over(w) / F.sum("d0").over(w)).alias("tot_r0"),
        (F.sum("n1").over(w) / F.sum("d1").over(w)).alias("tot_r1"),
    ).withColumn("d", F.col("r1") - F.col("r0")).withColumn("tot_d", F.col("tot_r1") - F.col("tot_r0"))


def scan_pairs(pairs: DataFrame) -> DataFrame:
    """Dimension ranking from per-segment window sums (see ``rca_scan``)."""
    rated = compare_rates(pairs, ["dimension"])
    agg = rated.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("segments"),
        F.first("tot_r0").alias("_R0"),
        F.first("tot_r1").alias("_R1"),
        F.first("tot_d").alias("_D"),
        F.sqrt(F.sum((F.col("w0") + F.col("w1")) / 2.0 * F.pow(F.col("d") - F.col("tot_d"), 2))).alias("_disp"),
        F.max(F.abs("d")).alias("_worst"),
    )
    disp = round_even("_disp", 5)
    abs_d = F.abs(F.col("_D"))
    return agg.select(
        "dimension",
        F.col("segments").cast("long"),
        round_even("_R0", 5).alias("baseline"),
        round_even("_R1", 5).alias("observed"),
        round_even("_D", 5).alias("delta"),
        disp.alias("dispersion"),
        round_even(F.try_divide(disp, abs_d), 2).alias("concentration"),
        round_even(F.try_divide(F.col("_worst"), abs_d), 2).alias("worst_seg_x"),
    ).orderBy(F.col("concentration").desc_nulls_last(), "dimension")


def rca_scan(rollup_1h: DataFrame, metric: str, win: Windows, dims: list[str] | None = None) -> DataFrame:
    """Rank dimensions by how concentrated a metric's move is.

    Per dimension: dispersion = sqrt(sum((w0+w1)/2 (d - D)^2)) of the segment
    changes d around the dimension's overall change D; concentration =
    dispersion / |D|.  Near 0 the move is global; a large value means one or a
    few segments carry it.  worst_seg_x = max |d| / |D|.
    """
    return scan_pairs(rollup_pair_sums(rollup_1h, metric, win, dims))


def _pct_text(x: Column, signed: bool) -> Column:
    text = F.format_string("%.1f", round_even(x, 1))
    if signed:
        text = F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), text)
    return F.concat(text, F.lit("%"))


def seg_pairs(pairs: DataFrame) -> DataFrame:
    """Rate and mix split from one dimension's per-segment window sums."""
    rated = compare_rates(pairs, [])
    rate_eff = (F.col("w0") + F.col("w1")) / 2.0 * F.col("d")
    mix_eff = (F.col("r0") + F.col("r1")) / 2.0 * (F.col("w1") - F.col("w0"))
    out = rated.select(
        F.col("value").alias("segment"),
        _pct_text(F.col("w1") * 100.0, False).alias("traffic_share"),
        round_even("r0", 5).alias("baseline"),
        round_even("r1", 5).alias("observed"),
        F.when(F.col("r0") != 0, F.concat(
            F.when(F.col("d") >= 0, F.lit("+")).otherwise(F.lit("")),
            F.format_string("%.1f", round_even(F.col("d") / F.col("r0") * 100.0, 1)),
            F.lit("%"),
        )).alias("change"),
        round_even(rate_eff, 6).alias("rate_effect"),
        round_even(mix_eff, 6).alias("mix_effect"),
        round_even(rate_eff + mix_eff, 6).alias("total_effect"),
        (rate_eff + mix_eff).alias("_total"),
    )
    return out.orderBy(F.abs(F.col("_total")).desc(), "segment").drop("_total")


def rca_seg(rollup_1h: DataFrame, metric: str, dim: str, win: Windows) -> DataFrame:
    """Split one dimension's move into rate and mix effects per segment.

    rate_effect = (w0 + w1)/2 x (r1 - r0): the segment's own rate moved.
    mix_effect = (r0 + r1)/2 x (w1 - w0): the segment's share of traffic moved.
    Over all kept segments they add up to the overall change exactly.
    """
    return seg_pairs(rollup_pair_sums(rollup_1h, metric, win, [dim]))


def scan_verdict(scan: DataFrame, metric: str, cut: float = 2.0) -> DataFrame:
    """One row: how many dimensions are concentrated above ``cut`` and the verdict
    ('global' for none, 'segment' for one, 'interaction' for two or more).

    For fill and render rates the advertiser dimensions are ignored: their
    unfilled bucket makes their concentration meaningless.
    """
    s = scan
    if metric in ("fill_rate", "render_rate"):
        s = s.where(~F.col("dimension").isin(ADVERTISER_DIMENSIONS))
    ranked = F.array_sort(
        F.collect_list(F.when(F.col("concentration").isNotNull(), F.struct((-F.col("concentration")).alias("k"), F.col("dimension").alias("dimension"), F.col("concentration").alias("c"))))
    )
    agg = s.agg(F.count(F.when(F.col("concentration") > cut, 1)).alias("dims_above"), ranked.alias("_r"))
    top = F.element_at(F.col("_r"), 1)
    return agg.select(
        F.lit(metric).alias("metric"),
        F.col("dims_above").cast("long"),
        F.when(F.size("_r") > 0, top["dimension"]).alias("top_dimension"),
        F.when(F.size("_r") > 0, top["c"]).alias("top_concentration"),
        F.when(F.col("dims_above") == 0, "global").when(F.col("dims_above") == 1, "segment").otherwise("interaction").alias("verdict"),
    )


def rca_volume(rollup_1h: DataFrame, win: Windows) -> DataFrame:
    """Share of daily requests each segment retained between windows, and its spread.

    An even loss across every value (narrow dim_min..dim_max around
    total_retained) reads as an outage; a loss confined to one value does not.
    """
    tagged = tag_windows(rollup_1h, win, "hour")
    zero = F.lit(0)
    per = tagged.groupBy("dimension", "value").agg(
        F.sum(F.when(~F.col("_t"), F.col("requests")).otherwise(zero)).alias("b"),
        F.sum(F.when(F.col("_t"), F.col("requests")).otherwise(zero)).alias("t"),
    )
    wd = Window.partitionBy("dimension")
    bdays, tdays = float(win.base_days()), float(win.test_days())
    withtot = per.select("*", F.sum("b").over(wd).alias("_B"), F.sum("t").over(wd).alias("_T"))
    kept = withtot.where((F.col("b") > 0) & (F.col("t") > 0)).select(
        "dimension",
        "value",
        (F.col("b") / bdays).alias("base_daily"),
        (F.col("t") / tdays).alias("test_daily"),
        ((F.col("t") / tdays) / (F.col("b") / bdays)).alias("retained"),
        F.try_divide(F.col("_T") / tdays, F.col("_B") / bdays).alias("total_retained"),
    )
    return kept.select(
        "dimension", "value", "base_daily", "test_daily", "retained",
        F.min("retained").over(wd).alias("dim_min"),
        F.max("retained").over(wd).alias("dim_max"),
        "total_retained",
    )


def rca_cross(labelled: DataFrame, a: str, b: str, metric: str, win: Windows) -> DataFrame:
    """Change of a metric in every cell of two crossed dimensions, with its rate
    and mix effects; sizes an interaction that the marginals dilute."""
    num, den = event_terms(metric)
    tagged = tag_windows(labelled, win)
    pairs = tagged.groupBy(F.col(a).cast("string").alias("a_value"), F.col(b).cast("string").alias("b_value")).agg(
        *[x.alias(k) for k, x in _pair_aggs(num, den).items()]
    )
    rated = compare_rates(pairs, [])
    return rated.select(
        "a_value",
        "b_value",
        "r0",
        "r1",
        F.col("d").alias("change"),
        (F.try_divide(F.col("r1"), F.col("r0")) - F.lit(1.0)).alias("rel_change"),
        "w1",
        ((F.col("w0") + F.col("w1")) / 2.0 * F.col("d")).alias("rate_effect"),
        ((F.col("r0") + F.col("r1")) / 2.0 * (F.col("w1") - F.col("w0"))).alias("mix_effect"),
    )


def _others(dim: str) -> list[str]:
    return [d for d in DIMENSIONS if d != dim]


def uniformity_check(labelled: DataFrame, suspect: tuple[str, str], metric: str, win: Windows) -> DataFrame:
    """Inside a suspect segment, how evenly the change spreads over every other
    dimension's values: a uniform drop points at the segment itself."""
    dim, value = suspect
    inside = labelled.where(F.col(dim) == value)
    rated = event_pair_sums(inside, metric, win, _others(dim)).where((F.col("d0") > 0) & (F.col("d1") > 0))
    rel = F.try_divide(F.col("n1") / F.col("d1"), F.col("n0") / F.col("d0")) - F.lit(1.0)
    out = rated.select(
        "dimension", "value", (F.col("n0") / F.col("d0")).alias("r0"), (F.col("n1") / F.col("d1")).alias("r1"),
        rel.alias("rel_change"), F.col("d1").alias("test_den"),
    )
    wd = Window.partitionBy("dimension")
    return out.select("*", F.min("rel_change").over(wd).alias("dim_min"), F.max("rel_change").over(wd).alias("dim_max"))


def control_compare(labelled: DataFrame, fixed: tuple[str, str], vary: str, metric: str, win: Windows) -> DataFrame:
    """Hold one segment fixed and compare the change across another dimension's values."""
    dim, value = fixed
    num, den = event_terms(metric)
    tagged = tag_windows(labelled.where(F.col(dim) == value), win)
    pairs = tagged.groupBy(F.col(vary).cast("string").alias("value")).agg(*[x.alias(k) for k, x in _pair_aggs(num, den).items()])
    kept = pairs.where((F.col("d0") > 0) & (F.col("d1") > 0))
    return kept.select(
        "value",
        (F.col("n0") / F.col("d0")).alias("r0"),
        (F.col("n1") / F.col("d1")).alias("r1"),
        (F.try_divide(F.col("n1") / F.col("d1"), F.col("n0") / F.col("d0")) - F.lit(1.0)).alias("rel_change"),
        F.col("d0").alias("base_den"),
        F.col("d1").alias("test_den"),
    )


def holdout_check(labelled: DataFrame, suspect: tuple[str, str], metric: str, win: Windows) -> DataFrame:
    """Every other segment's change with and without the suspect's traffic.

    If the suspect is the cause, the echoes in other dimensions go flat once
    its traffic is held out.  One pass: both populations are conditional sums.
    """
    dim, value = suspect
    num, den = event_terms(metric)
    keep = F.col(dim) != value
    tagged = tag_windows(labelled, win).select(
        *_others(dim), "_t", num.alias("_num"), den.alias("_den"), keep.alias("_keep")
    )
    t, k, z = F.col("_t"), F.col("_keep"), F.lit(0.0)
    aggs = {
        "n0": F.sum(F.when(~t, F.col("_num")).otherwise(z)),
        "n1": F.sum(F.when(t, F.col("_num")).otherwise(z)),
        "d0": F.sum(F.when(~t, F.col("_den")).otherwise(z)),
        "d1": F.sum(F.when(t, F.col("_den")).otherwise(z)),
        "m0": F.sum(F.when(~t & k, F.col("_num")).otherwise(z)),
        "m1": F.sum(F.when(t & k, F.col("_num")).otherwise(z)),
        "e0": F.sum(F.when(~t & k, F.col("_den")).otherwise(z)),
        "e1": F.sum(F.when(t & k, F.col("_den")).otherwise(z)),
    }
    sums = marginal_sums(tagged, {}, _others(dim), aggs=aggs, inputs=["_t", "_num", "_den", "_keep"])

    def change(n0: str, n1: str, d0: str, d1: str) -> Column:
        ok = (F.col(d0) > 0) & (F.col(d1) > 0)
        return F.when(ok, F.col(n1) / F.col(d1) - F.col(n0) / F.col(d0))

    return sums.select(
        "dimension", "value", change("n0", "n1", "d0", "d1").alias("change_all"), change("m0", "m1", "e0", "e1").alias("change_without")
    )


def bleed_through_check(labelled: DataFrame, cause: tuple[str, str], metric: str, win: Windows) -> DataFrame:
    """Is each segment's move just its overlap with the cause times the cause's move?

    overlap = share of the segment's test denominator inside the cause;
    predicted = overlap x cause_change; excess = change - predicted.  The
    cause's own sums are recovered per dimension by summing its part over the
    dimension's values, so no cross join is needed.
    """
    dim, value = cause
    num, den = event_terms(metric)
    inside = F.col(dim) == value
    tagged = tag_windows(labelled, win).select(*_others(dim), "_t", num.alias("_num"), den.alias("_den"), inside.alias("_in"))
    t, c, z = F.col("_t"), F.col("_in"), F.lit(0.0)
    aggs = {
        "n0": F.sum(F.when(~t, F.col("_num")).otherwise(z)),
        "n1": F.sum(F.when(t, F.col("_num")).otherwise(z)),
        "d0": F.sum(F.when(~t, F.col("_den")).otherwise(z)),
        "d1": F.sum(F.when(t, F.col("_den")).otherwise(z)),
        "cn0": F.sum(F.when(~t & c, F.col("_num")).otherwise(z)),
        "cn1": F.sum(F.when(t & c, F.col("_num")).otherwise(z)),
        "cd0": F.sum(F.when(~t & c, F.col("_den")).otherwise(z)),
        "cd1": F.sum(F.when(t & c, F.col("_den")).otherwise(z)),
    }
    sums = marginal_sums(tagged, {}, _others(dim), aggs=aggs, inputs=["_t", "_num", "_den", "_in"])
    wd = Window.partitionBy("dimension")
    cause_change = F.try_divide(F.sum("cn1").over(wd), F.sum("cd1").over(wd)) - F.try_divide(F.sum("cn0").over(wd), F.sum("cd0").over(wd))
    withc = sums.select("*", cause_change.alias("_cc"))
    kept = withc.where((F.col("d0") > 0) & (F.col("d1") > 0))
    chg = F.col("n1") / F.col("d1") - F.col("n0") / F.col("d0")
    overlap = F.col("cd1") / F.col("d1")
    return kept.select(
        "dimension", "value", chg.alias("change"), overlap.alias("overlap"), (overlap * F.col("_cc")).alias("predicted"),
        (chg - overlap * F.col("_cc")).alias("excess"),
    )


def displacement_check(labelled: DataFrame, dim: str, a: str, b: str, win: Windows) -> DataFrame:
    """Two segments moving in opposite directions: volumes, separate and joint
    eCPM, and the net revenue change per day, for a, b and both together."""
    tagged = tag_windows(labelled.where(F.col(dim).isin(a, b)), win)
    t, z = F.col("_t"), F.lit(0.0)
    per = tagged.groupBy(F.col(dim).cast("string").alias("grp")).agg(
        F.sum(F.when(~t, F.col("is_impression").cast("double")).otherwise(z)).alias("i0"),
        F.sum(F.when(t, F.col("is_impression").cast("double")).otherwise(z)).alias("i1"),
        F.sum(F.when(~t, F.col("revenue")).otherwise(z)).alias("v0"),
        F.sum(F.when(t, F.col("revenue")).otherwise(z)).alias("v1"),
    )
    both = per.groupBy().agg(*[F.sum(c).alias(c) for c in ("i0", "i1", "v0", "v1")]).select(F.lit("both").alias("grp"), "i0", "i1", "v0", "v1")
    bd, td = float(win.base_days()), float(win.test_days())
    return per.unionByName(both).select(
        "grp",
        (F.col("i0") / bd).alias("base_imps"),
        (F.col("i1") / td).alias("test_imps"),
        ratio(F.col("v0") * 1000.0, "i0").alias("base_ecpm"),
        ratio(F.col("v1") * 1000.0, "i1").alias("test_ecpm"),
        (F.col("v1") / td - F.col("v0") / bd).alias("revenue_change_per_day"),
    )


def entity_sweep(events: DataFrame, id_col: str, metric: str, win: Windows, k: int = 10) -> DataFrame:
    """The k app or advertiser ids whose metric fell the most, weighted by volume.

    score = (r1 - r0) x test denominator; lowest first, ties by id.  The
    per-id sums aggregate map-side, so a hot id costs one row per task.
    """
    num, den = event_terms(metric)
    ids = events.where(F.col(id_col).isNotNull() & (F.col(id_col) != ""))
    tagged = tag_windows(ids, win)
    pairs = tagged.groupBy(F.col(id_col).alias("id")).agg(*[x.alias(k2) for k2, x in _pair_aggs(num, den).items()])
    scored = pairs.where((F.col("d0") > 0) & (F.col("d1") > 0)).select(
        "id",
        (F.col("n0") / F.col("d0")).alias("r0"),
        (F.col("n1") / F.col("d1")).alias("r1"),
        F.col("d1").alias("test_den"),
    ).withColumn("score", (F.col("r1") - F.col("r0")) * F.col("test_den"))
    top = scored.orderBy("score", "id").limit(k)
    return top.select(F.row_number().over(Window.orderBy("score", "id")).cast("int").alias("rank"), "id", "r0", "r1", "test_den", "score")


FACTORS = ["requests", "fill_rate", "render_rate", "price"]


def _factor_rows(day: Column, x0: list[Column], x1: list[Column], v0: Column, v1: Column, base_name: str, test_name: str) -> Column:
    lm = log_mean(v1, v0)
    items = []
    for name, a, b in zip(FACTORS, x0, x1):
        contrib = F.when((a > 0) & (b > 0) & (v0 > 0) & (v1 > 0), lm * F.ln(b / a))
        items.append(F.struct(F.lit(name).alias("factor"), a.alias(base_name), b.alias(test_name), contrib.alias("contribution")))
    return F.inline(F.array(*items))


def daily_factor_sums(events: DataFrame) -> DataFrame:
    """Per UTC day: requests, fills, impressions, revenue."""
    return events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("req"),
        F.sum("is_filled").cast("double").alias("fil"),
        F.sum("is_impression").cast("double").alias("imp"),
        F.sum("revenue").alias("rev"),
    )


def lmdi_attribution(events: DataFrame, win: Windows, segment: tuple[str, str] | None = None) -> DataFrame:
    """Exact split of each test day's revenue change against the base window's
    mean day over requests, fill rate, render rate and price (LMDI).

    contribution = L(V1, V0) x ln(x1 / x0) with L the logarithmic mean; the
    four contributions of a day sum to V1 - V0.  ``segment`` restricts to one
    (dimension, value) of labelled events.
    """
    ev = events if segment is None else events.where(F.col(segment[0]) == segment[1])
    daily = daily_factor_sums(ev.where(win.in_base_time("event_time") | win.in_test_time("event_time")))
    everything = Window.partitionBy()
    in_base = win.in_base_day("day") & ~win.in_test_day("day")
    bd = float(win.base_days())
    base = daily.select(
        "*",
        (F.sum(F.when(in_base, F.col("req"))).over(everything) / bd).alias("_r0"),
        F.sum(F.when(in_base, F.col("fil"))).over(everything).alias("_f0"),
        F.sum(F.when(in_base, F.col("imp"))).over(everything).alias("_i0"),
        F.sum(F.when(in_base, F.col("rev"))).over(everything).alias("_v0"),
        F.sum(F.when(in_base, F.col("req"))).over(everything).alias("_q0"),
    ).where(win.in_test_day("day"))
    x0 = [F.col("_r0"), ratio("_f0", "_q0"), ratio("_i0", "_f0"), ratio("_v0", "_i0")]
    x1 = [F.col("req"), ratio("fil", "req"), ratio("imp", "fil"), ratio("rev", "imp")]
    v0 = x0[0] * x0[1] * x0[2] * x0[3]
    return base.select("day", _factor_rows(F.col("day"), x0, x1, v0, F.col("rev"), "base", "test"))


def attribution_1d(events: DataFrame) -> DataFrame:
    """Factor contributions of every day's revenue against the median day of its
    day type (Monday-Friday or weekend)."""
    daily = daily_factor_sums(events).select(
        "day",
        F.col("req").alias("requests"),
        ratio("fil", "req").alias("fill_rate"),
        ratio("imp", "fil").alias("render_rate"),
        ratio("rev", "imp").alias("price"),
        F.col("rev").alias("V"),
        (F.weekday("day") < 5).alias("_wd"),
    )
    med = daily.groupBy("_wd").agg(*[F.median(f).alias(f"_{f}0") for f in FACTORS])
    j = daily.join(med, "_wd")
    x0 = [F.col(f"_{f}0") for f in FACTORS]
    x1 = [F.col(f) for f in FACTORS]
    v0 = x0[0] * x0[1] * x0[2] * x0[3]
    return j.select("day", _factor_rows(F.col("day"), x0, x1, v0, F.col("V"), "base", "observed"))


def mix_adjusted_gap(expected_revenue: DataFrame, train_start: str, train_end: str) -> DataFrame:
    """Each segment-day's naive eCPM gap (against its pooled training eCPM) beside
    the mix-corrected gap (against the book expectation).  A naive gap with no
    adjusted gap is traffic mix or relabelling, not a price change."""
    lo, hi = dt.date.fromisoformat(train_start), dt.date.fromisoformat(train_end)
    train = expected_revenue.where(F.col("day").between(F.lit(lo), F.lit(hi)) & (F.weekday("day") < 5))
    pooled = train.groupBy("dimension", "value").agg(ratio(F.sum("revenue") * 1000.0, F.sum("impressions")).alias("_pooled"))
    obs = ratio(F.col("revenue") * 1000.0, "impressions")
    return expected_revenue.join(pooled, ["dimension", "value"], "left").select(
        "day",
        "dimension",
        "value",
        obs.alias("observed_ecpm"),
        (F.lit(100.0) * (F.try_divide(obs, F.col("_pooled")) - F.lit(1.0))).alias("naive_gap_pct"),
        (F.lit(100.0) * (ratio("revenue", "revenue_expected") - F.lit(1.0))).alias("adjusted_gap_pct"),
    )


DRILL_SCHEMA = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("factor", T.StringType()),
        T.StructField("contribution", T.DoubleType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("concentration", T.DoubleType()),
        T.StructField("total_effect", T.DoubleType()),
    ]
)

_FACTOR_METRIC = {"fill_rate": "fill_rate", "render_rate": "render_rate", "price": "ecpm"}


def window_cells(labelled: DataFrame, win: Windows) -> DataFrame:
    """Both windows' events summed per (window, nine labels): every drill-down
    level is an aggregation over this much smaller table."""
    tagged = tag_windows(labelled, win)
    return tagged.groupBy("_t", *DIMENSIONS).agg(
        F.count(F.lit(1)).cast("double").alias("req"),
        F.sum("is_filled").cast("double").alias("fil"),
        F.sum("is_impression").cast("double").alias("imp"),
        F.sum("is_click").cast("double").alias("clk"),
        F.sum("revenue").alias("rev"),
    )


def _cell_terms(metric: str) -> tuple[Column, Column]:
    return {
        "fill_rate": (F.col("fil"), F.col("req")),
        "render_rate": (F.col("imp"), F.col("fil")),
        "ecpm": (F.col("rev") * 1000.0, F.col("imp")),
    }[metric]


def _period_factors(cells: DataFrame, win: Windows) -> dict[str, float | None]:
    row = cells.agg(
        *[F.sum(F.when(~F.col("_t"), F.col(c))).alias(f"{c}0") for c in ("req", "fil", "imp", "rev")],
        *[F.sum(F.when(F.col("_t"), F.col(c))).alias(f"{c}1") for c in ("req", "fil", "imp", "rev")],
    ).first()
    return row.asDict() if row else {}


def _lmdi_levels(s: dict, bdays: int, tdays: int) -> list[tuple[str, float | None]]:
    import math

    def div(a, b):
        return None if a is None or b in (None, 0) else a / b

    x0 = [div(s.get("req0"), bdays), div(s.get("fil0"), s.get("req0")), div(s.get("imp0"), s.get("fil0")), div(s.get("rev0"), s.get("imp0"))]
    x1 = [div(s.get("req1"), tdays), div(s.get("fil1"), s.get("req1")), div(s.get("imp1"), s.get("fil1")), div(s.get("rev1"), s.get("imp1"))]
    if any(v is None or v <= 0 for v in x0 + x1):
        return [(f, None) for f in FACTORS]
    v0 = x0[0] * x0[1] * x0[2] * x0[3]
    v1 = x1[0] * x1[1] * x1[2] * x1[3]
    lm = v0 if v0 == v1 else (v1 - v0) / math.log(v1 / v0)
    return [(f, lm * math.log(b / a)) for f, a, b in zip(FACTORS, x0, x1)]


def drill_down(labelled: DataFrame, win: Windows, depth: int = 2, checkpoint: bool = True) -> DataFrame:
    """Guilty factor, then most concentrated dimension, then top segment; narrow
    the scope to that segment and repeat up to ``depth`` levels.

    Labelled events of both windows are first summed per window and label
    combination and checkpointed; each level then aggregates that table and
    brings only its winning row to the driver.
    """
    spark: SparkSession = labelled.sparkSession
    cells = window_cells(labelled, win)
    if checkpoint:
        cells = cut_lineage(cells)
    bdays, tdays = win.base_days(), win.test_days()
    scope = cells
    used: list[str] = []
    rows = []
    for level in range(1, depth + 1):
        contribs = _lmdi_levels(_period_factors(scope, win), bdays, tdays)
        known = [(f, c) for f, c in contribs if c is not None]
        if not known:
            break
        factor, contrib = max(known, key=lambda fc: (abs(fc[1]), -FACTORS.index(fc[0])))
        if factor == "requests":
            rows.append((level, factor, contrib, None, None, None, None))
            break
        metric = _FACTOR_METRIC[factor]
        dims = [d for d in DIMENSIONS if d not in used and not (metric != "ecpm" and d in ADVERTISER_DIMENSIONS)]
        if not dims:
            break
        num, den = _cell_terms(metric)
        src = scope.select(*dims, "_t", num.alias("_num"), den.alias("_den"))
        pairs = marginal_sums(src, {}, dims, aggs=_pair_aggs(F.col("_num"), F.col("_den")), inputs=["_t", "_num", "_den"])
        scan = scan_pairs(pairs).where(F.col("concentration").isNotNull()).orderBy(F.col("concentration").desc(), "dimension").first()
        if scan is None:
            break
        dim = scan["dimension"]
        seg = seg_pairs(pairs.where(F.col("dimension") == dim)).first()
        if seg is None:
            break
        rows.append((level, factor, contrib, dim, seg["segment"], scan["concentration"], seg["total_effect"]))
        used.append(dim)
        scope = scope.where(F.col(dim) == seg["segment"])
    return spark.createDataFrame(rows, DRILL_SCHEMA)
