"""Label lookups: attach dimension labels to events.

Every dimension table holds several label snapshots of the same ids, each with
a validity range ``[valid_from, valid_to)``.  Rates and prices must be read
through the snapshot valid at the event's own time (an as-of lookup); traffic
shares compared across a relabelling are read through today's labels instead
(``label_events(..., current=True)``).  Mixing the two up manufactures incidents.

The lookup is one left join per dimension table, on the id and the validity
range.  Dimension tables are small and do not grow with traffic, so Spark
broadcasts them by their size; a table above its threshold gets a shuffle join,
where adaptive execution splits a hot id.  Either way each event matches at most
one row: overlapping ranges are resolved first, the newer row winning, so the
event count never changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.schemas import DIMENSION_TABLES, UNFILLED, UNKNOWN


def resolve_overlaps(snapshots: DataFrame, table: str) -> DataFrame:
    """One row for each stretch of time in which an id's labels come from the same
    snapshot row, from ``valid_from`` to before ``valid_until`` (NULL: open).

    Where several rows of an id hold, the one with the latest ``valid_from``
    counts; an older row applies again once a newer one has ended.  An id has a
    row per label delivery, so its few rows fit in one array, whatever the traffic.
    """
    key, labels = DIMENSION_TABLES[table]
    rows = snapshots.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.collect_set(F.struct("valid_from", "valid_to", *labels)).alias("_rows")
    )
    cuts = F.array_union(F.transform("_rows", lambda r: r["valid_from"]), F.transform("_rows", lambda r: r["valid_to"]))
    spans = rows.withColumn("_cuts", F.array_sort(F.array_compact(cuts))).select(
        key, "_rows", "_cuts", F.posexplode("_cuts").alias("_at", "valid_from")
    )
    holds = F.filter(
        "_rows",
        lambda r: (r["valid_from"] <= F.col("valid_from")) & (r["valid_to"].isNull() | (F.col("valid_from") < r["valid_to"])),
    )
    found = spans.select(
        key, "valid_from", F.get("_cuts", F.col("_at") + 1).alias("valid_until"), F.array_max(holds).alias("_row")
    ).where(F.col("_row").isNotNull())
    return found.select(key, *[F.col(f"_row.{c}").alias(c) for c in labels], "valid_from", "valid_until")


@dataclass
class Dimensions:
    """The three dimension tables, overlap-resolved."""

    tables: dict[str, DataFrame]
    _sides: dict = field(default_factory=dict, repr=False)

    def lookup_side(self, table: str, labels: list[str], current: bool) -> DataFrame:
        """The join side of one table: key, labels and validity under ``_<table>_`` names.
        Built once per table and shape."""
        cache_key = (table, tuple(labels), current)
        if cache_key not in self._sides:
            key = DIMENSION_TABLES[table][0]
            snap = self.current(table) if current else self.tables[table]
            self._sides[cache_key] = snap.select(
                F.col(key).alias(f"_{table}_key"),
                *[F.col(c).alias(f"_{table}_{c}") for c in labels],
                F.col("valid_from").alias(f"_{table}_from"),
                F.col("valid_until").alias(f"_{table}_until"),
            )
        return self._sides[cache_key]

    @classmethod
    def prepare(cls, raw: dict[str, DataFrame]) -> "Dimensions":
        """Resolve the overlaps of raw snapshots."""
        return cls({name: resolve_overlaps(df, name) for name, df in raw.items()})

    def current(self, table: str) -> DataFrame:
        """Rows of today's snapshot: open-ended after overlap resolution."""
        return self.tables[table].where(F.col("valid_until").isNull())


def _join_labels(
    events: DataFrame,
    dims: Dimensions,
    table: str,
    labels: list[str],
    time_col: str | None,
    current: bool,
) -> tuple[DataFrame, Column, dict[str, Column]]:
    key = DIMENSION_TABLES[table][0]
    side = dims.lookup_side(table, labels, current)
    k, f, u = f"_{table}_key", f"_{table}_from", f"_{table}_until"
    cond = F.col(key) == F.col(k)
    if time_col is not None:
        t = F.col(time_col)
        cond = cond & (F.col(f) <= t) & (F.col(u).isNull() | (t < F.col(u)))
    joined = events.join(side, cond, "left")
    matched = F.col(k).isNotNull()
    return joined, matched, {c: F.col(f"_{table}_{c}") for c in labels}


def _label_columns(
    table: str,
    labels: list[str],
    matched: Column,
    found: dict[str, Column],
    default: str,
    unfilled: str | None,
    rename: dict[str, str],
) -> list[Column]:
    key = DIMENSION_TABLES[table][0]
    outs = []
    for c in labels:
        value = F.when(matched, found[c]).otherwise(F.lit(default))
        if unfilled is not None:
            value = F.when(F.col(key) == "", F.lit(unfilled)).otherwise(value)
        outs.append(value.alias(rename.get(c, c)))
    return outs


def attach_labels(
    events: DataFrame,
    dims: Dimensions,
    table: str,
    labels: list[str] | None = None,
    *,
    time_col: str | None = "event_time",
    default: str = UNKNOWN,
    unfilled: str | None = None,
    current: bool = False,
    rename: dict[str, str] | None = None,
    matched_col: str | None = None,
) -> DataFrame:
    """Left-join one dimension table's labels onto events.

    ``time_col`` selects the snapshot valid at that instant; ``current=True``
    uses today's snapshot whatever the event time.  A NULL or unmatched id
    gives ``default``.  With ``unfilled`` set, an empty advertiser id (an
    unfilled request) gives that label instead.  ``matched_col`` names an
    optional boolean output telling whether the id found a row.
    """
    labels = list(labels or DIMENSION_TABLES[table][1])
    joined, matched, found = _join_labels(events, dims, table, labels, None if current else time_col, current)
    outs = _label_columns(table, labels, matched, found, default, unfilled, rename or {})
    if matched_col:
        outs.append(matched.alias(matched_col))
    return joined.select(*[F.col(c) for c in events.columns], *outs)


def label_events(
    events: DataFrame,
    dims: Dimensions,
    *,
    time_col: str = "event_time",
    unfilled: str | None = UNFILLED,
    current: bool = False,
) -> DataFrame:
    """Events with all nine segment labels.

    As-of labels by default; ``current=True`` restates every event under
    today's labels.  Advertiser labels of unfilled requests are ``unfilled``
    ('UNFILLED'); pass ``None`` to treat them as unmatched ('unknown').
    """
    joined, outs = events, []
    for table in DIMENSION_TABLES:
        labels = DIMENSION_TABLES[table][1]
        joined, matched, found = _join_labels(joined, dims, table, labels, None if current else time_col, current)
        outs += _label_columns(table, labels, matched, found, UNKNOWN, unfilled if table == "advertisers" else None, {})
    return joined.select(*[F.col(c) for c in events.columns], *outs)


def attach_book(events: DataFrame, book: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of events to a book on its driver cell; events of a missing cell drop out.

    A book has one row per driver cell, a few hundred; read from its stored
    table, Spark knows its size and broadcasts it.
    """
    return events.join(book, keys, "inner")
