"""The life of alerts while data arrives: opened, changed, withdrawn.

After each delivery the incident timeline is drawn up from all events so far and
compared with the one before; the differences are messages.  Both are stored per
delivery.  A restarted or repeated run finds them and sends nothing twice.

A delivery is summed once.  Its sums are added to those of earlier deliveries,
unless it brings events of the training weeks: then the books change, and with
them everything that was expected so far.
"""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators import books as bk
from faultline.operators import detect, expected, incidents
from faultline.operators.rollups import merge_rollups
from faultline.plans.drops import Drop
from faultline.plans.inputs import Inputs
from faultline.plans.nightly import TRAIN_END, TRAIN_START
from faultline.sources.tables import is_complete, refresh_table

STATE = ["alert_id", "day", "metric", "dimension", "segment", "observed", "severity"]


def messages(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to send when the alerts ``before`` became those ``after``.

    An alert that stays as it is sends nothing; a withdrawn one is described as
    it was last."""
    old = before.select(*[F.col(c).alias(f"_{c}") for c in STATE])
    both = after.join(old, F.col("alert_id") == F.col("_alert_id"), "full")
    same = F.col("observed").eqNullSafe(F.col("_observed")) & F.col("severity").eqNullSafe(F.col("_severity"))
    message = (
        F.when(F.col("_alert_id").isNull(), "opened").when(F.col("alert_id").isNull(), "withdrawn").when(~same, "changed")
    )
    gone = F.col("alert_id").isNull()
    described = [F.when(gone, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in STATE]
    return both.select(message.alias("message"), *described).where("message is not null")


@dataclass
class AlertLedger:
    """Alerts and messages after each of several deliveries with separate time ranges."""

    inputs: Inputs
    deliveries: Sequence[Drop]
    store: str
    train_start: str = TRAIN_START
    train_end: str = TRAIN_END

    def _once(self, name: str, number: int, build: Callable[[], DataFrame]) -> DataFrame:
        path = posixpath.join(self.store, name, f"drop={number}")
        if not is_complete(self.inputs.spark, path):
            refresh_table(build(), path)
        return self.inputs.spark.read.parquet(path)

    def _rows(self, first: int, last: int) -> DataFrame:
        """Events of the deliveries ``first`` to ``last``."""
        parts = [self.deliveries[n - 1].rows(self.inputs.events()) for n in range(first, last + 1)]
        return functools.reduce(DataFrame.unionByName, parts)

    def _trained(self, number: int) -> int:
        """The last delivery up to ``number`` with events of the training weeks."""
        from_, to = (bk.day_start(self.train_start), bk.day_start(self.train_end, 1))
        hits = [
            n
            for n, drop in enumerate(self.deliveries[:number], 1)
            if (drop.since is None or drop.since < to) and (drop.until is None or drop.until > from_)
        ]
        return max(hits, default=1)

    def _expected(self, number: int) -> DataFrame:
        """Expected and observed sums that delivery ``number`` adds, or starts anew."""
        trained = self._trained(number)

        def build() -> DataFrame:
            dims = self.inputs.dims()
            cells = self._once(
                "training_cells", trained, lambda: bk.training_cells(self._rows(1, trained), dims, self.train_start, self.train_end)
            )
            rows = self._rows(1 if number == trained else number, number)
            return expected.expected_daily(rows, dims, bk.price_book_from_cells(cells), bk.fill_book_from_cells(cells))

        return self._once("expected", number, build)

    def timeline(self, number: int) -> DataFrame:
        """The incident timeline after delivery ``number``, from all events so far."""

        def build() -> DataFrame:
            parts = [self._expected(n) for n in range(self._trained(number), number + 1)]
            keys = ["dimension", "value", "day"]
            sums = merge_rollups(functools.reduce(DataFrame.unionByName, parts), keys, [c for c in parts[0].columns if c not in keys])
            revenue, fills = expected.split_expected(sums)
            daily = sums.where("dimension = 'TOTAL'").select("day", F.col("rows").alias("requests"))
            return incidents.incident_timeline(
                incidents.collapse_incidents(detect.score_alerts(fills, revenue)), detect.volume_alerts(daily)
            )

        return self._once("timeline", number, build)

    def alerts(self, number: int) -> DataFrame:
        rows = self.timeline(number).withColumn("alert_id", incidents.alert_id())
        return rows.withColumnRenamed("root_cause_segment", "segment").select(*STATE)

    def messages(self, number: int) -> DataFrame:
        """What delivery ``number`` had to say; written once."""

        def build() -> DataFrame:
            after = self.alerts(number)
            return messages(self.alerts(number - 1) if number > 1 else after.limit(0), after)

        return self._once("messages", number, build).select(F.lit(number).alias("drop_no"), "*")

    def run(self) -> DataFrame:
        """Take in all deliveries, in order, and return every message."""
        sent = [self.messages(n) for n in range(1, len(self.deliveries) + 1)]
        return functools.reduce(DataFrame.unionByName, sent).select(
            "drop_no", "alert_id", "message", "day", "metric", "dimension", "segment", "observed", "severity"
        )
