"""The nightly chain: books -> expected values -> alerts -> incidents -> timeline.

Each stage is written to the shared store and read back before the next one
uses it.  That cuts the lineage (a lost executor recomputes from the stored
table, not from raw events), keeps every small table computed once even when
several reports read it, and lets a rerun replace -- never append to -- the
previous night's tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators import books as bk
from faultline.operators import detect, expected
from faultline.plans.current import keep_current, read_current
from faultline.plans.inputs import Inputs
from faultline.session import store_path
from faultline.sources.tables import is_complete, read_table, refresh_table

# Defaults of the sample traffic (40 days from Monday 2026-06-01): the books
# are learned on four full weeks of weekdays under the older label snapshot,
# and the newer snapshot takes over at SNAPSHOT_CUT.
TRAIN_START = "2026-06-08"
TRAIN_END = "2026-07-05"
SNAPSHOT_CUT = dt.datetime(2026, 7, 6, tzinfo=dt.timezone.utc)
SERIES_ORIGIN = "2026-06-01"


def run_store(inputs: Inputs, name: str = "nightly") -> str:
    """Store folder of one input folder's runs, under the shared folder."""
    tag = hashlib.sha1(inputs.data_dir.encode("utf-8")).hexdigest()[:12]
    return store_path(inputs.spark, name, tag)


def input_store(inputs: Inputs) -> str:
    """Store folder of tables derived from the input files as they are now.

    Once a file is added, replaced or removed the folder is another one, so no
    job reads a table built from older input."""
    return posixpath.join(run_store(inputs, "store"), inputs.version())


def label_store(inputs: Inputs) -> str:
    """Store folder of tables that follow the event files by themselves.

    It changes only with the label tables."""
    return posixpath.join(run_store(inputs, "store"), "labels", inputs.labels_version())


@dataclass
class Nightly:
    """Books, expected values, alerts and incidents of one input folder.

    Thresholds default to the production values.  A stage is computed once per
    version of the input and combination of settings it depends on.
    """

    inputs: Inputs
    store: str | None = None
    train_start: str = TRAIN_START
    train_end: str = TRAIN_END
    min_requests: int = 5000
    min_impressions: int = 2000
    phi: float = 1.6
    sigma: float = 0.005
    z_min: float = 8.0
    volume_z_min: float = 6.0
    _memo: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.store is None:
            self.store = posixpath.join(input_store(self.inputs), "nightly")

    @property
    def spark(self):
        return self.inputs.spark

    def _stored(self, name: str, build, *settings: float) -> DataFrame:
        if name not in self._memo:
            used = "-".join(str(s) for s in (self.train_start, self.train_end, *settings))
            path = posixpath.join(self.store, name, used)
            if not is_complete(self.spark, path):
                refresh_table(build(), path)
            self._memo[name] = read_table(self.spark, path)
        return self._memo[name]

    def _kept(self, name: str, build, *settings: str) -> DataFrame:
        """Daily sums of events that are updated, not rebuilt, as event files arrive."""
        if name not in self._memo:
            path = posixpath.join(label_store(self.inputs), name, "-".join((self.train_start, self.train_end, *settings)))
            keep_current(self.inputs, path, build, "day")
            self._memo[name] = read_current(self.spark, path, "day")
        return self._memo[name]

    def events(self) -> DataFrame:
        return self.inputs.events()

    def training_cells(self) -> DataFrame:
        """The training window summed per day and driver cell; both books read it."""
        return self._kept(
            "training_cells", lambda events: bk.training_cells(events, self.inputs.dims(), self.train_start, self.train_end)
        )

    def books_mark(self) -> str:
        """A value that changes with the books: expected sums rest on them."""
        books = (self.price_book(), self.fill_book())
        found = [b.agg(F.sum(F.xxhash64(*b.columns).cast("decimal(38,0)"))).first()[0] for b in books]
        return hashlib.sha1(str(found).encode()).hexdigest()[:12]

    def price_book(self) -> DataFrame:
        return self._stored("price_book", lambda: bk.price_book_from_cells(self.training_cells()))

    def fill_book(self) -> DataFrame:
        return self._stored("fill_book", lambda: bk.fill_book_from_cells(self.training_cells()))

    def expected(self) -> DataFrame:
        """Fill-side and price-side expected sums from one pass over the events."""
        return self._kept(
            "expected_daily",
            lambda events: expected.expected_daily(events, self.inputs.dims(), self.price_book(), self.fill_book()),
            self.books_mark(),
        )

    def expected_revenue(self) -> DataFrame:
        return self._stored("expected_revenue_1d", lambda: expected.split_expected(self.expected())[0])

    def expected_fills(self) -> DataFrame:
        return self._stored("expected_fills_1d", lambda: expected.split_expected(self.expected())[1])

    def scores(self) -> DataFrame:
        """Unfiltered segment-scope scores, for reports that look below the threshold."""
        return detect.segment_scores(
            self.expected_fills(), self.expected_revenue(), self.min_requests, self.min_impressions, self.phi, self.sigma
        )

    def alerts(self) -> DataFrame:
        return self._stored(
            "alerts",
            lambda: detect.score_alerts(
                self.expected_fills(),
                self.expected_revenue(),
                min_requests=self.min_requests,
                min_impressions=self.min_impressions,
                phi=self.phi,
                sigma=self.sigma,
                z_min=self.z_min,
            ),
            *self._alert_settings(),
        )

    def _alert_settings(self) -> tuple[float, ...]:
        return (self.min_requests, self.min_impressions, self.phi, self.sigma, self.z_min)

    def daily_requests(self) -> DataFrame:
        """Requests per day: the TOTAL rows of the expected-value pass, which
        counts every event, so the nightly run scans the events only once."""
        return self._stored(
            "daily_requests",
            lambda: self.expected().where(F.col("dimension") == "TOTAL").select("day", F.col("rows").alias("requests")),
        )

    def volume_alerts(self) -> DataFrame:
        return detect.volume_alerts(self.daily_requests(), self.volume_z_min)

    def incidents(self) -> DataFrame:
        return self._stored("incidents", lambda: incidents.collapse_incidents(self.alerts()), *self._alert_settings())

    def timeline(self) -> DataFrame:
        return self._stored(
            "timeline",
            lambda: incidents.incident_timeline(self.incidents(), self.volume_alerts()),
            *self._alert_settings(),
            self.volume_z_min,
        )

    def last_day(self) -> dt.date:
        """Last UTC day with events (one value from the small daily table)."""
        return self.daily_requests().agg(F.max("day")).first()[0]

    def episodes(self) -> DataFrame:
        return incidents.incident_episodes(self.timeline(), self.last_day())

    def event_days(self) -> DataFrame:
        return self.daily_requests().select("day")

