"""Derived tables shared by the jobs of one data set.

``Context`` loads the source tables once and derives the clean ledger, the
sales table and the enriched facts lazily, each at most once per context, so
a job that needs the clean ledger in several places builds one plan for it.
Within a job Catalyst reuses identical exchanges.  Across jobs, the screened
ledger, the lenient ledger, the screened order lines, the complete demand
panel and the feature split are stored once per version of the source files below the shared
checkpoint folder and read back, so later jobs start from them instead of
re-cleaning the raw tables (and their lineage stays short).
"""

from __future__ import annotations

import functools
import glob
import hashlib
import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import cleaning, explore, forecast, kpis, orders
from shelfwise.session import shared_dir
from shelfwise.sources.tables import Tables


def source_fingerprint(data_dir: str) -> str | None:
    """A digest of the source files' names, sizes and modification times.

    None when the folder is not on a local or mounted file system, in which
    case derived tables are not reused between jobs.
    """
    path = data_dir[len("file:"):] if data_dir.startswith("file:") else data_dir
    if "://" in path or not os.path.isdir(path):
        return None
    parts = []
    for name in SOURCE_TABLES:
        for candidate in (f"{name}.parquet", name):
            root = os.path.join(path, candidate)
            if not os.path.exists(root):
                continue
            for dirpath, _, files in os.walk(root) if os.path.isdir(root) else [("", [], [root])]:
                for f in sorted(files):
                    st = os.stat(os.path.join(dirpath, f))
                    parts.append(f"{os.path.join(dirpath, f)}:{st.st_size}:{st.st_mtime_ns}")
    digest = hashlib.sha256("\n".join([os.path.abspath(path), code_digest(), *parts]).encode())
    return digest.hexdigest()[:24]


@functools.cache
def code_digest() -> str:
    """A digest of this package's source, so a code change never reuses older derived tables."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for dirpath, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode() + b"\0" + fh.read())
    return h.hexdigest()


SOURCE_TABLES = ["stores", "suppliers", "products", "inventory_ledger", "order_lines"]


class Context:
    def __init__(self, spark: SparkSession, data_dir: str, tables: Tables | None = None,
                 clean: DataFrame | None = None, sales: DataFrame | None = None,
                 reuse: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.t = tables if tables is not None else Tables.load(spark, data_dir)
        # Derived base tables are stored once per version of the source files
        # and read back by later jobs; explicit tables switch this off.
        given = tables is not None or clean is not None or sales is not None
        self.fingerprint = source_fingerprint(data_dir) if reuse and not given else None
        # Stored tables, when given, replace their recomputation from source.
        if clean is not None:
            self.__dict__["clean"] = clean
        if sales is not None:
            self.__dict__["sales"] = sales

    def materialized(self, name: str, build) -> DataFrame:
        """`build()` stored below the shared folder for this source version, then read back.

        Each writer uses its own folder and readers take any completed one, so
        a failed or concurrent write never leaves a half table in use and
        nothing is deleted.
        """
        root = shared_dir(self.spark)
        if self.fingerprint is None or ("://" in root and not root.startswith("file:")):
            return build()
        base = os.path.join(root.removeprefix("file:"), "derived", self.fingerprint, name)
        done = sorted(glob.glob(os.path.join(base, "*", "_SUCCESS")))
        if done:
            return self.spark.read.parquet(os.path.dirname(done[0]))
        target = os.path.join(base, uuid.uuid4().hex)
        build().write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    @cached_property
    def screened_ledger(self) -> DataFrame:
        return self.materialized("screened_ledger", lambda: cleaning.screen_ledger(self.t))

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_rows(self.screened_ledger)

    @cached_property
    def lenient(self) -> DataFrame:
        return self.materialized("lenient_ledger",
                                 lambda: cleaning.clean_inventory_lenient(self.t.ledger))

    @cached_property
    def screened_orders(self) -> DataFrame:
        return self.materialized("screened_orders", lambda: orders.screen_order_lines(self.t))

    @cached_property
    def sales(self) -> DataFrame:
        from pyspark.sql import functions as F

        from shelfwise import schemas

        return self.screened_orders.where(F.col("reason").isNull()).select(*schemas.SALES_COLUMNS)

    @cached_property
    def fact(self) -> DataFrame:
        return kpis.inventory_fact(self.clean, self.t.small_stores, self.t.products)

    @cached_property
    def sales_e(self) -> DataFrame:
        return kpis.sales_enriched(self.sales, self.t.small_stores, self.t.products)

    @cached_property
    def snapshot(self) -> DataFrame:
        return kpis.latest_inventory_snapshot(self.clean, self.t.small_stores, self.t.products)

    @cached_property
    def flat(self) -> DataFrame:
        return explore.flat_inventory_dataset(self.lenient, self.t.small_stores, self.t.products,
                                              self.t.small_suppliers)

    @cached_property
    def panel(self) -> DataFrame:
        """Weekly demand per clean ledger key (order-line units, zeros kept)."""
        return forecast.weekly_demand_series(self.clean, self.sales)

    @cached_property
    def complete_panel(self) -> DataFrame:
        return self.materialized("complete_panel", lambda: forecast.complete_series(self.panel))

    @cached_property
    def features(self) -> DataFrame:
        return forecast.demand_features(self.complete_panel)

    @cached_property
    def split(self) -> DataFrame:
        return self.materialized("feature_split",
                                 lambda: forecast.chronological_split(self.features))

    @cached_property
    def linear_model(self):
        return forecast.linear_model(self.split.where("split = 'train'"))

    @cached_property
    def forest_model(self):
        return forecast.forest_model(self.split.where("split = 'train'"))

    @cached_property
    def holdout(self) -> DataFrame:
        return forecast.holdout_results(self.split, self.linear_model, self.forest_model)

    @cached_property
    def next_features(self) -> DataFrame:
        return forecast.next_week_features(self.complete_panel)

    @cached_property
    def next_week_forest(self) -> DataFrame:
        return forecast.forecast_next_week(self.features, self.next_features)

    @cached_property
    def recent_demand(self) -> DataFrame:
        return alerts.recent_average_demand(self.complete_panel)

    @cached_property
    def alerts(self) -> DataFrame:
        """Alerts under the naive next-week forecast (last week's demand)."""
        return alerts.inventory_alerts(alerts.naive_next_week(self.complete_panel), self.snapshot,
                                       self.recent_demand, self.t.small_suppliers)

    @cached_property
    def forest_alerts(self) -> DataFrame:
        """Alerts under the refitted forest's next-week forecast."""
        return alerts.inventory_alerts(self.next_week_forest, self.snapshot, self.recent_demand,
                                       self.t.small_suppliers)
