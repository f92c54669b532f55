"""The source tables, read lazily under declared schemas.

``Tables.load(spark, data_dir)`` expects one Parquet file (or folder) per
table: ``stores``, ``suppliers``, ``products``, ``inventory_ledger``,
``order_lines`` and, for jobs on deliveries, ``purchase_orders`` and
``goods_receipts``.  Reading with a declared schema means a type change in the
export fails the read instead of silently changing results downstream.

``small_stores`` and ``small_suppliers`` are the masters that do not grow
with the data; like ``products`` (which does) they are joined as lookup
sides whose broadcast Spark decides against its size threshold.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.functions.joins import lookup_side


def _path(data_dir: str, name: str) -> str:
    for candidate in (f"{name}.parquet", name):
        p = os.path.join(data_dir, candidate)
        if os.path.exists(p) or "://" in data_dir:
            return p
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Read one Parquet table under its declared schema, columns in schema order."""
    df = spark.read.schema(schema).parquet(_path(data_dir, name))
    return df.select(*[f.name for f in schema.fields])


def delivered_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table with the columns and types that its files have, for checks before any job reads it."""
    return spark.read.parquet(_path(data_dir, name))


# Table name in the data folder and declared schema of each source table.
SOURCES = {
    "stores": ("stores", schemas.STORES),
    "suppliers": ("suppliers", schemas.SUPPLIERS),
    "products": ("products", schemas.PRODUCTS),
    "ledger": ("inventory_ledger", schemas.RAW_LEDGER),
    "order_lines": ("order_lines", schemas.ORDER_LINES),
    "purchase_orders": ("purchase_orders", schemas.PURCHASE_ORDERS),
    "receipts": ("goods_receipts", schemas.GOODS_RECEIPTS),
}


def _source(attr: str) -> property:
    def get(self: Tables) -> DataFrame:
        if self._frames.get(attr) is None:
            name, schema = SOURCES[attr]
            self._frames[attr] = read_table(self._spark, self._data_dir, name, schema)
        return self._frames[attr]

    def put(self: Tables, df: DataFrame) -> None:
        self._frames[attr] = df

    return property(get, put)


class Tables:
    """The source tables of one data set.

    Given frames are used as they are; the others are read from `data_dir`
    on first use, so a job touches only the tables it needs.
    """

    stores = _source("stores")
    suppliers = _source("suppliers")
    products = _source("products")
    ledger = _source("ledger")
    order_lines = _source("order_lines")
    purchase_orders = _source("purchase_orders")
    receipts = _source("receipts")

    def __init__(self, stores: DataFrame | None = None, suppliers: DataFrame | None = None,
                 products: DataFrame | None = None, ledger: DataFrame | None = None,
                 order_lines: DataFrame | None = None, spark: SparkSession | None = None,
                 data_dir: str | None = None):
        self._spark = spark
        self._data_dir = data_dir
        self._frames = {"stores": stores, "suppliers": suppliers, "products": products,
                        "ledger": ledger, "order_lines": order_lines}

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Tables:
        return cls(spark=spark, data_dir=data_dir)

    @cached_property
    def small_stores(self) -> DataFrame:
        """Stores as a lookup join side."""
        return lookup_side(self.stores)

    @cached_property
    def small_suppliers(self) -> DataFrame:
        """Suppliers as a lookup join side."""
        return lookup_side(self.suppliers)
