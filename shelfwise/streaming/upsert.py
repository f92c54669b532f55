"""Idempotent merge of order-line batches into the stored sales table, by order_id.

The sales table is partitioned by week_start.  A batch is validated with the
sales rules, then for the weeks it touches the stored rows and the batch are
merged (an incoming row replaces a stored row with the same order_id) and
those partitions are replaced.  The merged rows are checkpointed first, so
the partitions being replaced are never read while they are written.

A commit log records each applied batch id; ``upsert_batches`` skips ids
already committed, so a restart resumes after the last committed batch, and
applying a batch a second time leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.ranking import checkpointed
from shelfwise.operators.orders import screen_order_lines
from shelfwise.sources.tables import Tables


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_batches(spark: SparkSession, log_path: str) -> set[int]:
    """Ids of the batches already merged."""
    log = _try_read(spark, log_path)
    return set() if log is None else {r["batch_id"] for r in log.select("batch_id").collect()}


def stored_sales(spark: SparkSession, table_path: str) -> DataFrame:
    df = _try_read(spark, table_path)
    if df is None:
        return spark.createDataFrame([], schemas.ORDER_LINES).select(*schemas.SALES_COLUMNS)
    return df.select(*schemas.SALES_COLUMNS)


def upsert_batch(spark: SparkSession, t: Tables, batch: DataFrame, batch_id: int,
                 table_path: str, quarantine_path: str, log_path: str) -> bool:
    """Merge one batch; returns False when the batch was already committed."""
    if batch_id in committed_batches(spark, log_path):
        return False
    screened = screen_order_lines(t, batch).persist()
    valid = screened.where(F.col("reason").isNull()).select(*schemas.SALES_COLUMNS)
    invalid = screened.where(F.col("reason").isNotNull()).select(*schemas.SALES_COLUMNS, "reason")
    stored = _try_read(spark, table_path)
    if stored is None:
        merged = valid
    else:
        weeks = valid.select("week_start").distinct()
        current = stored.select(*schemas.SALES_COLUMNS).join(F.broadcast(weeks), "week_start",
                                                             "left_semi")
        kept = current.join(valid.select("order_id"), "order_id", "left_anti")
        merged = kept.unionByName(valid)
    merged = checkpointed(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start").parquet(table_path))
    seen = _try_read(spark, quarantine_path)
    if seen is not None:
        invalid = invalid.join(seen.select("order_id"), "order_id", "left_anti")
    invalid.write.mode("append").parquet(quarantine_path)
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(log_path)
    screened.unpersist()
    return True


def upsert_batches(spark: SparkSession, t: Tables, batches: Iterable[tuple[int, DataFrame]],
                   table_path: str, quarantine_path: str, log_path: str) -> int:
    """Merge batches in order, skipping committed ids; returns how many were applied."""
    applied = 0
    for batch_id, df in batches:
        if upsert_batch(spark, t, df, batch_id, table_path, quarantine_path, log_path):
            applied += 1
    return applied
