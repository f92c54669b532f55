"""Order lines as a stream: exactly-once ingestion and aggregates that close on a deadline.

Every micro-batch goes through ``foreachBatch``:

1. each line is validated with the sales rules; invalid lines go to a quarantine table;
2. valid lines whose order_id is already stored are dropped (an anti join
   restricted to the batch's week_start partitions), copies inside the batch
   collapse, and the rest are appended to the *accepted lines* table,
   partitioned by batch and week_start;
3. aggregates (weekly demand, monthly revenue, daily store revenue) are totals of
   the lines that each batch added, kept in one partition per batch, and are summed
   over the batches when they are read.  So a batch costs what it brings, however
   many lines are stored and however old the periods are that it touches.

The totals of a batch are a pure function of its accepted lines, and step 2 never
stores an id twice, so replaying a batch after a failure or restarting the query from
its checkpoint gives the same tables.  A line counts "on time" when it was
ingested before its period's deadline; later lines are kept apart as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.functions.columns import money, month_label
from shelfwise.operators.orders import with_reasons
from shelfwise.sources.tables import Tables

LINE_COLUMNS = [f.name for f in schemas.ORDER_LINES.fields]
BATCH_BYTES = 256 << 20  # of files that one micro-batch takes in
BATCH = "batch"  # partition column: the micro-batch that added a row
LATE = "is_late"


def read_order_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Order-line files as a stream under the declared schema (no inference).

    A micro-batch takes files up to `batch_bytes`, at least one, so the number of batches
    follows the amount of data and not the number of files it arrives in.
    """
    return (spark.readStream.schema(schemas.ORDER_LINES)
            .option("maxBytesPerTrigger", batch_bytes).parquet(source))


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def accepted_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """The accepted-lines table (11 order-line columns), or None before the first batch."""
    df = _try_read(spark, path)
    return None if df is None else df.select(*LINE_COLUMNS)


def sales_table(spark: SparkSession, path: str) -> DataFrame:
    """The sales table kept by the stream: the ten sales columns of the accepted lines."""
    df = accepted_lines(spark, path)
    if df is None:
        return spark.createDataFrame([], schemas.ORDER_LINES).select(*schemas.SALES_COLUMNS)
    return df.select(*schemas.SALES_COLUMNS)


def accept_batch(batch: DataFrame, batch_id: int, t: Tables, lines_path: str, quarantine_path: str) -> None:
    """Validate one batch, store its new valid lines under its id and quarantine the invalid ones."""
    spark = batch.sparkSession
    # A line without an id could not be recognised when it comes again.
    screened = with_reasons(t, batch.where(F.col("order_id").isNotNull()))
    new = screened.where(F.col("reason").isNull()).select(*LINE_COLUMNS)
    stored = accepted_lines(spark, lines_path)
    if stored is not None:
        weeks = batch.select("week_start").distinct()
        known = stored.join(F.broadcast(weeks), "week_start", "left_semi").select("order_id")
        new = new.join(known, "order_id", "left_anti")
    # After the join, so that one shuffle by order_id serves both.
    new = _distinct(new).withColumn(BATCH, F.lit(batch_id))
    _by_partition(new, "week_start").write.mode("append").partitionBy(BATCH, "week_start").parquet(lines_path)
    invalid = _distinct(screened.where(F.col("reason").isNotNull()), "reason")
    seen = _try_read(spark, quarantine_path)
    if seen is not None:
        invalid = invalid.join(seen.select("order_id"), "order_id", "left_anti")
    invalid.hint("rebalance").write.mode("append").parquet(quarantine_path)


def _distinct(lines: DataFrame, *others: str) -> DataFrame:
    """One row for each line, with the first time it was ingested."""
    return (lines.groupBy(*schemas.SALES_COLUMNS, *others).agg(F.min("ingested_at").alias("ingested_at"))
            .select(*LINE_COLUMNS, *others))


def _by_partition(df: DataFrame, key: str) -> DataFrame:
    """The rows gathered by partition value, so that each partition gets few files."""
    return df.hint("rebalance", key)


def _replace_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows as those of one batch, in place of what an earlier try of that batch stored."""
    (df.withColumn(BATCH, F.lit(batch_id)).hint("rebalance").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def ingest_order_stream(stream: DataFrame, t: Tables, lines_path: str, quarantine_path: str,
                        checkpoint: str) -> StreamingQuery:
    """Start the exactly-once ingestion of a stream of order lines into the accepted lines."""
    def each(batch: DataFrame, batch_id: int) -> None:
        accept_batch(batch, batch_id, t, lines_path, quarantine_path)

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


class Rollup:
    """An aggregate of accepted lines, kept as totals of each batch.

    `period_of` gives a line's period key and `period_deadline` the time from
    which a line of that period counts as late.  `totals` are summable aggregates
    over lines; each is reported for the lines on time and, if named in `late`,
    for the late ones as `late_<name>`.  Once the stream has seen a line ingested
    at or after a period's deadline the period is closed: its on-time figures can
    no longer change.
    """

    def __init__(self, keys: list[str], period: str, period_of: Callable[[], Column],
                 period_deadline: Callable[[Column], Column],
                 totals: Callable[[], dict[str, Column]], late: list[str]):
        self.keys = keys
        self.period = period
        self.period_of = period_of
        self.period_deadline = period_deadline
        self.totals = totals
        self.late = late

    def with_late(self, lines: DataFrame) -> DataFrame:
        """The lines with their period and whether they came after its deadline."""
        late = F.col("ingested_at") >= self.period_deadline(F.col(self.period))
        return lines.withColumn(self.period, self.period_of()).withColumn(LATE, late)

    def batch_totals(self, lines: DataFrame) -> DataFrame:
        return self.with_late(lines).groupBy(*self.keys, LATE).agg(*(c.alias(name) for name, c in self.totals().items()))

    def summed(self, totals: DataFrame) -> DataFrame:
        """The aggregate, key columns first, from the totals of all batches."""
        def total(name: str, late: bool) -> Column:
            own = F.when(F.col(LATE) == late, F.col(name)).otherwise(0)
            return F.sum(own).cast(totals.schema[name].dataType).alias(f"late_{name}" if late else name)

        return totals.groupBy(*self.keys).agg(*(total(name, False) for name in self.totals()),
                                              *(total(name, True) for name in self.late))

    def refresh(self, spark: SparkSession, batch_id: int, lines_path: str, agg_path: str, late_path: str) -> None:
        """Store the totals and the late lines of what a batch added to the accepted lines."""
        stored = _try_read(spark, lines_path)
        if stored is None:
            return
        lines = stored.where(F.col(BATCH) == batch_id).select(*LINE_COLUMNS)
        _replace_batch(self.batch_totals(lines), batch_id, agg_path)
        _replace_batch(self.with_late(lines).where(LATE).drop(LATE), batch_id, late_path)

    def emit_closed(self, batch: DataFrame, agg_path: str, closed_path: str) -> None:
        """Append the rows of periods that closed by the batch's latest ingestion time, once."""
        now = batch.agg(F.max("ingested_at")).first()[0]
        totals = _try_read(batch.sparkSession, agg_path)
        if now is None or totals is None:
            return
        closed = self.summed(totals.where(self.period_deadline(F.col(self.period)) <= F.lit(now)))
        done = _try_read(batch.sparkSession, closed_path)
        if done is not None:
            closed = closed.join(done.select(*self.keys), self.keys, "left_anti")
        closed.write.mode("append").parquet(closed_path)


WEEKLY_DEMAND = Rollup(
    keys=["week_start", "store_id", "product_id"],
    period="week_start",
    period_of=lambda: F.col("week_start"),
    period_deadline=lambda p: F.to_timestamp(F.date_add(p, 21)),
    totals=lambda: {"units": F.sum("quantity"), "lines": F.count(F.lit(1))},
    late=["units", "lines"],
)

MONTHLY_REVENUE = Rollup(
    keys=["month"],
    period="month",
    period_of=lambda: month_label("order_date"),
    period_deadline=lambda p: F.to_timestamp(
        F.date_add(F.add_months(F.to_date(F.concat(p, F.lit("-01"))), 1), 7)),
    totals=lambda: {"revenue": money(F.sum("revenue")), "orders": F.count_distinct("order_id")},
    late=["revenue", "orders"],
)

DAILY_STORE_REVENUE = Rollup(
    keys=["order_date", "store_id"],
    period="order_date",
    period_of=lambda: F.col("order_date"),
    period_deadline=lambda p: F.to_timestamp(F.date_add(p, 3)),
    totals=lambda: {"revenue": money(F.sum("revenue")), "units": F.sum("quantity"), "lines": F.count(F.lit(1))},
    late=["lines"],
)


def rollup_order_stream(stream: DataFrame, t: Tables, rollup: Rollup, lines_path: str,
                        quarantine_path: str, agg_path: str, late_path: str,
                        checkpoint: str, closed_path: str | None = None) -> StreamingQuery:
    """Start ingestion plus one rollup that takes in what each batch adds.

    With `closed_path`, the rows of each period are also appended there once,
    in the first batch after the period closes.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        accept_batch(batch, batch_id, t, lines_path, quarantine_path)
        rollup.refresh(batch.sparkSession, batch_id, lines_path, agg_path, late_path)
        if closed_path is not None:
            rollup.emit_closed(batch, agg_path, closed_path)

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def rollup_table(spark: SparkSession, rollup: Rollup, agg_path: str) -> DataFrame | None:
    """The stored rollup, key columns first."""
    totals = _try_read(spark, agg_path)
    return None if totals is None else rollup.summed(totals)
