"""Made-up order lines that arrive in many small files."""

import datetime as dt
import os

from shelfwise.streaming import orders as S
from tests.helpers import SPRING, chain, order_line, simulated_ledger


def arrive(spark, root, **options):
    """Ingest six files, each with new lines, a copy of an earlier one and an invalid one; (order ids, batches)."""
    t = chain(spark, simulated_ledger(weeks=3))
    for i in range(6):
        day = SPRING + dt.timedelta(days=i)
        rows = [order_line(i, day, 2), order_line(100 + i, day, 3), order_line(max(0, i - 3), SPRING + dt.timedelta(days=max(0, i - 3)), 2),
                order_line(200 + i, day, 0)]
        spark.createDataFrame(rows, t.order_lines.schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    stream = S.read_order_stream(spark, f"{root}/landing", **options)
    query = S.ingest_order_stream(stream, t, f"{root}/lines", f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    rejected = [r.order_id for r in spark.read.parquet(f"{root}/quarantine").collect()]
    assert sorted(rejected) == [f"ORD{200 + i:011d}" for i in range(6)]
    batches = [name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()]
    return sorted(r.order_id for r in S.sales_table(spark, f"{root}/lines").collect()), len(batches)


def test_batches_follow_the_amount_of_data_not_the_number_of_files(spark, tmp_path):
    expected = [f"ORD{n:011d}" for n in [*range(6), *range(100, 106)]]
    assert arrive(spark, tmp_path / "together") == (expected, 1)
    assert arrive(spark, tmp_path / "apart", batch_bytes=1) == (expected, 6)
    files = [f for _, _, names in os.walk(tmp_path / "together" / "lines") for f in names if f.endswith(".parquet")]
    assert len(files) == 1  # one for each week


def test_a_batch_adds_its_own_totals_and_can_be_repeated(spark, tmp_path):
    t = chain(spark, simulated_ledger(weeks=3))
    lines, quarantine, totals, late = (str(tmp_path / name) for name in ("lines", "quarantine", "totals", "late"))
    first = [order_line(1, SPRING, 2), order_line(2, SPRING, 3)]  # made up, and late: they come months after their day
    second = [order_line(2, SPRING, 3), order_line(3, SPRING, 4)]  # a copy and a new line of the same day

    def take_in(batch_id, rows):
        batch = spark.createDataFrame(rows, t.order_lines.schema)
        S.accept_batch(batch, batch_id, t, lines, quarantine)
        S.DAILY_STORE_REVENUE.refresh(spark, batch_id, lines, totals, late)
        kept = {r.batch: r.lines for r in spark.read.parquet(totals).groupBy("batch").agg({"lines": "sum"}).toDF("batch", "lines").collect()}
        return kept, [(r.lines, r.late_lines) for r in S.rollup_table(spark, S.DAILY_STORE_REVENUE, totals).collect()]

    assert take_in(0, first) == ({0: 2}, [(0, 2)])
    for _ in range(2):  # the second time as after a failure
        assert take_in(1, second) == ({0: 2, 1: 1}, [(0, 3)])


def test_monthly_orders_of_several_batches_add_up(spark, tmp_path):
    t = chain(spark, simulated_ledger(weeks=3))
    lines, quarantine, totals, late = (str(tmp_path / name) for name in ("lines", "quarantine", "totals", "late"))
    autumn = dt.date(2021, 11, 29)  # these made-up lines come two days later, the spring ones after their month closed
    for batch_id, rows in enumerate([[order_line(1, autumn, 2), order_line(2, SPRING, 1)], [order_line(1, autumn, 2), order_line(3, autumn, 5)]]):
        S.accept_batch(spark.createDataFrame(rows, t.order_lines.schema), batch_id, t, lines, quarantine)
        S.MONTHLY_REVENUE.refresh(spark, batch_id, lines, totals, late)
    assert spark.read.parquet(totals).where("month = '2021-11'").count() == 2  # one for each batch
    found = S.rollup_table(spark, S.MONTHLY_REVENUE, totals).orderBy("month").collect()
    assert [tuple(r) for r in found] == [("2021-03", 0, 0, 3, 1), ("2021-11", 21, 2, 0, 0)]
    assert [r.order_id for r in spark.read.parquet(late).collect()] == [f"ORD{2:011d}"]
