"""Equal rows among rows that differ, and what removing them shuffles."""

from pyspark.sql import functions as F

from shelfwise.functions import copies
from shelfwise.operators import cleaning


def made_up(spark):
    rows = [(None, None), (None, None), (None, "a"), ("a", None), ("a", "b"), ("a", "b"), ("a", "b"), ("b", "a"), ("", ""), ("", None)]
    return spark.createDataFrame(rows, "x string, y string").repartition(3)


def test_distinct_rows_are_those_of_distinct(spark, monkeypatch):
    rows = made_up(spark)
    expected = sorted(map(str, rows.distinct().collect()))
    assert sorted(map(str, copies.distinct_rows(rows).collect())) == expected
    monkeypatch.setattr(copies, "BITS", 6)  # a full bitmap
    many = spark.range(3000).select((F.col("id") % 2000).alias("n"))
    assert copies.distinct_rows(many).count() == 2000
    assert copies.distinct_rows(rows.limit(0)).count() == 0


def test_only_rows_with_a_copy_are_grouped_whole(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 990, F.col("id")).otherwise(7).alias("n"), F.lit("text").alias("t"))
    left = copies.distinct_rows(rows)
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert left.count() == 990
    # The whole rows are grouped on one side of the union only.
    assert plan.count("Aggregate [n#") == 1


def test_repeated_ledger_rows_are_removed_the_same_way(spark):
    left = cleaning.drop_exact_duplicates(made_up(spark))
    assert left.count() == 7
    assert left._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
