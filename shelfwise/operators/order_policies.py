"""What other order sizes would have cost: recorded demand replayed under several order policies."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["store_id", "product_id"]
TOTALS = ["orders", "stockout_weeks", "lost_units", "spoiled_units"]


def padded(columns: pd.Series, width: int) -> np.ndarray:
    """Each row's numbers in a row of its own, followed by zeros."""
    out = np.zeros((len(columns), width), np.int64)
    for row, values in zip(out, columns, strict=True):
        row[:len(values)] = values
    return out


def replay(series: pd.DataFrame, order_weeks: int) -> pd.DataFrame:
    """Orders, losses and stock of many series, replayed side by side week by week."""
    n, delay = series["n_weeks"].to_numpy(), series["delay"].to_numpy()
    demand, reorder = (padded(series[c], n.max()) for c in ("demand", "reorder_point"))
    spoiled, opened = series["spoiled"].to_numpy(), series["opened"].to_numpy()
    lift = -(-order_weeks * demand.sum(axis=1) // n)  # rounded up
    stock, on_order = series["first_stock"].to_numpy().copy(), np.zeros(len(n), np.int64)
    due = np.zeros((len(n), n.max() + delay.max()), np.int64)
    total = {name: np.zeros(len(n), np.int64) for name in [*TOTALS, "stock"]}
    for week in range(n.max()):
        live = week < n
        stock, on_order = stock + due[:, week], on_order - due[:, week]
        waste = np.where(opened > 0, np.minimum(stock * spoiled // np.maximum(opened, 1), stock), 0)
        lost = np.maximum(demand[:, week] - (stock - waste), 0)
        stock = np.maximum(stock - waste - demand[:, week], 0)
        held = stock + on_order
        order = np.where(live & (held <= reorder[:, week]), reorder[:, week] + lift - held, 0)
        due[np.arange(len(n)), week + delay] += order
        on_order = on_order + order
        for name, value in zip(total, (order > 0, lost > 0, lost, waste, stock), strict=True):
            total[name] += np.where(live, value, 0)
    return series[SERIES].assign(order_weeks=order_weeks, **{name: total[name] for name in TOTALS}, average_stock=total["stock"] / n)


def replay_order_policies(clean: DataFrame, products: DataFrame, suppliers: DataFrame, order_weeks: Sequence[int] = (1, 2, 4)) -> DataFrame:
    """Stockouts, spoilage and stock of every series, had its orders covered so many weeks of mean demand.

    Each series starts with its first recorded stock and nothing on order.  Stock spoils at the series' own rate.  Once stock and
    open orders are down to the week's reorder point, an order lifts them to that point plus the weeks of
    demand.  It arrives after the supplier's lead time in whole weeks, one at least, also where no lead time is known.
    A row holds one series' weeks, whose number does not grow with its sales.
    """
    week = F.struct("week_start", "opening_stock", (F.col("units_sold") + F.col("lost_sales_units")).alias("demand"), "reorder_point")
    series = clean.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(week)).alias("weeks"), F.count("*").alias("n_weeks"),
        F.sum("spoilage_units").alias("spoiled"), F.sum("opening_stock").alias("opened"))
    delay = products.join(suppliers, "supplier_id").select(
        "product_id", F.greatest(F.ceil(F.col("avg_lead_time_days") / 7), F.lit(1)).cast("bigint").alias("delay"))
    rows = series.join(delay, "product_id", "left").select(
        *SERIES, "n_weeks", "spoiled", "opened", F.coalesce("delay", F.lit(1)).cast("bigint").alias("delay"),
        F.col("weeks")[0]["opening_stock"].cast("bigint").alias("first_stock"),
        F.col("weeks.demand").cast("array<bigint>").alias("demand"), F.col("weeks.reorder_point").cast("array<bigint>").alias("reorder_point"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield from (replay(batch, weeks) for weeks in order_weeks)

    return rows.mapInPandas(run, "store_id string, product_id string, order_weeks int, " + ", ".join(f"{c} bigint" for c in TOTALS) + ", average_stock double")
