"""Demand over a supplier's whole lead time, with a band learned from the series' own past errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["store_id", "product_id"]
#: Standard deviations on either side of the mean that hold 80 % of a normal distribution.
BAND_80 = 1.2816


def mean_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.size(values)


def expected(past: Column, horizon: Column, recent: int) -> Column:
    """struct(forecast, lower, upper) for the total of the `horizon` weeks after the array `past`.

    The forecast is the mean of the last `recent` weeks times the horizon.  The same forecast is made for every
    earlier week whose horizon has passed, and the root mean square of its errors gives the band.
    Where no horizon has passed yet, the spread of single weeks stands in for the errors.
    """
    ahead = lambda weeks: F.slice(past, F.greatest(weeks - recent + 1, F.lit(1)), F.least(weeks, F.lit(recent)))
    forecast = mean_of(ahead(F.size(past))) * horizon
    origins = F.when(F.size(past) > horizon, F.sequence(F.lit(1), F.size(past) - horizon))
    miss = F.transform(origins, lambda t: mean_of(F.slice(past, t + 1, horizon)) * horizon - mean_of(ahead(t)) * horizon)
    spread = F.transform(past, lambda x: (x - mean_of(past)) * F.sqrt(horizon))
    errors = F.coalesce(miss, spread)
    width = BAND_80 * F.sqrt(mean_of(F.transform(errors, lambda e: e * e)))
    return F.when(F.size(past) > 0, F.struct(
        forecast.alias("forecast"), F.greatest(forecast - width, F.lit(0.0)).alias("lower"), (forecast + width).alias("upper")))


def forecast_lead_time_demand(panel: DataFrame, products: DataFrame, suppliers: DataFrame, recent: int = 8) -> DataFrame:
    """Total demand of each complete series over its supplier's lead time in weeks, and a test on the last such span.

    `holdout_*` repeats the forecast with only the weeks before the last span, so those weeks can't change it; it is NULL
    if nothing lies before.  A row holds one series' weeks as an array, and series are independent.
    """
    lead = products.select("product_id", "supplier_id").join(suppliers.select("supplier_id", "avg_lead_time_days"), "supplier_id")
    weeks = F.transform(F.array_sort("weeks"), lambda w: w["units"])
    rows = (panel.groupBy(*SERIES)
            .agg(F.collect_list(F.struct("date", F.col("units_sold").cast("double").alias("units"))).alias("weeks"),
                 F.date_add(F.max("date"), 7).alias("forecast_start"))
            .join(lead.select("product_id", F.greatest(F.ceil(F.col("avg_lead_time_days") / 7), F.lit(1)).cast("int")
                              .alias("horizon_weeks")), "product_id")
            .withColumn("units", weeks))
    h, units = F.col("horizon_weeks"), F.col("units")
    before = F.slice(units, F.lit(1), F.greatest(F.size(units) - h, F.lit(0)))
    actual = F.aggregate(F.slice(units, F.greatest(F.size(units) - h + 1, F.lit(1)), h), F.lit(0.0), lambda a, x: a + x)
    found = rows.select(*SERIES, "horizon_weeks", "forecast_start", expected(units, h, recent).alias("next"),
                        actual.cast("bigint").alias("holdout_demand"), expected(before, h, recent).alias("held"))
    return found.select(
        *SERIES, "horizon_weeks", "forecast_start", F.col("next.forecast").alias("forecast_demand"),
        F.col("next.lower").alias("lower_demand"), F.col("next.upper").alias("upper_demand"), "holdout_demand",
        F.col("held.forecast").alias("holdout_forecast"), F.col("held.lower").alias("holdout_lower"),
        F.col("held.upper").alias("holdout_upper"))
