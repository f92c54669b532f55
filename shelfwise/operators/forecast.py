"""Weekly demand panel, leak-free features, chronological backtest and next-week forecast.

The panel has one row per clean ledger key with the order-line units of that
week (0 when there is none).  Features use only earlier weeks of the same
series (windows partitioned by series, so each series is one small sorted
run).  Models are pooled across series and trained with MLlib; the trained
model is the only thing that returns to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.checks import CheckFailed
from shelfwise.functions.columns import count_if, is_monday

SERIES = ["store_id", "product_id"]
FEATURES = ["lag_1", "lag_7", "rolling_mean_7", "rolling_mean_30", "month", "week_of_year"]
MODELS = ["naive", "linear_regression", "random_forest"]
PREDICTIONS = {"naive": "naive_prediction", "linear_regression": "linear_regression_prediction",
               "random_forest": "random_forest_prediction"}


def weekly_demand_series(clean: DataFrame, sales: DataFrame, strict: bool = False) -> DataFrame:
    """Order-line units per clean ledger key; weeks without orders are true zeros.

    In strict mode a key of `demand_mismatches` raises CheckFailed.
    """
    if strict and (apart := demand_mismatches(clean, sales).count()):
        raise CheckFailed(f"{apart} keys have other units in orders than in the ledger")
    key = ["week_start", "store_id", "product_id"]
    units = sales.groupBy(*key).agg(F.sum("quantity").alias("_q"))
    return (
        clean.select(*key).join(units, key, "left")
        .select(F.col("week_start").alias("date"), "store_id", "product_id",
                F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("units_sold"))
    )


def demand_mismatches(clean: DataFrame, sales: DataFrame) -> DataFrame:
    """Ledger keys whose order units differ from units_sold, and order keys with no ledger row."""
    key = ["week_start", "store_id", "product_id"]
    units = sales.groupBy(*key).agg(F.sum("quantity").alias("order_units"))
    j = clean.select(*key, F.col("units_sold").alias("ledger_units")).join(units, key, "full_outer")
    kind = (F.when(F.col("ledger_units").isNull(), "orphan_orders")
            .when(F.coalesce(F.col("order_units"), F.lit(0)) != F.col("ledger_units"),
                  "units_differ"))
    return j.withColumn("issue", kind).where(F.col("issue").isNotNull())


def check_panel(panel: DataFrame) -> DataFrame:
    """Series that break the complete, unique Monday grid (empty for a perfect panel).

    Rows are first counted per (series, date), then per series, so every
    measure is a plain sum with map-side combining (no distinct aggregates).
    """
    rng = F.broadcast(panel.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")))
    per_date = panel.groupBy(*SERIES, "date").agg(F.count(F.lit(1)).alias("_n"))
    j = per_date.crossJoin(rng)
    on_grid = ((F.datediff("date", "_lo") % 7 == 0) & (F.col("date") >= F.col("_lo"))
               & (F.col("date") <= F.col("_hi")))
    per = j.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("bigint").alias("weeks_present"),
        count_if(on_grid).alias("_covered"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_keys"),
        F.sum(F.when(~is_monday("date"), F.col("_n")).otherwise(0)).cast("bigint").alias("non_monday"),
        F.max((F.datediff("_hi", "_lo") / 7 + 1).cast("bigint")).alias("_weeks"),
    )
    out = per.select(
        *SERIES, "weeks_present",
        (F.col("_weeks") - F.col("_covered")).cast("bigint").alias("weeks_missing"),
        "duplicate_keys", "non_monday",
    )
    return out.where((F.col("weeks_missing") > 0) | (F.col("duplicate_keys") > 0)
                     | (F.col("non_monday") > 0)).orderBy(*SERIES)


def complete_series(panel: DataFrame) -> DataFrame:
    """The panel restricted to series that pass check_panel."""
    bad = check_panel(panel).select(*SERIES)
    return panel.join(bad, SERIES, "left_anti")


def _full_mean(c: str, w, n: int) -> Column:
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(F.col(c)).over(frame) == n, F.avg(F.col(c)).over(frame))


def demand_features(panel: DataFrame) -> DataFrame:
    """Lags 1 and 7, full-window means of the previous 7 and 30 weeks, month and ISO week."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    return panel.select(
        "date", "store_id", "product_id", "units_sold",
        F.lag("units_sold", 1).over(w).cast("double").alias("lag_1"),
        F.lag("units_sold", 7).over(w).cast("double").alias("lag_7"),
        _full_mean("units_sold", w, 7).cast("double").alias("rolling_mean_7"),
        _full_mean("units_sold", w, 30).cast("double").alias("rolling_mean_30"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week_of_year"),
    )


def eligible(features: DataFrame) -> DataFrame:
    cond = None
    for c in FEATURES:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return features.where(cond)


def split_cutoff(eligible_rows: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """One row: the first test date, at index floor(n x fraction) of the distinct dates."""
    dates = eligible_rows.select("date").distinct()
    # One row per distinct week: a small frame, so a global window is fine here.
    ranked = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("_i"),
                          F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    return ranked.where(F.col("_i") == F.floor(F.col("_n") * F.lit(train_fraction))).select(
        F.col("date").alias("cutoff"))


def chronological_split(features: DataFrame, train_fraction: float = 0.8,
                        strict: bool = True) -> DataFrame:
    """Eligible rows labelled 'train' (before the cutoff week) or 'test'."""
    e = eligible(features)
    cut = F.broadcast(split_cutoff(e, train_fraction))
    out = e.crossJoin(cut).withColumn(
        "split", F.when(F.col("date") < F.col("cutoff"), "train").otherwise("test")).drop("cutoff")
    if strict:
        r = out.agg(count_if(F.col("split") == "train").alias("tr"),
                    count_if(F.col("split") == "test").alias("te")).first()
        if not r["tr"] or not r["te"]:
            raise CheckFailed(f"split needs train and test rows: train={r['tr']} test={r['te']}")
    return out


def linear_model(train_rows: DataFrame):
    """Ordinary least squares with intercept, pooled over series (no regularisation)."""
    asm = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    lr = LinearRegression(featuresCol="_features", labelCol="units_sold",
                          predictionCol="prediction", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=False, solver="auto")
    return Pipeline(stages=[asm, lr]).fit(train_rows.select(*FEATURES, "units_sold"))


def forest_estimator(num_trees: int = 100, seed: int = 42, max_depth: int = 8,
                     max_bins: int = 32) -> RandomForestRegressor:
    """Regression forest with every feature considered at each split.

    Depth 8 with 32 bins had the lowest error of the candidates of `tune_forest`, which
    compares them on weeks before the holdout.
    """
    return RandomForestRegressor(
        featuresCol="_features", labelCol="units_sold", predictionCol="prediction",
        numTrees=num_trees, seed=seed, featureSubsetStrategy="all", maxDepth=max_depth,
        maxBins=max_bins, minInstancesPerNode=1, subsamplingRate=1.0, bootstrap=True,
        maxMemoryInMB=1024, cacheNodeIds=True,
    )


class ForestSettings(NamedTuple):
    """Settings of a forest to choose between."""

    num_trees: int
    max_depth: int
    max_bins: int

    def __str__(self) -> str:
        return f"{self.num_trees} trees, depth {self.max_depth}, {self.max_bins} bins"


CANDIDATES = (ForestSettings(40, 5, 32), ForestSettings(40, 8, 32), ForestSettings(40, 11, 64))


def squared_and_absolute(rows: DataFrame, prediction: str = "prediction"):
    """(rows, mean absolute error, root mean squared error) of a prediction of units_sold."""
    e = F.col("units_sold") - F.col(prediction)
    return rows.agg(F.count("*"), F.avg(F.abs(e)), F.sqrt(F.avg(e * e))).first()


def tune_forest(split_rows: DataFrame, candidates: Sequence[ForestSettings] = CANDIDATES, weeks: int = 5) -> DataFrame:
    """Choose forest settings by rolling validation, and only then measure the chosen ones on the holdout.

    Each candidate predicts each of the last `weeks` train weeks, fitted on the weeks before it.  The lowest mean
    absolute error wins, then the lowest root mean squared error, then the name.  Holdout weeks take no
    part in the choice.
    """
    train, test = (split_rows.where(F.col("split") == s) for s in ("train", "test"))
    last = [r["date"] for r in train.select("date").distinct().orderBy(F.col("date").desc()).limit(weeks).collect()]

    def predicted(settings: ForestSettings, seen: DataFrame, unseen: DataFrame) -> DataFrame:
        return forest_model(seen, **settings._asdict()).transform(unseen).select("units_sold", "prediction")

    measured = {}
    for c in candidates:
        by_week = [predicted(c, train.where(F.col("date") < F.lit(w)), train.where(F.col("date") == F.lit(w))) for w in last]
        measured[c] = squared_and_absolute(reduce(DataFrame.union, by_week))
    naive = squared_and_absolute(train.where(F.col("date").isin(last)), "lag_1")
    best = min(candidates, key=lambda c: (measured[c][1], measured[c][2], str(c)))
    holdout = squared_and_absolute(predicted(best, train, test))
    rows = [(str(c), *measured[c], naive[1], c == best, *(holdout[1:] if c == best else (None, None))) for c in candidates]
    return split_rows.sparkSession.createDataFrame(
        rows, "settings string, validation_rows bigint, validation_mae double, validation_rmse double, naive_mae double, "
              "chosen boolean, holdout_mae double, holdout_rmse double")


def forest_model(train_rows: DataFrame, **params):
    """A pooled forest fitted on rows with the six features and units_sold."""
    asm = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    data = train_rows.select(*SERIES, "date", *FEATURES, "units_sold").orderBy(
        "date", *SERIES)
    return Pipeline(stages=[asm, forest_estimator(**params)]).fit(data)


def score(model, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Apply a fitted pipeline; returns the input key columns and the prediction."""
    return model.transform(rows).select("date", *SERIES, F.col("prediction").alias(out))


def naive_forecast(split_rows: DataFrame) -> DataFrame:
    """Previous-week demand as the forecast for each test row."""
    return split_rows.where(F.col("split") == "test").select(
        "date", *SERIES, F.col("lag_1").alias("prediction"))


def holdout_results(split_rows: DataFrame, linear, forest) -> DataFrame:
    """Actual demand and the three predictions per test row."""
    test = split_rows.where(F.col("split") == "test")
    lin = score(linear, test, "linear_regression_prediction")
    rf = score(forest, test, "random_forest_prediction")
    key = ["date", *SERIES]
    return (
        test.select(*key, F.col("units_sold").alias("actual_demand"),
                    F.col("lag_1").alias("naive_prediction"))
        .join(lin, key).join(rf, key)
        .select(*key, "actual_demand", "naive_prediction", "linear_regression_prediction",
                "random_forest_prediction")
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def forecast_errors(holdout: DataFrame, strict: bool = True) -> DataFrame:
    """MAE, RMSE and row count per model over the holdout rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    bad = None
    for m, c in PREDICTIONS.items():
        e = F.col("actual_demand") - F.col(c)
        aggs += [F.avg(F.abs(e)).alias(f"{m}_mae"), F.sqrt(F.avg(e * e)).alias(f"{m}_rmse")]
        ok = _finite(F.col(c))
        bad = ~ok if bad is None else (bad | ~ok)
    aggs.append(count_if(bad | F.col("actual_demand").isNull()).alias("_bad"))
    a = holdout.agg(*aggs)
    if strict:
        r = a.first()
        if not r["rows"] or r["_bad"]:
            raise CheckFailed(f"holdout must be non-empty and finite: rows={r['rows']} bad={r['_bad']}")
    rows = [F.struct(F.lit(m).alias("model"), F.col(f"{m}_mae").alias("mae"),
                     F.col(f"{m}_rmse").alias("rmse"), F.col("rows").cast("bigint").alias("rows"))
            for m in MODELS]
    return a.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def select_model(errors: DataFrame, holdout: DataFrame) -> DataFrame:
    """Each model against the naive baseline, with exactly one recommended model."""
    negs = holdout.agg(*[count_if(F.col(c) < 0).alias(m) for m, c in PREDICTIONS.items()])
    neg_rows = negs.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).cast("bigint").alias("negative_predictions"))
        for m in MODELS])).alias("r")).select("r.*")
    base = errors.where(F.col("model") == "naive").select(
        F.col("mae").alias("_nmae"), F.col("rmse").alias("_nrmse"))
    j = errors.join(neg_rows, "model").crossJoin(F.broadcast(base))
    j = j.select(
        "model", "mae", "rmse", "negative_predictions",
        F.try_divide((F.col("_nmae") - F.col("mae")) * 100, F.col("_nmae")).alias("mae_reduction_pct"),
        F.try_divide((F.col("_nrmse") - F.col("rmse")) * 100, F.col("_nrmse")).alias(
            "rmse_reduction_pct"),
        ((F.col("mae") < F.col("_nmae")) & (F.col("rmse") < F.col("_nrmse"))).alias("improves_both"),
    )
    j = j.withColumn("noticeable", F.coalesce((F.col("mae_reduction_pct") >= 10)
                                              & (F.col("rmse_reduction_pct") >= 10), F.lit(False)))
    # Three rows, one per model: these picks aggregate a tiny frame.
    picks = j.agg(
        F.min_by("model", F.struct("mae", "rmse", "model")).alias("_by_mae"),
        F.min_by("model", F.struct("rmse", "mae", "model")).alias("_by_rmse"),
        F.min_by(F.when(F.col("improves_both") & (F.col("negative_predictions") == 0)
                        & (F.col("model") != "naive"), F.col("model")),
                 F.when(F.col("improves_both") & (F.col("negative_predictions") == 0)
                        & (F.col("model") != "naive"),
                        F.struct("mae", "rmse", "model"))).alias("_learned"),
    )
    j = j.crossJoin(picks)
    rec = F.coalesce(F.col("_learned"), F.lit("naive"))
    return j.select(
        "model", "mae_reduction_pct", "rmse_reduction_pct", "negative_predictions",
        "improves_both", "noticeable",
        (F.col("model") == F.col("_by_mae")).alias("best_by_mae"),
        (F.col("model") == F.col("_by_rmse")).alias("best_by_rmse"),
        (F.col("model") == rec).alias("recommended"),
    ).orderBy(F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model")))


def next_week_features(panel: DataFrame, strict: bool = True) -> DataFrame:
    """One row per complete series for latest date + 7, with features from observed weeks."""
    if strict:
        r = panel.groupBy(*SERIES).agg(F.max("date").alias("_last"), F.count(F.lit(1)).alias("_n")) \
            .crossJoin(panel.agg(F.max("date").alias("_top"))) \
            .agg(count_if((F.col("_last") != F.col("_top")) | (F.col("_n") < 30)).alias("bad")).first()
        if r["bad"]:
            raise CheckFailed(f"{r['bad']} series lack the latest week or 30 weeks of history")
    nxt = panel.groupBy(*SERIES).agg(F.date_add(F.max("date"), 7).alias("date")).select(
        "date", *SERIES, F.lit(None).cast("bigint").alias("units_sold"))
    both = panel.select("date", *SERIES, "units_sold").unionByName(nxt.withColumn("_new", F.lit(True)),
                                                                    allowMissingColumns=True)
    feats = demand_features_keep(both)
    return feats.where(F.col("_new")).select("date", *SERIES, *FEATURES)


def demand_features_keep(panel: DataFrame) -> DataFrame:
    """demand_features that also carries any extra columns of the panel."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    return panel.select(
        "*",
        F.lag("units_sold", 1).over(w).cast("double").alias("lag_1"),
        F.lag("units_sold", 7).over(w).cast("double").alias("lag_7"),
        _full_mean("units_sold", w, 7).cast("double").alias("rolling_mean_7"),
        _full_mean("units_sold", w, 30).cast("double").alias("rolling_mean_30"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week_of_year"),
    )


def forecast_next_week(features: DataFrame, next_features: DataFrame, estimator=None,
                       strict: bool = True) -> DataFrame:
    """Refit the forest on all eligible rows and forecast every complete series' next week."""
    rows = eligible(features)
    asm = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    est = estimator if estimator is not None else forest_estimator()
    data = rows.select(*SERIES, "date", *FEATURES, "units_sold").orderBy("date", *SERIES)
    model = Pipeline(stages=[asm, est]).fit(data)
    out = model.transform(next_features).select(
        F.col("date").alias("forecast_date"), *SERIES,
        F.col("prediction").cast("double").alias("forecast_demand"))
    if strict:
        bad = out.agg(count_if(~_finite(F.col("forecast_demand"))
                               | (F.col("forecast_demand") < 0)).alias("b")).first()["b"]
        if bad:
            raise CheckFailed(f"{bad} next-week forecasts are negative or not finite")
    return out


def forecast_dataset_summary(features: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Counts and date ranges of the forecasting data set."""
    f = features.agg(
        F.count_distinct(*SERIES).cast("bigint").alias("series"),
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        count_if(F.col("units_sold") == 0).alias("zero_sales_weeks"),
    )
    s = split_rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible_rows"),
        count_if(F.col("split") == "train").alias("train_rows"),
        count_if(F.col("split") == "test").alias("test_rows"),
        F.min(F.when(F.col("split") == "train", F.col("date"))).alias("train_date_min"),
        F.max(F.when(F.col("split") == "train", F.col("date"))).alias("train_date_max"),
        F.min(F.when(F.col("split") == "test", F.col("date"))).alias("test_date_min"),
        F.max(F.when(F.col("split") == "test", F.col("date"))).alias("test_date_max"),
    )
    return f.crossJoin(s)
