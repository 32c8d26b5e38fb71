"""Demand forecasting and model evaluation.

A deterministic seasonal baseline (weekday means with month and overall
fallbacks) is value-checkable and backtested; random forests from
``pyspark.ml`` give learned forecasts whose intervals come from the spread of
the per-tree predictions.  Splits are deterministic hashes of the row key, so
reruns train on the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import norm_lower
from larder.operators.common import current_stock, daily_demand, sales_lines
from larder.operators.features import DEMAND_FEATURE_COLUMNS

Z_INTERVAL = 1.96


def product_daily_demand(transactions: DataFrame) -> DataFrame:
    return (sales_lines(transactions).where(F.col("product_id").isNotNull())
            .groupBy("product_id", F.to_date("ts").alias("day"))
            .agg(F.sum("quantity").alias("demand")))


def top_products(daily: DataFrame, n: int = 100) -> DataFrame:
    """The n products with the largest total demand (ties by smaller id)."""
    return (daily.groupBy("product_id").agg(F.sum("demand").alias("_t"))
            .orderBy(F.desc("_t"), "product_id").limit(n).select("product_id"))


def seasonal_profile(daily: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Per series (``keys``) mean and population std of daily demand by weekday, month and overall."""
    d = daily.withColumn("wd", F.weekday("day")).withColumn("m", F.month("day"))
    rep = (d.groupingSets([[*keys, "wd"], [*keys, "m"], [*keys]], *keys, "wd", "m")
           .agg(F.avg("demand").alias("mean"), F.stddev_pop("demand").alias("std"),
                F.grouping_id().alias("_gid")))
    return rep


def _apply_profile(grid: DataFrame, profile: DataFrame) -> DataFrame:
    """Forecast = weekday mean, else month mean, else overall mean, with that set's std."""
    wd = profile.where(F.col("_gid") == 1).select("product_id", "wd", F.col("mean").alias("_mw"),
                                                   F.col("std").alias("_sw"))
    mo = profile.where(F.col("_gid") == 2).select("product_id", "m", F.col("mean").alias("_mm"),
                                                   F.col("std").alias("_sm"))
    al = profile.where(F.col("_gid") == 3).select("product_id", F.col("mean").alias("_ma"),
                                                   F.col("std").alias("_sa"))
    g = (grid.withColumn("wd", F.weekday("day")).withColumn("m", F.month("day"))
         .join(wd, ["product_id", "wd"], "left").join(mo, ["product_id", "m"], "left")
         .join(al, "product_id", "left"))
    f = F.coalesce("_mw", "_mm", "_ma")
    s = F.when(F.col("_mw").isNotNull(), F.col("_sw")).when(F.col("_mm").isNotNull(), F.col("_sm")) \
        .otherwise(F.col("_sa"))
    return g.withColumn("forecast", f).withColumn("_s", s)


def seasonal_baseline_forecast(transactions: DataFrame, top: int = 100,
                               horizon: int = 30) -> DataFrame:
    """Next ``horizon`` days per top product: weekday mean demand with a normal interval."""
    daily = product_daily_demand(transactions)
    last = daily.select(F.max("day")).scalar()
    prods = top_products(daily, top)
    grid = prods.select("product_id", F.explode(F.sequence(
        F.date_add(last, 1), F.date_add(last, horizon))).alias("day"))
    out = _apply_profile(grid, seasonal_profile(daily.join(prods, "product_id", "left_semi")))
    return out.select("product_id", "day", "forecast",
                      (F.col("forecast") - Z_INTERVAL * F.col("_s")).alias("lower"),
                      (F.col("forecast") + Z_INTERVAL * F.col("_s")).alias("upper"))


def daily_forecasts(transactions: DataFrame, keys: tuple[str, ...] = ("product_id",), horizon: int = 30) -> DataFrame:
    """Seasonal forecast with a normal interval for every series, for the days after the last sales day.

    The means of a series (at most 20) travel as maps, so each day looks its
    own up without a join.
    """
    sale = (norm_lower("transaction_type") == "sale") & F.col("quantity").isNotNull()
    if len(keys) == 1:
        sale = sale & F.col(keys[0]).isNotNull()
    last = transactions.where(sale).select(F.max(F.to_date("ts"))).scalar()
    stat = F.struct("mean", "std")

    def means(gid: int, key: str) -> F.Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("_gid") == gid, F.struct(F.col(key), stat))))

    series = (seasonal_profile(daily_demand(sales_lines(transactions), list(keys)), keys).groupBy(*keys)
              .agg(means(1, "wd").alias("by_weekday"), means(2, "m").alias("by_month"),
                   F.first(F.when(F.col("_gid") == 3, stat), ignorenulls=True).alias("overall")))
    days = series.withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))))
    best = F.coalesce(F.try_element_at("by_weekday", F.weekday("day")), F.try_element_at("by_month", F.month("day")), F.col("overall"))
    half = Z_INTERVAL * F.col("best.std")
    return (days.withColumn("best", best)
            .select(*keys, "day", F.col("best.mean").alias("forecast"),
                    (F.col("best.mean") - half).alias("lower"), (F.col("best.mean") + half).alias("upper")))


def forecast_report(forecasts: DataFrame) -> DataFrame:
    """Mean, lowest and highest daily forecast and mean bounds per product."""
    return forecasts.groupBy("product_id").agg(
        F.avg("forecast").alias("mean_forecast"), F.min("forecast").alias("min_forecast"), F.max("forecast").alias("max_forecast"),
        F.avg("lower").alias("mean_lower"), F.avg("upper").alias("mean_upper"))


def stock_to_forecast_alert(inventory: DataFrame, transactions: DataFrame, share: float = 0.2) -> DataFrame:
    """Stock items that cover less than ``share`` of the demand forecast for their location."""
    keys = ("product_id", "location_id")
    demand = daily_forecasts(transactions, keys).groupBy(*keys).agg(F.sum("forecast").alias("forecast")).where("forecast > 0")
    return (current_stock(inventory).select(*keys, F.col("level").cast("long").alias("stock"))
            .join(demand, list(keys)).withColumn("ratio", F.col("stock") / F.col("forecast"))
            .where(F.col("ratio") < share).withColumn("severity", F.lit("warning")))


def forecast_accuracy(transactions: DataFrame, top: int = 100, holdout: int = 30,
                      alert_error: float = 50.0) -> DataFrame:
    """Backtest of the baseline on the last ``holdout`` sales days, per product."""
    daily = product_daily_demand(transactions)
    prods = top_products(daily, top)
    days = (daily.select("day").distinct().orderBy(F.desc("day")).limit(holdout)
            .agg(F.sort_array(F.collect_list("day")).alias("_d")))
    held = days.select(F.col("_d")).scalar()
    first_held = days.select(F.element_at("_d", 1)).scalar()
    fit = daily.join(prods, "product_id", "left_semi").where(F.col("day") < first_held)
    grid = prods.select("product_id", F.explode(held).alias("day"))
    x = (_apply_profile(grid, seasonal_profile(fit))
         .join(daily, ["product_id", "day"], "left")
         .withColumn("actual", F.coalesce(F.col("demand"), F.lit(0)).cast("double"))
         .withColumn("err", F.col("forecast") - F.col("actual")))
    per = x.groupBy("product_id").agg(
        F.avg(F.abs("err")).alias("mae"), F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.sum(F.col("err") * F.col("err")).alias("_sse"),
        F.var_pop("actual").alias("_var"), F.count("actual").alias("_n"),
        F.avg(F.when(F.col("actual") > 0, F.abs("err") / F.col("actual"))).alias("mape"),
        F.count_if(F.abs("err") > alert_error).alias("alerts"))
    sst = F.col("_var") * F.col("_n")
    return per.select("product_id", "mae", "rmse",
                      F.when(sst > 0, 1.0 - F.col("_sse") / sst).alias("r2"), "mape", "alerts")


def split_flag(*keys: str, test_share: int = 5) -> F.Column:
    """Deterministic 80/20 split: True for the test part (hash of the key mod 5 == 0)."""
    return F.pmod(F.xxhash64(*keys), F.lit(test_share)) == 0


def regression_metrics(pred: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE, R^2 (1 - SSE/SST) and the clamped confidence, as (metric, value) rows."""
    e = F.col(prediction) - F.col(label)
    r = pred.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                 F.sum(e * e).alias("_sse"), (F.var_pop(label) * F.count(label)).alias("_sst"))
    r2 = F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst"))
    return r.select(_metric_rows([("mae", F.col("mae")), ("rmse", F.col("rmse")), ("r2", r2),
                                  ("confidence", F.greatest(F.lit(0.0), F.least(F.lit(1.0), r2)))]))


def _metric_rows(items) -> F.Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value"))
                              for n, v in items]))


def classification_metrics(pred: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Accuracy, precision, recall and F1 from conditional counts."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    r = pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
                 F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                 F.count_if(y & ~p).alias("fn"))
    prec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    f1 = F.try_divide(2 * prec * rec, prec + rec)
    return r.select(_metric_rows([("accuracy", F.col("accuracy")), ("precision", prec),
                                  ("recall", rec), ("f1", f1)]))


def importance_rows(spark, features: list[str], importances) -> DataFrame:
    vals = importances.toArray().tolist()
    return spark.createDataFrame([(f"importance:{f}", float(v)) for f, v in zip(features, vals)],
                                 "metric string, value double")


def forest_pipeline(features: list[str], label: str, trees: int = 100, depth: int = 10,
                    classifier: bool = False, seed: int = 42) -> Pipeline:
    """A random forest over ``features``.

    Each row's node in every tree is kept between levels, so that a level
    takes one step down instead of a walk from the root; the trees are the
    same.  Spark moves what exceeds its memory to disk.
    """
    asm = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    cls = RandomForestClassifier if classifier else RandomForestRegressor
    rf = cls(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
             minInstancesPerNode=2, seed=seed, cacheNodeIds=True, checkpointInterval=-1)
    return Pipeline(stages=[asm, rf])


def demand_training_rows(feats: DataFrame) -> DataFrame:
    """The rows of ``demand_features`` that have every feature."""
    return feats.na.drop(subset=DEMAND_FEATURE_COLUMNS).withColumn(
        "demand", F.col("demand").cast("double"))


def train_demand_model(feats: DataFrame, trees: int = 100, depth: int = 10) -> tuple[PipelineModel, DataFrame]:
    """Fit the forest on the 80 % part; return the model and test-part metric rows.

    Training reads ``feats``, the rows of ``demand_features``, several times,
    so they should be stored.
    """
    rows = demand_training_rows(feats)
    test = split_flag("product_id", "day")
    train_df, test_df = rows.where(~test), rows.where(test)
    model = forest_pipeline(DEMAND_FEATURE_COLUMNS, "demand", trees, depth).fit(train_df)
    metrics = regression_metrics(model.transform(test_df), "demand")
    imp = importance_rows(rows.sparkSession, DEMAND_FEATURE_COLUMNS,
                          model.stages[-1].featureImportances)
    return model, metrics.unionByName(imp)


def per_tree_interval(model: PipelineModel, rows: DataFrame, z: float = Z_INTERVAL) -> DataFrame:
    """Forest mean and mean +/- z * population std across the per-tree predictions."""
    asm, forest = model.stages[0], model.stages[-1]
    x = asm.transform(rows)
    cols = []
    for i, tree in enumerate(forest.trees):
        x = tree.setPredictionCol(f"_t{i}").transform(x)
        cols.append(f"_t{i}")
    arr = F.array(*[F.col(c) for c in cols])
    n = float(len(cols))
    mean = F.aggregate(arr, F.lit(0.0), lambda a, v: a + v) / n
    x = x.withColumn("forecast", mean)
    var = F.aggregate(arr, F.lit(0.0), lambda a, v: a + (v - F.col("forecast")) * (v - F.col("forecast"))) / n
    s = F.sqrt(var)
    return x.withColumn("lower", F.col("forecast") - z * s) \
        .withColumn("upper", F.col("forecast") + z * s).drop(*cols, "features")


def horizon_features(feats: DataFrame, weather: DataFrame, promotions: DataFrame,
                     top: int = 100, horizon: int = 30) -> DataFrame:
    """Feature rows for the next ``horizon`` days of the top products of ``feats``, the rows of ``demand_features``.

    Calendar, weekend and holiday features are those of the future day;
    lag and rolling features carry the product's latest known values;
    weather uses the historical mean of that calendar month.
    """
    import math
    from larder.operators.sales import holiday_days
    last = feats.select(F.max("day")).scalar()
    prods = top_products(feats, top)
    latest = (feats.join(prods, "product_id", "left_semi").groupBy("product_id")
              .agg(F.max_by(F.struct(*[c for c in DEMAND_FEATURE_COLUMNS if c.startswith(("lag", "roll"))]),
                            "day").alias("_l")))
    clim = (weather.where(F.col("temperature").between(-50, 50))
            .groupBy(F.month("date").alias("_m"))
            .agg(F.avg("temperature").alias("temperature"),
                 F.avg(F.when(F.col("precipitation").between(0, 1000), F.col("precipitation")))
                 .alias("precipitation")))
    hol = holiday_days(promotions).withColumn("_hol", F.lit(1))
    grid = (latest.select("product_id", "_l.*",
                          F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon)))
                          .alias("day"))
            .withColumn("_m", F.month("day")).join(clim, "_m", "left").join(hol, "day", "left"))
    wd = F.weekday("day").cast("double")
    return grid.select(
        "product_id", "day", F.weekday("day").isin(5, 6).cast("int").alias("is_weekend"),
        F.coalesce("_hol", F.lit(0)).cast("int").alias("is_holiday"),
        F.sin(2 * math.pi * wd / 7).alias("wd_sin"), F.cos(2 * math.pi * wd / 7).alias("wd_cos"),
        F.sin(2 * math.pi * F.month("day") / 12).alias("m_sin"),
        F.coalesce("temperature", F.lit(0.0)).alias("temperature"),
        (F.coalesce("temperature", F.lit(0.0)) ** 2).alias("temp_sq"),
        F.coalesce("precipitation", F.lit(0.0)).alias("precipitation"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in DEMAND_FEATURE_COLUMNS if c.startswith(("lag", "roll"))])
