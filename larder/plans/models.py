"""Expiry, feature-table and forecasting jobs over the raw tables of a folder.

Model jobs save the fitted pipeline under ``out_dir`` (default: a fresh run
folder below the shared folder) and check that the reloaded model predicts
exactly what the fitted one did.  Feature rows are stored first, as training
and scoring read them many times.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import expiry, features, forecast
from larder.operators.common import (daily_demand, latest_catalogue,
                                     sales_lines)
from larder.session import join_path, run_dir
from larder.sources.tables import Tables


def predict_expiry(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return expiry.predict_expiry(t.inventory, t.products, t.weather)


def waste_actions(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return expiry.waste_actions(t.inventory, t.products, t.weather)


def freshness_donation_value(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return expiry.freshness_donation_value(t.inventory, t.products, t.weather)


def markdown_decision(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return expiry.markdown_decision(t.inventory, t.products, t.weather, t.transactions)


def sales_feature_table(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return features.sales_feature_table(t.transactions, t.products, t.weather, t.promotions)


def inventory_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return features.inventory_feature_table(Tables(spark, path).inventory)


def scale_encode_features(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Scaled and encoded weather features; the fitted parameters are saved as a table."""
    feats, params = features.scale_encode_features(Tables(spark, path).weather)
    params.write.mode("overwrite").parquet(
        join_path(out_dir or run_dir(spark, "scale_encode_features"), "parameters"))
    return feats


def demand_features(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return features.demand_features(t.transactions, t.weather, t.promotions)


def seasonal_baseline_forecast(spark: SparkSession, path: str) -> DataFrame:
    return forecast.seasonal_baseline_forecast(Tables(spark, path).transactions)


def forecast_accuracy(spark: SparkSession, path: str) -> DataFrame:
    return forecast.forecast_accuracy(Tables(spark, path).transactions)


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` and read back."""
    target = join_path(run_dir(df.sparkSession, job), "rows")
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _save_and_check(model: PipelineModel, rows: DataFrame, target: str, label: str) -> None:
    model.write().overwrite().save(target)
    loaded = PipelineModel.load(target)
    # Both models score the same rows in one plan, so nothing depends on row order.
    first = model.transform(rows).withColumnRenamed("prediction", "first_prediction").drop("features", "rawPrediction", "probability")
    diff = loaded.transform(first).where(~F.col("first_prediction").eqNullSafe(F.col("prediction")))
    if not diff.isEmpty():
        raise RuntimeError(f"reloaded {label} model predicts differently")


def train_demand_model(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Fit the demand forest, save it, verify the reload, and report test metrics."""
    t = Tables(spark, path)
    feats = _stored(features.demand_features(t.transactions, t.weather, t.promotions), "train_demand_model")
    model, metrics = forecast.train_demand_model(feats)
    rows = forecast.demand_training_rows(feats)
    target = join_path(out_dir or run_dir(spark, "train_demand_model"), "model")
    _save_and_check(model, rows.where(forecast.split_flag("product_id", "day")), target, "demand")
    return metrics


def forecast_with_intervals(spark: SparkSession, path: str, top: int = 100,
                            horizon: int = 30) -> DataFrame:
    """Forest forecasts for the next days of the top products with per-tree intervals."""
    t = Tables(spark, path)
    feats = _stored(features.demand_features(t.transactions, t.weather, t.promotions), "forecast_with_intervals")
    model, _ = forecast.train_demand_model(feats)
    rows = forecast.horizon_features(feats, t.weather, t.promotions, top, horizon)
    return forecast.per_tree_interval(model, rows).select(
        "product_id", "day", "forecast", "lower", "upper")


INVENTORY_MODEL_FEATURES = ["level", "mean_out", "lead_time_days", "order_cost", "holding_cost",
                            "unit_price", "reorder_point", "safety_stock"]


def inventory_model(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Forest predicting each item's economic order quantity from stock features.

    Rows are daily stock rows; the target is the item's EOQ,
    sqrt(2 * 365 * mean daily sales * order cost / holding cost).
    """
    t = Tables(spark, path)
    keys = ["product_id", "location_id"]
    d = (daily_demand(sales_lines(t.transactions), keys).groupBy(*keys)
         .agg(F.avg("demand").alias("d")))
    cat = latest_catalogue(t.products, "lead_time_days", "order_cost", "holding_cost", "unit_price")
    out = (t.inventory.where(F.col("inventory_level").isNotNull()).groupBy(*keys)
           .agg(F.avg("outgoing").alias("mean_out")))
    rows = (t.inventory.where(F.col("inventory_level").isNotNull())
            .join(d, keys).join(cat, "product_id").join(out, keys)
            .withColumn("level", F.col("inventory_level").cast("double"))
            .withColumn("eoq", F.when(F.col("holding_cost") > 0, F.sqrt(F.greatest(
                F.lit(0.0), 2 * 365 * F.col("d") * F.col("order_cost") / F.col("holding_cost")))))
            .na.drop(subset=INVENTORY_MODEL_FEATURES + ["eoq"]))
    rows = _stored(rows.select(*keys, "date", "eoq", *[F.col(c).cast("double").alias(c) for c in INVENTORY_MODEL_FEATURES]), "inventory_model")
    test = forecast.split_flag("product_id", "location_id", "date")
    model = forecast.forest_pipeline(INVENTORY_MODEL_FEATURES, "eoq", 50, 8).fit(rows.where(~test))
    _save_and_check(model, rows.where(test), join_path(out_dir or run_dir(spark, "inventory_model"),
                                                       "model"), "inventory")
    metrics = forecast.regression_metrics(model.transform(rows.where(test)), "eoq")
    return metrics.unionByName(forecast.importance_rows(
        spark, INVENTORY_MODEL_FEATURES, model.stages[-1].featureImportances))


EXPIRY_FEATURES = ["age", "temp_dev", "humidity_dev", "shelf_fraction", "level", "mean_sales",
                   "decay_rate", "min_quality_threshold"]


def expiry_classifier(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Forest classifying whether stock expires before it sells, with storage advice.

    Returns (kind, name, value) rows: the test-part accuracy, precision,
    recall and F1, and the number of current lots per recommendation.
    """
    t = Tables(spark, path)
    hist = expiry.lot_history(t.inventory, t.products, t.weather, t.transactions)
    hist = _stored(hist.na.drop(subset=EXPIRY_FEATURES).select(
        "product_id", "location_id", "date", "will_expire", *[F.col(c).cast("double").alias(c) for c in EXPIRY_FEATURES]), "expiry_classifier")
    test = forecast.split_flag("product_id", "location_id", "date")
    model = forecast.forest_pipeline(EXPIRY_FEATURES, "will_expire", 100, 10,
                                     classifier=True).fit(hist.where(~test))
    _save_and_check(model, hist.where(test), join_path(out_dir or run_dir(spark, "expiry_classifier"),
                                                       "model"), "expiry")
    metrics = forecast.classification_metrics(model.transform(hist.where(test)), "will_expire")
    latest = (hist.groupBy("product_id", "location_id")
              .agg(F.max_by(F.struct(*EXPIRY_FEATURES), "date")
                   .alias("_r")).select("product_id", "location_id", "_r.*"))
    scored = model.transform(latest).withColumn(
        "p", F.element_at(vector_to_array("probability"), 2))
    recs = F.array_compact(F.array(
        F.when(F.col("p") > 0.7, F.lit("discount_and_adjust_order")),
        F.when((F.col("p") > 0.4) & (F.col("p") <= 0.7), F.lit("redistribute")),
        F.when(F.col("temp_dev") > 2, F.lit("fix_temperature")),
        F.when(F.col("humidity_dev") > 10, F.lit("fix_humidity"))))
    rec_counts = (scored.select(F.explode(recs).alias("name")).groupBy("name")
                  .agg(F.count("*").cast("double").alias("value"))
                  .select(F.lit("recommendation").alias("kind"), "name", "value"))
    return metrics.select(F.lit("metric").alias("kind"), F.col("metric").alias("name"),
                          "value").unionByName(rec_counts)
