"""Daily sales and stock prepared for modelling: cleaned, imputed, scaled, encoded and enriched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.stats import finite
from larder.operators.cleaning import column_medians
from larder.operators.common import daily_demand, deduplicated, product_categories, sales_lines

MEASURES = ("sales", "inventory", "temperature")


def modelling_rows(transactions: DataFrame, inventory: DataFrame, products: DataFrame, weather: DataFrame) -> DataFrame:
    """Stock rows of days with sales, with quantity sold, mean temperature and category."""
    keys = ["date", "product_id", "location_id"]
    sold = daily_demand(sales_lines(transactions), keys[1:]).select(F.col("day").alias("date"), *keys[1:], F.col("demand").alias("sales"))
    warmth = deduplicated(weather).groupBy("date", "location_id").agg(F.avg(finite("temperature")).alias("temperature"))
    return (deduplicated(inventory).join(sold, keys).join(warmth, ["date", "location_id"], "left")
            .join(product_categories(products), "product_id", "left")
            .select(*keys, finite("sales").alias("sales"), finite("inventory_level").alias("inventory"), "temperature",
                    F.coalesce("category", F.lit("Unknown")).alias("category")))


def _fill_values(rows: DataFrame, impute: str, constant: float) -> dict[str, float | None]:
    if impute == "mean":
        return rows.agg(*[F.avg(c).alias(c) for c in MEASURES]).first().asDict()
    if impute == "median":
        return column_medians(rows, list(MEASURES))
    if impute == "most_frequent":
        best = {c: rows.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).first() for c in MEASURES}
        return {c: r and r[0] for c, r in best.items()}
    if impute == "constant":
        return dict.fromkeys(MEASURES, float(constant))
    raise ValueError(f"unknown imputation {impute!r}")


def _scaled(column: str, fit: dict, normalization: str) -> F.Column:
    shift, width = {"zscore": (fit[f"{column}_mean"], fit[f"{column}_std"]),
                    "minmax": (fit[f"{column}_min"], (fit[f"{column}_max"] or 0.0) - (fit[f"{column}_min"] or 0.0))}[normalization]
    x = F.col(column)
    return F.when(x.isNotNull(), (x - F.lit(shift)) / F.lit(width) if width else F.lit(0.0))


def transform_chain(rows: DataFrame, normalization: str = "zscore", impute: str = "mean", encoding: str = "onehot",
                    enrichments: dict[str, str] | None = None, constant: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """``rows`` of ``modelling_rows`` ready for a model, and the fitted values.

    ``encoding`` onehot gives ``dummies`` (sorted categories, the first
    dropped), label gives ``code``, none keeps ``category``.
    """
    if normalization not in ("zscore", "minmax", "none") or encoding not in ("onehot", "label", "none"):
        raise ValueError("unknown normalization or encoding")
    fill = _fill_values(rows, impute, constant)
    filled = rows.withColumns({c: F.coalesce(c, F.lit(fill[c]).cast("double")) for c in MEASURES})
    fit = filled.agg(*[f(c).alias(f"{c}_{n}") for c in MEASURES
                       for n, f in (("mean", F.avg), ("std", F.stddev_pop), ("min", F.min), ("max", F.max))]).first().asDict()
    levels = rows.select(F.array_sort(F.collect_set("category")).alias("levels"))
    encoded = {"onehot": ("dummies", F.transform(F.slice("levels", 2, F.greatest(F.size("levels"), F.lit(1))), lambda v: (v == F.col("category")).cast("int"))),
               "label": ("code", (F.array_position("levels", F.col("category")) - 1).cast("int")),
               "none": ("category", F.col("category"))}[encoding]
    measures = [(F.col(c) if normalization == "none" else _scaled(c, fit, normalization)).alias(c) for c in MEASURES]
    extra = {"source": "daily"} if enrichments is None else enrichments
    table = filled.withColumn("levels", levels.scalar()).select(
        "date", "product_id", "location_id", *measures, encoded[1].alias(encoded[0]),
        F.year("date").alias("year"), F.month("date").alias("month"), F.weekday("date").alias("weekday"),
        F.try_divide("sales", F.col("inventory") + 1e-6).alias("sales_to_inventory"), *[F.lit(v).alias(k) for k, v in extra.items()])
    numbers = [("imputation", c, v, None) for c, v in fill.items()] + [("scaling", k, v, None) for k, v in fit.items()]
    fitted = (rows.sparkSession.createDataFrame(numbers, "kind string, name string, value double, level string")
              .unionByName(levels.select(F.posexplode("levels").alias("value", "level"))
                           .select(F.lit("encoding").alias("kind"), F.lit("category").alias("name"), F.col("value").cast("double"), "level")))
    return table, fitted
