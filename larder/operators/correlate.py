"""Correlation marts: weather vs sales, product pairs, metric matrix, cross-domain.

Pairwise product correlation is computed in closed form from sums: days
without sales contribute zeros, so only co-occurring (product, product, day)
triples need rows, and no dense date x product grid is materialised.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.stats import pearson, rate
from larder.functions.text import norm_lower, norm_title
from larder.operators.common import deduplicated, sales_lines, unique_deliveries
from larder.operators.sales import SALES_LINES_SQL, daily_location_sales


def weather_sales_correlation(transactions: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation of daily temperature and quantity, overall and per condition."""
    sales = daily_location_sales(transactions)
    wx = (weather.where(F.col("location_id").isNotNull())
          .groupBy(F.col("date").alias("day"), "location_id")
          .agg(F.avg(F.when(F.col("temperature").between(-50, 50), F.col("temperature")))
               .alias("temperature"),
               F.max_by(norm_title("condition"), "created_at").alias("condition")))
    pairs = sales.join(wx, ["day", "location_id"]).where(F.col("temperature").isNotNull())
    rep = (pairs.groupingSets([["condition"], []], "condition")
           .agg(F.count("*").alias("pairs"),
                pearson("temperature", "quantity").alias("corr"),
                F.grouping_id().alias("_gid")))
    return rep.select(F.when(F.col("_gid") == 1, "All").otherwise(F.col("condition"))
                      .alias("condition"), "pairs",
                      F.when(F.col("pairs") >= 2, F.col("corr")).alias("corr"))


def product_correlations(transactions: DataFrame, top: int = 50) -> DataFrame:
    """Correlation of daily mean quantity per line between the ``top`` products.

    x(p, d) is 0 on days without a line of p, over every day with any sale.
    With n days, corr = (n Sab - Sa Sb) / sqrt((n Saa - Sa^2)(n Sbb - Sb^2));
    Sab needs only days where both products sold.
    """
    lines = sales_lines(transactions)
    n_days = lines.select(F.count_distinct(F.to_date("ts"))).scalar()
    ranked = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.sum("quantity").alias("_q"))
              .orderBy(F.desc("_q"), "product_id").limit(top).select("product_id"))
    x = (lines.join(ranked, "product_id", "left_semi")
         .groupBy("product_id", F.to_date("ts").alias("day"))
         .agg(F.avg("quantity").alias("x")))
    sums = x.groupBy("product_id").agg(F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss"))
    a = x.select(F.col("product_id").alias("product_a"), "day", F.col("x").alias("xa"))
    b = x.select(F.col("product_id").alias("product_b"), "day", F.col("x").alias("xb"))
    cross = (a.join(b, "day").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum(F.col("xa") * F.col("xb")).alias("sab")))
    # All (a, b) pairs with a < b of the bounded top list, built from one array.
    pairs = (ranked.agg(F.sort_array(F.collect_list("product_id")).alias("_p"))
             .select(F.inline(F.flatten(F.transform(
                 "_p", lambda a, i: F.transform(F.slice("_p", i + 2, top),
                                                lambda b: F.struct(a.alias("product_a"),
                                                                   b.alias("product_b"))))))))
    sa = sums.select(F.col("product_id").alias("product_a"), F.col("s").alias("sa"),
                     F.col("ss").alias("saa"))
    sb = sums.select(F.col("product_id").alias("product_b"), F.col("s").alias("sb"),
                     F.col("ss").alias("sbb"))
    n = n_days.cast("double")
    full = (pairs.join(cross, ["product_a", "product_b"], "left").join(sa, "product_a")
            .join(sb, "product_b").withColumn("sab", F.coalesce("sab", F.lit(0.0))))
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    eps = 1e-9
    corr = F.when((va > eps * n * F.col("saa")) & (vb > eps * n * F.col("sbb")),
                  cov / F.sqrt(va * vb))
    return full.select("product_a", "product_b", corr.alias("corr"))


PRODUCT_CORRELATIONS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
top AS (SELECT product_id FROM lines WHERE product_id IS NOT NULL GROUP BY 1
        ORDER BY SUM(quantity) DESC, product_id LIMIT 50),
days AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM lines),
x AS (SELECT product_id, CAST(ts AS DATE) AS day, AVG(quantity) AS x FROM lines
      WHERE product_id IN (SELECT product_id FROM top) GROUP BY 1, 2),
grid AS (SELECT t.product_id, d.day, COALESCE(x.x, 0) AS x FROM top t CROSS JOIN days d
         LEFT JOIN x ON x.product_id = t.product_id AND x.day = d.day)
SELECT a.product_id AS product_a, b.product_id AS product_b, CORR(a.x, b.x) AS corr
FROM grid a JOIN grid b ON a.day = b.day AND a.product_id < b.product_id GROUP BY 1, 2
"""


def metric_correlation_matrix(transactions: DataFrame) -> DataFrame:
    """3 x 3 correlation matrix of quantity, revenue and price over priced lines."""
    lines = (sales_lines(transactions).where(F.col("price").isNotNull())
             .select(F.col("quantity").cast("double").alias("quantity"),
                     (F.col("quantity") * F.col("price")).alias("revenue"), "price"))
    metrics = ["quantity", "revenue", "price"]
    pairs = list(itertools.combinations(metrics, 2))
    row = lines.agg(*[pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    entries = []
    for a in metrics:
        for b in metrics:
            if a == b:
                v = F.lit(1.0)
            else:
                v = F.col(f"{a}__{b}") if (a, b) in pairs else F.col(f"{b}__{a}")
            entries.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                                    v.alias("corr")))
    return row.select(F.inline(F.array(*entries)))


def cross_functional_metrics(transactions: DataFrame, inventory: DataFrame,
                             deliveries: DataFrame) -> DataFrame:
    """Sales-stock and stock-duration correlations, delay and stock-out rates, service score."""
    lines = sales_lines(transactions)
    daily = (lines.groupBy(F.to_date("ts").alias("date"), "product_id", "location_id")
             .agg(F.sum("quantity").alias("quantity")))
    inv = deduplicated(inventory).where(F.col("inventory_level").isNotNull())
    si = daily.join(inv, ["date", "product_id", "location_id"])
    inv_loc = inv.groupBy("date", F.col("location_id").alias("delivery_location_id")) \
        .agg(F.sum("inventory_level").alias("level"))
    dl = unique_deliveries(deliveries)
    idur = dl.where(F.col("duration").isNotNull()).join(inv_loc, ["date", "delivery_location_id"])
    c1 = si.select(pearson("quantity", "inventory_level")).scalar()
    c2 = idur.select(pearson("level", "duration")).scalar()
    dr = dl.select(rate(norm_lower("status") == "delayed")).scalar()
    sr = inv.select(rate(F.col("inventory_level") == 0)).scalar()
    spark = transactions.sparkSession
    return spark.range(1).select(c1.alias("sales_inventory_corr"),
                                 c2.alias("inventory_duration_corr"),
                                 dr.alias("delay_rate"), sr.alias("stockout_rate"),
                                 ((1 - dr) * (1 - sr)).alias("service_score"))


def analysis_recommendations(summary: DataFrame, inventory_all: DataFrame,
                             delivery_all: DataFrame, cross: DataFrame) -> DataFrame:
    """Rules over summary metrics; one row per rule that fires, with its value."""
    s = summary.select(F.struct("*").alias("s"))
    i = inventory_all.select(F.struct("*").alias("i"))
    d = delivery_all.select(F.struct("*").alias("d"))
    c = cross.select(F.struct("*").alias("c"))
    spark = summary.sparkSession
    row = spark.range(1).select(s.scalar().alias("s"), i.scalar().alias("i"),
                                d.scalar().alias("d"), c.scalar().alias("c"))
    col = F.col
    rules = [
        ("declining_sales", col("s.slope"), col("s.slope") < 0),
        ("volatile_sales", col("s.std_daily"), col("s.std_daily") > col("s.mean_daily")),
        ("high_stockout", col("i.stockout_rate"), col("i.stockout_rate") > 0.1),
        ("high_excess", col("i.excess_rate"), col("i.excess_rate") > 0.2),
        ("high_delay", col("d.delay_rate"), col("d.delay_rate") > 0.1),
        ("volatile_duration", col("d.std_duration"), col("d.std_duration") > col("d.mean_duration")),
        ("weak_sales_inventory_link", col("c.sales_inventory_corr"),
         F.abs(col("c.sales_inventory_corr")) < 0.3),
        ("strong_inventory_duration_link", col("c.inventory_duration_corr"),
         F.abs(col("c.inventory_duration_corr")) > 0.5),
    ]
    arr = F.array(*[F.struct(F.lit(n).alias("rule"), v.cast("double").alias("value"),
                             F.coalesce(cond, F.lit(False)).alias("fires")) for n, v, cond in rules])
    return row.select(F.inline(arr)).where(F.col("fires")).select("rule", "value")
