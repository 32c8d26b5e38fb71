"""Sales marts: daily series, monthly totals, performance, top-n, reports.

All marts start from ``sales_lines`` (sale transactions once per id) and
aggregate with partial (map-side) aggregation before any shuffle.  Windows
run only over already-aggregated daily rows, never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import ntz_lit
from larder.functions.stats import pct_change
from larder.functions.text import norm_lower, title_or_unknown
from larder.operators.common import (daily_totals, product_categories,
                                     sales_lines)

# Sale transactions once per id, in DuckDB, for the reference queries below.
SALES_LINES_SQL = """
SELECT DISTINCT * FROM transactions
WHERE lower(trim(transaction_type)) = 'sale' AND quantity IS NOT NULL
"""


def _strict_mean(col: str, rows: int, w) -> F.Column:
    frame = w.rowsBetween(-(rows - 1), 0)
    return F.when(F.count(col).over(frame) == rows, F.avg(col).over(frame))


def daily_sales_moving_averages(transactions: DataFrame) -> DataFrame:
    """Sold quantity per day with 7- and 30-row moving averages.

    The moving averages count day rows, not calendar days, and stay null until
    the frame is full.  The window is global but runs over one row per day.
    """
    w = Window.orderBy("day")
    return (daily_totals(sales_lines(transactions))
            .select("day", "quantity",
                    _strict_mean("quantity", 7, w).alias("ma7"),
                    _strict_mean("quantity", 30, w).alias("ma30")))


DAILY_SALES_MOVING_AVERAGES_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
daily AS (SELECT CAST(ts AS DATE) AS day, SUM(quantity)::BIGINT AS quantity FROM lines GROUP BY 1)
SELECT day, quantity,
  CASE WHEN COUNT(quantity) OVER w7 = 7 THEN AVG(quantity) OVER w7 END AS ma7,
  CASE WHEN COUNT(quantity) OVER w30 = 30 THEN AVG(quantity) OVER w30 END AS ma30
FROM daily
WINDOW w7 AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def monthly_sales(transactions: DataFrame) -> DataFrame:
    """Quantity, revenue (priced lines) and line count per calendar month."""
    return (sales_lines(transactions)
            .groupBy(F.trunc(F.to_date("ts"), "month").alias("month"))
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
                 F.count("*").alias("lines")))


MONTHLY_SALES_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, SUM(quantity)::BIGINT AS quantity,
       SUM(quantity * price) AS revenue, COUNT(*) AS lines
FROM lines GROUP BY 1
"""


def sales_summary_trend(transactions: DataFrame) -> DataFrame:
    """One row: total, mean/std of daily totals, least-squares slope and intercept."""
    daily = daily_totals(sales_lines(transactions))
    idx = daily.withColumn("idx", (F.row_number().over(Window.orderBy("day")) - 1).cast("double"))
    y = F.col("quantity").cast("double")
    return idx.agg(F.sum("quantity").alias("total"),
                   F.avg("quantity").alias("mean_daily"),
                   F.stddev_samp("quantity").alias("std_daily"),
                   F.regr_slope(y, "idx").alias("slope"),
                   F.regr_intercept(y, "idx").alias("intercept"),
                   F.count("*").alias("days"))


SALES_SUMMARY_TREND_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
daily AS (SELECT CAST(ts AS DATE) AS day, SUM(quantity) AS quantity FROM lines GROUP BY 1),
idx AS (SELECT *, (ROW_NUMBER() OVER (ORDER BY day) - 1)::DOUBLE AS i FROM daily)
SELECT SUM(quantity)::BIGINT AS total, AVG(quantity) AS mean_daily, STDDEV_SAMP(quantity) AS std_daily,
       REGR_SLOPE(quantity, i) AS slope, REGR_INTERCEPT(quantity, i) AS intercept, COUNT(*) AS days
FROM idx
"""


def _performance(transactions: DataFrame, key: str) -> DataFrame:
    q = F.col("quantity")
    return (sales_lines(transactions).where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum(q).alias("quantity_sum"),
                 F.round(F.avg(q), 2).alias("quantity_mean"),
                 F.round(F.stddev_samp(q), 2).alias("quantity_std"),
                 F.round(F.sum(q * F.col("price")), 2).alias("revenue")))


def product_performance(transactions: DataFrame) -> DataFrame:
    """Per product: quantity sum, mean, sample std and revenue, rounded half-up to 2."""
    return _performance(transactions, "product_id")


def location_performance(transactions: DataFrame) -> DataFrame:
    """Per location: quantity sum, mean, sample std and revenue, rounded half-up to 2."""
    return _performance(transactions, "location_id")


def _performance_sql(key: str) -> str:
    return f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT {key}, SUM(quantity)::BIGINT AS quantity_sum, ROUND(AVG(quantity), 2) AS quantity_mean,
       ROUND(STDDEV_SAMP(quantity), 2) AS quantity_std, ROUND(SUM(quantity * price), 2) AS revenue
FROM lines WHERE {key} IS NOT NULL GROUP BY 1
"""


PRODUCT_PERFORMANCE_SQL = _performance_sql("product_id")
LOCATION_PERFORMANCE_SQL = _performance_sql("location_id")


def top_products_per_category(transactions: DataFrame, products: DataFrame,
                              n: int = 5) -> DataFrame:
    """Top ``n`` products by sold quantity within each catalogue category.

    Quantities are summed per product before the catalogue join, so the join
    sees one row per product; the per-category ranking is a window-group
    limit that Spark evaluates partially before its shuffle.
    """
    per_product = (sales_lines(transactions).where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("quantity").alias("quantity")))
    cats = (product_categories(products).where(F.col("category") != "Unknown"))
    w = Window.partitionBy("category").orderBy(F.desc("quantity"), "product_id")
    return (per_product.join(cats, "product_id")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("category", "rank", "product_id", "quantity"))


def sales_report_grouping_sets(transactions: DataFrame) -> DataFrame:
    """Totals by day, by product and by location in one GROUPING SETS pass."""
    lines = sales_lines(transactions).withColumn("day", F.to_date("ts"))
    rep = (lines.groupingSets([["day"], ["product_id"], ["location_id"]],
                              "day", "product_id", "location_id")
           .agg(F.sum("quantity").alias("quantity"),
                F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
                F.grouping_id().alias("_gid")))
    # grouping_id bits: day=4, product=2, location=1 (1 = aggregated away).
    grouping = (F.when(F.col("_gid") == 3, "day").when(F.col("_gid") == 5, "product")
                .otherwise("location"))
    key_present = (F.when(F.col("_gid") == 3, F.col("day").isNotNull())
                   .when(F.col("_gid") == 5, F.col("product_id").isNotNull())
                   .otherwise(F.col("location_id").isNotNull()))
    return (rep.where(key_present)
            .select(grouping.alias("grouping"), "day", "product_id", "location_id",
                    "quantity", "revenue"))


SALES_REPORT_GROUPING_SETS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT 'day' AS grouping, CAST(ts AS DATE) AS day, NULL::BIGINT AS product_id, NULL::BIGINT AS location_id,
       SUM(quantity)::BIGINT AS quantity, SUM(quantity * price) AS revenue FROM lines GROUP BY 2
UNION ALL
SELECT 'product', NULL, product_id, NULL, SUM(quantity)::BIGINT, SUM(quantity * price)
FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'location', NULL, NULL, location_id, SUM(quantity)::BIGINT, SUM(quantity * price)
FROM lines WHERE location_id IS NOT NULL GROUP BY location_id
"""


def newest_sale(transactions: DataFrame):
    """Timestamp of the newest sales line, as a scalar subquery without de-duplication."""
    return (transactions.where((norm_lower("transaction_type") == "sale") & F.col("quantity").isNotNull())
            .select(F.max("ts")).scalar())


def sales_trend_pct(transactions: DataFrame, as_of=None) -> DataFrame:
    """Sales value in (as_of-30d, as_of] against (as_of-60d, as_of-30d], in percent.

    ``as_of`` defaults to the newest sales timestamp (a scalar subquery, so
    the whole job stays one plan).
    """
    priced = transactions.where(F.col("price").isNotNull())
    asof = newest_sale(priced) if as_of is None else ntz_lit(as_of)
    value = F.col("quantity") * F.col("price")
    d30 = F.expr("INTERVAL 30 DAYS")
    # Copies are identical, so the dates can be cut first and little is left to de-duplicate.
    lines = sales_lines(priced.where((F.col("ts") > asof - d30 - d30) & (F.col("ts") <= asof)))
    cur = F.sum(F.when((F.col("ts") > asof - d30) & (F.col("ts") <= asof), value))
    prev = F.sum(F.when((F.col("ts") > asof - d30 - d30) & (F.col("ts") <= asof - d30), value))
    one = lines.agg(F.coalesce(cur, F.lit(0.0)).alias("current"),
                    F.coalesce(prev, F.lit(0.0)).alias("previous"))
    return one.select(asof.alias("as_of"), "current", "previous",
                      pct_change("current", "previous").alias("pct"))


SALES_TREND_PCT_SQL = f"""
WITH lines AS (SELECT * FROM ({SALES_LINES_SQL}) WHERE price IS NOT NULL),
a AS (SELECT MAX(ts) AS as_of FROM lines),
s AS (SELECT a.as_of,
  COALESCE(SUM(CASE WHEN ts > as_of - INTERVAL 30 DAY AND ts <= as_of THEN quantity * price END), 0) AS current,
  COALESCE(SUM(CASE WHEN ts > as_of - INTERVAL 60 DAY AND ts <= as_of - INTERVAL 30 DAY THEN quantity * price END), 0) AS previous
  FROM lines, a GROUP BY a.as_of)
SELECT as_of, current, previous,
  CASE WHEN previous = 0 THEN 0 ELSE (current - previous) / previous * 100 END AS pct FROM s
"""


def seasonal_patterns(transactions: DataFrame) -> DataFrame:
    """Mean quantity per line by calendar month and by weekday (Mon = 0), one pass."""
    lines = (sales_lines(transactions)
             .select("quantity", F.month("ts").alias("m"), F.weekday("ts").alias("wd")))
    rep = (lines.groupingSets([["m"], ["wd"]], "m", "wd")
           .agg(F.avg("quantity").alias("mean_quantity"), F.count("*").alias("lines"),
                F.grouping_id().alias("_gid")))
    return rep.select(F.when(F.col("_gid") == 1, "month").otherwise("weekday").alias("kind"),
                      F.coalesce("m", "wd").cast("int").alias("period"),
                      "mean_quantity", "lines")


SEASONAL_PATTERNS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT 'month' AS kind, CAST(month(ts) AS INT) AS period, AVG(quantity) AS mean_quantity, COUNT(*) AS lines
FROM lines GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(ts) - 1 AS INT), AVG(quantity), COUNT(*) FROM lines GROUP BY 2
"""


def holiday_days(promotions: DataFrame) -> DataFrame:
    """Distinct days covered by any holiday promotion (any location)."""
    return (promotions
            .where((norm_lower("type") == "holiday") & F.col("start_date").isNotNull()
                   & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
            .select(F.explode(F.sequence("start_date", "end_date")).alias("day"))
            .distinct())


def seasonal_factors(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Summer, winter and holiday mean daily quantity over the overall mean."""
    daily = daily_totals(sales_lines(transactions))
    hol = holiday_days(promotions).withColumn("_hol", F.lit(True))
    d = daily.join(hol, "day", "left")
    m = F.month("day")
    q = F.col("quantity")
    agg = d.agg(F.avg(q).alias("overall"),
                F.avg(F.when(m.isin(6, 7, 8), q)).alias("s"),
                F.avg(F.when(m.isin(12, 1, 2), q)).alias("w"),
                F.avg(F.when(F.col("_hol"), q)).alias("h"))
    return agg.select(F.try_divide("s", "overall").alias("summer"),
                      F.try_divide("w", "overall").alias("winter"),
                      F.try_divide("h", "overall").alias("holiday"))


SEASONAL_FACTORS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
daily AS (SELECT CAST(ts AS DATE) AS day, SUM(quantity) AS quantity FROM lines GROUP BY 1),
hol AS (SELECT DISTINCT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
        FROM promotions WHERE lower(trim(type)) = 'holiday' AND start_date IS NOT NULL
        AND end_date IS NOT NULL AND start_date <= end_date),
a AS (SELECT AVG(quantity) AS overall,
  AVG(CASE WHEN month(day) IN (6, 7, 8) THEN quantity END) AS s,
  AVG(CASE WHEN month(day) IN (12, 1, 2) THEN quantity END) AS w,
  AVG(CASE WHEN day IN (SELECT day FROM hol) THEN quantity END) AS h FROM daily)
SELECT s / overall AS summer, w / overall AS winter, h / overall AS holiday FROM a
"""


def category_share_store_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Value share per category and value/line count per store.

    Lines are first reduced to per-product and per-store sums, so the
    catalogue join and the share windows see small inputs.
    """
    lines = sales_lines(transactions).where(F.col("price").isNotNull()) \
        .withColumn("value", F.col("quantity") * F.col("price"))
    per_product = lines.groupBy("product_id").agg(F.sum("value").alias("value"),
                                                  F.count("*").alias("orders"))
    cat = (per_product.join(product_categories(products), "product_id", "left")
           .select(F.coalesce("category", F.lit("Unknown")).alias("name"), "value", "orders")
           .groupBy("name").agg(F.sum("value").alias("value"), F.sum("orders").alias("orders"))
           .withColumn("kind", F.lit("category")))
    store = (lines.where(F.col("location_id").isNotNull())
             .groupBy(F.col("location_id").cast("string").alias("name"))
             .agg(F.sum("value").alias("value"), F.count("*").alias("orders"))
             .withColumn("kind", F.lit("store")))
    both = cat.unionByName(store)
    total = F.sum("value").over(Window.partitionBy("kind"))
    return both.select("kind", "name", "value", "orders",
                       F.try_divide(F.col("value"), total).alias("share"))


def sales_by_hour(transactions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sales lines per hour of ts and distinct deliveries per hour of window_start."""
    s = (sales_lines(transactions).groupBy(F.hour("ts").alias("hour"))
         .agg(F.count("*").alias("count")).withColumn("kind", F.lit("sales")))
    d = (deliveries.where(F.col("window_start").isNotNull())
         .groupBy(F.hour("window_start").alias("hour"))
         .agg(F.count_distinct("delivery_id").alias("count"))
         .withColumn("kind", F.lit("deliveries")))
    return s.unionByName(d).select("kind", F.col("hour").cast("int"), "count") \
        .where(F.col("count") > 0)


SALES_BY_HOUR_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT 'sales' AS kind, CAST(hour(ts) AS INT) AS hour, COUNT(*) AS count FROM lines GROUP BY 2
UNION ALL
SELECT 'deliveries', CAST(hour(window_start) AS INT), COUNT(DISTINCT delivery_id)
FROM deliveries WHERE window_start IS NOT NULL GROUP BY 2
"""


def sales_analytics_filtered(transactions: DataFrame, products: DataFrame,
                             range_days: int = 30, category: str = "all",
                             store: str | int = "all", as_of=None) -> DataFrame:
    """Sales lines of the last ``range_days`` before as_of, filtered, newest first."""
    asof = newest_sale(transactions) if as_of is None else ntz_lit(as_of)
    out = sales_lines(transactions.where(F.col("ts") >= asof - F.expr(f"INTERVAL {int(range_days)} DAYS")))
    if str(store).lower() != "all":
        out = out.where(F.col("location_id") == F.lit(int(store)))
    if str(category).lower() != "all":
        cats = product_categories(products).where(
            F.lower("category") == F.lit(str(category).strip().lower())).select("product_id")
        out = out.join(cats, "product_id", "left_semi")
    return (out.select("transaction_id", "ts", "product_id", "location_id", "quantity", "price",
                       (F.col("quantity") * F.col("price")).alias("amount"))
            .orderBy(F.desc("ts"), "transaction_id"))


SALES_ANALYTICS_FILTERED_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT transaction_id, ts, product_id, location_id, quantity, price, quantity * price AS amount
FROM lines WHERE ts >= (SELECT MAX(ts) FROM lines) - INTERVAL 30 DAY
ORDER BY ts DESC, transaction_id
"""


def promotion_days(promotions: DataFrame) -> DataFrame:
    """One row per (location_id, day) a promotion is active, with its impact.

    Expanding the inclusive date range turns the interval join into an equi
    join on (location_id, day); promotions with a null date or location, or
    ending before they start, cover no day.
    """
    return (promotions
            .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                   & F.col("location_id").isNotNull() & (F.col("start_date") <= F.col("end_date")))
            .select("location_id", "event_id",
                    F.coalesce("impact_factor", F.lit(1.0)).alias("impact"),
                    F.explode(F.sequence("start_date", "end_date")).alias("day")))


def promotion_interval_join(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Daily sales per (day, location) with active promotion count and effect."""
    daily = daily_location_sales(transactions)
    active = (promotion_days(promotions).groupBy("location_id", "day")
              .agg(F.count("*").alias("events"), F.sum("impact").alias("_impact")))
    return (daily.join(active, ["location_id", "day"], "left")
            .select("day", "location_id", "quantity",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    (F.coalesce("_impact", F.lit(0.0)) * 10.0).alias("effect")))


# Units by which the weather moves a location's daily demand.
WEATHER_EFFECT = {"rainy": -20.0, "sunny": 20.0}


def demand_effects(transactions: DataFrame, promotions: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily sales per location split into weather effect, event effect and underlying demand.

    Of several readings for a day the last to arrive counts.  Days without a
    reading or with another condition have no weather effect.
    """
    condition = norm_lower("condition")
    reading = (weather.groupBy(F.col("date").alias("day"), "location_id")
               .agg(F.max_by(condition, F.struct("created_at", "temperature", condition)).alias("condition")))
    effect = F.lit(0.0)
    for name, units in WEATHER_EFFECT.items():
        effect = F.when(F.col("condition") == name, units).otherwise(effect)
    return (promotion_interval_join(transactions, promotions).join(reading, ["day", "location_id"], "left")
            .select("day", "location_id", "quantity", effect.alias("weather_effect"), F.col("effect").alias("event_effect"))
            .withColumn("underlying", F.round(F.col("quantity") - F.col("weather_effect") - F.col("event_effect"), 6)))


def waste_report(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Waste and sales per month and category (null: all together), and how the waste rate changed since the month before."""
    kind, keys = norm_lower("transaction_type"), ["month", "product_id"]
    waste, sale = F.col("kind") == "waste", F.col("kind") == "sale"
    lines = (transactions.where(kind.isin("waste", "sale") & F.col("quantity").isNotNull()).dropDuplicates(["transaction_id"])
             .select(F.trunc("ts", "month").alias("month"), "product_id", kind.alias("kind"), F.col("quantity").cast("long").alias("quantity"), "price"))
    # Per product first: the categories are joined to one row a month, however often a product sells.
    units = lines.groupBy(*keys).agg(F.sum(F.when(waste, F.col("quantity")).otherwise(0)).alias("waste_units"), F.sum(F.when(sale, F.col("quantity")).otherwise(0)).alias("sold_units"),
                                     F.sum(F.when(waste, F.coalesce(F.col("quantity") * F.col("price"), F.lit(0.0))).otherwise(0.0)).alias("waste_value"))
    category = title_or_unknown("category")
    categories = products.where("product_id is not null").groupBy("product_id").agg(F.max_by(category, F.struct("updated_at", "unit_price", "category")).alias("category"))
    sums = [F.sum(c).alias(c) for c in ("waste_units", "sold_units", "waste_value")]
    report = (units.join(categories, "product_id", "left").withColumn("category", F.coalesce("category", F.lit("Unknown")))
              .groupingSets([["month", "category"], ["month"]], "month", "category").agg(*sums))
    total = F.col("waste_units") + F.col("sold_units")
    rated = report.withColumn("waste_rate", F.when(total > 0, F.col("waste_units") / total))
    before = Window.partitionBy("category").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return rated.withColumn("change", F.when(follows, F.col("waste_rate") - F.lag("waste_rate").over(before)))


def daily_location_sales(transactions: DataFrame) -> DataFrame:
    """Summed sales quantity per (day, location_id), non-null locations."""
    return (sales_lines(transactions).where(F.col("location_id").isNotNull())
            .groupBy(F.to_date("ts").alias("day"), "location_id")
            .agg(F.sum("quantity").alias("quantity")))


PROMOTION_INTERVAL_JOIN_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
daily AS (SELECT CAST(ts AS DATE) AS day, location_id, SUM(quantity)::BIGINT AS quantity
          FROM lines WHERE location_id IS NOT NULL GROUP BY 1, 2)
SELECT d.day, d.location_id, d.quantity, COUNT(p.event_id) AS events,
       10 * COALESCE(SUM(CASE WHEN p.event_id IS NOT NULL THEN COALESCE(p.impact_factor, 1.0) END), 0) AS effect
FROM daily d LEFT JOIN promotions p ON p.location_id = d.location_id
  AND p.start_date <= d.day AND d.day <= p.end_date
GROUP BY 1, 2, 3
"""


def approx_quantiles_distinct(transactions: DataFrame, products: DataFrame,
                              accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """Approximate price quartiles and distinct products per category.

    ``percentile_approx`` with ``accuracy`` A has rank error at most n/A and
    ``approx_count_distinct`` (HyperLogLog++) relative error ``rsd``; both
    merge partial sketches, so no group is gathered in one place.
    """
    lines = sales_lines(transactions).where(F.col("price").isNotNull())
    lines = (lines.join(product_categories(products), "product_id", "left")
             .withColumn("category", F.coalesce("category", F.lit("Unknown"))))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (lines.groupBy("category")
            .agg(F.count("*").alias("lines"), q.alias("_q"),
                 F.approx_count_distinct("product_id", rsd).alias("distinct_products"))
            .select("category", "lines", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                    "distinct_products"))


def recent_transactions(transactions: DataFrame, n: int = 30) -> DataFrame:
    """The n newest sales lines (a distributed top-k), ranked 1..n."""
    top = (sales_lines(transactions).orderBy(F.desc("ts"), F.desc("transaction_id")).limit(n)
           .select("transaction_id", "ts", "product_id", "location_id", "quantity", "price"))
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("ts"), F.desc("transaction_id"))).cast("int"))


RECENT_TRANSACTIONS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT transaction_id, ts, product_id, location_id, quantity, price,
  CAST(ROW_NUMBER() OVER (ORDER BY ts DESC, transaction_id DESC) AS INT) AS rank
FROM lines ORDER BY ts DESC, transaction_id DESC LIMIT 30
"""
