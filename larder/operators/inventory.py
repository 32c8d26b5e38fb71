"""Stock marts: level statistics, current-stock reports, ledgers and gap filling.

Per-key windows run over daily rows of one (product, location) series, whose
length is bounded by the calendar, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.stats import rate
from larder.functions.text import title_or_unknown
from larder.operators.common import (current_stock, daily_demand,
                                     deduplicated, latest_catalogue,
                                     sales_lines)
from larder.operators.sales import SALES_LINES_SQL


def inventory_summary(inventory: DataFrame, overall_only: bool = False) -> DataFrame:
    """Level statistics overall, per product and per location in one pass."""
    inv = deduplicated(inventory).where(F.col("inventory_level").isNotNull())
    lvl, rop = F.col("inventory_level"), F.col("reorder_point")
    sets = [[]] if overall_only else [[], ["product_id"], ["location_id"]]
    rep = (inv.groupingSets(sets, "product_id", "location_id")
           .agg(F.count("*").alias("rows"), F.avg(lvl).alias("mean_level"),
                F.stddev_samp(lvl).alias("std_level"),
                rate(lvl == 0).alias("stockout_rate"),
                rate(lvl > 2 * rop).alias("excess_rate"),
                F.avg(F.try_divide(lvl.cast("double"), F.when(rop != 0, rop))).alias("risk"),
                F.grouping_id().alias("_gid")))
    scope = (F.when(F.col("_gid") == 3, "all").when(F.col("_gid") == 1, "product")
             .otherwise("location"))
    key = (F.when(F.col("_gid") == 1, F.col("product_id"))
           .when(F.col("_gid") == 2, F.col("location_id")))
    return rep.select(scope.alias("scope"), key.alias("key_id"), "rows", "mean_level",
                      "std_level", "stockout_rate", "excess_rate", "risk",
                      (F.col("stockout_rate") > 0.1).alias("high_risk"))


INVENTORY_SUMMARY_SQL = """
WITH inv AS (SELECT DISTINCT * FROM inventory), i AS (SELECT * FROM inv WHERE inventory_level IS NOT NULL),
a AS (
 SELECT 'all' AS scope, NULL::BIGINT AS key_id, COUNT(*) AS rows, AVG(inventory_level) AS mean_level,
   STDDEV_SAMP(inventory_level) AS std_level, AVG((inventory_level = 0)::DOUBLE) AS stockout_rate,
   AVG(COALESCE(inventory_level > 2 * reorder_point, false)::DOUBLE) AS excess_rate,
   AVG(CASE WHEN reorder_point <> 0 THEN inventory_level::DOUBLE / reorder_point END) AS risk FROM i
 UNION ALL
 SELECT 'product', product_id, COUNT(*), AVG(inventory_level), STDDEV_SAMP(inventory_level),
   AVG((inventory_level = 0)::DOUBLE), AVG(COALESCE(inventory_level > 2 * reorder_point, false)::DOUBLE),
   AVG(CASE WHEN reorder_point <> 0 THEN inventory_level::DOUBLE / reorder_point END) FROM i GROUP BY product_id
 UNION ALL
 SELECT 'location', location_id, COUNT(*), AVG(inventory_level), STDDEV_SAMP(inventory_level),
   AVG((inventory_level = 0)::DOUBLE), AVG(COALESCE(inventory_level > 2 * reorder_point, false)::DOUBLE),
   AVG(CASE WHEN reorder_point <> 0 THEN inventory_level::DOUBLE / reorder_point END) FROM i GROUP BY location_id)
SELECT *, stockout_rate > 0.1 AS high_risk FROM a
"""


def stockout_heatmap(inventory: DataFrame) -> DataFrame:
    """Mean level / reorder point per (product, location), long form."""
    inv = deduplicated(inventory).where(F.col("inventory_level").isNotNull()
                                        & (F.col("reorder_point") > 0))
    return (inv.groupBy("product_id", "location_id")
            .agg(F.avg(F.col("inventory_level") / F.col("reorder_point")).alias("ratio"),
                 F.count("*").alias("rows")))


STOCKOUT_HEATMAP_SQL = """
SELECT product_id, location_id, AVG(inventory_level::DOUBLE / reorder_point) AS ratio, COUNT(*) AS rows
FROM (SELECT DISTINCT * FROM inventory) WHERE inventory_level IS NOT NULL AND reorder_point > 0
GROUP BY 1, 2
"""


def inventory_report_rollup(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Current stock per item with category subtotals and a grand total (ROLLUP)."""
    cat = latest_catalogue(products, "category", "unit_price").select(
        "product_id", title_or_unknown("category").alias("category"), "unit_price")
    cur = (current_stock(inventory).join(cat, "product_id", "left")
           .select(F.coalesce("category", F.lit("Unknown")).alias("category"),
                   "product_id", "location_id", "level", "reorder_point",
                   (F.col("level") * F.coalesce("unit_price", F.lit(0.0))).alias("value")))
    rep = (cur.groupingSets([["category", "product_id", "location_id"], ["category"], []],
                            "category", "product_id", "location_id")
           .agg(F.count("*").alias("items"), F.sum("level").cast("long").alias("units"),
                F.sum("value").alias("value"),
                F.sum((F.col("level") <= F.col("reorder_point")).cast("long")).alias("low_stock")))
    return rep.select("category", "product_id", "location_id", "items", "units", "value",
                      F.coalesce("low_stock", F.lit(0)).cast("long").alias("low_stock"))


def inventory_turnover(inventory: DataFrame) -> DataFrame:
    """Per product: 365 x mean daily outgoing / current stock, and days of cover."""
    inv = deduplicated(inventory)
    daily = inv.groupBy("product_id", "date").agg(F.sum("outgoing").alias("out"))
    d = daily.groupBy("product_id").agg(F.avg("out").alias("mean_daily_demand"))
    stock = (current_stock(inventory).groupBy("product_id")
             .agg(F.sum("level").cast("long").alias("stock")))
    return (d.join(stock, "product_id", "full")
            .select("product_id", "mean_daily_demand",
                    F.coalesce("stock", F.lit(0)).cast("long").alias("stock"))
            .withColumn("turnover", F.coalesce(
                F.try_divide(365.0 * F.col("mean_daily_demand"),
                             F.when(F.col("stock") != 0, F.col("stock"))), F.lit(0.0)))
            .withColumn("days_of_cover", F.try_divide(
                F.col("stock").cast("double"),
                F.when(F.col("mean_daily_demand") != 0, F.col("mean_daily_demand")))))


def stock_items(inventory: DataFrame) -> DataFrame:
    """Current stock rows with ``inventory_level`` as recorded and a status."""
    lvl = F.col("inventory_level")
    return (current_stock(inventory, clamp_negative=False)
            .withColumnRenamed("level", "inventory_level")
            .withColumn("status", F.when(lvl <= 0, "Out of Stock")
                        .when(lvl <= F.col("reorder_point"), "Low Stock").otherwise("In Stock")))


def inventory_listing_page(inventory: DataFrame, products: DataFrame,
                           filters: dict | None = None,
                           sort: list[tuple[str, str]] | None = None,
                           page: int = 2, limit: int = 25) -> DataFrame:
    """Dynamic filter, multi-key sort and one page of current stock rows.

    ``filters`` maps a column to ``{op: value}`` with op in gt, gte, lt,
    lte, eq, ne, in.  The total is a scalar subquery, and the page is a
    top-k with offset, so nothing beyond one page is sorted on one task.
    """
    filters = {"inventory_level": {"lte": 50}} if filters is None else filters
    sort = sort or [("value", "desc"), ("product_id", "asc"), ("location_id", "asc")]
    prices = latest_catalogue(products, "unit_price")
    rows = (stock_items(inventory).join(prices, "product_id", "left")
            .withColumn("value", F.col("inventory_level") * F.col("unit_price")))
    rows = rows.where(predicate_from_filters(filters))
    total = rows.select(F.count("*")).scalar()
    order = [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
             for c, d in sort]
    offset = (page - 1) * limit
    paged = rows.orderBy(*order).offset(offset).limit(limit)
    return paged.select("product_id", "location_id", "inventory_level", "status", "value",
                        total.alias("total"),
                        F.lit(page > 1).alias("has_prev"),
                        (F.lit(offset + limit) < total).alias("has_next"))


def predicate_from_filters(filters: dict) -> F.Column:
    """Fold ``{column: {op: value}}`` into one predicate column."""
    ops = {"gt": lambda c, v: c > v, "gte": lambda c, v: c >= v, "lt": lambda c, v: c < v,
           "lte": lambda c, v: c <= v, "eq": lambda c, v: c == v, "ne": lambda c, v: c != v,
           "in": lambda c, v: c.isin(list(v))}
    pred = F.lit(True)
    for col, conds in filters.items():
        if not isinstance(conds, dict):
            conds = {"eq": conds}
        for op, v in conds.items():
            pred = pred & ops[op](F.col(col), v)
    return pred


def stock_alerts(inventory: DataFrame, products: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Low-stock warnings and expiring-soon errors for current stock rows."""
    cur = current_stock(inventory)
    shelf = latest_catalogue(products, "shelf_life_days")
    p, loc, lvl = (F.col("product_id").cast("string"), F.col("location_id").cast("string"),
                   F.col("level").cast("string"))
    low = (cur.where(F.col("level") <= F.col("reorder_point"))
           .select(F.lit("low_stock").alias("kind"), "product_id", "location_id",
                   F.lit("warning").alias("severity"),
                   F.concat(F.lit("Low stock: product "), p, F.lit(" at location "), loc,
                            F.lit(" ("), lvl, F.lit(" units)")).alias("message")))
    exp = (cur.join(shelf, "product_id")
           .where(F.col("shelf_life_days").isNotNull()
                  & (F.col("shelf_life_days") <= horizon_days) & (F.col("level") > 0))
           .select(F.lit("expiring").alias("kind"), "product_id", "location_id",
                   F.lit("error").alias("severity"),
                   F.concat(F.lit("Expiring soon: product "), p, F.lit(" at location "),
                            loc).alias("message")))
    return low.unionByName(exp)


def opening_levels(inventory: DataFrame) -> DataFrame:
    """Per (product, location): the level on its earliest date, if it is neither null nor negative."""
    levels = inventory.select("product_id", "location_id", "date", F.when(F.col("inventory_level") >= 0, F.col("inventory_level")).alias("inventory_level"))
    return (levels.groupBy("product_id", "location_id")
            .agg(F.max_by(F.struct("date", "inventory_level"),
                          F.struct(-F.datediff("date", F.lit("1970-01-01")), "inventory_level"))
                 .alias("_o"))
            .where("_o.inventory_level is not null")
            .select("product_id", "location_id", F.col("_o.date").alias("open_date"),
                    F.col("_o.inventory_level").cast("long").alias("opening")))


def _ledger_input(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    sales = (daily_demand(sales_lines(transactions), ["product_id", "location_id"])
             .withColumnRenamed("demand", "sales"))
    return (opening_levels(inventory).join(sales, ["product_id", "location_id"])
            .where(F.col("day") > F.col("open_date")))


def stock_ledger(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Roll stock forward as max(0, previous - sales), per (product, location).

    The recursion is evaluated in closed form (Lindley's recursion): with
    S(t) = -(cumulative sales), level(t) = S(t) - min(min_{j<=t} S(j), -opening).
    It is a running sum and a running min over one series, so it needs no
    sequential loop and stays exact in integer arithmetic.
    """
    x = _ledger_input(inventory, transactions)
    w = (Window.partitionBy("product_id", "location_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, 0))
    s = -F.sum("sales").over(w)
    x = x.withColumn("_s", s)
    run_min = F.min("_s").over(w)
    return x.select("product_id", "location_id", "day", "sales",
                    (F.col("_s") - F.least(run_min, -F.col("opening"))).cast("long").alias("level"))


def stock_ledger_reorder(inventory: DataFrame, transactions: DataFrame,
                         products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Ledger with replenishment: top up by the supplier's minimum order at the reorder point.

    The top-up makes the recursion non-linear, so each series is folded in
    order with the ``aggregate`` higher-order function over its days.  A
    series holds one element per sales day, bounded by the calendar.
    """
    cat = latest_catalogue(products, "reorder_point", "supplier_id").select(
        "product_id", F.coalesce("reorder_point", F.lit(0)).cast("long").alias("rop"), "supplier_id")
    moq = (suppliers.where(F.col("supplier_id").isNotNull())
           .groupBy("supplier_id").agg(F.min("minimum_order_quantity").cast("long").alias("q")))
    params = (cat.join(moq, "supplier_id", "left")
              .select("product_id", "rop", F.coalesce("q", F.lit(0)).cast("long").alias("q")))
    x = _ledger_input(inventory, transactions).join(params, "product_id", "left")
    series = (x.groupBy("product_id", "location_id")
              .agg(F.first("opening").alias("opening"),
                   F.coalesce(F.first("rop"), F.lit(0)).cast("long").alias("rop"),
                   F.coalesce(F.first("q"), F.lit(0)).cast("long").alias("q"),
                   F.array_sort(F.collect_list(F.struct("day", F.col("sales").cast("long")
                                                        .alias("sales")))).alias("days")))
    # Fold only the level sequence (a primitive array); whether a day ordered
    # follows from the previous level: max(0, previous - sales) <= rop.
    levels = F.expr("""
      aggregate(days, named_struct('lvl', opening, 'out', CAST(array() AS array<bigint>)),
        (acc, d) -> named_struct(
          'lvl', greatest(0L, acc.lvl - d.sales) + IF(greatest(0L, acc.lvl - d.sales) <= rop, q, 0L),
          'out', array_append(acc.out,
            greatest(0L, acc.lvl - d.sales) + IF(greatest(0L, acc.lvl - d.sales) <= rop, q, 0L))),
        acc -> acc.out)""")
    prev = F.concat(F.array("opening"), F.slice("_lv", 1, F.greatest(F.size("_lv") - 1, F.lit(0))))
    return (series.withColumn("_lv", levels)
            .select("product_id", "location_id", "rop",
                    F.inline(F.arrays_zip(F.col("days").alias("d"), F.col("_lv").alias("level"),
                                          prev.alias("prev"))))
            .select("product_id", "location_id", F.col("d.day").alias("day"),
                    F.col("d.sales").alias("sales"), "level",
                    (F.greatest(F.lit(0), F.col("prev") - F.col("d.sales")) <= F.col("rop"))
                    .alias("ordered")))


def forward_fill_levels(inventory: DataFrame) -> DataFrame:
    """Complete daily series per (product, location), carrying the last level forward.

    The data is clustered once by (product, location); the calendar
    expansion, the daily maximum and the fill window all reuse that
    clustering, so there is a single shuffle.
    """
    inv = inventory.repartition("product_id", "location_id")
    observed = (inv.groupBy("product_id", "location_id", "date")
                .agg(F.max("inventory_level").alias("observed")))
    span = (inv.groupBy("product_id", "location_id")
            .agg(F.min("date").alias("_a"), F.max("date").alias("_b"))
            .select("product_id", "location_id", F.explode(F.sequence("_a", "_b")).alias("date")))
    w = (Window.partitionBy("product_id", "location_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (span.join(observed, ["product_id", "location_id", "date"], "left")
            .select("product_id", "location_id", "date",
                    F.coalesce(F.last("observed", ignorenulls=True).over(w), F.lit(0))
                    .cast("int").alias("level"),
                    F.col("observed").isNull().alias("filled")))


def latest_per_key(weather: DataFrame, inventory: DataFrame) -> DataFrame:
    """Newest weather reading per location and newest stock level per item."""
    w = (weather.where(F.col("location_id").isNotNull()).groupBy("location_id")
         .agg(F.max_by(F.struct("date", "temperature"),
                       F.struct("date", "created_at", "temperature")).alias("_r"))
         .select(F.lit("weather").alias("kind"), F.lit(None).cast("long").alias("product_id"),
                 "location_id", F.col("_r.date").alias("date"),
                 F.col("_r.temperature").cast("double").alias("value")))
    s = (inventory.groupBy("product_id", "location_id")
         .agg(F.max_by(F.struct("date", "inventory_level"),
                       F.struct("date", "created_at", "inventory_level")).alias("_r"))
         .select(F.lit("stock").alias("kind"), "product_id", "location_id",
                 F.col("_r.date").alias("date"),
                 F.col("_r.inventory_level").cast("double").alias("value")))
    return w.unionByName(s)


LATEST_PER_KEY_SQL = """
SELECT 'weather' AS kind, NULL::BIGINT AS product_id, location_id,
  arg_max_null(date, (date, created_at, temperature)) AS date,
  arg_max_null(temperature, (date, created_at, temperature)) AS value
FROM weather WHERE location_id IS NOT NULL GROUP BY location_id
UNION ALL
SELECT 'stock', product_id, location_id, arg_max_null(date, (date, created_at, inventory_level)),
  arg_max_null(inventory_level::DOUBLE, (date, created_at, inventory_level))
FROM inventory GROUP BY product_id, location_id
"""

STOCK_LEDGER_SQL = f"""
WITH RECURSIVE lines AS ({SALES_LINES_SQL}),
sales AS (SELECT product_id, location_id, CAST(ts AS DATE) AS day, SUM(quantity)::BIGINT AS sales
          FROM lines WHERE product_id IS NOT NULL AND location_id IS NOT NULL GROUP BY 1, 2, 3),
valid AS (SELECT * FROM inventory WHERE inventory_level IS NOT NULL AND inventory_level >= 0),
op AS (SELECT product_id, location_id, MIN(date) AS open_date FROM inventory GROUP BY 1, 2),
opening AS (SELECT o.product_id, o.location_id, o.open_date, MAX(v.inventory_level)::BIGINT AS opening
            FROM op o JOIN valid v ON v.product_id = o.product_id AND v.location_id = o.location_id
            AND v.date = o.open_date GROUP BY 1, 2, 3),
x AS (SELECT s.*, o.opening, ROW_NUMBER() OVER (PARTITION BY s.product_id, s.location_id ORDER BY s.day) AS rn
      FROM sales s JOIN opening o ON s.product_id = o.product_id AND s.location_id = o.location_id
      WHERE s.day > o.open_date),
r AS (SELECT product_id, location_id, day, sales, rn, GREATEST(0, opening - sales) AS level FROM x WHERE rn = 1
      UNION ALL
      SELECT x.product_id, x.location_id, x.day, x.sales, x.rn, GREATEST(0, r.level - x.sales)
      FROM r JOIN x ON x.product_id = r.product_id AND x.location_id = r.location_id AND x.rn = r.rn + 1)
SELECT product_id, location_id, day, sales, level FROM r
"""
