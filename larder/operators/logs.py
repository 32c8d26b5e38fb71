"""Application-log and audit analytics: statistics, alerts, security matches,
sliding-window rates and sustained-condition episodes.

The sliding-window functions here are the batch twins of the streaming jobs
in ``larder.streaming.logs``: both build on ``window(ts, 5 min, 1 min)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import ntz_lit
from larder.functions.quantiles import exact_quantiles
from larder.functions.stats import count_if, rate
from larder.functions.text import norm_upper
from larder.operators.common import deduplicated


def log_stats(app_logs: DataFrame, peak_hours: int = 5) -> DataFrame:
    """Counts by level and module, overall error rate and mean response, busiest hours."""
    logs = app_logs.select(norm_upper("level").alias("lvl"), "module",
                           F.hour("ts").alias("hr"), "response_time_ms")
    rep = (logs.groupingSets([["lvl"], ["module"], ["hr"], []], "lvl", "module", "hr")
           .agg(F.count("*").alias("count"),
                rate(F.col("lvl") == "ERROR").alias("error_rate"),
                (F.coalesce(F.sum("response_time_ms"), F.lit(0.0)) / F.count("*"))
                .alias("mean_response_ms"),
                F.grouping_id().alias("_gid")))
    # grouping_id bits: lvl=4, module=2, hr=1.
    level = rep.where(F.col("_gid") == 3).select(F.lit("level").alias("kind"),
                                                 F.col("lvl").alias("name"), "count")
    module = rep.where(F.col("_gid") == 5).select(F.lit("module").alias("kind"),
                                                  F.col("module").alias("name"), "count")
    allr = rep.where(F.col("_gid") == 7).select(F.lit("all").alias("kind"),
                                                F.lit(None).cast("string").alias("name"),
                                                "count", "error_rate", "mean_response_ms")
    hours = rep.where(F.col("_gid") == 6)
    w = Window.orderBy(F.desc("count"), "hr")  # at most 24 rows
    peak = (hours.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= peak_hours)
            .select(F.lit("peak_hour").alias("kind"), F.col("hr").cast("string").alias("name"),
                    "count"))
    return (level.unionByName(module, allowMissingColumns=True)
            .unionByName(allr, allowMissingColumns=True)
            .unionByName(peak, allowMissingColumns=True))


def recent_alerts(app_logs: DataFrame, n: int = 10) -> DataFrame:
    """The n newest WARNING/ERROR lines (top-k, then ranked)."""
    lvl = norm_upper("level")
    top = (app_logs.where(lvl.isin("WARNING", "ERROR"))
           .orderBy(F.desc("ts"), F.desc("log_id")).limit(n))
    w = Window.orderBy(F.desc("ts"), F.desc("log_id"))  # n rows only
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "log_id", "ts",
                      "level", "module", "message")


RECENT_ALERTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts DESC, log_id DESC) AS INT) AS rank, log_id, ts, level, module, message
FROM app_logs WHERE upper(trim(level)) IN ('WARNING', 'ERROR') ORDER BY ts DESC, log_id DESC LIMIT 10
"""


@dataclass(frozen=True)
class SecurityPattern:
    """Audit pattern: a null field matches anything; details must contain the pairs."""
    name: str
    response: str
    action: str | None = None
    user_name: str | None = None
    details: tuple[tuple[str, str], ...] = ()


# The security patterns, in order: failed logins are blocked, deleting
# inventory records and role changes raise alerts, any data export notifies.
DEFAULT_PATTERNS = (
    SecurityPattern("p1", "block", action="failed_login"),
    SecurityPattern("p2", "alert", action="delete_record", details=(("resource", "inventory"),)),
    SecurityPattern("p3", "notify", action="export_data"),
    SecurityPattern("p4", "alert", action="change_role"),
)


def pattern_hits(patterns: tuple[SecurityPattern, ...] = DEFAULT_PATTERNS) -> F.Column:
    """For an audit event, an array of (pattern, response, hit), in the patterns' order."""
    found = F.from_json("details", "map<string,string>")
    cands = []
    for p in patterns:
        cond = F.lit(True)
        if p.action is not None:
            cond = cond & (F.col("action") == p.action)
        if p.user_name is not None:
            cond = cond & (F.col("user_name") == p.user_name)
        for k, v in p.details:
            cond = cond & (F.element_at(found, F.lit(k)) == v)
        cands.append(F.struct(F.lit(p.name).alias("pattern"), F.lit(p.response).alias("response"),
                              F.coalesce(cond, F.lit(False)).alias("hit")))
    return F.array(*cands)


def security_matches(app_logs: DataFrame,
                     patterns: tuple[SecurityPattern, ...] = DEFAULT_PATTERNS) -> DataFrame:
    """One row per (audit event, matching pattern) with the routed response.

    The pattern list is small and fixed, so each pattern becomes a column
    predicate and matches are exploded from an array: no join at all.
    """
    return (app_logs.where(F.col("module") == "audit")
            .select("log_id", "user_name", F.explode(pattern_hits(patterns)).alias("m"))
            .where(F.col("m.hit"))
            .select("log_id", F.col("m.pattern").alias("pattern"), "user_name",
                    F.col("m.response").alias("response")))


SECURITY_MATCHES_SQL = """
WITH a AS (SELECT * FROM app_logs WHERE module = 'audit')
SELECT log_id, 'p1' AS pattern, user_name, 'block' AS response FROM a WHERE action = 'failed_login'
UNION ALL SELECT log_id, 'p2', user_name, 'alert' FROM a
  WHERE action = 'delete_record' AND json_extract_string(details, '$.resource') = 'inventory'
UNION ALL SELECT log_id, 'p3', user_name, 'notify' FROM a WHERE action = 'export_data'
UNION ALL SELECT log_id, 'p4', user_name, 'alert' FROM a WHERE action = 'change_role'
"""


def slow_endpoints(app_logs: DataFrame, threshold_ms: float = 200.0) -> DataFrame:
    """Endpoints whose mean response time exceeds the threshold."""
    return (app_logs.where(F.col("endpoint").isNotNull() & F.col("response_time_ms").isNotNull())
            .groupBy("endpoint")
            .agg(F.count("*").alias("requests"), F.avg("response_time_ms").alias("mean_ms"),
                 F.max("response_time_ms").alias("max_ms"))
            .where(F.col("mean_ms") > threshold_ms))


SLOW_ENDPOINTS_SQL = """
SELECT endpoint, COUNT(*) AS requests, AVG(response_time_ms) AS mean_ms, MAX(response_time_ms) AS max_ms
FROM app_logs WHERE endpoint IS NOT NULL AND response_time_ms IS NOT NULL
GROUP BY 1 HAVING AVG(response_time_ms) > 200
"""


def threshold_alerts(app_logs: DataFrame, inventory: DataFrame, error_rate_max: float = 0.05,
                     p90_max_ms: float = 1000.0, stockout_max: float = 0.1) -> DataFrame:
    """Daily error rate, p90 latency and stock-out share that breach their thresholds."""
    logs = app_logs.withColumn("day", F.to_date("ts"))
    err = (logs.groupBy("day").agg(rate(norm_upper("level") == "ERROR").alias("value"))
           .select(F.lit("error_rate").alias("metric"), "day", "value",
                   F.lit(error_rate_max).alias("threshold")))
    p90 = (exact_quantiles(logs, ["day"], "response_time_ms", [0.9])
           .select(F.lit("p90_ms").alias("metric"), "day", F.col("q0").alias("value"),
                   F.lit(p90_max_ms).alias("threshold")))
    inv = deduplicated(inventory)
    so = (inv.groupBy(F.col("date").alias("day"))
          .agg(rate(F.col("inventory_level") == 0).alias("value"))
          .select(F.lit("stockout_share").alias("metric"), "day", "value",
                  F.lit(stockout_max).alias("threshold")))
    return (err.unionByName(p90).unionByName(so).where(F.col("value") > F.col("threshold")))


THRESHOLD_ALERTS_SQL = """
WITH m AS (
 SELECT 'error_rate' AS metric, CAST(ts AS DATE) AS day,
   AVG((upper(trim(level)) = 'ERROR')::DOUBLE) AS value, 0.05 AS threshold FROM app_logs GROUP BY 2
 UNION ALL
 SELECT 'p90_ms', CAST(ts AS DATE), quantile_cont(response_time_ms, 0.9), 1000.0 FROM app_logs
   WHERE response_time_ms IS NOT NULL GROUP BY 2
 UNION ALL
 SELECT 'stockout_share', date, AVG(COALESCE(inventory_level = 0, false)::DOUBLE), 0.1
   FROM (SELECT DISTINCT * FROM inventory) GROUP BY 2)
SELECT metric, day, value, threshold::DOUBLE AS threshold FROM m WHERE value > threshold
"""


def retention_kept(app_logs: DataFrame, days: int = 90) -> DataFrame:
    """Lines with ts >= newest ts - ``days`` days, with all their columns."""
    newest = app_logs.select(F.max("ts")).scalar()
    return app_logs.where(F.col("ts") >= newest - F.expr(f"INTERVAL {int(days)} DAYS"))


def error_rate_windows(app_logs: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Batch twin of the streaming 5-minute / 1-minute sliding error rate."""
    logs = app_logs.dropDuplicates(["log_id"])
    return (logs.groupBy(F.window("ts", "5 minutes", "1 minute").alias("w"))
            .agg(F.count("*").alias("total"), count_if(norm_upper("level") == "ERROR").alias("errors"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "errors", (F.col("errors") / F.col("total")).alias("rate"),
                    (F.col("errors") / F.col("total") > threshold).alias("firing")))


def sustained_episodes(windows: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Runs of consecutive firing window starts lasting ``min_minutes`` or more.

    Gaps-and-islands: minute index minus row number is constant inside a
    run.  The window runs over firing minutes only (one row per minute of
    the period), never over raw log lines.
    """
    f = (windows.where(F.col("firing"))
         .withColumn("_m", (F.unix_micros(F.col("window_start").cast("timestamp")) / 60_000_000)
                     .cast("long")))
    w = Window.orderBy("_m")
    isl = f.withColumn("_g", F.col("_m") - F.row_number().over(w))
    return (isl.groupBy("_g")
            .agg(F.min("window_start").alias("start"), F.max("window_start").alias("end"),
                 F.count("*").alias("_len"), F.max("rate").alias("peak_rate"))
            .where(F.col("_len") >= min_minutes)
            .select("start", "end", (F.col("start") + F.expr(f"INTERVAL {min_minutes} MINUTES"))
                    .alias("fired_at"), "peak_rate"))


def request_rate_windows(app_logs: DataFrame) -> DataFrame:
    """Batch twin of the per-endpoint sliding request rate and mean latency."""
    logs = app_logs.dropDuplicates(["log_id"]).where(F.col("endpoint").isNotNull())
    return (logs.groupBy("endpoint", F.window("ts", "5 minutes", "1 minute").alias("w"))
            .agg(F.count("*").alias("requests"), F.avg("response_time_ms").alias("mean_ms"))
            .select("endpoint", F.col("w.start").alias("window_start"), "requests",
                    (F.col("requests") / 300.0).alias("per_second"), "mean_ms"))


def p90_latency_windows(app_logs: DataFrame, threshold_ms: float = 1000.0,
                        accuracy: int = 10000) -> DataFrame:
    """Batch twin of the sliding approximate p90 latency."""
    logs = app_logs.dropDuplicates(["log_id"]).where(F.col("response_time_ms").isNotNull())
    return (logs.groupBy(F.window("ts", "5 minutes", "1 minute").alias("w"))
            .agg(F.count("*").alias("count"),
                 F.percentile_approx("response_time_ms", 0.9, accuracy).alias("p90"))
            .select(F.col("w.start").alias("window_start"), "count", "p90",
                    (F.col("p90") > threshold_ms).alias("firing")))


def search_logs(app_logs: DataFrame, levels=("ERROR",), start=None, end=None,
                equals: dict | None = None) -> DataFrame:
    """Log lines by level (normalised), time range [start, end) and column equality, newest first.

    Without ``start`` or ``end`` the range is open on that side.
    """
    logs = app_logs.where(norm_upper("level").isin([lv.upper() for lv in levels]))
    if start:
        logs = logs.where(F.col("ts") >= ntz_lit(start))
    if end:
        logs = logs.where(F.col("ts") < ntz_lit(end))
    for col, value in (equals or {}).items():
        logs = logs.where(F.col(col) == value)
    return (logs.select("log_id", "ts", "level", "module", "endpoint", "status_code", "message")
            .orderBy(F.desc("ts"), F.desc("log_id")))


SEARCH_LOGS_SQL = """
SELECT log_id, ts, level, module, endpoint, status_code, message FROM app_logs
WHERE upper(trim(level)) = 'ERROR'
ORDER BY ts DESC, log_id DESC
"""
