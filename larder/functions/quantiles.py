"""Exact quantiles (linear interpolation) without pulling a group into one task.

``percentile`` keeps a value-count map per group, so a single group over a
whole column ends up in one task's memory.  ``exact_quantiles`` instead narrows
an interval around each needed rank with equal-width histograms, which are
ordinary partial aggregations, until the interval holds few enough values to
sort directly.  Values are compared with the intervals where they lie: the
interval table, a few rows per group, is sent to them, and only bin counts and
the values of the last intervals are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import shared_dir

# Intervals with at most this many values are sorted directly.
DIRECT_SORT_LIMIT = 200_000
HISTOGRAM_BINS = 4096
MAX_ROUNDS = 64
# Interval tables of more groups than this are joined as Spark sees fit.
BROADCAST_GROUPS = 20_000


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], prefix: str = "q",
                    direct_limit: int = DIRECT_SORT_LIMIT,
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """One row per group with ``{prefix}0..`` = quantiles at ``probs``.

    Quantiles interpolate linearly between order statistics at position
    p * (n - 1) over the non-null values, as numpy, pandas and SQL
    ``percentile_cont`` do.  Groups without values get no row.
    """
    g = list(group_cols)
    shared_dir(df.sparkSession)
    if not g:
        single = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col,
                                 probs, prefix, direct_limit, bins)
        return single.drop("_all")
    base = (df.select(*[F.col(c) for c in g], F.col(value_col).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    base = base.persist()
    stats = base.groupBy(*g).agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"),
                                 F.max("_v").alias("_hi")).persist()
    largest, groups = stats.agg(F.max("_n"), F.count("*")).first()
    if largest is None or largest <= direct_limit:
        stats.unpersist()
        return _direct(base, g, probs, prefix)

    def sent(intervals: DataFrame) -> DataFrame:
        return F.broadcast(intervals) if groups <= BROADCAST_GROUPS else intervals

    cached, stats = stats, stats.checkpoint()
    cached.unpersist()
    pos = [(i, p) for i, p in enumerate(probs)]
    rank_exprs = []
    for i, p in pos:
        position = F.lit(float(p)) * (F.col("_n") - 1)
        rank_exprs += [F.floor(position).cast("long"), F.ceil(position).cast("long")]
    targets = (stats.select(*g, "_n", "_lo", "_hi",
                            F.explode(F.array_distinct(F.array(*rank_exprs))).alias("_rank"))
               .select(*g, "_rank", "_lo", "_hi", F.lit(0).cast("long").alias("_below"),
                       F.col("_n").alias("_cnt"), F.lit(None).cast("double").alias("_val")))
    resolved = []
    for _ in range(MAX_ROUNDS):
        open_t = targets.where(F.col("_val").isNull())
        if open_t.isEmpty():
            break
        resolved.append(targets.where(F.col("_val").isNotNull()))
        direct = open_t.where(F.col("_cnt") <= direct_limit)
        wide = open_t.where(F.col("_cnt") > direct_limit)
        # Direct sort of small intervals, once per shared interval.
        key = g + ["_lo", "_hi", "_below"]
        d_int = direct.groupBy(*key).agg(F.collect_set("_rank").alias("_ranks"))
        d_vals = (base.join(sent(d_int), on=g)
                  .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
                  .groupBy(*key).agg(F.sort_array(F.collect_list("_v")).alias("_sorted")))
        d_res = (d_vals.join(sent(d_int), on=key)
                 .select(*g, F.explode("_ranks").alias("_rank"), "_lo", "_hi", "_below",
                         F.lit(0).cast("long").alias("_cnt"), "_sorted")
                 .select(*g, "_rank", "_lo", "_hi", "_below", "_cnt",
                         F.element_at("_sorted", (F.col("_rank") - F.col("_below") + 1).cast("int"))
                         .alias("_val")))
        # Histogram narrowing of large intervals, once per shared interval.
        width = (F.col("_hi") - F.col("_lo"))
        binned = (base.join(sent(wide.select(*key).distinct()), on=g)
                  .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
                  .withColumn("_bin", F.when(width > 0, F.least(
                      F.floor((F.col("_v") - F.col("_lo")) / width * bins).cast("long"),
                      F.lit(bins - 1))).otherwise(F.lit(0)))
                  .groupBy(*g, "_below", "_bin")
                  .agg(F.count("*").alias("_c"), F.min("_v").alias("_bmin"),
                       F.max("_v").alias("_bmax")))
        w = Window.partitionBy(*g, "_below").orderBy("_bin")
        cum = (binned.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_before", F.col("_upto") - F.col("_c")))
        hit = (cum.join(sent(wide.select(*g, "_below", "_rank")), on=[*g, "_below"])
               .where((F.col("_below") + F.col("_before") <= F.col("_rank"))
                      & (F.col("_rank") < F.col("_below") + F.col("_upto")))
               .select(*g, "_rank", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                       (F.col("_below") + F.col("_before")).alias("_below"),
                       F.col("_c").alias("_cnt"),
                       F.when(F.col("_bmin") == F.col("_bmax"), F.col("_bmin"))
                       .otherwise(F.lit(None).cast("double")).alias("_val")))
        targets = d_res.unionByName(hit).checkpoint()
    else:
        raise RuntimeError("exact_quantiles did not converge")
    resolved.append(targets)
    ranks = resolved[0]
    for r in resolved[1:]:
        ranks = ranks.unionByName(r)
    ranks = ranks.select(*g, "_rank", "_val")
    out = stats.select(*g, "_n")
    for i, p in pos:
        position = F.lit(float(p)) * (F.col("_n") - 1)
        out = (out.withColumn(f"_kl{i}", F.floor(position).cast("long"))
               .withColumn(f"_kh{i}", F.ceil(position).cast("long"))
               .withColumn(f"_fr{i}", position - F.floor(position)))
        lo = ranks.withColumnRenamed("_rank", f"_kl{i}").withColumnRenamed("_val", f"_vl{i}")
        hi = ranks.withColumnRenamed("_rank", f"_kh{i}").withColumnRenamed("_val", f"_vh{i}")
        out = (out.join(sent(lo), on=[*g, f"_kl{i}"], how="left")
               .join(sent(hi), on=[*g, f"_kh{i}"], how="left"))
        out = out.withColumn(f"{prefix}{i}", F.col(f"_vl{i}")
                             + (F.col(f"_vh{i}") - F.col(f"_vl{i}")) * F.col(f"_fr{i}"))
    base.unpersist()
    return out.select(*g, *[f"{prefix}{i}" for i, _ in pos])


def _direct(base: DataFrame, g: list[str], probs: Sequence[float], prefix: str) -> DataFrame:
    """Every group fits one task: sort its values once and interpolate."""
    srt = base.groupBy(*g).agg(F.sort_array(F.collect_list("_v")).alias("_s"))
    n = F.size("_s")
    cols = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (n - 1)
        lo = F.floor(pos).cast("int")
        hi = F.ceil(pos).cast("int")
        frac = pos - F.floor(pos)
        vlo = F.element_at("_s", lo + 1)
        vhi = F.element_at("_s", hi + 1)
        cols.append((vlo + (vhi - vlo) * frac).alias(f"{prefix}{i}"))
    return srt.select(*g, *cols)
