"""Restartable incremental copies driven by a stored high-water mark.

A copy target is a folder with two parts:

* ``data/run=<n>/attempt=<id>``: the rows appended by each run attempt;
* ``log``: one row per committed run (run, attempt, rows, old and new mark).

A run writes its rows under a fresh attempt folder and only then appends its
log row.  Readers take only committed attempts, so a run stopped after
writing but before committing leaves an orphan attempt that nobody reads, and
the restarted run copies the same rows again under a new attempt.  Nothing is
ever deleted or overwritten, and no row is lost or counted twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from larder.functions.times import ntz_from_micros, ntz_lit, ntz_micros
from larder.session import join_path

LOG_SCHEMA = StructType([
    StructField("run", LongType()), StructField("attempt", StringType()),
    StructField("rows", LongType()), StructField("old_mark", TimestampNTZType()),
    StructField("new_mark", TimestampNTZType()), StructField("committed_at", TimestampNTZType())])


class StoppedBeforeCommit(RuntimeError):
    """Raised by a run asked to stop after writing and before committing."""


class WatermarkCopy:
    """Append rows whose change column passed the stored mark, run after run."""

    def __init__(self, spark: SparkSession, target: str, change_col: str = "created_at"):
        self.spark = spark
        self.target = target
        self.change_col = change_col
        self.log_dir = join_path(target, "log")
        self.data_dir = join_path(target, "data")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
        except Exception as e:  # no committed run yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def state(self) -> tuple[int, _dt.datetime | None]:
        """(last committed run number, stored mark) from one small aggregate."""
        r = self.log().agg(F.max("run").alias("run"), F.max("new_mark").alias("mark")).first()
        return (r["run"] or 0), r["mark"]

    def run(self, source: DataFrame, stop_before_commit: bool = False) -> dict:
        last_run, mark = self.state()
        run_no = last_run + 1
        attempt = uuid.uuid4().hex
        col = F.col(self.change_col)
        if mark:
            # Rows of the mark's own instant may have arrived since; those not yet copied follow.
            at_mark = col == ntz_lit(mark)
            late = source.where(at_mark).exceptAll(self.table(source.schema).where(at_mark))
            batch = source.where(col > ntz_lit(mark)).unionByName(late)
        else:
            batch = source.where(col.isNotNull())
        where = join_path(self.data_dir, f"run={run_no}", f"attempt={attempt}")
        batch.write.mode("errorifexists").parquet(where)
        written = self.spark.read.schema(source.schema).parquet(where)
        stats = written.agg(F.count("*").alias("rows"), F.max(self.change_col).alias("mx")).first()
        new_mark = stats["mx"] if stats["mx"] is not None else mark
        if stop_before_commit:
            raise StoppedBeforeCommit(f"run {run_no} wrote {where} without committing")
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame(
            [(run_no, attempt, int(stats["rows"]), mark, new_mark, now)], LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.log_dir)
        return {"run": run_no, "attempt": attempt, "rows": int(stats["rows"]),
                "old_mark": mark, "new_mark": new_mark}

    def table(self, schema: StructType) -> DataFrame:
        """The target as committed: rows of committed attempts only."""
        committed = [(r["run"], r["attempt"]) for r in self.log().select("run", "attempt").collect()]
        if not committed:
            return self.spark.createDataFrame([], schema)
        paths = [join_path(self.data_dir, f"run={n}", f"attempt={a}") for n, a in committed]
        return self.spark.read.schema(schema).parquet(*paths)


def arrival_cutoffs(source: DataFrame, change_col: str, runs: int) -> list:
    """Change-column values splitting the source into ``runs`` arrival slices."""
    probs = [i / runs for i in range(1, runs)]
    if not probs:
        return []
    micros = ntz_micros(change_col)
    qs = source.agg(F.percentile_approx(micros, probs, 10000).alias("q")).first()["q"] or []
    return [ntz_from_micros(q) for q in qs]
