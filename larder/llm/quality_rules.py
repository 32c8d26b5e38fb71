"""A ledger of quality rules: every rule is evaluated once, its outcome kept as a bit.

``measure`` reads a text once and keeps what the rules need, ``ledger`` turns
the measurements into one number per text whose bits are the failed rules.
Policies are versioned sets of rules, and applying or comparing them is a
bitwise AND on that number: no text is read again.

Everything is Spark SQL.  A null or blank text has no words and fails the rules
on length; rates over no words are no failure of their own.  Runs of three
words are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read, split_words

SYMBOLS = "[#*$%&|<>]"
RUN = 3


@dataclass(frozen=True)
class Rule:
    """``failed`` is SQL over the measurements; the place in ``RULES`` is the bit."""
    name: str
    failed: str


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Bits are stored, so rules are only ever added at the end.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("too_many_words", "n_words > 100000"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 5 and 2 * n_dup_lines > n_lines"),
)
BASE = ("too_few_words", "repeated_words")
POLICIES = {
    1: BASE,
    2: (*BASE, "too_many_words", "short_words", "long_words", "symbols", "repeated_lines"),
}
CURRENT = 2


def mask(names) -> int:
    """The bits of the rules ``names``."""
    place = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << place[n] for n in set(names))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``MEASUREMENTS``; columns of these names that it already has are replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.withColumns({"__words": split_words(text), "__lines": lines})
    n = F.size("__words")
    # Hash and start of each run, in the order of the hashes: equal runs are neighbours.
    runs = F.array_sort(F.transform(F.when(n >= RUN, F.sequence(F.lit(0), n - RUN)).otherwise(F.array().cast("array<int>")),
                                    lambda i: F.struct(F.xxhash64(*[F.get("__words", i + k) for k in range(RUN)]).alias("h"), i.alias("i"))))
    sorted_runs = split.withColumn("__runs", runs)
    same = lambda x, k: F.coalesce(F.get("__runs", k)["h"] == x["h"], F.lit(False))
    repeated = sorted_runs.withColumn("__repeated", F.filter("__runs", lambda x, k: same(x, k - 1) | same(x, k + 1)))
    covered = F.size(F.array_distinct(F.flatten(F.transform("__repeated", lambda x: F.array(*[x["i"] + k for k in range(RUN)])))))
    return repeated.select(
        *[c for c in docs.columns if c not in MEASUREMENTS], n.cast("long").alias("n_words"), F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"), covered.cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with measurements and ``failures``, the bits of the failed rules."""
    bits = [F.when(F.expr(rule.failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES)]
    return measure(docs).withColumn("failures", sum(bits[1:], bits[0]))


def passes(version: int = CURRENT) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version])).cast("long")) == 0


def ablation(entries: DataFrame, version: int = CURRENT) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only this rule drops."""
    policy = mask(POLICIES[version])
    failed = F.col("failures").bitwiseAND(F.lit(policy).cast("long"))
    counts = entries.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))  # at most one row for each set of rules
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if policy >> i & 1])
    return (counts.select("failed", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_dropped_alone")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, and whether the base rules and the current policy let it pass."""
    entries = ledger(read(spark, folder, "documents").select("doc_id", "text"))
    base_failed = F.col("failures").bitwiseAND(F.lit(mask(BASE)).cast("long")) != 0
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed.alias("base_failed"), (~base_failed & passes()).alias("kept"), "failures")
