"""Schema diff, data dictionary, required-table checks and quality metrics against brute force."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)

from larder.operators import catalog
from larder.sources.tables import SCHEMAS
from conftest import data_root


def test_schema_diff_reports_each_kind_of_difference():
    declared = {
        "a": StructType([StructField("id", LongType()), StructField("x", DoubleType()),
                         StructField("gone", StringType())]),
        "b": StructType([StructField("id", LongType())]),
    }
    stored = {
        "a": StructType([StructField("id", LongType()), StructField("x", StringType()),
                         StructField("new", LongType())]),
        "b": None,
    }
    got = set(catalog.schema_diff(declared, stored))
    assert got == {
        ("a", "x", "double", "string", "retyped"),
        ("a", "gone", "string", None, "missing_column"),
        ("a", "new", None, "bigint", "extra_column"),
        ("b", None, None, None, "missing_table"),
    }
    with_ok = catalog.schema_diff(declared, stored, keep_ok=True)
    assert ("a", "id", "bigint", "bigint", "ok") in with_ok


def test_data_dictionary_counts_match_pandas(spark):
    odd = os.path.join(data_root(), "odd")
    rows = catalog.data_dictionary(spark, odd).collect()
    got = {(r["table_name"], r["column"]): r for r in rows}
    assert len(got) == sum(len(s.fields) for s in SCHEMAS.values())
    for name, schema in SCHEMAS.items():
        pdf = pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pandas()
        keys = list(catalog.PRIMARY_KEYS[name])
        repeated = int((pdf.groupby(keys, dropna=False).size() > 1).sum())
        for f in schema.fields:
            r = got[(name, f.name)]
            assert r["status"] == "ok"
            assert r["rows"] == len(pdf)
            nulls = int(pdf[f.name].isna().sum())
            assert (r["nulls"], r["non_null"]) == (nulls, len(pdf) - nulls), (name, f.name)
            if f.name in keys:
                assert r["key"] == "primary"
                assert r["repeated_keys"] == repeated, (name, keys)
            else:
                assert r["repeated_keys"] is None
            if f.dataType.typeName() not in ("array", "struct"):
                exact = pdf[f.name].dropna().nunique()
                assert abs(r["approx_distinct"] - exact) <= max(2, 0.08 * exact), (name, f.name)
    assert got[("transactions", "product_id")]["key"] == "foreign products(product_id)"


def test_required_tables_on_a_partial_folder(spark, workdir):
    # A made-up folder: products without its unit_price column, suppliers
    # complete, every other table absent.
    fields = [f for f in SCHEMAS["products"].fields if f.name != "unit_price"]
    cols = [f.name for f in fields]
    rows = [tuple(pid if c == "product_id" else None for c in cols) for pid in (1, 2, 2)]
    spark.createDataFrame(rows, StructType(fields)) \
        .write.parquet(os.path.join(workdir, "products.parquet"))
    spark.createDataFrame([], SCHEMAS["suppliers"]).write.parquet(
        os.path.join(workdir, "suppliers.parquet"))
    got = {r["table_name"]: r for r in catalog.required_tables(spark, workdir).collect()}
    assert set(got) == set(SCHEMAS)
    p = got["products"]
    assert (p["exists"], p["columns"], p["missing_columns"], p["rows"], p["passed"]) == \
        (True, len(cols), 1, 3, False)
    s = got["suppliers"]
    assert (s["exists"], s["missing_columns"], s["rows"], s["passed"]) == (True, 0, 0, True)
    assert not got["transactions"]["exists"] and not got["transactions"]["passed"]
    diff = {(r["table_name"], r["column"], r["status"])
            for r in catalog.schema_diff_frame(spark, workdir).collect()}
    assert ("products", "unit_price", "missing_column") in diff
    assert ("routes", None, "missing_table") in diff
    dictionary = {(r["table_name"], r["column"]): r
                  for r in catalog.data_dictionary(spark, workdir).collect()}
    assert dictionary[("products", "product_id")]["repeated_keys"] == 1
    assert dictionary[("products", "unit_price")]["status"] == "missing_column"
    assert dictionary[("products", "unit_price")]["rows"] is None


def test_quality_metrics_match_pandas(spark):
    import numpy as np

    from larder.plans import quality as quality_jobs

    odd = os.path.join(data_root(), "odd")
    got = {(r["table_name"], r["column"]): r
           for r in quality_jobs.quality_metrics(spark, odd).collect()}
    for name in quality_jobs.QUALITY_TABLES:
        pdf = pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pandas()
        score = 1.0 - pdf.isna().sum().sum() / (len(pdf) * len(pdf.columns))
        for f in SCHEMAS[name].fields:
            r = got[(name, f.name)]
            assert r["nulls"] == int(pdf[f.name].isna().sum()), (name, f.name)
            assert abs(r["score"] - score) < 1e-9
            if f.dataType.typeName() not in ("integer", "long", "double"):
                assert r["q1"] is None and r["outliers"] is None
                continue
            v = pdf[f.name].dropna().astype("float64").to_numpy()
            v = v[~np.isnan(v)]
            q1, q3 = np.percentile(v, [25, 75])
            iqr = q3 - q1
            outliers = int(((v < q1 - 1.5 * iqr) | (v > q3 + 1.5 * iqr)).sum())
            assert abs(r["q1"] - q1) < 1e-9 and abs(r["q3"] - q3) < 1e-9, (name, f.name)
            assert r["outliers"] == outliers, (name, f.name)
