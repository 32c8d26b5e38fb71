"""Command line: list the jobs, or run one over a folder of tables.

    python -m larder list
    python -m larder run sales.monthly_sales /data/supply --output /data/out/monthly
    python -m larder run stock.inventory_summary /data/supply --show 20

Jobs are the public functions of the ``larder.plans`` modules that take
``(spark, path)``.  ``--output`` writes the result (parquet by default);
``--show`` prints the first rows instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import larder.plans
from larder.session import build_session


def jobs() -> dict[str, object]:
    """``module.function`` -> job, for every (spark, path) function in larder.plans."""
    found = {}
    for info in pkgutil.iter_modules(larder.plans.__path__):
        mod = importlib.import_module(f"larder.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "path"]:
                found[f"{info.name}.{name}"] = fn
    return found


def describe(name: str, fn) -> str:
    """First docstring line of the job, else of the operator of the same name."""
    doc = inspect.getdoc(fn)
    if not doc:
        import larder.operators
        short = name.split(".")[-1]
        for info in pkgutil.iter_modules(larder.operators.__path__):
            op = getattr(importlib.import_module(f"larder.operators.{info.name}"), short, None)
            if callable(op) and inspect.getdoc(op):
                doc = inspect.getdoc(op)
                break
    return (doc or "").split("\n")[0]


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="larder")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("path")
    run.add_argument("--output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = ap.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:45s} {describe(name, fn)}")
        return
    spark = build_session("larder", args.master)
    df = registry[args.job](spark, args.path)
    if args.output:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
