"""Run one report from the command line.

    python -m ledgerline --list
    python -m ledgerline top_orders /data/tables --show 20
    python -m ledgerline span_interval_merge /data/tables --out /data/out/busy_periods

Reports are the functions of ``ledgerline.plans`` that take ``(spark, base_dir)``; the
result is shown or written as Parquet.  Spark settings come from ``spark-submit`` or
``--conf key=value``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["orders", "customers", "items", "products", "words", "spans", "discounts", "messages", "cells",
                "requests", "responses"]


def reports() -> dict:
    """Report name -> function, for every table-backed report."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerline.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"] and fn.__doc__:
                found[fn_name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {inspect.getdoc(fn).splitlines()[0]}")
        return 0
    if args.report not in available or not args.base_dir:
        parser.error("give a known report name and the table folder")
    from .session import build_session
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(f"ledgerline-{args.report}", conf=conf)
    df = available[args.report](spark, args.base_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
