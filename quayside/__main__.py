"""Command-line runner: ``python -m quayside run <job> --folder <tables>``.

Lists the jobs of ``quayside.plans`` and runs one of them, either showing some
result rows or writing the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from quayside.plans import daily, products, sales, telemetry, upkeep, voltage
from quayside.session import build_session

MODULES = (daily, products, sales, telemetry, upkeep, voltage)


def jobs() -> dict:
    """Public functions of the plan modules whose first parameters are (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if sig.return_annotation not in ("DataFrame", "pyspark.sql.DataFrame"):
                continue
            if params[:2] == ["spark", "folder"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quayside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--folder", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--param", action="append", default=[], help="keyword parameter, key=value")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", help="Spark master, for local runs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = table[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
