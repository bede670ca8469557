"""Command line: run the full refresh, or one job, over a folder of input tables.

    python -m tillscope refresh --tables /data/tables --out /shared/stages
    python -m tillscope job monthly_kpis --tables /data/tables [--rows 20]
    python -m tillscope list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillscope.plans import batch, feed, refresh, steps

MODULES = (batch, feed, steps)


def jobs() -> dict:
    """Every public job of (spark, tables_dir) by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run_all = sub.add_parser("refresh", help="run or resume every stage")
    run_all.add_argument("--tables", required=True)
    run_all.add_argument("--out", required=True)
    one = sub.add_parser("job", help="run one job and show its first rows")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0

    from tillscope.session import build_session

    spark = build_session()
    if args.command == "refresh":
        refresh.refresh_all_stages(spark, args.tables, args.out).show(truncate=False)
    else:
        registry = jobs()
        if args.name not in registry:
            print(f"unknown job: {args.name}", file=sys.stderr)
            return 2
        registry[args.name](spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
