"""Command line: run one job over a lake root and show or store its result.

    python -m airlake list
    python -m airlake run hourly_ranking /data/lake/tables --show 30
    python -m airlake run station_exceedance /data/lake/tables --output /data/lake/refined/station_exceedance
"""

from __future__ import annotations

import argparse
import inspect
import sys

from airlake.plans import jobs, lake_jobs, operator_jobs, reading_jobs

_MODULES = (jobs, lake_jobs, operator_jobs, reading_jobs)
_HELPERS = {"staged_readings", "table_name", "database_folder"}


def available_jobs() -> dict:
    """Public job functions of (spark, root) by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="airlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the lake's tables")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    run.add_argument("--checkpoint-dir", help="shared folder for job outputs and streaming state")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m airlake list'", file=sys.stderr)
        return 2
    from airlake.session import session

    spark = session(checkpoint_dir=args.checkpoint_dir)
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
