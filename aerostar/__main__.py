"""Command line: build the warehouse, run the reports, or run one job.

    python -m aerostar build   --source DIR --target DIR
    python -m aerostar reports --source DIR --target DIR
    python -m aerostar run NAME --source DIR [--output DIR] [--show N]

``run`` writes the job's result as Parquet to ``--output`` when given,
else prints its first rows. On a cluster, launch it with spark-submit so
that the master and resources come from the launcher.
"""

from __future__ import annotations

import argparse
import sys

from aerostar import entrypoints
from aerostar.session import build_session


def _jobs() -> dict:
    return {name: fn for name, fn in vars(entrypoints).items()
            if callable(fn) and not name.startswith(("_", "run_")) and getattr(fn, "__module__", "")
            == entrypoints.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerostar")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="clean the raw tables and save both marts")
    build.add_argument("--source", required=True)
    build.add_argument("--target", required=True)
    rep = sub.add_parser("reports", help="answer the six reports from a saved warehouse")
    rep.add_argument("--source", required=True)
    rep.add_argument("--target", required=True)
    run = sub.add_parser("run", help="run one job by name")
    run.add_argument("name", choices=sorted(_jobs()))
    run.add_argument("--source", required=True)
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "build":
        entrypoints.build_warehouse(spark, args.source, args.target).show(100, truncate=False)
    elif args.command == "reports":
        entrypoints.run_reports(spark, args.source, args.target).show(truncate=False)
    else:
        df = _jobs()[args.name](spark, args.source)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
