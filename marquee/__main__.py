"""Command-line runner: ``python -m marquee NAME --data DIR [--show N]``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="marquee", description="Run a booking analytics job.")
    ap.add_argument("name", nargs="?", help="job name; omit to list the jobs")
    ap.add_argument("--data", help="folder holding the input tables (<table>.parquet)")
    ap.add_argument("--show", type=int, default=20, help="rows to print")
    args = ap.parse_args(argv)
    if not args.name:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.name not in JOBS or not args.data:
        ap.error("give a known job name and --data")
    spark = SparkSession.builder.appName(f"marquee-{args.name}").getOrCreate()
    JOBS[args.name](spark, args.data).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
