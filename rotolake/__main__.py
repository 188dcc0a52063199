"""Run one job from the command line and write its result.

    python -m rotolake <job> <tables_dir> <output_dir> [--format parquet|csv]
                       [--partition-by col ...] [--master local[8]]
                       [--checkpoint-dir <shared folder>]

``python -m rotolake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rotolake import jobs
from rotolake.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rotolake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--partition-by", nargs="*", default=[])
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in job_names():
        parser.print_usage(sys.stderr)
        return 2
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
