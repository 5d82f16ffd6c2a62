"""Run one job from the command line.

    python -m shopledger kpis /data/shop
    python -m shopledger customer_segments /data/shop --output /out/segments --format parquet
    python -m shopledger --list

The job's result is shown (``--show`` rows) or written to ``--output``, a
folder that must not exist yet; nothing is replaced.
"""

from __future__ import annotations

import argparse
import sys

from shopledger.plans import jobs


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopledger", description="Run a shopledger job.")
    parser.add_argument("job", nargs="?", help="job name, for example kpis or full_analysis_run")
    parser.add_argument("data_dir", nargs="?", help="folder holding invoice_lines.parquet and the other tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    parser.add_argument("--output", help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("job and data_dir are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shopledger-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.data_dir)
    if args.output:
        writer = result.write.format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
