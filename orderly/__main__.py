"""Run one job from the command line.

    python -m orderly daily_sales /data/bronze --show 20
    spark-submit --py-files orderly.zip orderly/__main__.py medallion_full_refresh /data/bronze

Batch and refresh jobs take a folder of bronze Parquet tables; the result is
printed (``--show``) or only computed. Outside local runs the master and
``spark.checkpoint.dir`` come from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect

from orderly.jobs import batch, refresh
from orderly.session import build_session


def available_jobs() -> dict:
    """Job name -> function of every ``(spark, source_dir)`` job."""
    jobs = {}
    for module in (batch, refresh):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse arguments and run one job."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="orderly", description="Run one orderly job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder of bronze_<entity>.parquet tables")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[*]")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"orderly-{args.job}")
    result = jobs[args.job](spark, args.source_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
