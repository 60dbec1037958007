"""Run one job from the command line.

    python -m ratewise.cli job_svd_recommendations --tables /data/tables --out /data/out/job_recs

The job reads the tables folder, writes its results under ``--out`` and prints
the number of result rows.  ``--master`` defaults to the environment's Spark
master (``spark-submit`` sets it); ``--local`` starts a local session instead.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ratewise.plans import fm_jobs, job_site, landing, mf_jobs, movies, sketches, streams, training_data

MODULES = [job_site, movies, landing, training_data, mf_jobs, fm_jobs, sketches, streams]


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run a ratewise job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder (jobs that write results)")
    parser.add_argument("--local", action="store_true", help="use a local session")
    args = parser.parse_args(argv)
    if args.local:
        from ratewise.session import local_session

        spark = local_session()
    else:
        spark = SparkSession.builder.appName(f"ratewise-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"out_dir": args.out} if "out_dir" in inspect.signature(fn).parameters and args.out else {}
    result = fn(spark, args.tables, **kwargs)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
