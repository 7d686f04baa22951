"""Run one job from the command line (for spark-submit or a scheduler).

    python -m tagspark tag_user_counts /data/shop --show 20
    spark-submit --py-files tagspark.zip tagspark/__main__.py run_all_tag_models s3://shop/raw

(with spark-submit, ship the package with --py-files so executors import it)

The job's result is written as Parquet to ``--output`` (a new folder), or
shown with ``--show``; with neither, the row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
from importlib import import_module

from pyspark.sql import SparkSession

from tagspark.plans import JOB_MODULES, find_job


# Building blocks of the job modules that are not jobs themselves.
HELPERS = {"catalog", "stored_profile", "member_cells", "index_path", "output_root", "published_index", "refresh"}


def job_names() -> list[str]:
    """Functions of the job modules taking (spark, data_dir) and only optional
    parameters after them."""
    names = []
    modules = [import_module(f"tagspark.plans.{m}") for m in JOB_MODULES]
    for module, name, fn in ((m, n, f) for m in modules for n, f in vars(m).items()):
        if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
            p.default is not inspect.Parameter.empty for p in params[2:]
        ):
            names.append(name)
    return sorted(names)


def main(argv=None) -> None:
    """Parse the command line, run the job and write, show or count its rows."""
    parser = argparse.ArgumentParser(prog="tagspark", description="Run a tagspark job on a data folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("--as-of", help="reporting date yyyy-MM-dd (jobs that take one)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="show this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tagspark-{args.job}").getOrCreate()
    fn = find_job(args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
