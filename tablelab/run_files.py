"""Command-line runner for the jobs over caller-named columns of delimited files.

    python -m tablelab.run_files price_report prices.csv out/prices \\
        --param date=Date --param high=High --param close=Close --param volume=Volume
    python -m tablelab.run_files campaign_logistic calls.csv out/calls --sep ';' \\
        --list features=age,balance,day,duration,campaign,pdays,previous --param label=y

The input is read with a header line and inferred types (``--sep`` sets the
delimiter).  ``--param name=value`` passes one value (int, float or text) and
``--list name=a,b,c`` a list of column names.  A job with one result writes it
as Parquet to the output folder; a job with two writes each to its own
subfolder (``centres`` and ``cost``; ``error`` and ``rules``).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablelab.plans import frames
from tablelab.run import parse_value
from tablelab.sources.text import read_csv

# Jobs of (df, **params) that the runner can start, by name.
FILE_JOBS: dict[str, Callable] = {
    fn.__name__: fn
    for fn in (
        frames.price_report, frames.classify_species, frames.predict_clicks, frames.segment_customers,
        frames.reduce_dimensions, frames.campaign_logistic, frames.campaign_tree, frames.campaign_mlp,
    )
}

# Names of the result parts of jobs that return two DataFrames, in order.
PARTS = {"segment_customers": ("centres", "cost"), "campaign_tree": ("error", "rules")}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, read the files, run the job and write its results."""
    parser = argparse.ArgumentParser(description="Run one tablelab job over delimited files.")
    parser.add_argument("job", choices=sorted(FILE_JOBS))
    parser.add_argument("input", help="delimited file or folder of files, with a header line")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--sep", default=",", help="field delimiter (default ',')")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--list", action="append", default=[], help="list parameter as name=a,b,c")
    args = parser.parse_args(argv)
    params: dict = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = parse_value(value)
    for item in args.list:
        name, _, value = item.partition("=")
        params[name] = [v for v in value.split(",") if v]
    spark = SparkSession.builder.appName(f"tablelab-{args.job}").getOrCreate()
    result = FILE_JOBS[args.job](read_csv(spark, args.input, sep=args.sep), **params)
    out = args.output.rstrip("/")
    if isinstance(result, DataFrame):
        result.write.mode("overwrite").parquet(out)
    else:
        for part, frame in zip(PARTS[args.job], result):
            frame.write.mode("overwrite").parquet(f"{out}/{part}")


if __name__ == "__main__":
    main()
