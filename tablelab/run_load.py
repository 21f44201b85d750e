"""Command-line runner for the jobs that load files, merge batches and stream.

    python -m tablelab.run_load ingest_quote_files --param path=in/quotes \\
        --param output_path=out/quotes --param quarantine_path=out/bad-quotes
    python -m tablelab.run_load ingest_ad_view_files --param source_path=in/views --param table_path=out/views \\
        --param quarantine_path=out/bad-views --param checkpoint_path=out/views-progress

``--param name=value`` passes one argument of the job (int, float or text).
Each job writes its own tables to the folders named there.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from tablelab.plans import ad_views, buyers, campaign, flowers, quotes, scans
from tablelab.run import parse_value
from tablelab.streaming import ad_view_ingest, campaign_ingest, hourly_clicks, quote_upsert, score_views

# Jobs of (spark, **paths) that the runner can start, by name.
LOAD_JOBS: dict[str, Callable] = {
    fn.__name__: fn
    for fn in (
        quotes.ingest_quote_files, campaign.ingest_campaign_files, buyers.ingest_buyer_files,
        flowers.ingest_flower_files, scans.ingest_scan_files,
        ad_views.click_model_coefficients, ad_views.score_ad_views_batch,
        ad_view_ingest.ingest_ad_view_files, campaign_ingest.stream_campaign_ingest,
        hourly_clicks.stream_hourly_clicks, quote_upsert.stream_quote_upsert, score_views.stream_score_views,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the job."""
    parser = argparse.ArgumentParser(description="Run one tablelab job that loads, merges or streams files.")
    parser.add_argument("job", choices=sorted(LOAD_JOBS))
    parser.add_argument("--param", action="append", default=[], help="job argument as name=value")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = parse_value(value)
    spark = SparkSession.builder.appName(f"tablelab-{args.job}").getOrCreate()
    LOAD_JOBS[args.job](spark, **params)


if __name__ == "__main__":
    main()
