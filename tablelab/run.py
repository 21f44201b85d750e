"""Command-line runner: compute one job over a folder of tables and write the result.

    spark-submit --py-files tablelab.zip tablelab/run.py price_report s3a://bucket/tables s3a://bucket/out/prices
    python -m tablelab.run peak_high_days /data/tables /data/out/peaks --param k=3

Each job reads the Parquet tables under the data folder; the result is
written as Parquet (overwriting the output folder).  Parameters are passed as
``name=value`` and converted to int, float or text.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablelab.plans import ad_views, buyers, campaign, catalog, flowers, quotes, scans

# Jobs of (spark, data_dir, **params) that the runner can start, by name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    fn.__name__: fn
    for fn in (
        quotes.yearly_max_high, quotes.monthly_mean_close, quotes.prices_in_pesos, quotes.hv_ratio,
        quotes.peak_high_days, quotes.volume_range, quotes.close_below_count, quotes.high_above_share,
        quotes.high_volume_correlation, quotes.first_rows, quotes.approx_close_quantiles,
        quotes.quote_restatements, quotes.daily_return_volatility, quotes.close_drawdown,
        quotes.price_report,
        catalog.schema_report, catalog.column_names, catalog.profile_columns,
        ad_views.dedupe_ad_views, ad_views.view_captions, ad_views.headline_slice, ad_views.palindrome_cities,
        ad_views.visitor_day_topics, ad_views.visitor_day_topic_rows, ad_views.day_topic_slice,
        ad_views.click_rate_by_hour, ad_views.click_rate_by_country, ad_views.click_rate_by_age_band, ad_views.late_view_report,
        ad_views.late_view_hours,
        ad_views.top_visitors, ad_views.approx_distinct_visitors, ad_views.example_record,
        ad_views.predict_ad_clicks, ad_views.ad_click_accuracy,
        campaign.struct_field_pick, campaign.parity_of_balance, campaign.distinct_campaign_values,
        campaign.marital_count_map, campaign.map_key_list, campaign.map_put_entry, campaign.lucky_weighted_sum,
        campaign.balanced_clients, campaign.keyed_split, campaign.one_hot_month, campaign.rule_accuracy,
        campaign.rule_error_rate, campaign.rule_confusion_matrix, campaign.campaign_yes_rate_by_month,
        campaign.campaign_logistic, campaign.campaign_logistic_accuracy, campaign.campaign_tree,
        campaign.tree_rules, campaign.tree_feature_importance, campaign.campaign_tree_error, campaign.campaign_mlp,
        campaign.campaign_model_comparison,
        flowers.label_index, flowers.decode_labels, flowers.classify_species, flowers.species_accuracy,
        buyers.index_categoricals, buyers.cost_for_fixed_centres, buyers.segment_buyers, buyers.segment_cost, buyers.scaled_buyer_segments,
        buyers.buyer_cluster_centres, buyers.kmeans_cost_by_k, buyers.segment_profile,
        buyers.approx_spend_summary,
        scans.radius_from_perimeter, scans.scale_scan_features, scans.pca_explained_variance,
        scans.pca_loadings, scans.reduce_scan_dimensions,
    )
}


def parse_value(text: str):
    """A parameter value as int, float or text, whichever parses first."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(description="Run one tablelab job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = parse_value(value)
    spark = SparkSession.builder.appName(f"tablelab-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir, **params).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
