"""Jobs over ad views, campaign calls and the catalog against DuckDB expected-result SQL."""

import pytest

from tablelab.plans import ad_views, campaign, catalog
from tests.oracle import assert_same_rows

CASES = [
    (ad_views.dedupe_ad_views, ad_views.DEDUPE_AD_VIEWS_SQL),
    (ad_views.view_captions, ad_views.VIEW_CAPTIONS_SQL),
    (ad_views.headline_slice, ad_views.HEADLINE_SLICE_SQL),
    (ad_views.palindrome_cities, ad_views.PALINDROME_CITIES_SQL),
    (ad_views.visitor_day_topics, ad_views.VISITOR_DAY_TOPICS_SQL),
    (ad_views.day_topic_slice, ad_views.DAY_TOPIC_SLICE_SQL),
    (ad_views.visitor_day_topic_rows, ad_views.VISITOR_DAY_TOPIC_ROWS_SQL),
    (ad_views.click_rate_by_hour, ad_views.CLICK_RATE_BY_HOUR_SQL),
    (ad_views.click_rate_by_country, ad_views.CLICK_RATE_BY_COUNTRY_SQL),
    (ad_views.click_rate_by_age_band, ad_views.CLICK_RATE_BY_AGE_BAND_SQL),
    (ad_views.late_view_report, ad_views.LATE_VIEW_REPORT_SQL),
    (ad_views.top_visitors, ad_views.TOP_VISITORS_SQL),
    (campaign.struct_field_pick, campaign.STRUCT_FIELD_PICK_SQL),
    (campaign.parity_of_balance, campaign.PARITY_OF_BALANCE_SQL),
    (campaign.distinct_campaign_values, campaign.DISTINCT_CAMPAIGN_VALUES_SQL),
    (campaign.marital_count_map, campaign.MARITAL_COUNT_MAP_SQL),
    (campaign.map_key_list, campaign.MAP_KEY_LIST_SQL),
    (campaign.map_put_entry, campaign.MAP_PUT_ENTRY_SQL),
    (campaign.lucky_weighted_sum, campaign.LUCKY_WEIGHTED_SUM_SQL),
    (campaign.balanced_clients, campaign.BALANCED_CLIENTS_SQL),
    (campaign.rule_accuracy, campaign.RULE_ACCURACY_SQL),
    (campaign.rule_error_rate, campaign.RULE_ERROR_RATE_SQL),
    (campaign.rule_confusion_matrix, campaign.RULE_CONFUSION_MATRIX_SQL),
    (campaign.campaign_yes_rate_by_month, campaign.CAMPAIGN_YES_RATE_BY_MONTH_SQL),
    (catalog.profile_columns, catalog.PROFILE_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-9)


def test_long_topic_slice_uses_split_positions(spark, small_dir):
    from tests.oracle import duck_rows

    got = {(r.visitor_id, r.day): r.part for r in ad_views.day_topic_slice(spark, small_dir, 2, 1500).collect()}
    sql = ad_views.DISTINCT_VIEWS_SQL + """
    SELECT visitor_id, CAST(ts AS DATE) AS day,
           coalesce(list(ad_topic_line ORDER BY ts, view_id)[3:1500], []) AS part
    FROM dv GROUP BY 1, 2
    """
    _, rows = duck_rows(sql, small_dir)
    expected = {(r[0], r[1]): list(r[2]) for r in rows}
    assert got == expected
