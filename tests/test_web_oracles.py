"""Web reports against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shoplens.plans.web import (
    carts, facts, growth, pages, products, seasonality, validation,
)
from tests.oracle import assert_same

CASES = [
    (carts.run_abandoned_carts, carts.ABANDONED_CARTS_SQL),
    (facts.run_session_conversion_facts, facts.SESSION_CONVERSION_FACTS_SQL),
    (facts.run_session_page_facts, facts.SESSION_PAGE_FACTS_SQL),
    (pages.run_top_pages, pages.TOP_PAGES_SQL),
    (pages.run_top_entry_pages, pages.TOP_ENTRY_PAGES_SQL),
    (pages.run_home_bounce_rate, pages.HOME_BOUNCE_RATE_SQL),
    (pages.run_page_first_seen, pages.PAGE_FIRST_SEEN_SQL),
    (pages.run_landing_bounce_test, pages.LANDING_BOUNCE_TEST_SQL),
    (pages.run_session_funnel_flags, pages.SESSION_FUNNEL_FLAGS_SQL),
    (pages.run_conversion_funnel, pages.CONVERSION_FUNNEL_SQL),
    (pages.run_billing_conversion_test, pages.BILLING_CONVERSION_TEST_SQL),
    (pages.run_landing_page_trend, pages.LANDING_PAGE_TREND_SQL),
    (growth.run_monthly_conversion, growth.MONTHLY_CONVERSION_SQL),
    (growth.run_monthly_source_trend, growth.MONTHLY_SOURCE_TREND_SQL),
    (growth.run_monthly_campaign_split, growth.MONTHLY_CAMPAIGN_SPLIT_SQL),
    (growth.run_monthly_device_split, growth.MONTHLY_DEVICE_SPLIT_SQL),
    (growth.run_monthly_channel_sessions, growth.MONTHLY_CHANNEL_SESSIONS_SQL),
    (growth.run_landing_conversion_test, growth.LANDING_CONVERSION_TEST_SQL),
    (growth.run_sessions_since_control, growth.SESSIONS_SINCE_CONTROL_SQL),
    (growth.run_landing_test_impact, growth.LANDING_TEST_IMPACT_SQL),
    (growth.run_funnel_by_landing_page, growth.FUNNEL_BY_LANDING_PAGE_SQL),
    (growth.run_billing_revenue_per_session, growth.BILLING_REVENUE_PER_SESSION_SQL),
    (growth.run_billing_lift_value, growth.BILLING_LIFT_VALUE_SQL),
    (growth.run_segment_distinct_urls, growth.SEGMENT_DISTINCT_URLS_SQL),
    (seasonality.run_monthly_seasonality, seasonality.MONTHLY_SEASONALITY_SQL),
    (seasonality.run_weekly_seasonality, seasonality.WEEKLY_SEASONALITY_SQL),
    (seasonality.run_hour_weekday_pattern, seasonality.HOUR_WEEKDAY_PATTERN_SQL),
    (products.run_monthly_sales, products.MONTHLY_SALES_SQL),
    (products.run_product_launch_trend, products.PRODUCT_LAUNCH_TREND_SQL),
    (products.run_product_pathing, products.PRODUCT_PATHING_SQL),
    (products.run_pages_after_product, products.PAGES_AFTER_PRODUCT_SQL),
    (products.run_product_funnel, products.PRODUCT_FUNNEL_SQL),
    (products.run_cross_sell_impact, products.CROSS_SELL_IMPACT_SQL),
    (products.run_portfolio_expansion, products.PORTFOLIO_EXPANSION_SQL),
    (products.run_product_refund_rates, products.PRODUCT_REFUND_RATES_SQL),
    (validation.run_web_input_validation, validation.WEB_INPUT_VALIDATION_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, sf):
    from tests.conftest import data_dir
    root = data_dir(sf)
    assert_same(run(spark, root), root, sql)
