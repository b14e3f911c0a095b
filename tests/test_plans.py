"""Physical plans: no cross products or Python, limits before shuffles, pushdown and pruning."""

import pytest

from paystar.operators.current import TIE_ORDER, VERSION_ORDER
from paystar.plans import reports

LAZY_REPORTS = [
    "active_countries", "active_country_count", "active_companies_by_country", "average_amount_by_country",
    "company_volume_class", "marketing_summary", "top_company_by_average", "companies_above_average_payment",
    "companies_without_payments", "idle_companies", "peer_country_payments_join", "frequent_users",
    "technical_report", "declined_count_by_company", "merchant_decline_rates", "approved_payments",
    "top_sales_days", "band_payments_on_dates", "card_status", "card_owner_mismatches",
    "inactive_cards_by_user_country", "average_amount_by_iban", "clean_product_catalog", "product_sales",
    "product_revenue_by_user_country", "max_purchased_price_by_user", "average_ticket_by_month",
    "average_ticket_usd_by_month", "sales_stddev_by_user", "monthly_declines_vs_target",
    "monthly_revenue_by_company_country", "annual_revenue_vs_target", "quarterly_revenue_progress",
    "average_ticket_vs_target", "revenue_share_by_user_country", "declines_by_user_country",
    "user_geographic_distribution", "user_behavior_profile", "cardholder_age_bands", "remove_voided_payments",
    "migrate_expiry_dates", "key_violation_audit", "payment_orphans", "audit_relationships", "conform_payments",
    "conform_rejects", "duplicate_payment_report", "late_payment_report",
    "approx_distinct_users_by_company_country", "approx_amount_quantiles_by_user_country",
    "approx_daily_active_cards", "approx_top_companies_by_count", "parse_dump_transactions",
    "payment_velocity_alerts", "expiring_cards_by_month", "ranked_card_payments", "lookup_payment_by_id",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_cross_products_or_python(spark, sf_dir, name):
    plan = _plan(getattr(reports, name)(spark, sf_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, bad


def test_version_merge_limits_before_shuffle(spark, sf_dir):
    plan = _plan(reports.top_sales_days(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = {c.split("#")[0] for c in scan.split("[", 1)[1].split("]", 1)[0].split(",")}
    # The version merge reads the columns that break ties, but not the coordinates.
    assert columns == {"transaction_id", *VERSION_ORDER, *TIE_ORDER}


def test_card_status_top3_limited_map_side(spark, sf_dir):
    plan = _plan(reports.card_status(spark, sf_dir))
    assert plan.count("WindowGroupLimit") >= 4  # version merge and top-3, each partial and final


def test_band_bounds_reach_the_scan(spark, sf_dir):
    plan = _plan(reports.band_payments_on_dates(spark, sf_dir))
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan


def test_lookup_filter_is_pushed(spark, sf_dir):
    from paystar.operators.sales import lookup_payment_by_id
    from paystar.tables import read_table

    plan = _plan(lookup_payment_by_id(read_table(spark, sf_dir, "payments"), "ABC"))
    assert "EqualTo(transaction_id,ABC)" in plan
