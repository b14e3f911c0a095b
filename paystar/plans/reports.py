"""Ready-made runs of every report and job over a folder of Parquet tables.

Each function takes a Spark session and a folder holding ``<table>.parquet``
files, reads the tables it needs, and returns the result as a DataFrame
(lazy, except for jobs, which write their tables first). Jobs write below
the session's shared checkpoint folder. Parameters that the operators take
are set here to the values the dashboard and exploration script use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators import (
    approx, cards, companies, corrections, forecasts, integrity, investigations, kpis, models, products, sales, sequences, users,
)
from paystar.operators import star_measures as measures
from paystar.plans import jobs
from paystar.plans.views import publish_view
from paystar.sources import feed_files, sql_dumps
from paystar.tables import read_table, shared_work_dir

# The merchant the per-company reports look at: the busiest one in the tables.
DEFAULT_COMPANY_NAME = "Quorvel Ventis Ltd"


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def _star_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    names = ("payments", "companies", "cardholders", "cards", "products")
    return dict(zip(names, _t(spark, base_dir, *names)))


# ------------------------------------------------------------------ merchants


def active_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.active_countries(*_t(spark, base_dir, "payments", "companies"))


def active_country_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.active_country_count(*_t(spark, base_dir, "payments", "companies"))


def active_companies_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.active_companies_by_country(*_t(spark, base_dir, "payments", "companies"))


def average_amount_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.average_amount_by_country(*_t(spark, base_dir, "payments", "companies"))


def company_volume_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.company_volume_class(*_t(spark, base_dir, "payments", "companies"))


def marketing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_view(companies.marketing_summary(*_t(spark, base_dir, "payments", "companies")), "marketing_summary")


def top_company_by_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.top_company_by_average(*_t(spark, base_dir, "payments", "companies"))


def companies_above_average_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.companies_above_average_payment(*_t(spark, base_dir, "payments", "companies"))


def companies_without_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.companies_without_payments(*_t(spark, base_dir, "payments", "companies"))


def idle_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.idle_companies(*_t(spark, base_dir, "payments", "companies"))


def peer_country_payments_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.peer_country_payments_join(*_t(spark, base_dir, "payments", "companies"), DEFAULT_COMPANY_NAME)


def peer_country_payments_subquery(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.peer_country_payments_subquery(
        *_t(spark, base_dir, "payments", "companies"), DEFAULT_COMPANY_NAME
    )


def frequent_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.frequent_users(*_t(spark, base_dir, "payments", "cardholders"))


def technical_report(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _t(spark, base_dir, "payments", "companies", "cards", "cardholders")
    return publish_view(companies.technical_report(*tables), "technical_report")


def merchant_decline_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.merchant_decline_rates(*_t(spark, base_dir, "payments", "companies"))


def declined_count_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.declined_count_by_company(*_t(spark, base_dir, "payments"))


# ---------------------------------------------------------------------- sales


def approved_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.approved_payments(*_t(spark, base_dir, "payments"))


def top_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_sales_days(*_t(spark, base_dir, "payments"))


def band_payments_on_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.band_payments_on_dates(*_t(spark, base_dir, "payments", "companies"))


def lookup_payment_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored rows of the transaction with the smallest id."""
    (payments,) = _t(spark, base_dir, "payments")
    return payments.filter(F.col("transaction_id") == payments.agg(F.min("transaction_id")).scalar())


LOOKUP_FIRST_PAYMENT_SQL = "SELECT * FROM payments WHERE transaction_id = (SELECT MIN(transaction_id) FROM payments)"


# ---------------------------------------------------------------------- cards


def ranked_card_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_view(cards.ranked_card_payments(*_t(spark, base_dir, "payments")), "ranked_card_payments")


def card_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_view(cards.card_status(*_t(spark, base_dir, "payments")), "card_status")


def card_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status history, written to the shared work folder and read back."""
    return jobs.write_table(cards.card_status_history(*_t(spark, base_dir, "payments")), shared_work_dir(spark, "card_status_history"))


def expiring_cards_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return cards.expiring_cards_by_month(*_t(spark, base_dir, "payments", "cards"))


def payment_velocity_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cards.payment_velocity_alerts(*_t(spark, base_dir, "payments"))


def card_owner_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return cards.card_owner_mismatches(*_t(spark, base_dir, "payments", "cards"))


def inactive_cards_by_user_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return cards.inactive_cards_by_user_country(*_t(spark, base_dir, "payments", "cards", "cardholders"))


def average_amount_by_iban(spark: SparkSession, base_dir: str) -> DataFrame:
    return cards.average_amount_by_iban(*_t(spark, base_dir, "payments", "companies", "cards"), DEFAULT_COMPANY_NAME)


# ------------------------------------------------------------------- products


def clean_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.product_catalog_job(spark, base_dir, shared_work_dir(spark, "product_catalog"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.products_bought_together(*_t(spark, base_dir, "payments", "products"))


def build_purchase_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bridge, written to the shared work folder and read back."""
    bridge = products.build_purchase_bridge(*_t(spark, base_dir, "payments"))
    return jobs.write_table(bridge, shared_work_dir(spark, "purchases"))


def product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_sales(*_t(spark, base_dir, "payments", "products"))


def product_revenue_by_user_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_revenue_by_user_country(*_t(spark, base_dir, "payments", "products", "cardholders"))


def max_purchased_price_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.max_purchased_price_by_user(*_t(spark, base_dir, "payments", "products"))


# ----------------------------------------------------------------------- KPIs


def average_ticket_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.average_ticket_by_month(*_t(spark, base_dir, "payments"))


def average_ticket_usd_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.average_ticket_usd_by_month(*_t(spark, base_dir, "payments"))


def sales_stddev_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.sales_stddev_by_user(*_t(spark, base_dir, "payments"))


def monthly_declines_vs_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.monthly_declines_vs_target(*_t(spark, base_dir, "payments"))


def monthly_revenue_by_company_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.monthly_revenue_by_company_country(*_t(spark, base_dir, "payments", "companies"))


def annual_revenue_vs_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.annual_revenue_vs_target(*_t(spark, base_dir, "payments"))


def quarterly_revenue_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.quarterly_revenue_progress(*_t(spark, base_dir, "payments"))


def average_ticket_vs_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.average_ticket_vs_target(*_t(spark, base_dir, "payments"))


def revenue_share_by_user_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.revenue_share_by_user_country(*_t(spark, base_dir, "payments", "cardholders"))


def declines_by_user_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.declines_by_user_country(*_t(spark, base_dir, "payments", "cardholders"))


def user_geographic_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.user_geographic_distribution(*_t(spark, base_dir, "cardholders"))


def cardholder_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.cardholder_age_bands(*_t(spark, base_dir, "payments", "cardholders"))


def user_behavior_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.user_behavior_profile(*_t(spark, base_dir, "payments", "products"))


def star_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.star_measures(*_t(spark, base_dir, "payments", "companies", "cardholders", "products"))


def ticket_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.ticket_by_currency(*_t(spark, base_dir, "payments", "exchange_rates"))


# ---------------------------------------------------------------------- users


def user_growth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_growth_by_month(*_t(spark, base_dir, "registrations", "cardholders"))


def registration_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.registration_cohorts(*_t(spark, base_dir, "registrations", "payments"))


# ---------------------------------------------------------------- corrections


def insert_dimension_stubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies with stubs added, written to the shared work folder and read back."""
    extended = corrections.insert_dimension_stubs(*_t(spark, base_dir, "payments", "companies"))
    return jobs.write_table(extended, shared_work_dir(spark, "companies_with_stubs"))


def apply_card_iban_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    fixed = corrections.apply_card_iban_fixes(*_t(spark, base_dir, "cards", "card_fixes"))
    return jobs.write_table(fixed, shared_work_dir(spark, "cards_iban_fixed"))


def remove_voided_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return corrections.remove_voided_payments(*_t(spark, base_dir, "payments", "payment_voids"))


def migrate_expiry_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.expiry_migration_job(spark, base_dir, shared_work_dir(spark, "expiry_migration"))


def shareable_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards safe to share, written to the shared work folder and read back."""
    return jobs.write_table(corrections.shareable_cards(*_t(spark, base_dir, "cards")), shared_work_dir(spark, "shareable_cards"))


def masked_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    masked = corrections.masked_cards(*_t(spark, base_dir, "cards"))
    return jobs.write_table(masked, shared_work_dir(spark, "masked_cards"))


# ------------------------------------------------------------------ integrity


def key_violation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.key_violation_audit(_star_tables(spark, base_dir))


def payment_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.payment_orphans(*_t(spark, base_dir, "payments", "cards", "companies", "cardholders"))


def audit_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.audit_relationships(_star_tables(spark, base_dir))


def conform_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.conform_payments(*_t(spark, base_dir, "payments"))


def conform_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.conform_rejects(*_t(spark, base_dir, "payments"))


def invalid_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid rows, written to a quarantine table and read back."""
    bad = integrity.invalid_coordinates(*_t(spark, base_dir, "payments"))
    return jobs.write_table(bad, shared_work_dir(spark, "quarantine_coordinates"))


def duplicate_payment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.duplicate_payment_report(*_t(spark, base_dir, "payments"))


def late_payment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.late_payment_report(*_t(spark, base_dir, "payments"))


# --------------------------------------------------------------- approximate


def approx_distinct_users_by_company_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_users_by_company_country(*_t(spark, base_dir, "payments", "companies"))


def approx_amount_quantiles_by_user_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles_by_user_country(*_t(spark, base_dir, "payments", "cardholders"))


def approx_daily_active_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_active_cards(*_t(spark, base_dir, "payments"))


def approx_top_companies_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_companies_by_count(*_t(spark, base_dir, "payments"))


# -------------------------------------------------------------------- loaders


def load_users_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_and_write(spark, feed_files.load_users_csv(*_t(spark, base_dir, "feed_lines")), "users")


def load_companies_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_and_write(spark, feed_files.load_companies_csv(*_t(spark, base_dir, "feed_lines")), "companies")


def load_cards_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_and_write(spark, feed_files.load_cards_csv(*_t(spark, base_dir, "feed_lines")), "cards")


def load_transactions_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_and_write(spark, feed_files.load_transactions_csv(*_t(spark, base_dir, "feed_lines")), "transactions")


def load_products_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_and_write(spark, feed_files.load_products_csv(*_t(spark, base_dir, "feed_lines")), "products")


def _load_and_write(spark: SparkSession, result: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
    accepted, rejected = result
    out = shared_work_dir(spark, f"load_{name}")
    jobs.write_table(rejected, f"{out}/rejected")
    return jobs.write_table(accepted, f"{out}/{name}")


def parse_dump_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_dumps.parse_dump_companies(*_t(spark, base_dir, "feed_lines"))


def parse_dump_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_dumps.parse_dump_cards(*_t(spark, base_dir, "feed_lines"))


def parse_dump_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_dumps.parse_dump_users(*_t(spark, base_dir, "feed_lines"))


def parse_dump_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_dumps.parse_dump_transactions(*_t(spark, base_dir, "feed_lines"))


# ------------------------------------------------- sequences, investigations


def impossible_travel_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.impossible_travel_payments(*_t(spark, base_dir, "payments"))


def next_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.next_purchases(*_t(spark, base_dir, "payments", "products"))


def payments_by_iban_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.payments_by_iban_period(*_t(spark, base_dir, "payments", "cards", "card_fixes"))


def card_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.card_lifetimes(*_t(spark, base_dir, "payments"))


def duplicate_cardholders(spark: SparkSession, base_dir: str) -> DataFrame:
    return investigations.duplicate_cardholders(*_t(spark, base_dir, "cardholders"))


def merchant_decline_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return investigations.merchant_decline_shifts(*_t(spark, base_dir, "payments", "companies"))


def card_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return investigations.card_risk_scores(*_t(spark, base_dir, "payments"))


# --------------------------------------------------------------------- models


def user_behavior_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.user_behavior_segments(*_t(spark, base_dir, "payments"))


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.revenue_forecast(*_t(spark, base_dir, "payments", "companies"))


def decline_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.decline_risk_model(*_t(spark, base_dir, "payments", "cardholders"))


# ----------------------------------------------------------------------- jobs


def load_star_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.load_star_from_files(spark, base_dir, shared_work_dir(spark, "star_from_files"))


def load_star_from_dumps(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.load_star_from_dumps(spark, base_dir, shared_work_dir(spark, "star_from_dumps"))


def card_status_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.card_status_snapshot_job(spark, base_dir, shared_work_dir(spark, "card_status_snapshot"))


def card_correction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.card_correction_job(spark, base_dir, shared_work_dir(spark, "card_correction"))


def payment_cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.payment_cleanup_job(spark, base_dir, shared_work_dir(spark, "payment_cleanup"))


def exploration_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.exploration_report_job(
        spark, base_dir, shared_work_dir(spark, "exploration"), company_name=DEFAULT_COMPANY_NAME
    )


def dashboard_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.dashboard_build_job(spark, base_dir, shared_work_dir(spark, "dashboard"))


def quarter_close_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.quarter_close_job(spark, base_dir, shared_work_dir(spark, "quarter_close"))


def shared_card_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.shared_card_groups_job(spark, base_dir, shared_work_dir(spark, "shared_card_groups"))


def schema_migration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.schema_migration_job(spark, base_dir, shared_work_dir(spark, "schema_migration"))


def delivered_payments_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.delivered_payments_append_job(spark, base_dir, shared_work_dir(spark, "delivered_payments"))


def fraud_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.fraud_review_job(spark, base_dir, shared_work_dir(spark, "fraud_review"))


def delivery_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.delivery_comparison_job(spark, base_dir, shared_work_dir(spark, "delivery_comparison"))


def dimension_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.dimension_update_job(spark, base_dir, shared_work_dir(spark, "dimension_update"))


def anonymous_cardholders(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.anonymous_cardholders_job(spark, base_dir, shared_work_dir(spark, "anonymous_cardholders"))
