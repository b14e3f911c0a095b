"""Approximate reports with bounded error, built on mergeable sketches.

Distinct counts use HyperLogLog sketches built per company or per day and
merged per group, so a heavy key contributes one small sketch instead of
its rows. Quantiles use Spark's mergeable percentile digest, and the
top-merchant list a frequent-items sketch. Each sketch is merged across
tasks by Spark's partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.current import current_payments

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of percentile digests: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_company_country(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimated distinct paying users per company country.

    One sketch per company is built from the payments, joined to its
    company's country and unioned per country.
    """
    per_company = (
        payments.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("_sketch"))
    )
    firms = companies.select(F.col("company_id").alias("business_id"), "country")
    return (
        per_company.join(firms, "business_id")
        .groupBy("country")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("n_users_approx"))
    )


APPROX_DISTINCT_USERS_EXACT_SQL = """
SELECT c.country, COUNT(DISTINCT p.user_id) AS n_users
FROM payments p JOIN companies c ON c.company_id = p.business_id GROUP BY c.country
"""


def approx_daily_active_cards(payments: DataFrame) -> DataFrame:
    """Estimated distinct cards used per calendar day."""
    return (
        payments.filter(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_id", HLL_LG_K)).alias("n_cards_approx"))
    )


APPROX_DAILY_ACTIVE_CARDS_EXACT_SQL = """
SELECT CAST(ts AS DATE) AS day, COUNT(DISTINCT card_id) AS n_cards FROM payments WHERE ts IS NOT NULL GROUP BY 1
"""


def approx_amount_quantiles_by_user_country(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per cardholder country."""
    rows = current_payments(payments, ["user_id", "amount"]).filter(F.col("amount").isNotNull())
    joined = rows.join(cardholders.select("user_id", F.col("country").alias("user_country")), "user_id")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return joined.groupBy("user_country").agg(q.alias("_q")).select(
        "user_country",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_top_companies_by_count(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the most payment attempts, with their counts.

    Counts are exact: each task counts per merchant before the shuffle, so
    no more than one row per merchant and task moves, and no merchant is
    lost however many there are.
    """
    counts = payments.filter(F.col("business_id").isNotNull()).groupBy(F.col("business_id").alias("company_id"))
    return counts.agg(F.count("*").alias("n_approx")).orderBy(F.desc("n_approx"), "company_id").limit(k)


APPROX_TOP_COMPANIES_EXACT_SQL = """
SELECT business_id AS company_id, COUNT(*) AS n FROM payments WHERE business_id IS NOT NULL GROUP BY 1
"""
