"""Merchant reports: activity by country, rankings, idle and peer companies.

Payments are reduced to one row per company before they meet the companies
table. Each reduction is an aggregate with a map-side partial step, so a
company holding a large share of all payments costs no more than any other
in the shuffle, and the join that follows is between small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.columns import is_false, is_true
from paystar.operators.current import CURRENT_PAYMENTS_SQL, current_payments


def _company_keys(companies: DataFrame, *columns: str) -> DataFrame:
    return companies.select(F.col("company_id").alias("business_id"), *columns)


def paying_company_ids(payments: DataFrame) -> DataFrame:
    """Distinct non-null ``business_id`` values of all delivered rows."""
    return payments.select("business_id").filter(F.col("business_id").isNotNull()).distinct()


def active_companies(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies rows whose id appears in at least one payment, declined included."""
    ids = paying_company_ids(payments).withColumnRenamed("business_id", "company_id")
    return companies.join(ids, "company_id", "left_semi")


def active_countries(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct countries of companies with at least one payment; NULL kept."""
    return active_companies(payments, companies).select("country").distinct()


ACTIVE_COUNTRIES_SQL = """
SELECT DISTINCT country FROM companies
WHERE company_id IN (SELECT business_id FROM payments WHERE business_id IS NOT NULL)
"""


def active_country_count(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Number of distinct non-null countries with an active company."""
    return active_companies(payments, companies).agg(F.count_distinct("country").alias("n_countries"))


ACTIVE_COUNTRY_COUNT_SQL = """
SELECT COUNT(DISTINCT country) AS n_countries FROM companies
WHERE company_id IN (SELECT business_id FROM payments WHERE business_id IS NOT NULL)
"""


def active_companies_by_country(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct company names with at least one payment, per company country."""
    return active_companies(payments, companies).groupBy("country").agg(
        F.count_distinct("company_name").alias("n_active")
    )


ACTIVE_COMPANIES_BY_COUNTRY_SQL = """
SELECT country, COUNT(DISTINCT company_name) AS n_active FROM companies
WHERE company_id IN (SELECT business_id FROM payments WHERE business_id IS NOT NULL)
GROUP BY country
"""


def _amounts_by_company(payments: DataFrame, approved_only: bool) -> DataFrame:
    cols = ["business_id", "amount", "declined"] if approved_only else ["business_id", "amount"]
    rows = current_payments(payments, cols)
    if approved_only:
        rows = rows.filter(is_false("declined"))
    return rows.groupBy("business_id").agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n_amount"), F.count("*").alias("_n")
    )


def _mean(sum_col: str = "_sum", n_col: str = "_n_amount") -> F.Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col))


def average_amount_by_country(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Mean approved amount per company country, highest first."""
    per_company = _amounts_by_company(payments, approved_only=True)
    return (
        per_company.join(_company_keys(companies, "country"), "business_id")
        .groupBy("country")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n_amount").alias("_n_amount"))
        .select("country", _mean().alias("avg_amount"))
        .orderBy(F.col("avg_amount").desc())
    )


AVERAGE_AMOUNT_BY_COUNTRY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT c.country, AVG(p.amount)::DOUBLE AS avg_amount
FROM current_payments p JOIN companies c ON c.company_id = p.business_id
WHERE p.declined = false GROUP BY c.country ORDER BY avg_amount DESC
"""


def company_volume_class(payments: DataFrame, companies: DataFrame, threshold: int = 4) -> DataFrame:
    """Label each company name 'Alto volumen' above ``threshold`` payments, else 'Bajo volumen'."""
    per_company = _amounts_by_company(payments, approved_only=False)
    high = f"Alto volumen (> {threshold})"
    low = f"Bajo volumen (≤ {threshold})"
    return (
        per_company.join(_company_keys(companies, "company_name"), "business_id")
        .groupBy("company_name")
        .agg(F.sum("_n").alias("n_transactions"))
        .select(
            "company_name",
            "n_transactions",
            F.when(F.col("n_transactions") > threshold, F.lit(high)).otherwise(F.lit(low)).alias("volume_class"),
        )
    )


COMPANY_VOLUME_CLASS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT c.company_name, COUNT(*) AS n_transactions,
       CASE WHEN COUNT(*) > 4 THEN 'Alto volumen (> 4)' ELSE 'Bajo volumen (≤ 4)' END AS volume_class
FROM current_payments p JOIN companies c ON c.company_id = p.business_id
GROUP BY c.company_name
"""


def marketing_summary(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Mean amount per (company name, phone, country), highest first."""
    per_company = _amounts_by_company(payments, approved_only=False)
    return (
        per_company.join(_company_keys(companies, "company_name", "phone", "country"), "business_id")
        .groupBy("company_name", "phone", "country")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n_amount").alias("_n_amount"))
        .select("company_name", "phone", "country", _mean().alias("avg_amount"))
        .orderBy(F.col("avg_amount").desc())
    )


MARKETING_SUMMARY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT c.company_name, c.phone, c.country, AVG(p.amount)::DOUBLE AS avg_amount
FROM current_payments p JOIN companies c ON c.company_id = p.business_id
GROUP BY c.company_name, c.phone, c.country ORDER BY avg_amount DESC
"""


def top_company_by_average(payments: DataFrame, companies: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` company names with the highest mean approved amount."""
    per_company = _amounts_by_company(payments, approved_only=True)
    by_name = (
        per_company.join(_company_keys(companies, "company_name"), "business_id")
        .groupBy("company_name")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n_amount").alias("_n_amount"))
        .filter(F.col("_n_amount") > 0)
        .select("company_name", _mean().alias("avg_amount"))
    )
    return by_name.orderBy(F.col("avg_amount").desc(), F.col("company_name").asc_nulls_last()).limit(k)


TOP_COMPANY_BY_AVERAGE_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT c.company_name, AVG(p.amount)::DOUBLE AS avg_amount
FROM current_payments p JOIN companies c ON c.company_id = p.business_id
WHERE p.declined = false GROUP BY c.company_name HAVING COUNT(p.amount) > 0
ORDER BY avg_amount DESC, c.company_name ASC NULLS LAST LIMIT 1
"""


def companies_above_average_payment(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies with at least one payment strictly above the global mean amount.

    The comparison ``amount * n > total`` is exact; the mean itself is never
    rounded. ``total`` and ``n`` are scalar subqueries over the same
    current payments.
    """
    rows = current_payments(payments, ["business_id", "amount"])
    totals = rows.agg(F.sum("amount").alias("total"), F.count("amount").alias("n"))
    total = totals.select("total").scalar()
    n = totals.select(F.col("n").cast("decimal(20,0)")).scalar()
    above = rows.filter(F.col("amount") * n > total).select(F.col("business_id").alias("company_id")).distinct()
    return companies.join(above, "company_id", "left_semi").select("company_id", "company_name")


COMPANIES_ABOVE_AVERAGE_PAYMENT_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT company_id, company_name FROM companies
WHERE company_id IN (
    SELECT business_id FROM current_payments
    WHERE amount * (SELECT COUNT(amount) FROM current_payments)
          > (SELECT SUM(amount) FROM current_payments))
"""


def companies_without_payments(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies in no payment, with ``NOT IN`` meaning.

    A single payment with a NULL ``business_id`` makes every ``NOT IN``
    test unknown, so the answer is then empty. The NULL check is a one-row
    scalar subquery, and the anti-join reads distinct ids only.
    """
    has_null = payments.agg(F.max(F.col("business_id").isNull()).alias("has_null")).select("has_null").scalar()
    ids = paying_company_ids(payments).withColumnRenamed("business_id", "company_id")
    return (
        companies.join(ids, "company_id", "left_anti")
        .filter(~F.coalesce(has_null, F.lit(False)))
        .select("company_id", "company_name")
    )


COMPANIES_WITHOUT_PAYMENTS_SQL = """
SELECT company_id, company_name FROM companies
WHERE company_id NOT IN (SELECT business_id FROM payments)
"""


def idle_companies(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies with no payment at all; NULL or unknown references are ignored."""
    ids = paying_company_ids(payments).withColumnRenamed("business_id", "company_id")
    return companies.join(ids, "company_id", "left_anti").select("company_id", "company_name", "country")


IDLE_COMPANIES_SQL = """
SELECT company_id, company_name, country FROM companies c
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.business_id = c.company_id)
"""


def peer_country_payments_join(payments: DataFrame, companies: DataFrame, company_name: str) -> DataFrame:
    """Transactions of every company in the named company's countries, itself included.

    Several companies may carry the name; all their non-null countries count.
    """
    countries = (
        companies.filter(F.col("company_name") == F.lit(company_name))
        .select("country")
        .filter(F.col("country").isNotNull())
        .distinct()
    )
    peers = companies.join(countries, "country", "left_semi").select(F.col("company_id").alias("business_id"))
    rows = current_payments(payments, ["business_id"])
    return rows.join(peers, "business_id", "left_semi").select("transaction_id")


def peer_country_payments_join_sql(company_name: str) -> str:
    name = company_name.replace("'", "''")
    return f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT p.transaction_id FROM current_payments p
WHERE p.business_id IN (
    SELECT c2.company_id FROM companies c1 JOIN companies c2 ON c1.country = c2.country
    WHERE c1.company_name = '{name}')
"""


def peer_country_payments_subquery(payments: DataFrame, companies: DataFrame, company_name: str) -> DataFrame:
    """Same-country transactions through a single-value lookup of the country.

    The country is a scalar subquery: when two companies carry the name the
    query fails, as such a lookup must, even if their countries agree.
    """
    country = companies.filter(F.col("company_name") == F.lit(company_name)).select("country").scalar()
    peers = companies.filter(F.col("country") == country).select(F.col("company_id").alias("business_id"))
    rows = current_payments(payments, ["business_id"])
    return rows.join(peers, "business_id", "left_semi").select("transaction_id")


def peer_country_payments_subquery_sql(company_name: str) -> str:
    name = company_name.replace("'", "''")
    return f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT transaction_id FROM current_payments
WHERE business_id IN (
    SELECT company_id FROM companies
    WHERE country = (SELECT country FROM companies WHERE company_name = '{name}'))
"""


def frequent_users(payments: DataFrame, cardholders: DataFrame, more_than: int = 30) -> DataFrame:
    """Cardholders with more than ``more_than`` transactions, busiest first.

    Counting happens per ``user_id`` before the join, so a user holding a
    large share of payments is one row when it meets the cardholders.
    """
    counts = (
        current_payments(payments, ["user_id"])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("n_transactions"))
        .filter(F.col("n_transactions") > more_than)
    )
    return (
        cardholders.select("user_id", "name", "surname")
        .join(counts, "user_id")
        .select("user_id", F.concat("name", F.lit(" "), "surname").alias("full_name"), "n_transactions")
        .orderBy(F.col("n_transactions").desc())
    )


FREQUENT_USERS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
counts AS (SELECT user_id, COUNT(*) AS n FROM current_payments WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT h.user_id, h.name || ' ' || h.surname AS full_name, counts.n AS n_transactions
FROM cardholders h JOIN counts ON counts.user_id = h.user_id
WHERE counts.n > 30 ORDER BY n_transactions DESC
"""


def technical_report(
    payments: DataFrame, companies: DataFrame, cards: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Each current payment with its cardholder's name, card IBAN and company name.

    Inner joins: a payment lacking any parent drops out, and a cardholder id
    held by several rows yields one row per match.
    """
    rows = current_payments(payments, ["business_id", "card_id", "user_id"])
    return (
        rows.join(_company_keys(companies, "company_name"), "business_id")
        .join(cards.select("card_id", "iban"), "card_id")
        .join(cardholders.select("user_id", "name", "surname"), "user_id")
        .select("transaction_id", "name", "surname", "iban", "company_name")
    )


TECHNICAL_REPORT_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT p.transaction_id, h.name, h.surname, k.iban, c.company_name
FROM current_payments p
JOIN companies c ON c.company_id = p.business_id
JOIN cards k ON k.card_id = p.card_id
JOIN cardholders h ON h.user_id = p.user_id
"""


def declined_count_by_company(payments: DataFrame) -> DataFrame:
    """Declined current attempts per non-null ``business_id`` (0 when none)."""
    return (
        current_payments(payments, ["business_id", "declined"])
        .filter(F.col("business_id").isNotNull())
        .groupBy(F.col("business_id").alias("company_id"))
        .agg(F.count_if(is_true("declined")).alias("n_declined"))
    )


DECLINED_COUNT_BY_COMPANY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT business_id AS company_id, COUNT(*) FILTER (WHERE declined) AS n_declined
FROM current_payments WHERE business_id IS NOT NULL GROUP BY business_id
"""


def merchant_decline_rates(payments: DataFrame, companies: DataFrame, min_attempts: int = 20) -> DataFrame:
    """Decline rate of each known company with at least ``min_attempts`` current attempts, highest first.

    Attempts are counted per company before the join, so the busiest
    merchant is one row when it meets the companies table.
    """
    per_company = (
        current_payments(payments, ["business_id", "declined"])
        .filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count("*").alias("n_attempts"), F.count_if(is_true("declined")).alias("n_declined"))
        .filter(F.col("n_attempts") >= min_attempts)
    )
    return (
        per_company.join(_company_keys(companies, "company_name"), "business_id")
        .select(
            F.col("business_id").alias("company_id"),
            "company_name",
            "n_attempts",
            "n_declined",
            (F.col("n_declined") / F.col("n_attempts")).alias("decline_rate"),
        )
        .orderBy(F.col("decline_rate").desc(), "company_id")
    )


MERCHANT_DECLINE_RATES_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
agg AS (SELECT business_id, COUNT(*) AS n_attempts, COUNT(*) FILTER (WHERE declined) AS n_declined
        FROM current_payments WHERE business_id IS NOT NULL GROUP BY business_id HAVING COUNT(*) >= 20)
SELECT a.business_id AS company_id, c.company_name, a.n_attempts, a.n_declined,
       a.n_declined::DOUBLE / a.n_attempts AS decline_rate
FROM agg a JOIN companies c ON c.company_id = a.business_id
ORDER BY decline_rate DESC, company_id
"""
