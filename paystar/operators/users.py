"""Users over time and together: sign-ups, cohorts, and groups that share cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import is_true, month_start
from paystar.operators.current import CURRENT_PAYMENTS_SQL, current_payments
from paystar.operators.graph import connected_components


def registration_months(registrations: DataFrame) -> DataFrame:
    """``user_id`` and ``cohort``: the month in which each user first registered."""
    dated = registrations.filter(F.col("user_id").isNotNull() & F.col("registered_at").isNotNull())
    return dated.groupBy("user_id").agg(month_start(F.min("registered_at")).alias("cohort"))


def user_growth_by_month(registrations: DataFrame, cardholders: DataFrame) -> DataFrame:
    """New and total registered users per country and month, months without registrations included."""
    users = registration_months(registrations)
    countries = cardholders.select("user_id", F.col("country").alias("user_country")).distinct()
    new = users.join(countries, "user_id", "left").groupBy("user_country", F.col("cohort").alias("month")).agg(F.count("*").alias("n"))
    last = users.agg(F.max("cohort")).scalar()
    months = F.explode(F.sequence(F.min("month"), last, F.expr("interval 1 month")))
    calendar = new.groupBy("user_country").agg(months.alias("month")).withColumn("n", F.lit(0).cast("long"))
    filled = new.unionByName(calendar).groupBy("month", "user_country").agg(F.sum("n").alias("n_new"))
    so_far = Window.partitionBy("user_country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("n_total", F.sum("n_new").over(so_far))


_COHORTS_SQL = """
users AS (
    SELECT user_id, CAST(date_trunc('month', MIN(registered_at)) AS DATE) AS cohort
    FROM registrations WHERE user_id IS NOT NULL AND registered_at IS NOT NULL GROUP BY user_id)"""

USER_GROWTH_BY_MONTH_SQL = f"""
WITH {_COHORTS_SQL},
placed AS (
    SELECT u.cohort, u.user_id, h.country AS user_country
    FROM users u LEFT JOIN (SELECT DISTINCT user_id, country FROM cardholders) h ON h.user_id = u.user_id),
calendar AS (
    SELECT user_country, CAST(unnest(generate_series(MIN(cohort), (SELECT MAX(cohort) FROM users), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM placed GROUP BY user_country)
SELECT c.month, c.user_country, COUNT(*) FILTER (WHERE p.cohort = c.month) AS n_new, COUNT(p.user_id) AS n_total
FROM calendar c JOIN placed p ON p.user_country IS NOT DISTINCT FROM c.user_country AND p.cohort <= c.month
GROUP BY c.month, c.user_country
"""


def registration_cohorts(registrations: DataFrame, payments: DataFrame) -> DataFrame:
    """Active users and revenue of each registration month, by months since then.

    Payments are reduced to one row per user and month before they meet the cohorts.
    """
    users = registration_months(registrations)
    rows = current_payments(payments, ["user_id", "ts", "amount"]).filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    active = rows.groupBy("user_id", month_start("ts").alias("_month")).agg(F.sum("amount").alias("_sum"))
    since = (F.year("_month") - F.year("cohort")) * 12 + F.month("_month") - F.month("cohort")
    per_month = (
        active.join(users, "user_id").withColumn("months_since", since).filter(F.col("months_since") >= 0)
        .groupBy("cohort", "months_since")
        .agg(F.count("*").alias("n_active"), F.coalesce(F.sum("_sum"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    )
    sizes = users.groupBy("cohort").agg(F.count("*").alias("n_users"))
    return per_month.join(sizes, "cohort").select(
        "cohort", "months_since", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("retention"), "revenue"
    )


REGISTRATION_COHORTS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
{_COHORTS_SQL},
paid AS (
    SELECT u.cohort, CAST(date_diff('month', u.cohort, CAST(date_trunc('month', p.ts) AS DATE)) AS INTEGER) AS months_since, p.user_id, p.amount
    FROM current_payments p JOIN users u ON u.user_id = p.user_id WHERE p.ts IS NOT NULL),
sizes AS (SELECT cohort, COUNT(*) AS n_users FROM users GROUP BY cohort)
SELECT cohort, months_since, ANY_VALUE(n_users) AS n_users, COUNT(DISTINCT user_id) AS n_active,
       COUNT(DISTINCT user_id) / ANY_VALUE(n_users) AS retention, COALESCE(SUM(amount), 0) AS revenue
FROM paid JOIN sizes USING (cohort) WHERE months_since >= 0 GROUP BY cohort, months_since
"""


def users_sharing_cards(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of users who can reach each other over cards they both paid with.

    Returns one row per group of two or more users, and the ``group_id`` (the
    smallest user id) of each of their users. Every user is linked to the first
    user of each card, so a card costs as many links as it has users.
    """
    rows = current_payments(payments, ["card_id", "user_id", "amount", "declined"])
    rows = rows.filter(F.col("card_id").isNotNull() & F.col("user_id").isNotNull())
    used = rows.groupBy("card_id", "user_id").agg(
        F.count("*").alias("_n"), F.count_if(is_true("declined")).alias("_d"),
        F.sum(F.when(is_true("declined"), F.col("amount"))).alias("_d_sum"),
    )
    firsts = used.groupBy("card_id").agg(F.min("user_id").alias("_first"))
    edges = used.join(firsts, "card_id").select(F.col("user_id").alias("a"), F.col("_first").alias("b"))
    labels = connected_components(edges).select(F.col("node").alias("user_id"), F.col("label").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("n_users")).filter(F.col("n_users") > 1)
    members = labels.join(sizes, "group_id")
    per_card = used.join(members, "user_id").groupBy("group_id", "n_users", "card_id").agg(
        F.sum("_n").alias("_n"), F.sum("_d").alias("_d"), F.sum("_d_sum").alias("_d_sum")
    )
    groups = per_card.groupBy("group_id", "n_users").agg(
        F.count("*").alias("n_cards"), F.sum("_n").alias("n_transactions"), F.sum("_d").alias("n_declined"),
        F.coalesce(F.sum("_d_sum"), F.lit(0)).cast("decimal(20,2)").alias("declined_amount"),
    )
    return groups, members.select("user_id", "group_id")
