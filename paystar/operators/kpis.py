"""Dashboard measures and KPI tables over current payments.

Measures (average ticket, declines, active companies, deviation, highest
price bought) are aggregate expressions evaluated under a caller-chosen
grouping and filter, which stands in for a dashboard's filter context.
KPI tables compare a measure per period or market with its target.
Declined attempts count in revenue and tickets unless a table says
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import exact_mean, is_true, month_start, product_id_list
from paystar.operators.current import CURRENT_PAYMENTS_SQL, TIE_ORDER, VERSION_ORDER, as_current, current_payments
from paystar.operators.products import clean_product_catalog, max_purchased_price_by_user

# Euro to dollar rate used by the dashboard's dollar ticket.
DEFAULT_USD_RATE = Decimal("1.08")


# ---------------------------------------------------------------- measures


def average_ticket(facts: DataFrame, by: Sequence[str | Column] = (), where: Column | None = None) -> DataFrame:
    """Mean amount in euros under ``by`` and ``where``."""
    rows = facts if where is None else facts.filter(where)
    return rows.groupBy(*by).agg(exact_mean("amount").alias("avg_amount"))


def average_ticket_usd(
    facts: DataFrame, by: Sequence[str | Column] = (), where: Column | None = None, rate: Decimal = DEFAULT_USD_RATE
) -> DataFrame:
    """The average ticket times a fixed exchange rate, in dollars."""
    rows = facts if where is None else facts.filter(where)
    return rows.groupBy(*by).agg(exact_mean("amount", F.lit(Decimal(rate))).alias("avg_amount_usd"))


def declined_count(facts: DataFrame, by: Sequence[str | Column] = (), where: Column | None = None) -> DataFrame:
    """Declined attempts; 0 when the context holds none."""
    rows = facts if where is None else facts.filter(where)
    return rows.groupBy(*by).agg(F.count_if(is_true("declined")).alias("n_declined"))


def sales_stddev(facts: DataFrame, by: Sequence[str | Column] = (), where: Column | None = None) -> DataFrame:
    """Population standard deviation of the amount (divides by n)."""
    rows = facts if where is None else facts.filter(where)
    return rows.groupBy(*by).agg(F.stddev_pop("amount").cast("double").alias("stddev_amount"))


def active_company_count(
    payments: DataFrame, companies: DataFrame, by: Sequence[str | Column] = (), where: Column | None = None
) -> DataFrame:
    """Distinct company names with at least one payment; NULL names are not counted.

    ``by`` and ``where`` may name company columns (such as ``country``).
    """
    ids = payments.select(F.col("business_id").alias("company_id")).filter(F.col("company_id").isNotNull()).distinct()
    active = companies.join(ids, "company_id", "left_semi")
    rows = active if where is None else active.filter(where)
    return rows.groupBy(*by).agg(F.count_distinct("company_name").alias("n_active"))


def max_purchased_price(
    payments: DataFrame, products: DataFrame, by: Sequence[str] = ("user_id",), where: Column | None = None
) -> DataFrame:
    """Highest catalogue price among products bought, under ``by`` and ``where``.

    ``by`` and ``where`` may name current-payment columns. Pairs are reduced
    to distinct (``by``, product) before the catalogue join.
    """
    by_cols = list(by)
    rows = current_payments(payments)
    rows = rows if where is None else rows.filter(where)
    bought = rows.select(*by_cols, F.explode(product_id_list("product_ids")).alias("product_id")).distinct()
    prices = clean_product_catalog(products).select("product_id", "price")
    return bought.join(prices, "product_id").groupBy(*by_cols).agg(F.max("price").alias("max_price"))


# ------------------------------------------------------------ by the month


def average_ticket_by_month(payments: DataFrame) -> DataFrame:
    """Average ticket and number of payments per calendar month, declined included."""
    rows = current_payments(payments, ["ts", "amount"]).filter(F.col("ts").isNotNull())
    return rows.groupBy(month_start("ts").alias("month")).agg(
        exact_mean("amount").alias("avg_amount"), F.count("*").alias("n_transactions")
    )


AVERAGE_TICKET_BY_MONTH_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, AVG(amount)::DOUBLE AS avg_amount, COUNT(*) AS n_transactions
FROM current_payments WHERE ts IS NOT NULL GROUP BY 1
"""


def average_ticket_usd_by_month(payments: DataFrame, rate: Decimal = DEFAULT_USD_RATE) -> DataFrame:
    """Average ticket per month converted to dollars."""
    rows = current_payments(payments, ["ts", "amount"]).filter(F.col("ts").isNotNull())
    return average_ticket_usd(rows, [month_start("ts").alias("month")], rate=rate)


AVERAGE_TICKET_USD_BY_MONTH_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, AVG(amount)::DOUBLE * 1.08 AS avg_amount_usd
FROM current_payments WHERE ts IS NOT NULL GROUP BY 1
"""


def sales_stddev_by_user(payments: DataFrame) -> DataFrame:
    """Population deviation of each user's amounts; one amount gives 0."""
    rows = current_payments(payments, ["user_id", "amount"]).filter(F.col("user_id").isNotNull())
    return sales_stddev(rows, ["user_id"])


SALES_STDDEV_BY_USER_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT user_id, stddev_pop(amount)::DOUBLE AS stddev_amount
FROM current_payments WHERE user_id IS NOT NULL GROUP BY user_id
"""


def monthly_declines_vs_target(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Declined attempts per month; met when strictly below ``limit``."""
    rows = current_payments(payments, ["ts", "declined"]).filter(F.col("ts").isNotNull())
    counts = declined_count(rows, [month_start("ts").alias("month")])
    return counts.withColumn("met", F.col("n_declined") < F.lit(limit))


def monthly_declines_sql(limit: int = 10) -> str:
    return f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) FILTER (WHERE declined) AS n_declined,
       COUNT(*) FILTER (WHERE declined) < {int(limit)} AS met
FROM current_payments WHERE ts IS NOT NULL GROUP BY 1
"""


def monthly_revenue_by_company_country(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Revenue, attempts and declines per (month, company country).

    Payments are first reduced per (month, company), which collapses a
    heavy company before the join.
    """
    rows = current_payments(payments, ["business_id", "ts", "amount", "declined"]).filter(F.col("ts").isNotNull())
    per_company = rows.groupBy(month_start("ts").alias("month"), "business_id").agg(
        F.sum("amount").alias("_sum"),
        F.count("*").alias("_n"),
        F.count_if(is_true("declined")).alias("_d"),
    )
    firms = companies.select(F.col("company_id").alias("business_id"), "country")
    return (
        per_company.join(firms, "business_id")
        .groupBy("month", "country")
        .agg(
            F.coalesce(F.sum("_sum"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("revenue"),
            F.sum("_n").alias("n_transactions"),
            F.sum("_d").alias("n_declined"),
        )
    )


MONTHLY_REVENUE_BY_COMPANY_COUNTRY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(date_trunc('month', p.ts) AS DATE) AS month, c.country,
       COALESCE(SUM(p.amount), 0) AS revenue, COUNT(*) AS n_transactions,
       COUNT(*) FILTER (WHERE p.declined) AS n_declined
FROM current_payments p JOIN companies c ON c.company_id = p.business_id
WHERE p.ts IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------- by the year


def _yearly(payments: DataFrame) -> DataFrame:
    return current_payments(payments, ["ts", "amount"]).filter(F.col("ts").isNotNull())


def annual_revenue_vs_target(payments: DataFrame, target: float = 25000) -> DataFrame:
    """Yearly revenue against an annual target; met when revenue >= target."""
    yearly = _yearly(payments).groupBy(F.year("ts").alias("year")).agg(
        F.coalesce(F.sum("amount"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("revenue")
    )
    t = Decimal(str(target))
    return yearly.select(
        "year",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.lit(float(t))).alias("attainment"),
        (F.col("revenue") >= F.lit(t)).alias("met"),
    )


def annual_revenue_sql(target: float = 25000) -> str:
    return f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(year(ts) AS INTEGER) AS year, COALESCE(SUM(amount), 0) AS revenue,
       COALESCE(SUM(amount), 0)::DOUBLE / {float(target)} AS attainment,
       COALESCE(SUM(amount), 0) >= {Decimal(str(target))} AS met
FROM current_payments WHERE ts IS NOT NULL GROUP BY 1
"""


def quarterly_revenue_progress(payments: DataFrame, target: float = 25000) -> DataFrame:
    """Revenue per quarter and cumulative within the year, against the annual target.

    The running sum is a window over the small per-quarter table.
    """
    quarterly = _yearly(payments).groupBy(F.year("ts").alias("year"), F.quarter("ts").alias("quarter")).agg(
        F.coalesce(F.sum("amount"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("revenue")
    )
    ytd = Window.partitionBy("year").orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    return quarterly.select(
        "year",
        "quarter",
        "revenue",
        F.sum("revenue").over(ytd).cast("decimal(20,2)").alias("ytd_revenue"),
    ).withColumn("attainment", F.try_divide(F.col("ytd_revenue").cast("double"), F.lit(float(target))))


def quarterly_revenue_sql(target: float = 25000) -> str:
    return f"""
WITH {CURRENT_PAYMENTS_SQL},
q AS (SELECT CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter,
             COALESCE(SUM(amount), 0) AS revenue
      FROM current_payments WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT year, quarter, revenue,
       SUM(revenue) OVER (PARTITION BY year ORDER BY quarter) AS ytd_revenue,
       (SUM(revenue) OVER (PARTITION BY year ORDER BY quarter))::DOUBLE / {float(target)} AS attainment
FROM q
"""


def average_ticket_vs_target(payments: DataFrame, target: float = 250) -> DataFrame:
    """Yearly average ticket against its target; met when the mean >= target."""
    yearly = average_ticket(_yearly(payments), [F.year("ts").alias("year")])
    return yearly.withColumn("met", F.col("avg_amount") >= F.lit(float(target)))


def average_ticket_target_sql(target: float = 250) -> str:
    return f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(year(ts) AS INTEGER) AS year, AVG(amount)::DOUBLE AS avg_amount, AVG(amount)::DOUBLE >= {float(target)} AS met
FROM current_payments WHERE ts IS NOT NULL GROUP BY 1
"""


# ------------------------------------------------------- by the cardholder


def _per_user(payments: DataFrame) -> DataFrame:
    rows = current_payments(payments, ["user_id", "amount", "declined"]).filter(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n_amount"),
        F.count_if(is_true("declined")).alias("_d"),
        F.sum(F.when(is_true("declined"), F.col("amount"))).alias("_d_sum"),
    )


def _joined_countries(per_user: DataFrame, cardholders: DataFrame) -> DataFrame:
    return per_user.join(cardholders.select("user_id", F.col("country").alias("user_country")), "user_id")


def revenue_share_by_user_country(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Each cardholder market's revenue share, user share and mean ticket.

    Payments are reduced per user before meeting the cardholders; the
    all-market totals are scalar subqueries over the same joined rows.
    """
    joined = _joined_countries(_per_user(payments), cardholders)
    total_revenue = joined.agg(F.sum("_sum")).scalar()
    total_users = joined.agg(F.count_distinct("user_id")).scalar()
    return joined.groupBy("user_country").agg(
        F.sum("_sum").cast("decimal(20,2)").alias("revenue"),
        F.try_divide(F.sum("_sum").cast("double"), total_revenue.cast("double")).alias("revenue_share"),
        F.count_distinct("user_id").alias("n_users"),
        F.try_divide(F.count_distinct("user_id").cast("double"), total_users.cast("double")).alias("user_share"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n_amount").cast("double")).alias("avg_amount"),
    )


REVENUE_SHARE_BY_USER_COUNTRY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
j AS (SELECT p.user_id, p.amount, h.country FROM current_payments p JOIN cardholders h ON h.user_id = p.user_id)
SELECT country AS user_country, SUM(amount) AS revenue,
       SUM(amount)::DOUBLE / (SELECT SUM(amount) FROM j)::DOUBLE AS revenue_share,
       COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT user_id)::DOUBLE / (SELECT COUNT(DISTINCT user_id) FROM j) AS user_share,
       AVG(amount)::DOUBLE AS avg_amount
FROM j GROUP BY country
"""


def declines_by_user_country(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Declined attempts and amounts per cardholder country, with the share of all declines."""
    joined = _joined_countries(_per_user(payments), cardholders)
    total_declined = joined.agg(F.sum("_d")).scalar()
    return joined.groupBy("user_country").agg(
        F.sum("_d").alias("n_declined"),
        F.coalesce(F.sum("_d_sum"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("declined_amount"),
        F.try_divide(F.sum("_d").cast("double"), total_declined.cast("double")).alias("declined_share"),
    )


DECLINES_BY_USER_COUNTRY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
j AS (SELECT p.user_id, p.amount, p.declined, h.country FROM current_payments p JOIN cardholders h ON h.user_id = p.user_id)
SELECT country AS user_country, COUNT(*) FILTER (WHERE declined) AS n_declined,
       COALESCE(SUM(amount) FILTER (WHERE declined), 0) AS declined_amount,
       CASE WHEN (SELECT COUNT(*) FILTER (WHERE declined) FROM j) > 0
            THEN (COUNT(*) FILTER (WHERE declined))::DOUBLE / (SELECT COUNT(*) FILTER (WHERE declined) FROM j) END
            AS declined_share
FROM j GROUP BY country
"""


def user_geographic_distribution(cardholders: DataFrame) -> DataFrame:
    """Registered cardholders (distinct ids) per country and city."""
    return cardholders.groupBy("country", "city").agg(F.count_distinct("user_id").alias("n_users"))


USER_GEOGRAPHIC_DISTRIBUTION_SQL = """
SELECT country, city, COUNT(DISTINCT user_id) AS n_users FROM cardholders GROUP BY country, city
"""


def user_behavior_profile(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Per user: payments, mean and population deviation of amounts, highest price bought.

    Versions are merged once; both the statistics and the price lookup read
    that result.
    """
    rows = as_current(current_payments(payments, ["user_id", "amount", "product_ids"]))
    stats = rows.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("n_transactions"),
        exact_mean("amount").alias("avg_amount"),
        F.stddev_pop("amount").cast("double").alias("stddev_amount"),
    )
    return stats.join(max_purchased_price_by_user(rows, products), "user_id", "left").select(
        "user_id", "n_transactions", "avg_amount", "stddev_amount", "max_price"
    )


def user_behavior_profile_sql() -> str:
    from paystar.operators.products import MAX_PURCHASED_PRICE_BY_USER_SQL

    return f"""
WITH {CURRENT_PAYMENTS_SQL},
stats AS (SELECT user_id, COUNT(*) AS n_transactions, AVG(amount)::DOUBLE AS avg_amount,
                 stddev_pop(amount)::DOUBLE AS stddev_amount
          FROM current_payments WHERE user_id IS NOT NULL GROUP BY user_id),
mx AS ({MAX_PURCHASED_PRICE_BY_USER_SQL})
SELECT s.user_id, s.n_transactions, s.avg_amount, s.stddev_amount, mx.max_price
FROM stats s LEFT JOIN mx ON mx.user_id = s.user_id
"""


# Age bands of the cardholder segments: (label, lowest age, highest age).
AGE_BANDS = (
    ("<25", 0, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, 200),
)


def _age_band(age: Column) -> Column:
    band = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band


def cardholder_age_bands(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Payments, users, revenue, mean ticket and decline rate per cardholder age band.

    Age is the cardholder's age in whole years on the payment's day, from
    the ``birth_date`` text (``Mar 2, 1990``); unreadable or missing birth
    dates, and payments without a day, form the NULL band. Payments are
    reduced per (user, day) before they meet the cardholders.
    """
    rows = current_payments(payments, ["user_id", "ts", "amount", "declined"]).filter(F.col("user_id").isNotNull())
    per_day = rows.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("_n"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n_amount"),
        F.count_if(is_true("declined")).alias("_d"),
    )
    born = cardholders.select("user_id", F.try_to_date("birth_date", "MMM d, yyyy").alias("_born"))
    day, b = F.col("day"), F.col("_born")
    same_month = F.month(day) == F.month(b)
    before_birthday = (F.month(day) < F.month(b)) | (same_month & (F.dayofmonth(day) < F.dayofmonth(b)))
    age = F.year(day) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return (
        per_day.join(born, "user_id")
        .withColumn("age_band", _age_band(age))
        .groupBy("age_band")
        .agg(
            F.sum("_n").alias("n_payments"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("_sum").cast("decimal(20,2)").alias("revenue"),
            F.try_divide(F.sum("_sum").cast("double"), F.sum("_n_amount").cast("double")).alias("avg_amount"),
            F.try_divide(F.sum("_d").cast("double"), F.sum("_n").cast("double")).alias("decline_rate"),
        )
    )


CARDHOLDER_AGE_BANDS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
j AS (
    SELECT p.user_id, p.amount, p.declined, CAST(p.ts AS DATE) AS day,
           CAST(try_strptime(h.birth_date, '%b %d, %Y') AS DATE) AS born
    FROM current_payments p JOIN cardholders h ON h.user_id = p.user_id),
a AS (
    SELECT *, year(day) - year(born)
              - CASE WHEN month(day) < month(born) OR (month(day) = month(born) AND day(day) < day(born))
                     THEN 1 ELSE 0 END AS age
    FROM j)
SELECT CASE WHEN age BETWEEN 0 AND 24 THEN '<25' WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
            WHEN age BETWEEN 55 AND 64 THEN '55-64' WHEN age BETWEEN 65 AND 200 THEN '65+' END AS age_band,
       COUNT(*) AS n_payments, COUNT(DISTINCT user_id) AS n_users, SUM(amount) AS revenue,
       AVG(amount)::DOUBLE AS avg_amount, (COUNT(*) FILTER (WHERE declined))::DOUBLE / COUNT(*) AS decline_rate
FROM a GROUP BY 1
"""


def quarter_states(payments: DataFrame) -> DataFrame:
    """Revenue, payments and declines of each quarter at its close and now; ``closed`` if anything arrived since.

    A quarter closes when the next one begins. A delivered version of a payment
    counts at the close if it had arrived by then and the version after it had
    not, so one pass over each payment's versions gives both states.
    """
    versions = Window.partitionBy("transaction_id").orderBy(*[F.col(c).asc_nulls_first() for c in (*VERSION_ORDER, *TIE_ORDER)])
    close = F.add_months(F.trunc("ts", "quarter"), 3).cast("timestamp_ntz")
    rows = (
        payments.select("transaction_id", *VERSION_ORDER, *TIE_ORDER)
        .withColumn("_next", F.lead("received_at").over(versions)).filter(F.col("ts").isNotNull()).withColumn("_close", close)
    )
    at_close = (F.col("received_at") < F.col("_close")) & F.coalesce(F.col("_next") >= F.col("_close"), F.lit(True))
    last_arrival = payments.agg(F.max("received_at")).scalar()

    def figures(state: Column, prefix: str) -> list[Column]:
        return [
            F.coalesce(F.sum(F.when(state, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias(f"{prefix}revenue"),
            F.count_if(state).alias(f"{prefix}n_transactions"),
            F.count_if(state & is_true("declined")).alias(f"{prefix}n_declined"),
        ]

    now = F.col("_next").isNull()
    return (
        rows.filter(at_close | now).groupBy(F.year("ts").alias("year"), F.quarter("ts").alias("quarter"), "_close")
        .agg(*figures(at_close, "closing_"), *figures(now, "")).withColumn("closed", last_arrival >= F.col("_close")).drop("_close")
    )


QUARTER_CLOSE_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
closes AS (
    SELECT DISTINCT date_trunc('quarter', ts) AS opened, date_trunc('quarter', ts) + INTERVAL 3 MONTH AS closed
    FROM payments WHERE ts IS NOT NULL),
at_close AS (
    SELECT c.opened, p.* FROM closes c JOIN payments p ON p.received_at < c.closed
    QUALIFY row_number() OVER (
        PARTITION BY c.opened, p.transaction_id
        ORDER BY p.received_at DESC, p.amount DESC NULLS LAST, p.declined DESC NULLS LAST, p.ts DESC NULLS LAST) = 1),
states AS (
    SELECT opened, amount, declined, TRUE AS closing FROM at_close WHERE date_trunc('quarter', ts) = opened
    UNION ALL SELECT date_trunc('quarter', ts), amount, declined, FALSE FROM current_payments WHERE ts IS NOT NULL)
SELECT year(opened)::INTEGER AS year, quarter(opened)::INTEGER AS quarter,
       COALESCE(SUM(amount) FILTER (WHERE closing), 0) AS closing_revenue, COUNT(*) FILTER (WHERE closing) AS closing_n_transactions,
       COUNT(*) FILTER (WHERE closing AND declined) AS closing_n_declined,
       COALESCE(SUM(amount) FILTER (WHERE NOT closing), 0) AS revenue, COUNT(*) FILTER (WHERE NOT closing) AS n_transactions,
       COUNT(*) FILTER (WHERE NOT closing AND declined) AS n_declined
FROM states GROUP BY opened
"""
