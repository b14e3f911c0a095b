"""The dashboard's measures by any attributes of the star, and tickets in foreign currencies."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import is_true, month_start, product_id_list
from paystar.operators.current import CURRENT_PAYMENTS_SQL, current_payments
from paystar.operators.kpis import DEFAULT_USD_RATE
from paystar.operators.products import BRIDGE_SQL, clean_product_catalog
from paystar.tables import ensure_checkpoint_dir

#: Attributes of the ready-made report.
DEFAULT_ATTRIBUTES = ("month", "user_country", "company_country")


def _dimension(table: DataFrame, key: str, prefix: str, attributes: Sequence[str], *more: str) -> DataFrame:
    """Distinct keys and attributes of a dimension; ``user_city`` is its column ``user_city`` or else ``city``."""
    columns = [F.col(a if a in table.columns else a.removeprefix(prefix)).alias(a) for a in attributes]
    return table.select(F.col(key).alias(f"_{key}"), *columns, *[F.col(m).alias(f"_{m}") for m in more]).distinct()


def _cells(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Sums from which all measures follow, by month, user and company."""
    keys = ["month", "user_id", "business_id"]
    rows = current_payments(payments, ["ts", "user_id", "business_id", "amount", "declined", "product_ids"]).withColumn("month", month_start("ts"))
    amount = F.col("amount")
    paid = rows.groupBy(*keys).agg(
        F.sum(amount).alias("sum"), F.count(amount).alias("n"), F.sum(amount * amount).alias("squares"),
        F.count_if(is_true("declined")).alias("declined"),
    )
    bought = rows.select(*keys, F.explode(product_id_list("product_ids")).alias("product_id")).distinct()
    prices = clean_product_catalog(products).select("product_id", "price")
    dearest = bought.join(prices, "product_id").groupBy(*keys).agg(F.max("price").alias("price"))
    stacked = paid.unionByName(dearest, allowMissingColumns=True)
    return stacked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("sum", "n", "squares", "declined")], F.max("price").alias("price"))


def star_measures(
    payments: DataFrame, companies: DataFrame, cardholders: DataFrame, products: DataFrame,
    attributes: Sequence[str] = DEFAULT_ATTRIBUTES, usd_rate: Decimal = DEFAULT_USD_RATE,
) -> DataFrame:
    """Six measures for every subset of ``attributes``.

    An attribute is ``month``, or a column of the cardholders or companies with
    the prefix ``user_`` or ``company_``. A payment whose user or company has
    several values belongs to each of them, but counts once in a row. Payments
    are reduced to one row per month, user and company before any join, and all
    levels start from that stored table.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    cells = _cells(payments, products).checkpoint()

    def level(chosen: Sequence[str]) -> DataFrame:
        of_user = [a for a in chosen if a.startswith("user_")]
        of_company = [a for a in chosen if a.startswith("company_")]
        rows = cells
        if of_user:
            rows = rows.join(_dimension(cardholders, "user_id", "user_", of_user), F.col("user_id") == F.col("_user_id"), "left")
        same_company = F.col("business_id") == F.col("_company_id")
        names = _dimension(companies, "company_id", "company_", of_company, "company_name")
        named = rows.select(*[a for a in chosen if a not in of_company], "business_id").distinct().join(names, same_company)
        named = named.select(*chosen, F.col("_company_name").alias("name")).distinct()
        if of_company:
            rows = rows.join(_dimension(companies, "company_id", "company_", of_company), same_company, "left")
        stacked = rows.select(*chosen, "sum", "n", "squares", "declined", "price").unionByName(named, allowMissingColumns=True)
        total, n = F.sum("sum").cast("decimal(20,2)"), F.sum("n")
        # Exact until the last step, so that equal amounts deviate by 0.
        spread = F.sum("squares").cast("decimal(24,4)") * n.cast("decimal(13,0)") - total * total
        mean = F.try_divide(total.cast("double"), n)
        return stacked.groupBy(*chosen).agg(
            mean.alias("avg_amount"), F.try_divide((total * F.lit(usd_rate)).cast("double"), n).alias("avg_amount_usd"),
            F.coalesce(F.sum("declined"), F.lit(0)).alias("n_declined"), F.count_distinct("name").alias("n_companies"),
            F.try_divide(F.sqrt(spread.cast("double")), n).alias("stddev_amount"), F.max("price").alias("max_price"),
        ).select(
            F.lit(",".join(chosen) or "total").alias("level"),
            *[F.col(a) if a in chosen else F.lit(None).cast("date" if a == "month" else "string").alias(a) for a in attributes],
            "avg_amount", "avg_amount_usd", "n_declined", "n_companies", "stddev_amount", "max_price",
        )

    subsets = [c for size in range(len(attributes) + 1) for c in combinations(attributes, size)]
    return reduce(DataFrame.unionByName, map(level, subsets))


def _level_sql(chosen: Sequence[str]) -> str:
    keys = ", ".join(chosen)
    values = ", ".join(a if a in chosen else f"NULL AS {a}" for a in DEFAULT_ATTRIBUTES)
    once = f"SELECT DISTINCT {keys + ', ' if keys else ''}transaction_id, amount, declined FROM wide"
    group = f"GROUP BY {keys}" if keys else ""
    same = " AND ".join(f"m.{a} IS NOT DISTINCT FROM w.{a}" for a in chosen) or "TRUE"
    return f"""
SELECT '{",".join(chosen) or "total"}' AS level, {", ".join("m." + v if v in chosen else v for v in values.split(", "))},
       m.mean, m.mean * 1.08, m.n_declined, w.n_companies, m.deviation, w.max_price
FROM (SELECT {keys + ", " if keys else ""}AVG(amount)::DOUBLE AS mean, COUNT(*) FILTER (WHERE declined) AS n_declined,
             stddev_pop(amount) AS deviation FROM ({once}) {group}) m
JOIN (SELECT {keys + ", " if keys else ""}COUNT(DISTINCT company_name) AS n_companies, MAX(price) AS max_price FROM wide {group}) w ON {same}"""


STAR_MEASURES_SQL = f"""
WITH {BRIDGE_SQL},
dearest AS (
    SELECT transaction_id, MAX(c.price) AS price FROM bridge b JOIN clean_products c ON c.product_id = b.product_id GROUP BY 1),
wide AS (
    SELECT p.transaction_id, p.amount, p.declined, CAST(date_trunc('month', p.ts) AS DATE) AS month,
           h.country AS user_country, c.country AS company_country, c.company_name, d.price
    FROM current_payments p LEFT JOIN cardholders h ON h.user_id = p.user_id
    LEFT JOIN companies c ON c.company_id = p.business_id LEFT JOIN dearest d ON d.transaction_id = p.transaction_id)
""" + " UNION ALL ".join(_level_sql(c) for size in range(4) for c in combinations(DEFAULT_ATTRIBUTES, size))


def ticket_by_currency(payments: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Monthly revenue and average ticket in each currency, at the rate of each payment's day.

    A day without a rate takes the latest one before it. Payments are summed per
    day first, so only days meet the rates.
    """
    rows = current_payments(payments, ["ts", "amount"]).filter(F.col("ts").isNotNull())
    per_day = rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n"), F.count("*").alias("_rows")
    )
    last = per_day.agg(F.max("day")).scalar()
    rates = exchange_rates.filter(F.col("rate").isNotNull() & F.col("day").isNotNull()).groupBy("currency", "day").agg(
        F.max(F.struct("rate_id", "rate"))["rate"].alias("rate")
    )
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("currency").orderBy("day")), 1), F.greatest("day", last))
    daily = rates.withColumn("_until", until).select("currency", "rate", F.explode(F.sequence("day", "_until")).alias("day"))
    revenue = F.coalesce(F.sum(F.col("_sum") * F.col("rate")).cast("double"), F.lit(0.0))
    return per_day.join(daily, "day").groupBy(F.trunc("day", "month").alias("month"), "currency").agg(
        revenue.alias("revenue"), F.try_divide(revenue, F.sum("_n")).alias("avg_amount"), F.sum("_rows").alias("n_transactions")
    )


TICKET_BY_CURRENCY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
rates AS (
    SELECT currency, day, rate FROM exchange_rates WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, day ORDER BY rate_id DESC) = 1),
valid AS (SELECT *, lead(day) OVER (PARTITION BY currency ORDER BY day) AS next_day FROM rates)
SELECT CAST(date_trunc('month', p.ts) AS DATE) AS month, r.currency,
       COALESCE(SUM(p.amount::DOUBLE * r.rate::DOUBLE), 0) AS revenue,
       SUM(p.amount::DOUBLE * r.rate::DOUBLE) / COUNT(p.amount) AS avg_amount, COUNT(*) AS n_transactions
FROM current_payments p JOIN valid r ON p.ts::DATE >= r.day AND (r.next_day IS NULL OR p.ts::DATE < r.next_day)
GROUP BY 1, 2
"""
