"""Sales reports over current payments: approved sales, best days, bands."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.columns import is_false
from paystar.operators.current import CURRENT_PAYMENTS_SQL, PAYMENT_COLUMNS, current_payments, current_payments_matching

# The days the exploration script inspects for mid-sized payments.
DEFAULT_BAND_DATES = ("2021-04-29", "2021-07-20", "2022-03-13")


def approved_payments(payments: DataFrame) -> DataFrame:
    """Current payments whose declined flag is false (NULL is not approved)."""
    return current_payments(payments).filter(is_false("declined")).select(*PAYMENT_COLUMNS)


APPROVED_PAYMENTS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT * FROM current_payments WHERE declined = false
"""


def top_sales_days(payments: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` calendar days with the highest approved total.

    Ties go to the earlier day; the NULL day, if any, sorts last. Days
    whose payments carry no amount are skipped. Spark plans the final
    ordering as a distributed top-k, not a full sort.
    """
    daily = (
        current_payments(payments, ["ts", "amount", "declined"])
        .filter(is_false("declined"))
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.sum("amount").alias("total_sales"), F.count("amount").alias("_n"))
        .filter(F.col("_n") > 0)
    )
    return daily.orderBy(F.col("total_sales").desc(), F.col("day").asc_nulls_last()).limit(k).select(
        "day", "total_sales"
    )


TOP_SALES_DAYS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(ts AS DATE) AS day, SUM(amount) AS total_sales
FROM current_payments WHERE declined = false
GROUP BY 1 HAVING COUNT(amount) > 0
ORDER BY total_sales DESC, day ASC NULLS LAST LIMIT 5
"""


def band_payments_on_dates(
    payments: DataFrame,
    companies: DataFrame,
    dates: Sequence[str | dt.date] = DEFAULT_BAND_DATES,
    low: float = 100,
    high: float = 200,
) -> DataFrame:
    """Payments with amounts in ``[low, high]`` on the given days, largest first.

    Each is listed with its company's name, phone and country. The day and
    band are tested on every delivered row first, with plain ``ts`` bounds
    that reach the Parquet scan, so only matching transactions have their
    versions compared.
    """
    days = sorted(dt.date.fromisoformat(str(d)) for d in dates)
    if not days:
        raise ValueError("dates must not be empty")
    # Bounds as zone-free timestamps, built from text.
    lo_ts = F.lit(f"{days[0].isoformat()} 00:00:00").cast("timestamp_ntz")
    hi_ts = F.lit(f"{(days[-1] + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")

    def keep(df: DataFrame) -> DataFrame:
        return df.filter(
            (F.col("ts") >= lo_ts)
            & (F.col("ts") < hi_ts)
            & F.to_date("ts").isin(days)
            & F.col("amount").between(F.lit(low), F.lit(high))
        )

    rows = current_payments_matching(payments, keep, ["business_id", "ts", "amount"])
    firms = companies.select(F.col("company_id").alias("business_id"), "company_name", "phone", "country")
    return (
        rows.join(firms, "business_id")
        .select("transaction_id", "company_name", "phone", "country", F.to_date("ts").alias("day"), "amount")
        .orderBy(F.col("amount").desc())
    )


BAND_PAYMENTS_ON_DATES_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT p.transaction_id, c.company_name, c.phone, c.country, CAST(p.ts AS DATE) AS day, p.amount
FROM current_payments p JOIN companies c ON c.company_id = p.business_id
WHERE p.amount BETWEEN 100 AND 200
  AND CAST(p.ts AS DATE) IN (DATE '2021-04-29', DATE '2021-07-20', DATE '2022-03-13')
ORDER BY p.amount DESC
"""


def lookup_by_key(df: DataFrame, key: str, value: object, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``key`` equals ``value``, with the chosen columns (default all).

    An equality on a stored column reaches the Parquet scan as a pushed filter.
    """
    rows = df.filter(F.col(key) == F.lit(value))
    return rows.select(*(columns or df.columns))


def lookup_payment_by_id(payments: DataFrame, transaction_id: str) -> DataFrame:
    """Every delivered row of one transaction; the filter reaches the scan."""
    return payments.filter(F.col("transaction_id") == F.lit(transaction_id)).select(*PAYMENT_COLUMNS)


def lookup_payment_sql(transaction_id: str) -> str:
    safe = transaction_id.replace("'", "''")
    return f"SELECT * FROM payments WHERE transaction_id = '{safe}'"
