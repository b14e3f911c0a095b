"""Forecasts of revenue from the payments known on a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.columns import month_start
from paystar.operators.current import current_payments

#: Months before the forecast that it is learned from.
HISTORY_MONTHS = 12

#: Standard deviations on each side of the mean that hold 80% of a normal distribution.
SPREAD_80 = 1.2816


def revenue_forecast(
    payments: DataFrame, companies: DataFrame, cutoff: dt.date = dt.date(2023, 10, 1), n_months: int = 3
) -> DataFrame:
    """Expected revenue of each company country in the ``n_months`` from ``cutoff`` on, with an 80% range.

    ``payments`` are delivered rows; only those received before ``cutoff`` are used. A
    country's mean monthly revenue of the year before is moved along the trend of all
    countries together, since one country's own trend is mostly chance. The range comes
    from how much the country's months differ. Months before a country's first payment
    don't count, later ones without payments count as 0.
    """
    if cutoff.day != 1 or n_months < 1:
        raise ValueError("cutoff must be the first day of a month, and n_months at least 1")
    start = F.lit(cutoff)
    moment = start.cast("timestamp_ntz")
    known = current_payments(payments.filter(F.col("received_at") < moment), ["business_id", "ts", "amount"]).filter(F.col("ts") < moment)
    per_company = known.groupBy(month_start("ts").alias("month"), "business_id").agg(F.sum("amount").alias("amount"))
    firms = companies.select(F.col("company_id").alias("business_id"), "country")
    ago = F.round(F.months_between(start, "month")).cast("int")  # 1 is the month before the cutoff
    monthly = per_company.join(firms, "business_id").groupBy("country", ago.alias("ago")).agg(
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue")
    )
    recent = F.when(F.col("ago") <= HISTORY_MONTHS, F.col("revenue")).otherwise(0.0)
    n = F.least(F.max("ago"), F.lit(HISTORY_MONTHS))
    levels = monthly.groupBy("country").agg(n.alias("n"), (F.sum(recent) / n).alias("mean"), F.sum(recent * recent).alias("squares"))
    variance = F.greatest(F.col("squares") - F.col("n") * F.col("mean") * F.col("mean"), F.lit(0.0)) / F.greatest(F.col("n") - 1, F.lit(1))

    overall = monthly.filter(F.col("ago") <= HISTORY_MONTHS).groupBy("ago").agg(F.sum("revenue").alias("revenue"))
    trend = overall.agg(
        F.coalesce(F.try_divide(F.regr_slope("revenue", -F.col("ago")), F.avg("revenue")), F.lit(0.0)).alias("growth"),
        F.avg("ago").alias("mean_ago"),
    )
    months = F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))).alias("ahead")
    growth = trend.select("growth", "mean_ago", months).select(
        "ahead", F.greatest(1 + F.col("growth") * (F.col("ahead") + F.coalesce("mean_ago", F.lit(0.0))), F.lit(0.0)).alias("factor")
    )
    forecast = F.col("mean") * F.col("factor")
    margin = SPREAD_80 * F.sqrt(variance * (1 + 1 / F.col("n")))
    return (
        levels.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))))
        .join(F.broadcast(growth), "ahead")  # one row per forecast month
        .select(
            F.add_months(start, F.col("ahead")).alias("month"),
            "country",
            forecast.alias("revenue"),
            F.least(forecast, F.greatest(forecast - margin, F.lit(0.0))).alias("revenue_low"),
            (forecast + margin).alias("revenue_high"),
        )
    )
