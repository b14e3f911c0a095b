"""Card reports: payment ranking, active/inactive status, owners and IBANs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import expiry_date, is_true, seconds_between
from paystar.operators.current import CURRENT_PAYMENTS_SQL, current_payments

# Width in seconds of the time slices that share out a card's payments among tasks.
SLICE_SECONDS = 3600
# Slice of payments without a time; it sorts after every real slice when ordering newest first.
_NO_TIME = -(2**62)
# Payments of a card whose history is followed by one task.
HISTORY_CHUNK = 100_000


def _newest_first() -> list[Column]:
    return [F.col("ts").desc_nulls_last(), F.col("transaction_id").desc()]


def _time_slice(width: int = SLICE_SECONDS) -> Column:
    return F.floor(_epoch_seconds(F.col("ts")) / width).cast("long")


def number_newest_first(rows: DataFrame, key: str = "card_id") -> DataFrame:
    """Number each key's rows 1, 2, 3 ... by ``ts`` descending (NULL last), then id descending.

    A plain window would give all rows of one key to one task. Here every key
    is cut into slices of time, and its rows without a time into slices by the
    first characters of their id. Each slice is numbered by itself, and starts
    after the row count of the newer ones, taken from a small table of counts.
    """
    sliced = rows.withColumn("_slice", F.coalesce(_time_slice(), F.lit(_NO_TIME))).withColumn(
        "_prefix", F.when(F.col("ts").isNull(), F.coalesce(F.substring("transaction_id", 1, 2), F.lit(""))).otherwise("")
    )
    sizes = sliced.groupBy(key, "_slice", "_prefix").agg(F.count("*").alias("_size"))
    newer = (
        Window.partitionBy(key).orderBy(F.col("_slice").desc(), F.col("_prefix").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(key, "_slice", "_prefix", F.coalesce(F.sum("_size").over(newer), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_slice", "_prefix").orderBy(*_newest_first())
    return (
        sliced.join(offsets, [key, "_slice", "_prefix"])
        .withColumn("rn", (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_slice", "_prefix", "_offset")
    )


def ranked_card_payments(payments: DataFrame) -> DataFrame:
    """Each card's current payments numbered from newest to oldest."""
    rows = current_payments(payments, ["card_id", "ts", "declined"]).filter(F.col("card_id").isNotNull())
    return number_newest_first(rows).select("card_id", "transaction_id", "declined", "rn")


RANKED_CARD_PAYMENTS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT card_id, transaction_id, declined,
       CAST(row_number() OVER (PARTITION BY card_id ORDER BY ts DESC NULLS LAST, transaction_id DESC) AS INTEGER) AS rn
FROM current_payments WHERE card_id IS NOT NULL
"""


def card_status(payments: DataFrame, last_n: int = 3) -> DataFrame:
    """'inactive' when a card's ``last_n`` newest attempts were all declined, else 'active'.

    Only the newest ``last_n`` rows per card are kept; Spark applies that
    limit inside each map task before the shuffle, so a card with a large
    share of all payments sends at most ``last_n`` rows per task.
    """
    rows = current_payments(payments, ["card_id", "ts", "declined"]).filter(F.col("card_id").isNotNull())
    newest = Window.partitionBy("card_id").orderBy(*_newest_first())
    top = rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= last_n)
    return top.groupBy("card_id").agg(
        F.when(
            (F.count("*") >= last_n) & (F.count_if(is_true("declined")) >= last_n), F.lit("inactive")
        )
        .otherwise(F.lit("active"))
        .alias("status")
    )


CARD_STATUS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
ranked AS (
    SELECT card_id, declined,
           row_number() OVER (PARTITION BY card_id ORDER BY ts DESC NULLS LAST, transaction_id DESC) AS rn
    FROM current_payments WHERE card_id IS NOT NULL)
SELECT card_id,
       CASE WHEN COUNT(*) FILTER (WHERE rn <= 3) >= 3
             AND COUNT(*) FILTER (WHERE rn <= 3 AND declined) >= 3 THEN 'inactive' ELSE 'active' END AS status
FROM ranked GROUP BY card_id
"""


def card_status_history(payments: DataFrame) -> DataFrame:
    """Each card's periods of one status, oldest first.

    After each payment a card is 'inactive' if that payment and the two before it
    were declined. Payments are numbered in slices, and a card's numbers are cut
    into chunks that each see the three payments before them. Only payments that
    change the status are then brought together by card.
    """
    rows = current_payments(payments, ["card_id", "ts", "declined"]).filter(F.col("card_id").isNotNull())
    chunk = F.floor((F.col("rn") - 1) / HISTORY_CHUNK)
    numbered = number_newest_first(rows).select(
        "card_id", "ts", "rn", is_true("declined").alias("_d"), chunk.alias("_chunk"), F.lit(False).alias("_before")
    )
    before = numbered.filter((F.col("_chunk") > 0) & ((F.col("rn") - 1) % HISTORY_CHUNK < 3))
    numbered = numbered.unionByName(before.withColumns({"_chunk": F.col("_chunk") - 1, "_before": F.lit(True)}))
    oldest_first = Window.partitionBy("card_id", "_chunk").orderBy(F.col("rn").desc())
    d1, d2, d3 = (F.lag("_d", n, False).over(oldest_first) for n in (1, 2, 3))
    judged = numbered.select(
        "card_id", "ts", "rn", "_before", F.lag("rn").over(oldest_first).isNull().alias("_first"),
        (F.col("_d") & d1 & d2).alias("_inactive"), (d1 & d2 & d3).alias("_was_inactive"),
    )
    changes = judged.filter(~F.col("_before") & (F.col("_first") | (F.col("_inactive") != F.col("_was_inactive"))))
    by_card = Window.partitionBy("card_id").orderBy(F.col("rn").desc())
    return changes.select(
        "card_id",
        F.row_number().over(by_card).alias("period"),
        F.when(F.col("_inactive"), "inactive").otherwise("active").alias("status"),
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(by_card).alias("valid_to"),
        (F.col("rn") - F.lead("rn", 1, 0).over(by_card)).cast("long").alias("n_payments"),
    )


CARD_STATUS_HISTORY_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
flags AS (
    SELECT card_id, ts, transaction_id, COALESCE(declined, FALSE) AS d,
           row_number() OVER w AS n
    FROM current_payments WHERE card_id IS NOT NULL
    WINDOW w AS (PARTITION BY card_id ORDER BY ts NULLS FIRST, transaction_id)),
judged AS (
    SELECT *, d AND COALESCE(lag(d, 1) OVER w, FALSE) AND COALESCE(lag(d, 2) OVER w, FALSE) AS inactive
    FROM flags WINDOW w AS (PARTITION BY card_id ORDER BY n)),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY card_id, inactive ORDER BY n) AS run FROM judged),
periods AS (
    SELECT card_id, inactive, MIN(n) AS first_n, arg_min(struct_pack(t := ts), n).t AS valid_from, COUNT(*) AS n_payments
    FROM runs GROUP BY card_id, inactive, run)
SELECT card_id, CAST(row_number() OVER w AS INTEGER) AS period,
       CASE WHEN inactive THEN 'inactive' ELSE 'active' END AS status,
       valid_from, lead(valid_from) OVER w AS valid_to, n_payments
FROM periods WINDOW w AS (PARTITION BY card_id ORDER BY first_n)
"""


def card_status_counts(status: DataFrame) -> DataFrame:
    """Number of distinct cards per status."""
    return status.groupBy("status").agg(F.count_distinct("card_id").alias("n_cards"))


CARD_STATUS_COUNTS_SQL = f"""
WITH s AS ({CARD_STATUS_SQL})
SELECT status, COUNT(DISTINCT card_id) AS n_cards FROM s GROUP BY status
"""


def card_owner_mismatches(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Current payments whose user differs from the registered owner of the card."""
    rows = current_payments(payments, ["card_id", "user_id"])
    owners = cards.select("card_id", F.col("user_id").alias("card_user_id"))
    return (
        rows.join(owners, "card_id")
        .filter(F.col("user_id").isNotNull() & F.col("card_user_id").isNotNull())
        .filter(F.col("user_id") != F.col("card_user_id"))
        .select("transaction_id", "card_id", F.col("user_id").alias("payment_user_id"), "card_user_id")
    )


CARD_OWNER_MISMATCHES_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT p.transaction_id, p.card_id, p.user_id AS payment_user_id, k.user_id AS card_user_id
FROM current_payments p JOIN cards k ON k.card_id = p.card_id
WHERE p.user_id IS NOT NULL AND k.user_id IS NOT NULL AND p.user_id <> k.user_id
"""


def card_countries(cards: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Distinct (card_id, user_country) pairs through the card's owner."""
    owners = cardholders.select("user_id", F.col("country").alias("user_country")).distinct()
    return cards.select("card_id", "user_id").join(owners, "user_id").select("card_id", "user_country").distinct()


def inactive_cards_by_user_country(payments: DataFrame, cards: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Active and inactive cards per cardholder country; no known owner means NULL."""
    status = card_status(payments)
    return (
        status.join(card_countries(cards, cardholders), "card_id", "left")
        .groupBy("user_country")
        .agg(
            F.count_if(F.col("status") == "active").alias("n_active"),
            F.count_if(F.col("status") == "inactive").alias("n_inactive"),
        )
        .withColumn("inactive_share", F.col("n_inactive") / (F.col("n_active") + F.col("n_inactive")))
    )


INACTIVE_CARDS_BY_USER_COUNTRY_SQL = f"""
WITH s AS ({CARD_STATUS_SQL}),
cc AS (SELECT DISTINCT k.card_id, h.country AS user_country
       FROM cards k JOIN (SELECT DISTINCT user_id, country FROM cardholders) h ON h.user_id = k.user_id)
SELECT cc.user_country,
       COUNT(*) FILTER (WHERE status = 'active') AS n_active,
       COUNT(*) FILTER (WHERE status = 'inactive') AS n_inactive,
       (COUNT(*) FILTER (WHERE status = 'inactive'))::DOUBLE / COUNT(*) AS inactive_share
FROM s LEFT JOIN cc ON cc.card_id = s.card_id GROUP BY cc.user_country
"""


def average_amount_by_iban(payments: DataFrame, companies: DataFrame, cards: DataFrame, company_name: str) -> DataFrame:
    """For the companies with this name, the mean amount per card IBAN, to the cent.

    Payments are summed per card before the join, then per IBAN.
    """
    ids = companies.filter(F.col("company_name") == F.lit(company_name)).select(
        F.col("company_id").alias("business_id")
    )
    rows = current_payments(payments, ["business_id", "card_id", "amount"]).join(ids, "business_id", "left_semi")
    per_card = rows.groupBy("card_id").agg(F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    per_iban = (
        per_card.join(cards.select("card_id", "iban"), "card_id")
        .groupBy("iban")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    )
    cents = (F.col("_sum") * 100).cast("long")
    half_up = F.expr("(abs(_c) * 2 + _n) div (_n * 2)")
    return (
        per_iban.withColumn("_c", cents)
        .select(
            "iban",
            F.when(F.col("_n") > 0, (F.signum("_c").cast("long") * half_up).cast("decimal(20,0)") / 100)
            .cast("decimal(14,2)")
            .alias("avg_amount"),
        )
    )


def average_amount_by_iban_sql(company_name: str) -> str:
    name = company_name.replace("'", "''")
    return f"""
WITH {CURRENT_PAYMENTS_SQL},
agg AS (
    SELECT k.iban, SUM(p.amount * 100)::BIGINT AS c, COUNT(p.amount) AS n
    FROM current_payments p JOIN cards k ON k.card_id = p.card_id
    WHERE p.business_id IN (SELECT company_id FROM companies WHERE company_name = '{name}')
    GROUP BY k.iban)
SELECT iban, CASE WHEN n > 0 THEN CAST(sign(c) * ((abs(c) * 2 + n) // (2 * n)) AS DECIMAL(20,0)) / 100 END
       ::DECIMAL(14,2) AS avg_amount
FROM agg
"""


def _epoch_seconds(ts: Column) -> Column:
    return F.floor(seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)).cast("long")


def payment_velocity_alerts(payments: DataFrame, window_minutes: int = 10, more_than: int = 2) -> DataFrame:
    """Current payments preceded by many attempts on the same card within a short window.

    For each current payment with a card and a time, ``n_attempts`` counts
    the card's current payments with ``ts`` in ``[ts - window, ts]`` (the
    payment itself included) and ``n_declined`` the declined ones among
    them; payments with ``n_attempts > more_than`` are listed.

    Every card is cut into time slices of at least an hour. Rows in the last
    ``window`` of a slice are copied into the next slice as context, so every
    window is complete while each task holds whole slices only.
    """
    window = int(window_minutes) * 60
    width = max(SLICE_SECONDS, window)
    rows = (
        current_payments(payments, ["card_id", "ts", "declined"])
        .filter(F.col("card_id").isNotNull() & F.col("ts").isNotNull())
        .withColumns({"_t": _epoch_seconds(F.col("ts")), "_slice": _time_slice(width), "_ctx": F.lit(False)})
    )
    context = rows.filter((F.col("_slice") + 1) * width - F.col("_t") <= window).withColumns(
        {"_slice": F.col("_slice") + 1, "_ctx": F.lit(True)}
    )
    frame = Window.partitionBy("card_id", "_slice").orderBy("_t").rangeBetween(-window, 0)
    counted = rows.unionByName(context).select(
        "card_id", "transaction_id", "ts", "_ctx",
        F.count("*").over(frame).alias("n_attempts"),
        F.count_if(is_true("declined")).over(frame).alias("n_declined"),
    )
    return counted.filter(~F.col("_ctx") & (F.col("n_attempts") > more_than)).select(
        "card_id", "transaction_id", "ts", "n_attempts", "n_declined"
    )


def payment_velocity_sql(window_minutes: int = 10, more_than: int = 2) -> str:
    return f"""
WITH {CURRENT_PAYMENTS_SQL},
w AS (
    SELECT card_id, transaction_id, ts,
           COUNT(*) OVER win AS n_attempts,
           COUNT(*) FILTER (WHERE declined) OVER win AS n_declined
    FROM current_payments WHERE card_id IS NOT NULL AND ts IS NOT NULL
    WINDOW win AS (PARTITION BY card_id ORDER BY ts RANGE BETWEEN INTERVAL {int(window_minutes)} MINUTES PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE n_attempts > {int(more_than)}
"""


PAYMENT_VELOCITY_ALERTS_SQL = payment_velocity_sql()


def expiring_cards_by_month(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards per expiry month, and how many of them have at least one current payment.

    Expiry dates are read as in the expiry migration (``MM/DD/YY``, 70-99 in
    the 1900s); cards whose date is missing or unreadable are left out. Used
    cards are found from distinct card ids, reduced before the join.
    """
    used = (
        current_payments(payments, ["card_id"])
        .select("card_id")
        .filter(F.col("card_id").isNotNull())
        .distinct()
        .withColumn("_used", F.lit(True))
    )
    dated = cards.select("card_id", F.trunc(expiry_date("expiring_date"), "month").alias("expiry_month"))
    return (
        dated.filter(F.col("expiry_month").isNotNull())
        .join(used, "card_id", "left")
        .groupBy("expiry_month")
        .agg(F.count("*").alias("n_cards"), F.count_if(F.col("_used").isNotNull()).alias("n_used"))
    )


EXPIRING_CARDS_BY_MONTH_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
dated AS (
    SELECT card_id,
           CASE WHEN regexp_full_match(expiring_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}')
                THEN TRY_CAST(
                     CAST(CASE WHEN CAST(substr(expiring_date, 7, 2) AS INTEGER) >= 70
                               THEN 1900 ELSE 2000 END + CAST(substr(expiring_date, 7, 2) AS INTEGER) AS VARCHAR)
                     || '-' || substr(expiring_date, 1, 2) || '-' || substr(expiring_date, 4, 2) AS DATE) END AS d
    FROM cards),
used AS (SELECT DISTINCT card_id FROM current_payments WHERE card_id IS NOT NULL)
SELECT CAST(date_trunc('month', d) AS DATE) AS expiry_month, COUNT(*) AS n_cards,
       COUNT(*) FILTER (WHERE dated.card_id IN (SELECT card_id FROM used)) AS n_used
FROM dated WHERE d IS NOT NULL GROUP BY 1
"""
