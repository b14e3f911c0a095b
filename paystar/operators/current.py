"""Current payments: one row per transaction, its latest delivered version.

Payments are delivered more than once: exact re-deliveries, and corrections
that repeat a ``transaction_id`` later with a changed flag or amount. The
current version of a transaction is its row with the latest ``received_at``;
ties go to the greater ``amount``, then to ``declined`` true, NULLs lowest.

The choice is the first row of each ``transaction_id`` ordered by those
columns, descending with NULLs lowest. Spark keeps only that first row
inside each map task before the shuffle (a partial group limit), so
re-deliveries collapse map-side, and again after it. Only the columns a
query asks for travel through the shuffle, and the scan reads only them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAYMENT_COLUMNS = (
    "transaction_id",
    "card_id",
    "business_id",
    "ts",
    "amount",
    "declined",
    "product_ids",
    "user_id",
    "lat",
    "longitude",
    "received_at",
)

# The version order: later arrival, then greater amount, then declined true.
VERSION_ORDER = ("received_at", "amount", "declined")

# Compared next, whatever columns are asked for, so that all reports pick the same row of a tie.
TIE_ORDER = ("ts", "card_id", "business_id", "product_ids", "user_id")


_CURRENT_MARK = "_paystar_one_row_per_transaction"


def as_current(df: DataFrame) -> DataFrame:
    """Declare that ``df`` already holds one current row per transaction.

    Operators given such a DataFrame skip the version merge and its
    shuffle. Jobs that compute several reports store current payments once
    and pass the stored table, marked, to each operator.
    """
    setattr(df, _CURRENT_MARK, True)
    return df


def is_current(df: DataFrame) -> bool:
    return bool(getattr(df, _CURRENT_MARK, False))


def current_payments(payments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every transaction.

    ``columns`` names the payment columns to keep besides ``transaction_id``
    (default: all). The version columns are compared first; the kept
    columns then break any remaining tie, so the result is deterministic.
    A DataFrame marked with :func:`as_current` is only projected.
    """
    wanted = [c for c in (columns or PAYMENT_COLUMNS) if c != "transaction_id"]
    if is_current(payments):
        return payments.select("transaction_id", *wanted)
    payload = [*TIE_ORDER, *(c for c in wanted if c not in (*VERSION_ORDER, *TIE_ORDER))]
    order = [F.col(c).desc_nulls_last() for c in (*VERSION_ORDER, *payload)]
    newest = Window.partitionBy("transaction_id").orderBy(*order)
    ranked = payments.select("transaction_id", *VERSION_ORDER, *payload).withColumn("_v", F.row_number().over(newest))
    return ranked.filter(F.col("_v") == 1).select("transaction_id", *wanted)


def current_payments_matching(
    payments: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current payments for which ``keep`` holds, reading few versions.

    ``keep`` filters rows of payments (by filters or semi-joins). A
    transaction whose current version passes ``keep`` has at least one
    delivered row that passes it, so only those transactions' versions need
    the shuffle that picks the current one. When the matching set is small,
    Spark broadcasts it and the full table is never shuffled.
    """
    cols = list(columns or PAYMENT_COLUMNS)
    if is_current(payments):
        return keep(current_payments(payments, cols))
    candidates = keep(payments).select("transaction_id").distinct()
    versions = payments.join(candidates, "transaction_id", "left_semi")
    return keep(current_payments(versions, cols))


# DuckDB form of the same choice, shared by the SQL checks beside each query.
CURRENT_PAYMENTS_SQL = """
current_payments AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, amount DESC NULLS LAST, declined DESC NULLS LAST,
                 ts DESC NULLS LAST, card_id DESC NULLS LAST, business_id DESC NULLS LAST,
                 product_ids DESC NULLS LAST, user_id DESC NULLS LAST, lat DESC NULLS LAST,
                 longitude DESC NULLS LAST
    ) = 1
)"""
