"""Reports that start an investigation: people registered twice, changed decline rates, cards and merchants near fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import is_true
from paystar.operators.cards import card_owner_mismatches, card_status
from paystar.operators.current import CURRENT_PAYMENTS_SQL, current_payments
from paystar.operators.graph import visiting_shares
from paystar.operators.sequences import impossible_travel_payments
from paystar.operators.users import users_sharing_cards

#: Details of which two registrations of one person share at least one.
SHARED_DETAILS = ("birth_date", "email", "phone")


def _plain(name: str) -> Column:
    """A value in lower case without white space at its ends; NULL if nothing is left."""
    text = F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+\z", "")
    return F.when(text != "", text)


def _sharing_a_part(rows: DataFrame, k: int) -> DataFrame:
    """Pairs of ``rows`` (``user_id``, ``full``, ``d``, ``size``) with one detail that hold a part of their names in common.

    A name is cut into ``k`` + 1 parts. Another name within ``k`` edits holds one of them
    unchanged, at most ``k`` places away, so no such pair is missed.
    """
    parts = k + 1
    bounds = f"CAST(i * l div {parts} AS INT) AS first", f"CAST((i + 1) * l div {parts} - i * l div {parts} AS INT) AS length"
    cut = rows.select("*", F.expr(f"explode(sequence(0, {k})) AS i"), F.col("size").alias("l")).selectExpr("*", *bounds)
    own = cut.selectExpr("user_id AS user_a", "full AS full_a", "d", "l", "i", "substring(full, first + 1, length) AS part")
    near = rows.select("*", F.expr(f"explode(sequence(greatest(1, size - {k}), size + {k})) AS l")).select("*", F.expr(f"explode(sequence(0, {k})) AS i"))
    near = near.selectExpr("*", *bounds).selectExpr("*", f"explode(sequence(first - {k}, first + {k})) AS at").filter("at >= 0 AND at + length <= size")
    near = near.selectExpr("user_id AS user_b", "full AS full_b", "d", "l", "i", "substring(full, at + 1, length) AS part").distinct()
    # Spark estimates the parts by the size of the names, and would send these many times more rows to every executor.
    return own.join(near.hint("merge"), ["d", "l", "i", "part"]).select("user_a", "full_a", "user_b", "full_b")


def duplicate_cardholders(cardholders: DataFrame, max_edits: int = 2, few: int = 256) -> DataFrame:
    """Pairs of user ids with a common birth date, email or phone and full names at most ``max_edits`` apart.

    Up to ``few`` rows that share a detail are all compared with each other. Of more
    rows, only those are compared whose names also have a part in common.
    """
    details = F.explode(F.array(*[F.struct(F.lit(d).alias("kind"), _plain(d).alias("value")) for d in SHARED_DETAILS]))
    rows = cardholders.select("user_id", F.concat(_plain("name"), F.lit(" "), _plain("surname")).alias("full"), details.alias("d"))
    rows = rows.filter("full IS NOT NULL AND d.value IS NOT NULL").distinct().withColumn("size", F.length("full"))
    shared = rows.join(rows.groupBy("d").agg(F.count("*").alias("n")).filter("n > 1"), "d")
    a, b = (shared.filter(F.col("n") <= few).selectExpr(f"user_id AS user_{x}", f"full AS full_{x}", "d") for x in "ab")
    met = a.join(b, "d").drop("d").unionByName(_sharing_a_part(shared.filter(F.col("n") > few), max_edits))
    edits = met.filter("user_a < user_b").withColumn("edits", F.levenshtein("full_a", "full_b", max_edits))
    return edits.filter("edits >= 0").groupBy("user_a", "user_b").agg(F.min("edits").alias("n_edits"))


DUPLICATE_CARDHOLDERS_SQL = r"""
WITH plain AS (
    SELECT user_id, {name} AS name, {surname} AS surname, {birth_date} AS birth_date, {email} AS email, {phone} AS phone FROM cardholders),
named AS (SELECT *, name || ' ' || surname AS full_name FROM plain WHERE name <> '' AND surname <> ''),
details AS (
    SELECT user_id, full_name, 'b' || birth_date AS detail FROM named WHERE birth_date <> ''
    UNION SELECT user_id, full_name, 'e' || email FROM named WHERE email <> ''
    UNION SELECT user_id, full_name, 'p' || phone FROM named WHERE phone <> '')
SELECT a.user_id AS user_a, b.user_id AS user_b, MIN(levenshtein(a.full_name, b.full_name))::INT AS n_edits
FROM details a JOIN details b ON a.detail = b.detail AND a.user_id < b.user_id
WHERE levenshtein(a.full_name, b.full_name) <= 2 GROUP BY 1, 2
""".format(**{c: rf"regexp_replace(lower({c}), '^\s+|\s+$', '', 'g')" for c in ("name", "surname", "birth_date", "email", "phone")})


def _likelihood(n: Column, declined: Column) -> Column:
    """Log-likelihood of ``declined`` out of ``n`` flags at their own rate."""
    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x / n)).otherwise(0.0)

    return part(declined) + part(n - declined)


def merchant_decline_shifts(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """The month from which each merchant's decline rate has differed most clearly from before.

    ``gain`` says how much better two rates explain the declines than one. Payments are
    summed up by month first, so a merchant has one row a month to search through.
    """
    flagged = current_payments(payments, ["business_id", "ts", "declined"]).filter("ts IS NOT NULL AND declined IS NOT NULL")
    months = flagged.groupBy(F.col("business_id").alias("company_id"), F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count("*").cast("double").alias("n"), F.count_if(is_true("declined")).cast("double").alias("d"))
    months = months.join(companies.select("company_id").distinct(), "company_id", "left_semi")
    every = Window.partitionBy("company_id")
    before = every.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = months.select("company_id", "month", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in "nd" for name, w in (("all", every), ("before", before))])
    sums = sums.filter("n_before > 0").selectExpr("*", "n_all - n_before AS n_since", "d_all - d_before AS d_since")
    likely = {x: _likelihood(F.col(f"n_{x}"), F.col(f"d_{x}")) for x in ("all", "before", "since")}
    gains = sums.withColumn("gain", likely["before"] + likely["since"] - likely["all"]).withColumn("_best", F.max("gain").over(every))
    row = F.struct("month", (F.col("d_before") / F.col("n_before")).alias("rate_before"), (F.col("d_since") / F.col("n_since")).alias("rate_since"), "gain")
    best = gains.filter("_best > 1e-9 AND gain >= _best - 1e-9").groupBy("company_id").agg(F.min(row).alias("r"))
    return best.select("company_id", "r.*")


MERCHANT_DECLINE_SHIFTS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
months AS (
    SELECT business_id AS company_id, date_trunc('month', ts)::DATE AS month, COUNT(*) AS n, COUNT(*) FILTER (declined) AS d
    FROM current_payments WHERE ts IS NOT NULL AND declined IS NOT NULL AND business_id IN (SELECT company_id FROM companies) GROUP BY 1, 2),
splits AS (
    SELECT b.company_id, b.month, SUM(a.n) FILTER (a.month < b.month) AS n1, SUM(a.d) FILTER (a.month < b.month) AS d1,
           SUM(a.n) FILTER (a.month >= b.month) AS n2, SUM(a.d) FILTER (a.month >= b.month) AS d2
    FROM months a JOIN months b USING (company_id) GROUP BY 1, 2 HAVING n1 > 0),
gains AS (
    SELECT *, {{0}} + {{1}} - ({{2}}) AS gain FROM splits)
SELECT company_id, month, d1 / n1 AS rate_before, d2 / n2 AS rate_since, gain FROM gains g
WHERE gain > 1e-9 AND gain >= (SELECT MAX(gain) FROM gains h WHERE h.company_id = g.company_id) - 1e-9
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY month) = 1
""".format(*[
    f"CASE WHEN {d} > 0 THEN {d} * ln({d} / {n}) ELSE 0 END + CASE WHEN {n} > {d} THEN ({n} - {d}) * ln(({n} - {d}) / {n}) ELSE 0 END"
    for n, d in (("n1", "d1"), ("n2", "d2"), ("(n1 + n2)", "(d1 + d2)"))
])


def card_risk_scores(payments: DataFrame) -> DataFrame:
    """How closely payments tie each card and company to inactive cards.

    The score is the share of time that a walker along payments spends at a place if they
    start at a random inactive card, and start again with probability 0.15 at each step.
    Payments are counted per card and company first, so a busy pair is one row.
    """
    placed = current_payments(payments, ["card_id", "business_id"]).filter("card_id IS NOT NULL AND business_id IS NOT NULL")
    edges = placed.groupBy(F.col("card_id").alias("left"), F.col("business_id").alias("right")).agg(F.count("*").alias("n"))
    inactive = card_status(payments).filter("status = 'inactive'").select(F.col("card_id").alias("left"))
    cards, companies = visiting_shares(edges, inactive)
    scores = cards.select(F.lit("card").alias("kind"), F.col("left").alias("id"), "score").unionByName(
        companies.select(F.lit("company").alias("kind"), F.col("right").alias("id"), "score"))
    total = scores.agg(F.sum("score")).first()[0]
    return scores if total else scores.limit(0)


def flagged_payments(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Payments with a warning sign: ``transaction_id``, ``card_id`` and ``sign``; one row for each sign."""
    travel = impossible_travel_payments(payments).select("transaction_id", "card_id", F.lit("impossible_travel").alias("sign"))
    return travel.unionByName(card_owner_mismatches(payments, cards).select("transaction_id", "card_id", F.lit("owner_mismatch").alias("sign")))


def fraud_review(payments: DataFrame, cards: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row of evidence for each card that is inactive or has a payment in ``flagged``.

    Payments and signs are summed up per card before they meet, so that a busy card is one row.
    """
    signs = flagged.groupBy("card_id").agg(*[F.count_if(F.col("sign") == s).alias(f"_{s}") for s in ("impossible_travel", "owner_mismatch")])
    status = card_status(payments)
    listed = status.join(signs, "card_id", "left").filter("status = 'inactive' OR _impossible_travel + _owner_mismatch > 0")
    used = current_payments(payments, ["card_id", "user_id", "amount", "declined"]).filter("card_id IS NOT NULL")
    totals = used.groupBy("card_id").agg(
        F.count("*").alias("n_transactions"), F.count_if(is_true("declined")).alias("n_declined"),
        F.coalesce(F.sum(F.when(is_true("declined"), F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("declined_amount"),
        F.min("user_id").alias("_payer"))  # all users of a card are in one group
    groups, members = users_sharing_cards(payments)
    linked = members.join(groups.select("group_id", "n_users"), "group_id").select(F.col("user_id").alias("_payer"), "n_users")
    owners = cards.select("card_id", "user_id")
    counts = {"n_impossible_travel": "_impossible_travel", "n_owner_mismatches": "_owner_mismatch", "n_linked_users": "n_users"}
    return listed.join(totals, "card_id").join(linked, "_payer", "left").join(owners, "card_id", "left").select(
        "card_id", "user_id", "status", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in counts.items()],
        "n_transactions", "n_declined", "declined_amount")
