"""Batch jobs: each reads its inputs, runs operators and writes its tables.

Every job takes an input folder (holding ``<table>.parquet``), an output
folder and its parameters. Outputs are written with ``overwrite`` so that a
rerun after a stop replaces them instead of adding rows; what a job returns
is read back from what it wrote, so callers see the stored result and
lineage stops at the written table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.functions.columns import month_start
from paystar.operators import cards as card_ops
from paystar.operators import companies as company_ops
from paystar.operators import anonymity, corrections, deliveries, integrity, investigations, kpis, products, sales, users
from paystar.operators.current import CURRENT_PAYMENTS_SQL, as_current, current_payments
from paystar.plans.views import publish_view
from paystar.sources import feed_files, sql_dumps
from paystar.tables import Star, read_table


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet, replacing any earlier copy, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], base: str, parallel: int = 8) -> dict[str, DataFrame]:
    """Write independent tables below ``base``, several Spark jobs at a time.

    Small outputs otherwise leave executors idle between jobs; submitting
    the writes from a few threads lets the scheduler overlap them.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_table, df, _path(base, name)) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table with its row count, computed by Spark."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias(label), "n_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def create_tables_if_absent(spark: SparkSession, output_dir: str, schemas: Mapping[str, StructType | str]) -> None:
    """Create empty typed tables at ``output_dir/<name>`` unless they exist."""
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(_path(output_dir, name))


# ------------------------------------------------------------- card status


def card_status_snapshot_job(spark: SparkSession, input_dir: str, output_dir: str, last_n: int = 3) -> DataFrame:
    """Store each used card's status as a snapshot and count cards per status.

    The snapshot is a written table, so later loads of payments do not
    change it. Ranked payments and the live status are published as views.
    """
    payments = read_table(spark, input_dir, "payments")
    publish_view(card_ops.ranked_card_payments(payments), "ranked_card_payments")
    publish_view(card_ops.card_status(payments, last_n), "card_status")
    snapshot = write_table(card_ops.card_status(payments, last_n), _path(output_dir, "card_status"))
    return card_ops.card_status_counts(snapshot)


# ---------------------------------------------------------- card correction


def card_correction_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Cards with typed expiry dates, audited IBAN fixes and no card numbers.

    Also writes the cards whose expiry text could not be read and the fixes
    that name no card.
    """
    cards = read_table(spark, input_dir, "cards")
    fixes = read_table(spark, input_dir, "card_fixes")
    write_table(corrections.unreadable_expiry_dates(cards), _path(output_dir, "unreadable_expiry_dates"))
    write_table(corrections.unknown_card_fixes(cards, fixes), _path(output_dir, "unknown_card_fixes"))
    return write_table(corrections.corrected_cards(cards, fixes), _path(output_dir, "cards"))


def expiry_migration_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Expiry dates of all cards; texts that are no date are written to ``unreadable_expiry_dates``."""
    cards = read_table(spark, input_dir, "cards")
    write_table(corrections.unreadable_expiry_dates(cards), _path(output_dir, "unreadable_expiry_dates"))
    return write_table(corrections.migrate_expiry_dates(cards), _path(output_dir, "expiry_dates"))


def product_catalog_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The typed product catalogue; texts that are no price are written to ``invalid_prices``."""
    catalog = read_table(spark, input_dir, "products")
    write_table(products.invalid_product_prices(catalog), _path(output_dir, "invalid_prices"))
    return write_table(products.clean_product_catalog(catalog), _path(output_dir, "products"))


# --------------------------------------------------------- payment cleanup


def clean_payments(payments: DataFrame, payment_voids: DataFrame) -> DataFrame:
    """Current payments without voided transactions, ``business_id`` named ``company_id``."""
    current = current_payments(payments)
    voided = payment_voids.select("transaction_id").distinct()
    return current.join(voided, "transaction_id", "left_anti").withColumnRenamed("business_id", "company_id")


PAYMENT_CLEANUP_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT * RENAME (business_id AS company_id) FROM current_payments
WHERE transaction_id NOT IN (SELECT transaction_id FROM payment_voids)
"""


def payment_cleanup_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The clean payments table, partitioned by month of ``ts``.

    Void requests that match no payment are written beside it. Spark shares
    out large months among several writers by their size.
    """
    payments = read_table(spark, input_dir, "payments")
    voids = read_table(spark, input_dir, "payment_voids")
    write_table(corrections.unmatched_voids(payments, voids), _path(output_dir, "unmatched_voids"))
    clean = clean_payments(payments, voids).withColumn("ts_month", month_start("ts"))
    stored = write_table(clean.hint("rebalance", "ts_month"), _path(output_dir, "payments"), partition_by=["ts_month"])
    return stored.select(*[c for c in clean.columns if c != "ts_month"])


# ------------------------------------------------------- quarters and users


CLOSING_TYPES = {"closing_revenue": "decimal(20,2)", "closing_n_transactions": "bigint", "closing_n_declined": "bigint"}


def quarter_close_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Revenue and declines of each quarter as known at its close, and as known now.

    Closing figures are stored once a payment has arrived after the close; later
    runs over the same ``output_dir`` report them as stored.
    """
    payments = read_table(spark, input_dir, "payments")
    path = _path(output_dir, "quarter_closings")
    schema = ", ".join(f"{c} {t}" for c, t in {"year": "int", "quarter": "int", **CLOSING_TYPES}.items())
    create_tables_if_absent(spark, output_dir, {"quarter_closings": schema})
    stored = [(r.year, r.quarter) for r in spark.read.parquet(path).select("year", "quarter").collect()]
    figures = write_table(kpis.quarter_states(payments), _path(output_dir, "quarter_states"))
    key = F.struct("year", "quarter")
    new = figures.filter("closed").select("year", "quarter", *CLOSING_TYPES)
    if stored:
        new = new.join(spark.createDataFrame(stored, "year int, quarter int"), ["year", "quarter"], "left_anti")
    new.coalesce(1).write.mode("append").parquet(path)  # a few rows in one file: all are added, or none
    closings = spark.read.parquet(path).select(key.alias("_key"), *[F.col(c).alias(f"_{c}") for c in CLOSING_TYPES])
    known = figures.join(closings, key == F.col("_key"), "full")
    at_close = [F.coalesce(f"_{c}", c).alias(c) for c in CLOSING_TYPES]
    now = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("revenue", "decimal(20,2)"), ("n_transactions", "long"), ("n_declined", "long"))]
    return known.select(F.coalesce("year", "_key.year").alias("year"), F.coalesce("quarter", "_key.quarter").alias("quarter"), *at_close, *now)


def shared_card_groups_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Groups of users linked by shared cards; the group of every such user is written beside them."""
    groups, members = users.users_sharing_cards(read_table(spark, input_dir, "payments"))
    written = write_tables({"shared_card_groups": groups, "shared_card_users": members}, output_dir)
    return written["shared_card_groups"]


def fraud_review_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The cards that fraud checks should look at, with all evidence; the payments behind it are written beside them."""
    cards = read_table(spark, input_dir, "cards")
    payments = stored_current_payments(read_table(spark, input_dir, "payments"), _path(output_dir, "current_payments"))
    flagged = write_table(investigations.flagged_payments(payments, cards), _path(output_dir, "flagged_payments"))
    return write_table(investigations.fraud_review(payments, cards, flagged), _path(output_dir, "review_list"))


def delivery_comparison_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Differences between what CSV files and SQL dumps deliver.

    Writes every compared key, the differences, and how many keys of each table agree.
    """
    compared = write_table(deliveries.compare_deliveries(read_table(spark, input_dir, "feed_lines")), _path(output_dir, "compared_keys"))
    agreeing = compared.groupBy("table_name").agg(F.count_if(F.col("difference").isNull()).alias("n_agreeing"), F.count("*").alias("n_keys"))
    written = write_tables({"differences": compared.filter("difference IS NOT NULL"), "agreement": agreeing}, output_dir)
    return written["differences"]


# ------------------------------------------------------- schema and additions


def with_parent_stubs(payments: DataFrame, parents: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``cards``, ``companies`` and ``cardholders`` with a key-only row for each parent that payments lack."""
    keys = {"cards": ("card_id", "card_id"), "companies": ("business_id", "company_id"), "cardholders": ("user_id", "user_id")}
    return {name: corrections.insert_dimension_stubs(payments, parents[name], *keys[name]) for name in keys}


def schema_migration_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The star under its new schema: ``transaction``, ``credit_card``, ``company`` and ``data_user``.

    Voided payments and sensitive columns are gone, cards are corrected, and every
    payment has its parents, which an audit written beside the tables confirms.
    Publishes the marketing and technical reports as views on the new tables.
    Returns rows and added parents of each table.
    """
    s = Star.load(spark, input_dir)
    voided = s.payment_voids.select("transaction_id").distinct()
    kept = current_payments(s.payments).join(voided, "transaction_id", "left_anti")
    payments = as_current(write_table(kept, _path(output_dir, "transaction")))
    parents = {
        "cards": corrections.corrected_cards(s.cards, s.card_fixes),
        "companies": corrections.drop_columns(s.companies, "website"),
        "cardholders": s.cardholders,
    }
    names = {"cards": "credit_card", "companies": "company", "cardholders": "data_user"}
    stubbed = with_parent_stubs(payments, parents)
    new = write_tables({names[n]: df for n, df in stubbed.items()}, output_dir)
    star = {"payments": payments, **{n: new[names[n]] for n in names}}
    relationships = (("payments", "card_id", "cards", "card_id"), ("payments", "business_id", "companies", "company_id"),
                     ("payments", "user_id", "cardholders", "user_id"))
    write_table(integrity.audit_relationships(star, relationships), _path(output_dir, "reference_audit"))
    publish_view(company_ops.marketing_summary(payments, new["company"]), "marketing_summary")
    publish_view(company_ops.technical_report(payments, new["company"], new["credit_card"], new["data_user"]), "technical_report")
    before = row_counts({names[n]: df for n, df in parents.items()}, "table_name").withColumnRenamed("n_rows", "_before")
    after = row_counts({"transaction": payments, **new}, "table_name")
    stubs = F.coalesce(F.col("n_rows") - F.col("_before"), F.lit(0)).cast("long")
    return after.join(before, "table_name", "left").select("table_name", "n_rows", stubs.alias("n_stubs"))


def delivered_payments_append_job(
    spark: SparkSession, input_dir: str, output_dir: str, received_at: dt.datetime | None = None
) -> DataFrame:
    """Add the payments of delivered files and dumps to the star, with the parents it lacks.

    ``received_at`` is when the delivery arrived (by default now); the added payments carry it.

    Writes the extended ``payments``, ``cards``, ``companies`` and ``cardholders``
    and the refused payments: those without an id, with a known one, or with one
    that an earlier line has. Returns table and key of every added row.
    """
    names = ("payments", "cards", "companies", "cardholders")
    star = {n: read_table(spark, input_dir, n) for n in names}
    feed = read_table(spark, input_dir, "feed_lines")
    lines = feed_files.load_transactions_csv(feed)[0].unionByName(sql_dumps.parse_dump_transactions(feed), allowMissingColumns=True)
    places = feed.select("file_name", "line_no", "line_id").distinct()
    first = Window.partitionBy("transaction_id").orderBy("line_id")
    known = star["payments"].select("transaction_id", F.lit(True).alias("_known")).distinct()
    placed = lines.withColumnRenamed("company_id", "business_id").join(places, ["file_name", "line_no"])
    placed = placed.withColumn("received_at", F.lit(received_at or dt.datetime.now(dt.UTC).replace(tzinfo=None)).cast("timestamp_ntz"))
    named = placed.filter(F.col("transaction_id").isNotNull()).withColumn("_nth", F.row_number().over(first))
    nameless = placed.filter(F.col("transaction_id").isNull())
    arrived = named.unionByName(nameless, allowMissingColumns=True).join(known, "transaction_id", "left")
    reason = (
        F.when(F.col("transaction_id").isNull(), "no_id").when(F.col("_known"), "known_id").when(F.col("_nth") > 1, "repeated_id")
    )
    arrived = write_table(arrived.withColumn("reason", reason), _path(output_dir, "delivered_payments"))
    refused = arrived.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "transaction_id", "reason")
    new = arrived.filter(F.col("reason").isNull()).drop("file_name", "line_no", "line_id", "_nth", "_known", "reason")
    extended = with_parent_stubs(new, star)
    write_tables({**extended, "refused_payments": refused}, output_dir)
    write_table(star["payments"].unionByName(new, allowMissingColumns=True), _path(output_dir, "payments"))
    keys = {"cards": ("card_id", "card_id"), "companies": ("business_id", "company_id"), "cardholders": ("user_id", "user_id")}
    added = [new.select(F.lit("payments").alias("table_name"), F.col("transaction_id").alias("key_value"))]
    for name, (fk, pk) in keys.items():
        missing = integrity.foreign_key_violations(new, fk, star[name], pk).select(fk).distinct()
        added.append(missing.select(F.lit(name).alias("table_name"), F.col(fk).alias("key_value")))
    return write_table(reduce(DataFrame.unionByName, added), _path(output_dir, "added_rows"))


def dimension_update_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Bring companies, cardholders and cards up to date from delivered files and dumps.

    Writes the delivered details and the updated tables below ``output_dir``. Returns
    table, key, action and changed columns of every key that is new or now differs.
    """
    details = deliveries.delivered_details(read_table(spark, input_dir, "feed_lines"))
    stored = write_tables({f"delivered_{name}": rows for name, (_, rows) in details.items()}, output_dir)
    updated, changes = {}, []
    for name, (key, _) in details.items():
        table, delivered = read_table(spark, input_dir, name), stored[f"delivered_{name}"]
        updated[f"{name}.parquet"] = deliveries.with_details(table, delivered, key)
        changes.append(deliveries.applied_changes(table, delivered, key).select(F.lit(name).alias("table_name"), "*"))
    write_tables(updated, output_dir)
    return write_table(reduce(DataFrame.unionByName, changes), _path(output_dir, "changed_rows"))


def anonymous_cardholders_job(spark: SparkSession, input_dir: str, output_dir: str, k: int = 10) -> DataFrame:
    """A cardholder table to share: no names or addresses, and places and birth years only as far as ``k`` users have them in common."""
    grouped = anonymity.grouped_cardholders(read_table(spark, input_dir, "cardholders"), k)
    # The numbers are stored with the groups, so that every row of a group gets the same one.
    numbered = anonymity.group_details(grouped).withColumn("group_id", F.monotonically_increasing_id())
    groups = write_table(numbered, _path(output_dir, "groups"))
    shown = ("group_id", "country", "city", "birth_year_from", "birth_year_to")
    return write_table(grouped.select("user_id", "_group").join(groups, "_group").select("user_id", *shown), _path(output_dir, "cardholders"))


# ------------------------------------------------------------ file loading


def _reject_frame(rejects: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("target_table"), *feed_files.REJECT_COLUMNS) for name, df in rejects.items()],
    )


def load_star_from_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the delivered CSV files into typed tables, with rejects and audits.

    Writes the five tables, the rejected lines with their reasons, the
    primary key audit of the loaded tables and the audit of payment
    references. Returns loaded and rejected line counts per table.
    """
    feed = read_table(spark, input_dir, "feed_lines")
    results = {name: loader(feed, pattern) for name, (loader, pattern) in feed_files.FILE_LOADERS.items()}
    create_tables_if_absent(spark, output_dir, {name: ok.schema for name, (ok, _) in results.items()})
    loaded = write_tables({name: ok for name, (ok, _) in results.items()}, output_dir)
    rejected = _reject_frame({name: bad for name, (_, bad) in results.items()})
    rejects = write_table(rejected, _path(output_dir, "rejected_lines"))
    keys = {"users": "user_id", "companies": "company_id", "cards": "card_id",
            "transactions": "transaction_id", "products": "product_id"}
    tx = loaded["transactions"].withColumnRenamed("company_id", "business_id")
    relationships = (
        ("transactions", "card_id", "cards", "card_id"),
        ("transactions", "business_id", "companies", "company_id"),
        ("transactions", "user_id", "users", "user_id"),
    )
    audits = {
        "key_violations": integrity.key_violation_audit(loaded, keys),
        "reference_audit": integrity.audit_relationships({**loaded, "transactions": tx}, relationships),
    }
    write_tables(audits, output_dir)
    return _load_counts(loaded, rejects, "n_loaded")


def _load_counts(loaded: Mapping[str, DataFrame], rejects: DataFrame, loaded_label: str) -> DataFrame:
    n_ok = row_counts(loaded, "target_table").withColumnRenamed("n_rows", loaded_label)
    n_bad = rejects.groupBy("target_table").agg(F.count("*").alias("n_rejected"))
    return n_ok.join(n_bad, "target_table", "left").select(
        "target_table", loaded_label, F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected")
    )


def load_star_from_dumps(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Turn SQL dump files into company, credit_card, user and transaction tables.

    Writes the four tables and the rejected statements with file name and
    line number. Returns accepted and rejected statement counts per table.
    """
    feed = read_table(spark, input_dir, "feed_lines")
    results = sql_dumps.dump_tables(feed)
    loaded = write_tables({name: rows for name, (rows, _) in results.items()}, output_dir)
    rejects = write_table(
        _reject_frame({name: bad for name, (_, bad) in results.items()}), _path(output_dir, "rejected_statements")
    )
    return _load_counts(loaded, rejects, "n_rows")


# ------------------------------------------------------------- reporting


def stored_current_payments(payments: DataFrame, path: str) -> DataFrame:
    """Merge versions once, store the result, and return it marked as current.

    Every report of a job then reads the stored table instead of merging
    versions again, so the fact table is shuffled once per job.
    """
    return as_current(write_table(current_payments(payments), path))


def exploration_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    company_name: str = "Quorvel Ventis Ltd",
    dates: Sequence[str | dt.date] = sales.DEFAULT_BAND_DATES,
    volume_threshold: int = 4,
) -> DataFrame:
    """Run the merchant exploration reports and write each one.

    Countries, top merchants, best days, average amounts, above-average and
    idle companies, peer-country and band reports, and volume classes.
    Returns the row count of every written report.
    """
    s = Star.load(spark, input_dir)
    current = stored_current_payments(s.payments, _path(output_dir, "current_payments"))
    reports = {
        "active_countries": company_ops.active_countries(s.payments, s.companies),
        "active_country_count": company_ops.active_country_count(s.payments, s.companies),
        "top_company_by_average": company_ops.top_company_by_average(current, s.companies),
        "companies_above_average_payment": company_ops.companies_above_average_payment(current, s.companies),
        "companies_without_payments": company_ops.companies_without_payments(s.payments, s.companies),
        "top_sales_days": sales.top_sales_days(current),
        "average_amount_by_country": company_ops.average_amount_by_country(current, s.companies),
        "peer_country_payments": company_ops.peer_country_payments_join(current, s.companies, company_name),
        "band_payments_on_dates": sales.band_payments_on_dates(current, s.companies, dates),
        "company_volume_class": company_ops.company_volume_class(current, s.companies, volume_threshold),
    }
    return row_counts(write_tables(reports, output_dir), "report")


def dashboard_build_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    annual_target: float = 25000,
    ticket_target: float = 250,
    monthly_decline_limit: int = 10,
) -> DataFrame:
    """Build the star with its product bridge and every KPI table of the dashboard.

    Overview: revenue against targets by year, quarter and month, tickets
    and declines. Market: shares, declines and inactive cards per cardholder
    country, and product sales. User behaviour: per-user profile and
    geography. Returns the row count of every written table.
    """
    s = Star.load(spark, input_dir)
    p = stored_current_payments(s.payments, _path(output_dir, "current_payments"))
    bridge = write_table(products.build_purchase_bridge(p), _path(output_dir, "purchases"))
    tables = {
        "purchases": bridge,
        "products": products.clean_product_catalog(s.products),
        "annual_revenue_vs_target": kpis.annual_revenue_vs_target(p, annual_target),
        "quarterly_revenue_progress": kpis.quarterly_revenue_progress(p, annual_target),
        "average_ticket_vs_target": kpis.average_ticket_vs_target(p, ticket_target),
        "monthly_declines_vs_target": kpis.monthly_declines_vs_target(p, monthly_decline_limit),
        "average_ticket_by_month": kpis.average_ticket_by_month(p),
        "average_ticket_usd_by_month": kpis.average_ticket_usd_by_month(p),
        "monthly_revenue_by_company_country": kpis.monthly_revenue_by_company_country(p, s.companies),
        "active_companies_by_country": company_ops.active_companies_by_country(s.payments, s.companies),
        "revenue_share_by_user_country": kpis.revenue_share_by_user_country(p, s.cardholders),
        "declines_by_user_country": kpis.declines_by_user_country(p, s.cardholders),
        "inactive_cards_by_user_country": card_ops.inactive_cards_by_user_country(p, s.cards, s.cardholders),
        "product_sales": products.product_sales(p, s.products),
        "product_revenue_by_user_country": products.product_revenue_by_user_country(p, s.products, s.cardholders),
        "user_behavior_profile": kpis.user_behavior_profile(p, s.products),
        "user_geographic_distribution": kpis.user_geographic_distribution(s.cardholders),
    }
    written = write_tables({n: df for n, df in tables.items() if n != "purchases"}, output_dir)
    return row_counts({"purchases": bridge, **written})
