"""Jobs write what they return, and a rerun replaces rather than adds."""

import os
import tempfile

from paystar.operators.cards import CARD_STATUS_COUNTS_SQL, CARD_STATUS_SQL
from paystar.operators.corrections import APPLY_CARD_IBAN_FIXES_SQL
from paystar.plans import jobs
from tests.helpers import assert_same_rows, duck_rows


def test_payment_cleanup_rerun_replaces(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="paystar-clean-")
    first = jobs.payment_cleanup_job(spark, sf_dir, out).collect()
    second = jobs.payment_cleanup_job(spark, sf_dir, out).collect()
    assert len(first) == len(second)
    assert_same_rows(second, duck_rows(jobs.PAYMENT_CLEANUP_SQL, sf_dir))
    months = [d for d in os.listdir(os.path.join(out, "payments")) if d.startswith("ts_month=")]
    assert len(months) >= 36


def test_card_status_snapshot(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="paystar-snap-")
    counts = jobs.card_status_snapshot_job(spark, sf_dir, out).collect()
    assert_same_rows(counts, duck_rows(CARD_STATUS_COUNTS_SQL, sf_dir))
    snapshot = spark.read.parquet(os.path.join(out, "card_status")).collect()
    assert_same_rows(snapshot, duck_rows(CARD_STATUS_SQL, sf_dir))
    assert spark.table("card_status").count() == len(snapshot)
    assert spark.table("ranked_card_payments").filter("rn = 1").count() == len(snapshot)


def test_card_correction(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="paystar-cards-")
    fixed = jobs.card_correction_job(spark, sf_dir, out)
    assert "pan" not in fixed.columns
    assert dict(fixed.dtypes)["expiring_date"] == "date"
    want = {r[0]: r[2] for r in duck_rows(APPLY_CARD_IBAN_FIXES_SQL, sf_dir)}
    assert {r.card_id: r.iban for r in fixed.collect()} == want
    unknown = spark.read.parquet(os.path.join(out, "unknown_card_fixes")).count()
    assert unknown == duck_rows(
        "SELECT COUNT(*) FROM card_fixes WHERE card_id NOT IN (SELECT card_id FROM cards)", sf_dir
    )[0][0]


def test_load_star_from_files_counts(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="paystar-files-")
    counts = {r.target_table: (r.n_loaded, r.n_rejected) for r in jobs.load_star_from_files(spark, sf_dir, out).collect()}
    assert set(counts) == {"users", "companies", "cards", "transactions", "products"}
    prefixes = {"users": "users_", "companies": "companies_", "cards": "credit_cards_",
                "transactions": "transactions_", "products": "products_"}
    for table, prefix in prefixes.items():
        lines = duck_rows(
            f"SELECT COUNT(*) FROM feed_lines WHERE file_name LIKE '{prefix}%.csv' AND line_no > 1 "
            "AND regexp_replace(line, '\\r$', '') <> ''",
            sf_dir,
        )[0][0]
        assert sum(counts[table]) == lines, table
    again = {r.target_table: (r.n_loaded, r.n_rejected) for r in jobs.load_star_from_files(spark, sf_dir, out).collect()}
    assert again == counts
    assert spark.read.parquet(os.path.join(out, "key_violations")).count() >= 0


def test_load_star_from_dumps_counts(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="paystar-dumps-")
    counts = {r.target_table: (r.n_rows, r.n_rejected) for r in jobs.load_star_from_dumps(spark, sf_dir, out).collect()}
    assert set(counts) == {"company", "credit_card", "user", "transaction"}
    inserts = duck_rows(
        "SELECT COUNT(*) FROM feed_lines WHERE file_name LIKE '%.sql' "
        "AND regexp_matches(line, '^\\s*INSERT\\s+INTO\\s+(company|credit_card|user|transaction)\\s*\\(')",
        sf_dir,
    )[0][0]
    assert sum(a + b for a, b in counts.values()) == inserts


def test_dashboard_and_exploration(spark, sf_dir):
    dash = {r.table_name: r.n_rows for r in jobs.dashboard_build_job(spark, sf_dir, tempfile.mkdtemp()).collect()}
    assert dash["purchases"] > 0 and dash["user_behavior_profile"] > 0 and len(dash) == 17
    expl = {r.report: r.n_rows for r in jobs.exploration_report_job(spark, sf_dir, tempfile.mkdtemp()).collect()}
    assert expl["top_sales_days"] == 5 and expl["active_country_count"] == 1
