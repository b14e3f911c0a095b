"""Reports over time, measures by attribute, and jobs that extend or rebuild the star."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystar.operators import cards, kpis, star_measures
from paystar.plans import jobs, reports
from tests.helpers import duck_rows


def test_history_is_the_same_in_small_chunks(spark, sf_dir, monkeypatch):
    payments = spark.read.parquet(f"{sf_dir}/payments.parquet")
    whole = sorted(map(str, cards.card_status_history(payments).collect()))
    monkeypatch.setattr(cards, "HISTORY_CHUNK", 4)
    assert sorted(map(str, cards.card_status_history(payments).collect())) == whole


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_card_groups_match_a_plain_search(spark, data_root, which):
    base = f"{data_root}/{which}"
    current = duck_rows(f"WITH {kpis.CURRENT_PAYMENTS_SQL} SELECT card_id, user_id, COALESCE(declined, FALSE) FROM current_payments "
                        "WHERE card_id IS NOT NULL AND user_id IS NOT NULL", base)
    group = {u: u for _, u, _ in current}

    def root(u):
        while group[u] != u:
            u = group[u]
        return u

    first = {}
    for card, user, _ in current:
        a, b = sorted((root(user), root(first.setdefault(card, user))))
        group[b] = a
    want = {}
    for card, user, declined in current:
        users_, cards_, tx = want.setdefault(root(user), (set(), set(), []))
        users_.add(user)
        cards_.add(card)
        tx.append(declined)
    want = {g: (len(u), len(c), len(t), sum(t)) for g, (u, c, t) in want.items() if len(u) > 1}
    got = reports.shared_card_groups(spark, base).collect()
    assert {r.group_id: (r.n_users, r.n_cards, r.n_transactions, r.n_declined) for r in got} == want


def test_stored_closings_stay_when_payments_are_added(spark, scratch):
    """Made-up payments: the second arrives late, the third only in a later run."""
    def payments(rows):
        full = [(i, None, None, at, Decimal(amount), False, None, None, None, None, seen) for i, at, amount, seen in rows]
        spark.createDataFrame(
            full, "transaction_id string, card_id string, business_id string, ts timestamp_ntz, amount decimal(10,2), declined boolean, "
            "product_ids string, user_id string, lat float, longitude float, received_at timestamp_ntz",
        ).write.mode("overwrite").parquet(f"{scratch}/in/payments.parquet")
        (row,) = jobs.quarter_close_job(spark, f"{scratch}/in", f"{scratch}/out").collect()
        return row.closing_n_transactions, row.n_transactions

    march, april = dt.datetime(2022, 3, 5), dt.datetime(2022, 4, 2)
    rows = [("a", march, 5, march), ("b", march, 7, april)]
    assert payments(rows) == (1, 2)
    assert payments([*rows, ("c", march, 7, march)]) == (1, 3)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_migration_gives_every_payment_its_parents(spark, data_root, scratch, which):
    base = f"{data_root}/{which}"
    counts = {r.table_name: r for r in jobs.schema_migration_job(spark, base, scratch).collect()}
    assert set(counts) == {"transaction", "credit_card", "company", "data_user"} and counts["transaction"].n_stubs == 0
    for name, r in counts.items():
        assert spark.read.parquet(f"{scratch}/{name}").count() == r.n_rows
    assert {r.orphans for r in spark.read.parquet(f"{scratch}/reference_audit").collect()} == {0}
    assert spark.table("technical_report").count() > 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_appending_twice_adds_nothing(spark, data_root, scratch, which):
    base = f"{data_root}/{which}"
    added = jobs.delivered_payments_append_job(spark, base, f"{scratch}/star").groupBy("table_name").count().collect()
    before = spark.read.parquet(f"{base}/payments.parquet").count()
    n = {r.table_name: r["count"] for r in added}
    assert spark.read.parquet(f"{scratch}/star/payments").count() == before + n["payments"]
    assert spark.read.parquet(f"{scratch}/star/refused_payments").where("reason is null").count() == 0
    for name in ("payments", "cards", "companies", "cardholders"):
        spark.read.parquet(f"{scratch}/star/{name}").write.parquet(f"{scratch}/again/{name}.parquet")
    spark.read.parquet(f"{base}/feed_lines.parquet").write.parquet(f"{scratch}/again/feed_lines.parquet")
    assert jobs.delivered_payments_append_job(spark, f"{scratch}/again", f"{scratch}/twice").count() == 0


def test_unreadable_values_are_reported(spark, sf_dir, scratch):
    jobs.product_catalog_job(spark, sf_dir, f"{scratch}/a")
    jobs.expiry_migration_job(spark, sf_dir, f"{scratch}/b")
    prices = spark.read.parquet(f"{sf_dir}/products.parquet").where(r"not price rlike '^\\$[0-9]+([.][0-9]{1,2})?$'").count()
    assert spark.read.parquet(f"{scratch}/a/invalid_prices").count() == prices
    bad = spark.read.parquet(f"{scratch}/b/unreadable_expiry_dates")
    assert bad.count() > 0 and bad.where(F.col("expiry_text").isNull()).count() == 0
