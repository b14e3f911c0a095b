"""The stream's tables equal the batch answer, across batches and a restart."""

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystar.operators.cards import CARD_STATUS_SQL, card_status
from paystar.streaming import payment_stream as ps
from paystar.tables import read_table
from tests.helpers import assert_same_rows, duck_rows


def test_stream_survives_restart_and_matches_batch(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="paystar-stream-")
    source, staged = os.path.join(work, "in"), os.path.join(work, "staged")
    payments = read_table(spark, base, "payments")
    # Arrival-ordered slices, written before the stream starts; half of them
    # are moved into the source folder now and the rest after a restart.
    (payments.repartitionByRange(6, F.col("received_at")).write.parquet(staged))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(source)
    for f in files[:3]:
        os.link(os.path.join(staged, f), os.path.join(source, f))
    target = os.path.join(work, "target")
    outputs = ps.StreamOutputs(card_status=True, monthly_declines=True, daily_sales=True, status_buckets=4)
    ps.run_payment_stream(spark, source, target, outputs, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(os.path.join(staged, f), os.path.join(source, f))
    ps.run_payment_stream(spark, source, target, outputs, max_files_per_trigger=2)

    assert_same_rows(ps.current_store(spark, target).collect(), duck_rows(ps.CURRENT_PAYMENTS_ALL_SQL, base))
    assert_same_rows(ps.card_status_table(spark, target).collect(), duck_rows(CARD_STATUS_SQL, base))
    assert_same_rows(
        ps.monthly_declines_table(spark, target).collect(), duck_rows(ps.STREAMING_MONTHLY_DECLINES_SQL, base)
    )
    assert_same_rows(ps.daily_sales_table(spark, target).collect(), duck_rows(ps.STREAMING_DAILY_SALES_SQL, base))


def test_replayed_batch_changes_nothing(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="paystar-replay-")
    payments = read_table(spark, base, "payments")
    target = os.path.join(work, "target")
    outputs = ps.StreamOutputs(monthly_declines=True, daily_sales=True)
    merge = ps._BatchMerger(target, outputs)
    merge(payments, 0)
    merge(payments, 0)
    merge(payments.limit(500), 1)
    assert_same_rows(ps.current_store(spark, target).collect(), duck_rows(ps.CURRENT_PAYMENTS_ALL_SQL, base))
    assert_same_rows(
        ps.monthly_declines_table(spark, target).collect(), duck_rows(ps.STREAMING_MONTHLY_DECLINES_SQL, base)
    )


TABLES = {
    None: (ps.current_store, ps.CURRENT_PAYMENTS_ALL_SQL),
    "monthly_declines": (ps.monthly_declines_table, ps.STREAMING_MONTHLY_DECLINES_SQL),
    "daily_sales": (ps.daily_sales_table, ps.STREAMING_DAILY_SALES_SQL),
    "card_status": (ps.card_status_table, CARD_STATUS_SQL),
}


@pytest.mark.parametrize("table", TABLES)
def test_only_payments_with_several_versions_are_staged(spark, data_root, monkeypatch, table):
    base = f"{data_root}/odd"
    target = os.path.join(tempfile.mkdtemp(prefix="paystar-once-"), "target")
    monkeypatch.setattr(ps, "_remove_own", lambda *_: None)
    payments = read_table(spark, base, "payments")
    merge = ps._BatchMerger(target, ps.StreamOutputs(**({table: True} if table else {})))
    merge(payments, 0)
    staged = spark.read.option("recursiveFileLookup", "true").schema("transaction_id string").parquet(f"{target}/_staging")
    several = payments.groupBy("transaction_id").count().filter("count > 1")
    assert {r[0] for r in staged.filter("transaction_id IS NOT NULL").collect()} == {r[0] for r in several.collect()}
    read, sql = TABLES[table]
    assert_same_rows(read(spark, target).collect(), duck_rows(sql, base))


def test_batch_cut_short_while_it_overwrites_is_redone(spark, data_root, monkeypatch):
    base = f"{data_root}/odd"
    target = os.path.join(tempfile.mkdtemp(prefix="paystar-short-"), "target")
    payments = read_table(spark, base, "payments")
    merge = ps._BatchMerger(target, ps.StreamOutputs(monthly_declines=True))
    merge(payments.filter("pmod(hash(received_at), 2) = 0"), 0)

    def lose_store(self, spark, batch, staging):
        ps.current_store(spark, target).limit(0).write.mode("overwrite").parquet(f"{target}/current")
        raise OSError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(ps._BatchMerger, "_apply", lose_store)
        merge(payments, 1)
    merge(payments, 1)
    assert_same_rows(ps.current_store(spark, target).collect(), duck_rows(ps.CURRENT_PAYMENTS_ALL_SQL, base))
    assert_same_rows(ps.monthly_declines_table(spark, target).collect(), duck_rows(ps.STREAMING_MONTHLY_DECLINES_SQL, base))


def _store_files(target: str) -> set[str]:
    store = os.path.join(target, "current")
    return {
        os.path.join(os.path.relpath(folder, store), f)
        for folder, _, files in os.walk(store) for f in files if f.endswith(".parquet")
    }


def test_late_row_rewrites_one_cell_of_the_store(spark, data_root):
    base = f"{data_root}/odd"
    target = os.path.join(tempfile.mkdtemp(prefix="paystar-late-"), "target")
    merge = ps._BatchMerger(target, ps.StreamOutputs())
    payments = read_table(spark, base, "payments")
    merge(payments, 0)
    before = _store_files(target)
    stored = ps.current_store(spark, target).where("ts IS NOT NULL").orderBy("transaction_id").limit(1)
    # The newer version moves to another month, but stays in the cell of its transaction.
    newer = stored.withColumns(
        {"received_at": F.expr("received_at + INTERVAL 900 DAYS"), "ts": F.expr("ts + INTERVAL 70 DAYS")}
    ).collect()
    merge(spark.createDataFrame(newer, ps.PAYMENTS_SCHEMA), 1)
    after = _store_files(target)
    assert len({os.path.dirname(f) for f in before}) > 4
    assert len({os.path.dirname(f) for f in before ^ after}) == 1
    got = ps.current_store(spark, target)
    assert got.count() == payments.select("transaction_id").distinct().count()
    assert got.where(F.col("transaction_id") == newer[0].transaction_id).collect() == newer


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 3), min_size=60, max_size=60), st.permutations([0, 1, 2, 3]))
def test_any_batching_gives_the_batch_answer(spark, data_root, slots, order):
    base = f"{data_root}/odd"
    payments = read_table(spark, base, "payments").orderBy("transaction_id", "received_at").limit(60).collect()
    df = spark.createDataFrame(payments, ps.PAYMENTS_SCHEMA)
    target = os.path.join(tempfile.mkdtemp(prefix="paystar-prop-"), "target")
    merge = ps._BatchMerger(target, ps.StreamOutputs(card_status=True, monthly_declines=True, status_buckets=2))
    rows = [tuple(r) for r in payments]
    for batch_id, slot in enumerate(order):
        part = [r for r, s in zip(rows, slots) if s == slot]
        if part:
            merge(spark.createDataFrame(part, ps.PAYMENTS_SCHEMA), batch_id)
    want = {r.transaction_id: tuple(r) for r in ps.current_payments(df).collect()}
    got = {r.transaction_id: tuple(r) for r in ps.current_store(spark, target).collect()}
    assert got == want
    assert {tuple(r) for r in ps.card_status_table(spark, target).collect()} == {
        tuple(r) for r in card_status(df).collect()
    }
