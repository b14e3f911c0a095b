"""Deliveries with unusual characters, NULL marks, retyped columns, and a stream that starts anew."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paystar.operators import corrections, models
from paystar.plans import jobs
from paystar.sources import csv_files, sql_dumps
from paystar.streaming import payment_stream as ps
from paystar.tables import read_table

ODD = "a\u0085b\u2028c"  # line separators that aren't line feeds
STATEMENTS = {
    "company": ("INSERT INTO company (id, company_name) VALUES ('b-1', '{}');", "company_name"),
    "credit_card": ("INSERT INTO credit_card (id, iban) VALUES ('CcU-1', '{}');", "iban"),
    "user": ('INSERT INTO user (id, address) VALUES ("1", "{}");', "address"),
    "transaction": ("INSERT INTO transaction (id, credit_card_id, amount) VALUES ('T1', '{}', '1.50');", "card_id"),
}


@pytest.mark.parametrize("table", STATEMENTS)
def test_dump_values_keep_line_separators(spark, table):
    statement, column = STATEMENTS[table]
    lines = spark.createDataFrame([("dump_000.sql", 1, statement.format(ODD))], "file_name string, line_no int, line string")
    good, bad = sql_dumps.parse_dump(lines, table)
    assert [r[column] for r in good.collect()] == [ODD] and bad.count() == 0


def test_exported_null_marks_are_null(spark, tmp_path):
    (tmp_path / "c.csv").write_text('id,name,country\n1,\\N,"\\N"\n2,N\\N,\n')
    rows, bad = csv_files.load_csv(spark, str(tmp_path / "c.csv"), ["id", "name", "country"])
    assert [(r.id, r.name, r.country) for r in rows.orderBy("id").collect()] == [("1", None, None), ("2", "N\\N", None)]
    assert bad.count() == 0


def test_columns_are_retyped_both_ways(spark):
    cards = spark.createDataFrame([("a", "2023-02-28"), ("b", "soon"), ("c", None)], "card_id string, expiring_date string")
    dates = corrections.change_column_type(cards, "expiring_date", "date")
    assert [r.expiring_date for r in dates.orderBy("card_id").collect()] == [dt.date(2023, 2, 28), None, None]
    texts = corrections.change_column_type(dates, "expiring_date", "string")
    assert [r.expiring_date for r in texts.orderBy("card_id").collect()] == ["2023-02-28", None, None]
    with pytest.raises(ValueError):
        corrections.change_column_type(cards, "expiry", "date")


def test_added_payments_carry_their_arrival(spark, odd_dir, scratch):
    arrival = dt.datetime(2024, 1, 5, 12)
    jobs.delivered_payments_append_job(spark, odd_dir, scratch, arrival)
    known = read_table(spark, odd_dir, "payments").select("transaction_id")
    added = spark.read.parquet(f"{scratch}/payments").join(known, "transaction_id", "left_anti")
    assert [r[0] for r in added.select("received_at").distinct().collect()] == [arrival]


def test_segments_need_enough_users(spark, odd_dir):
    payments = read_table(spark, odd_dir, "payments")
    few = [r[0] for r in payments.select("user_id").where("user_id is not null").distinct().limit(3).collect()]
    for some in (payments.where(F.col("user_id").isin(few)), payments.limit(0)):
        with pytest.raises(ValueError, match="at least 4 paying users"):
            models.user_behavior_segments(some, k=4)


def test_staging_of_an_earlier_stream_is_not_applied(spark, odd_dir, tmp_path, monkeypatch):
    """A stream stops before it tidies up; its checkpoint is set aside and new payments arrive."""
    payments = read_table(spark, odd_dir, "payments")
    ids = payments.select("transaction_id").distinct()
    first = ids.where(F.crc32("transaction_id") % 2 == 0)
    target = str(tmp_path / "target")
    payments.join(first, "transaction_id", "left_semi").coalesce(1).write.parquet(str(tmp_path / "old"))
    payments.join(first, "transaction_id", "left_anti").coalesce(1).write.parquet(str(tmp_path / "new"))
    monkeypatch.setattr(ps, "_remove_own", lambda *_: None)
    ps.run_payment_stream(spark, str(tmp_path / "old"), target)
    os.rename(f"{target}/_checkpoint", f"{target}/_checkpoint_before")
    ps.run_payment_stream(spark, str(tmp_path / "new"), target)
    assert len(os.listdir(f"{target}/_staging")) == 2
    assert ps.current_store(spark, target).count() == ids.count()
