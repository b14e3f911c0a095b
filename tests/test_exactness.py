"""Cases where rounding, limits or odd text once gave other results. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystar.functions.columns import parsed_fields
from paystar.operators import approx, current, integrity, kpis, models
from paystar.sources import sql_dumps


def test_top_companies_among_very_many(spark):
    ids = spark.range(400_000).select(F.concat(F.lit("b-"), "id").alias("business_id"))
    hot = spark.range(50).select(F.concat(F.lit("b-"), F.col("id") % 10).alias("business_id"))
    top = approx.approx_top_companies_by_count(ids.unionAll(hot), k=12).collect()
    assert [r.n_approx for r in top] == [6] * 10 + [1] * 2


def test_segments_that_do_not_settle_are_an_error(spark):
    rows = [(f"t{i}", str(i % 40), Decimal(i * i % 977), dt.datetime(2022, 1, 1), None, None, None, None, None) for i in range(400)]
    payments = spark.createDataFrame(rows, "transaction_id string, user_id string, amount decimal(10,2), received_at timestamp_ntz, declined boolean, ts timestamp_ntz, card_id string, business_id string, product_ids string")
    with pytest.raises(RuntimeError, match="settled"):
        models.user_behavior_segments(payments, max_iter=0)


def test_fields_with_inner_quotes_and_any_length(spark):
    long = "x, " * 300_000
    lines = {
        'a,Acme "A, B" Ltd,c': ["a", 'Acme "A, B" Ltd', "c"], '"Acme"X,b': ['"Acme"X', "b"], '"a b",c': ["a b", "c"],
        f'"{long}",z': [long, "z"], ',"a ""b""",': [None, 'a "b"', None],
    }
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", parsed_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in rows} == lines


def test_malformed_dump_literals_are_rejected(spark):
    statement = "INSERT INTO company (id, company_name) VALUES ({});"
    values = ["'b-1', 'O'Neil'", "'b-2', 'O''Neil'", f"'b-3', '{'y' * 20_000}'"]
    lines = spark.createDataFrame([("dump_000.sql", i, statement.format(v)) for i, v in enumerate(values)], "file_name string, line_no int, line string")
    good, bad = sql_dumps.parse_dump(lines, "company")
    assert {r.company_id: r.company_name for r in good.collect()} == {"b-2": "O'Neil", "b-3": "y" * 20_000}
    assert [r.line_no for r in bad.collect()] == [0]


def test_means_are_not_rounded(spark):
    amounts = spark.range(40_000).select(F.when(F.col("id") == 0, "249.99").otherwise("250.00").cast("decimal(10,2)").alias("amount"))
    assert kpis.average_ticket(amounts).first()[0] == pytest.approx(249.99999975, abs=1e-10)


def test_delays_ignore_the_clock_change(spark):
    day = dt.datetime(2022, 3, 27, 2, 30)
    rows = spark.createDataFrame([(day, day + dt.timedelta(days=1)), (day, day + dt.timedelta(days=1, microseconds=1))], "ts timestamp_ntz, received_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "Europe/Madrid"):
            spark.conf.set("spark.sql.session.timeZone", z)
            assert [tuple(r)[1:] for r in integrity.late_payment_report(rows).collect()] == [(2, 1, 86400)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ties_give_the_same_row_whatever_is_asked_for(spark):
    at = dt.datetime(2022, 5, 1)
    rows = [("t", at, Decimal(1), True, dt.datetime(2022, m, 1), c, u, None, None) for m, c, u in ((1, "z", "9"), (2, "a", "1"))]
    payments = spark.createDataFrame(rows, "transaction_id string, received_at timestamp_ntz, amount decimal(10,2), declined boolean, ts timestamp_ntz, card_id string, user_id string, business_id string, product_ids string")
    assert {current.current_payments(payments, [*c, "ts"]).first().ts.month for c in ([], ["card_id"], ["user_id"])} == {2}
