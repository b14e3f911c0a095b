"""Dimension updates, anonymous cardholders and revenue forecasts against plain Python."""

import collections
import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from paystar.operators import anonymity, deliveries, forecasts, kpis
from paystar.plans import jobs, reports
from paystar.tables import read_table
from tests.helpers import duck_rows

CARDHOLDER = "user_id string, country string, city string, birth_date string"


def can_be_split(rows, k):
    """Whether some country, city or year cuts ``(user, country, city, year)`` rows into two parts of k users."""
    def both(part):
        users = [{r[0] for r in rows if bool(part(r)) is side and r[0] is not None} for side in (True, False)]
        return min(map(len, users)) >= k

    values = {(i, r[i]) for r in rows for i in (1, 2)}
    return any(both(lambda r: r[i] == v) for i, v in values) or any(both(lambda r: r[3] <= y) for y in {r[3] for r in rows})


def year_of(text):
    return int(text[-4:]) if text and len(text) >= 4 and all(c in "0123456789" for c in text[-4:]) else None


@pytest.mark.parametrize("k", [1, 3, 7])
def test_groups_are_large_enough_and_cannot_be_split(spark, k):
    """Made-up cardholders: users with several rows, missing and odd values."""
    pick = random.Random(k)
    people = [
        (pick.choice([None, *(f"u{i}" for i in range(150))]), pick.choice(["A", "A", "A", "B", "C", "*", "", None]), pick.choice(["x", "x", "y", "=z", None]),
         pick.choice([None, "99", "May 1, 19x5", *(f"May 1, {y}" for y in range(1960, 1975))]))
        for _ in range(300)
    ]
    grouped = anonymity.grouped_cardholders(spark.createDataFrame(people, CARDHOLDER), k).collect()
    assert collections.Counter((r.user_id, r.country, r.city, r.birth_year) for r in grouped) == collections.Counter((u, c, t, year_of(b)) for u, c, t, b in people)
    groups = collections.defaultdict(list)
    for r in grouped:
        groups[tuple(r._group)].append((r.user_id, r.country, r.city, r.birth_year or 0))
    assert len(groups) > 1
    for rows in groups.values():
        assert len({r[0] for r in rows} - {None}) >= k and not can_be_split(rows, k)


def test_too_few_users_give_no_rows(spark):
    few = spark.createDataFrame([(f"u{i % 9}", "A", "x", "May 1, 1960") for i in range(30)], CARDHOLDER)
    assert anonymity.grouped_cardholders(few, 10).count() == 0 == anonymity.grouped_cardholders(few.limit(0), 1).count()


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_shared_cardholders_show_only_what_their_group_has_in_common(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    rows = jobs.anonymous_cardholders_job(spark, folder, scratch).collect()
    people = duck_rows("SELECT user_id, country, city, birth_date FROM cardholders", folder)
    assert collections.Counter(r.user_id for r in rows) == collections.Counter(p[0] for p in people)
    by_user = collections.defaultdict(set)
    for user, country, city, birth in people:
        by_user[user].add((country, city, year_of(birth)))
    members = collections.defaultdict(set)
    for r in rows:
        members[r.group_id].add(r.user_id)
        assert any((r.country in (None, c)) and (r.city in (None, t)) and (y is None or r.birth_year_from <= y <= r.birth_year_to) for c, t, y in by_user[r.user_id])
    assert min(len(m) for m in members.values()) >= 10


def test_delivered_details_replace_stored_ones(spark):
    """Made-up deliveries: later lines win, NULL and missing columns change nothing, a key stored twice."""
    lines = [
        ("credit_cards_0.csv", 1, "card_id,user_id,iban,pan,pin,cvv,track1,track2,expiring_date"),
        ("credit_cards_0.csv", 2, "c1,u1,I1,,1,,,,"), ("credit_cards_0.csv", 3, "c1,,I2,,,,,,"), ("credit_cards_0.csv", 4, ",u9,I9,,,,,,"),
        ("credit_cards_0.csv", 5, "c4,u4,I4,,,,,,"),
        ("d.sql", 1, "INSERT INTO credit_card (id, iban, pan, pin, cvv, expiring_date) VALUES ('c2', NULL, '5', '2', '', '01/01/30');"),
    ]
    feed = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    names = ["card_id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2", "expiring_date"]
    stored = [("c1", "u0", "I0", "7", "1") + (None,) * 4, ("c2", "u2", "I7", "5", "2") + (None,) * 4, ("c2", "u2", "I8", "6", "2") + (None,) * 4,
              ("c3", None, "I3") + (None,) * 6, ("c4", "u4", "I4") + (None,) * 6, (None,) * 9]
    table = spark.createDataFrame(stored, ", ".join(f"{n} string" for n in names))
    key, details = deliveries.delivered_details(feed)["cards"]
    updated = deliveries.with_details(table, details, key)
    assert collections.Counter(map(tuple, updated.collect())) == collections.Counter([
        ("c1", "u1", "I2", "7", "1") + (None,) * 4, ("c2", "u2", "I7", "5", "2", "", None, None, "01/01/30"),
        ("c2", "u2", "I8", "5", "2", "", None, None, "01/01/30"), *stored[3:]])
    assert {tuple(r) for r in deliveries.applied_changes(table, details, key).collect()} == {
        ("c1", "changed", "iban,user_id"), ("c2", "changed", "cvv,expiring_date,pan")}
    assert {tuple(r) for r in deliveries.applied_changes(table.limit(0), details, key).collect()} == {(c, "added", None) for c in ("c1", "c2", "c4")}


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_a_second_update_changes_nothing(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    changes = jobs.dimension_update_job(spark, folder, scratch).collect()
    assert {r.action for r in changes} == {"added", "changed"} and len({(r.table_name, r.key_value) for r in changes}) == len(changes)
    for name in ("companies", "cardholders", "cards"):
        added = sum(r.table_name == name and r.action == "added" for r in changes)
        assert read_table(spark, scratch, name).count() == read_table(spark, folder, name).count() + added
    read_table(spark, folder, "feed_lines").write.parquet(f"{scratch}/feed_lines.parquet")
    assert jobs.dimension_update_job(spark, scratch, os.path.join(scratch, "again")).count() == 0


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_forecast_beats_the_repeated_mean_and_its_range_holds(spark, request, tables):
    folder = request.getfixturevalue(tables)
    forecast = reports.revenue_forecast(spark, folder).collect()
    true = {(r[0], r[1]): float(r[2]) for r in duck_rows(kpis.MONTHLY_REVENUE_BY_COMPANY_COUNTRY_SQL, folder)}
    year = [dt.date(2022 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(10, 22)]
    actual = {(r.month, r.country): true.get((r.month, r.country), 0) for r in forecast}
    repeated = sum(abs(a - sum(true.get((m, c), 0) for m in year) / 12) for (_, c), a in actual.items())
    assert len(actual) == len(forecast) == 3 * len({r.country for r in forecast})
    assert sum(abs(r.revenue - actual[r.month, r.country]) for r in forecast) <= 1.05 * repeated
    held = [r.revenue_low <= actual[r.month, r.country] <= r.revenue_high for r in forecast]
    assert all(r.revenue_low <= r.revenue <= r.revenue_high for r in forecast) and 0.55 <= sum(held) / len(held) <= 0.98


def test_forecast_uses_only_what_was_known(spark):
    """A steady company without a country, one long without payments, and payments that arrive or happen later."""
    day = dt.datetime
    paid = [(f"s{m}", "b1", day(2023, m, 5), Decimal(100), day(2023, m, 6)) for m in range(1, 10)]
    paid += [("old", "b2", day(2021, 1, 1), Decimal(9), day(2021, 1, 1)), ("late", "b1", day(2023, 9, 1), Decimal(900), day(2023, 10, 1)),
             ("next", "b3", day(2023, 10, 1), Decimal(900), day(2023, 9, 1)), ("s9", "b1", day(2023, 9, 5), Decimal(1), day(2023, 11, 1))]
    payments = spark.createDataFrame(paid, "transaction_id string, business_id string, ts timestamp_ntz, amount decimal(10,2), received_at timestamp_ntz")
    for c in ("card_id", "product_ids", "user_id"):
        payments = payments.selectExpr("*", f"CAST(NULL AS STRING) AS {c}")
    payments = payments.selectExpr("*", "false AS declined")
    companies = spark.createDataFrame([("b1", None), ("b2", "B"), ("b3", "C")], "company_id string, country string")
    rows = {(r.month, r.country): tuple(r)[2:] for r in forecasts.revenue_forecast(payments, companies, n_months=2).collect()}
    assert rows == {(dt.date(2023, m, 1), c): pytest.approx((v, v, v)) for m in (10, 11) for c, v in ((None, 100), ("B", 0))}
    assert forecasts.revenue_forecast(payments.limit(0), companies).count() == 0
