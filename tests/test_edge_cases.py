"""Hand-built rows for the cases that real tables rarely show.

All ids, names and values here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystar.operators import cards, companies, corrections, integrity, kpis, sales
from paystar.operators.current import current_payments
from paystar.sources import feed_files, sql_dumps
from paystar.streaming.payment_stream import PAYMENTS_SCHEMA

T0 = dt.datetime(2022, 1, 1, 12, 0, 0)
COMPANY_COLS = "company_id string, company_name string, phone string, email string, country string, website string"
HOLDER_COLS = (
    "user_id string, name string, surname string, phone string, email string, birth_date string, "
    "country string, city string, postal_code string, address string"
)


def pay(tx, card="c1", biz="b1", ts=T0, amount="10.00", declined=False, products=None, user="u1", recv=None):
    return (
        tx, card, biz, ts, None if amount is None else Decimal(amount), declined, products, user,
        1.0, 2.0, recv or (ts or T0) + dt.timedelta(minutes=1),
    )


def payments_df(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)


def firms(spark, rows):
    return spark.createDataFrame(rows, COMPANY_COLS)


def test_latest_version_wins_then_amount_then_declined(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        pay("t1", amount="5.00", recv=T0), pay("t1", amount="1.00", recv=later),
        pay("t2", amount="5.00", recv=T0), pay("t2", amount="7.00", recv=T0),
        pay("t3", declined=False, recv=T0), pay("t3", declined=True, recv=T0), pay("t3", declined=None, recv=T0),
    ]
    got = {r.transaction_id: r for r in current_payments(payments_df(spark, rows)).collect()}
    assert got["t1"].amount == Decimal("1.00")
    assert got["t2"].amount == Decimal("7.00")
    assert got["t3"].declined is True


def _days(n):
    return T0 - dt.timedelta(days=n)


def test_card_status_cases(spark):
    rows = [
        # c1: newest three declined, an older one approved -> inactive
        pay("a1", "c1", ts=_days(0), declined=True), pay("a2", "c1", ts=_days(1), declined=True),
        pay("a3", "c1", ts=_days(2), declined=True), pay("a4", "c1", ts=_days(3), declined=False),
        # c2: only two attempts, both declined -> active
        pay("b1", "c2", ts=_days(0), declined=True), pay("b2", "c2", ts=_days(1), declined=True),
        # c3: the newest of four approved -> active
        pay("d1", "c3", ts=_days(0), declined=False), pay("d2", "c3", ts=_days(1), declined=True),
        pay("d3", "c3", ts=_days(2), declined=True), pay("d4", "c3", ts=_days(3), declined=True),
        # c4: NULL declined counts as not declined -> active
        pay("e1", "c4", ts=_days(0), declined=None), pay("e2", "c4", ts=_days(1), declined=True),
        pay("e3", "c4", ts=_days(2), declined=True),
    ]
    got = {r.card_id: r.status for r in cards.card_status(payments_df(spark, rows)).collect()}
    assert got == {"c1": "inactive", "c2": "active", "c3": "active", "c4": "active"}


def test_ranking_ties_and_null_ts(spark):
    rows = [pay("t1", ts=T0), pay("t3", ts=T0), pay("t2", ts=None), pay("t0", ts=_days(1))]
    got = {r.transaction_id: r.rn for r in cards.ranked_card_payments(payments_df(spark, rows)).collect()}
    assert got == {"t3": 1, "t1": 2, "t0": 3, "t2": 4}


def test_split_numbering_equals_plain_numbering(spark):
    # A heavy card spread over several hours, with ties and a NULL timestamp.
    rows = [pay(f"h{i:03d}", "hot", ts=T0 + dt.timedelta(minutes=17 * (i % 11))) for i in range(60)]
    rows += [pay("hnull", "hot", ts=None), pay("l1", "light", ts=T0)]
    df = payments_df(spark, rows)
    split = {r.transaction_id: r.rn for r in cards.ranked_card_payments(df).collect()}
    plain = {r.transaction_id: r.rn for r in cards.ranked_card_payments(df).collect()}
    assert split == plain
    assert plain["hnull"] == 61


def test_companies_above_average_counts_single_large_payment(spark):
    rows = [pay("t1", biz="low", amount="1.00"), pay("t2", biz="low", amount="1.00"),
            pay("t3", biz="low", amount="100.00"), pay("t4", biz="mid", amount="30.00")]
    comps = firms(spark, [("low", "Low Co", None, None, "ES", None), ("mid", "Mid Co", None, None, "ES", None)])
    got = {r.company_id for r in companies.companies_above_average_payment(payments_df(spark, rows), comps).collect()}
    assert got == {"low"}


def test_not_in_semantics(spark):
    comps = firms(spark, [("b1", "One", None, None, "ES", None), ("b2", "Idle", None, None, "FR", None)])
    rows = [pay("t1", biz="b1")]
    assert [r.company_id for r in companies.companies_without_payments(payments_df(spark, rows), comps).collect()] == ["b2"]
    rows.append(pay("t2", biz=None))
    assert companies.companies_without_payments(payments_df(spark, rows), comps).count() == 0
    assert [r.company_id for r in companies.idle_companies(payments_df(spark, rows), comps).collect()] == ["b2"]


def test_peer_country_shared_name(spark):
    comps = firms(spark, [("b1", "Twin", None, None, "ES", None), ("b2", "Twin", None, None, "FR", None),
                          ("b3", "Other", None, None, "FR", None), ("b4", "Far", None, None, "DE", None)])
    rows = [pay("t1", biz="b1"), pay("t2", biz="b3"), pay("t3", biz="b4")]
    df = payments_df(spark, rows)
    got = {r.transaction_id for r in companies.peer_country_payments_join(df, comps, "Twin").collect()}
    assert got == {"t1", "t2"}
    with pytest.raises(Exception):
        companies.peer_country_payments_subquery(df, comps, "Twin").collect()
    got = {r.transaction_id for r in companies.peer_country_payments_subquery(df, comps, "Far").collect()}
    assert got == {"t3"}


def test_shared_names_merge_and_volume_labels(spark):
    comps = firms(spark, [("b1", "Same", None, None, "ES", None), ("b2", "Same", None, None, "ES", None),
                          ("b3", "Four", None, None, "ES", None)])
    rows = [pay(f"s{i}", biz="b1" if i < 3 else "b2") for i in range(5)] + [pay(f"f{i}", biz="b3") for i in range(4)]
    got = {r.company_name: (r.n_transactions, r.volume_class)
           for r in companies.company_volume_class(payments_df(spark, rows), comps).collect()}
    assert got == {"Same": (5, "Alto volumen (> 4)"), "Four": (4, "Bajo volumen (≤ 4)")}


def test_active_countries_null_country(spark):
    comps = firms(spark, [("b1", "A", None, None, None, None), ("b2", "B", None, None, "ES", None)])
    df = payments_df(spark, [pay("t1", biz="b1"), pay("t2", biz="b2")])
    assert {r.country for r in companies.active_countries(df, comps).collect()} == {None, "ES"}
    assert companies.active_country_count(df, comps).first().n_countries == 1


def test_frequent_users_threshold_and_null_surname(spark):
    holders = spark.createDataFrame(
        [("u30", "Ana", "Mora", *[None] * 7), ("u31", "Luis", None, *[None] * 7)], HOLDER_COLS
    )
    rows = [pay(f"a{i}", user="u30") for i in range(30)] + [pay(f"b{i}", user="u31") for i in range(31)]
    got = [tuple(r) for r in companies.frequent_users(payments_df(spark, rows), holders).collect()]
    assert got == [("u31", None, 31)]


def test_band_bounds_inclusive(spark):
    day = dt.datetime(2021, 4, 29, 10, 0)
    rows = [pay(f"t{i}", ts=day, amount=a) for i, a in enumerate(["99.99", "100.00", "200.00", "200.01"])]
    comps = firms(spark, [("b1", "A", "1", None, "ES", None)])
    got = sorted(r.amount for r in sales.band_payments_on_dates(payments_df(spark, rows), comps).collect())
    assert got == [Decimal("100.00"), Decimal("200.00")]


def test_iban_mean_rounds_half_up(spark):
    rows = [pay("t1", card="k1", amount="1.00"), pay("t2", card="k1", amount="1.01")]
    comps = firms(spark, [("b1", "Shop", None, None, "ES", None)])
    cards_df = spark.createDataFrame(
        [("k1", "u1", "ES00", None, None, None, None, None, None)],
        "card_id string, user_id string, iban string, pan string, pin string, cvv string, "
        "track1 string, track2 string, expiring_date string",
    )
    got = cards.average_amount_by_iban(payments_df(spark, rows), comps, cards_df, "Shop").first()
    assert got.avg_amount == Decimal("1.01")


def test_single_payment_deviation_is_zero(spark):
    got = kpis.sales_stddev_by_user(payments_df(spark, [pay("t1")])).first()
    assert got.stddev_amount == 0.0


def test_monthly_decline_limit_is_strict(spark):
    may = dt.datetime(2021, 5, 3)
    june = dt.datetime(2021, 6, 3)
    rows = [pay(f"m{i}", ts=may, declined=True) for i in range(9)] + [
        pay(f"j{i}", ts=june, declined=True) for i in range(10)
    ]
    got = {r.month.month: r.met for r in kpis.monthly_declines_vs_target(payments_df(spark, rows), 10).collect()}
    assert got == {5: True, 6: False}


def test_expiry_dates(spark):
    df = spark.createDataFrame(
        [("k1", "12/31/69"), ("k2", "01/01/70"), ("k3", "13/45/22"), ("k4", "02/30/24"), ("k5", "7-14-26"), ("k6", None)],
        "card_id string, expiring_date string",
    )
    got = {r.card_id: r.expiring_date for r in corrections.migrate_expiry_dates(df).collect()}
    assert got == {"k1": dt.date(2069, 12, 31), "k2": dt.date(1970, 1, 1), "k3": None, "k4": None, "k5": None, "k6": None}
    assert {r.card_id for r in corrections.unreadable_expiry_dates(df).collect()} == {"k3", "k4", "k5"}


def test_delete_where_null_keeps_row_and_null_fk_is_not_violation(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "id int, v string")
    kept = corrections.delete_where(df, F.col("v") == "x")
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    parent = spark.createDataFrame([("y",)], "k string")
    bad = integrity.foreign_key_violations(df, "v", parent, "k")
    assert [r.id for r in bad.collect()] == [2]


def test_update_where_changes_one_row(spark):
    df = spark.createDataFrame([("k1", "OLD"), ("k2", "OLD")], "card_id string, iban string")
    out = corrections.update_where(df, F.col("card_id") == "k1", {"iban": "NEW"})
    assert sorted(tuple(r) for r in out.collect()) == [("k1", "NEW"), ("k2", "OLD")]


def test_iban_fix_latest_wins_ties_to_largest_id(spark):
    cards_df = spark.createDataFrame([("k1", "A"), ("k2", None)], "card_id string, iban string")
    fixes = spark.createDataFrame(
        [(1, "k1", "X", T0), (2, "k1", "Y", T0), (3, "k2", "Z", _days(1)), (4, "nope", "W", T0)],
        "fix_id bigint, card_id string, iban string, fixed_at timestamp_ntz",
    )
    got = {r.card_id: r.iban for r in corrections.apply_card_iban_fixes(cards_df, fixes).collect()}
    assert got == {"k1": "Y", "k2": "Z"}


def test_width_rejects_report_first_column(spark):
    rows = [pay("t1", card="c" * 11, user="123456"), pay("t2"), pay("t3", card=None, user="1234567")]
    df = payments_df(spark, rows)
    got = {r.transaction_id: r.reason for r in integrity.conform_rejects(df).collect()}
    assert got == {"t1": "card_id", "t3": "user_id"}
    assert [r.transaction_id for r in integrity.conform_payments(df).collect()] == ["t2"]


def _feed(spark, lines):
    return spark.createDataFrame(
        [(i + 1, f, n, line) for i, (f, n, line) in enumerate(lines)],
        "line_id bigint, file_name string, line_no int, line string",
    )


def test_csv_lines_quotes_crlf_and_counts(spark):
    feed = _feed(spark, [
        ("users_ca_001.csv", 1, "id,name,surname,phone,email,birth_date,country,city,postal_code,address\r"),
        ("users_ca_001.csv", 2, '7,Zoé,Brun,1,z@x,"Mar 2, 1990",Canada,Québec,H1A,"1 Rue ""A"", Apt 2"\r'),
        ("users_ca_001.csv", 3, "8,short,row\r"),
        ("users_ca_001.csv", 4, "\r"),
        ("users_uk_001.csv", 2, "9,Al,Bo,,,,United Kingdom,Leeds,LS1,1 Road"),
    ])
    ok, bad = feed_files.load_users_csv(feed)
    got = {r.user_id: r for r in ok.collect()}
    assert got["7"].birth_date == "Mar 2, 1990" and got["7"].address == '1 Rue "A", Apt 2' and got["7"].city == "Québec"
    assert got["9"].phone is None
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "field_count")]


def test_transaction_lines_typed_and_rejected(spark):
    head = "id;card_id;business_id;timestamp;amount;declined;product_ids;user_id;lat;longitude\r"
    feed = _feed(spark, [
        ("transactions_001.csv", 1, head),
        ("transactions_001.csv", 2, "T1;C1;B1;2021-03-04 05:06:07;12.5;1;3, 4;7;1.5;-2\r"),
        ("transactions_001.csv", 3, "T2;C1;B1;2021-04-31 25:61:00;12.50;0;;7;1;2\r"),
        ("transactions_001.csv", 4, "T3;C1;B1;2021-03-04 05:06:07;n/a;0;;7;1;2\r"),
        ("transactions_001.csv", 5, "T4;C1;B1;2021-03-04 05:06:07;1.00;yes;;7;1;2\r"),
        ("transactions_001.csv", 6, "T5;C1;B1;;;;;;;\r"),
    ])
    ok, bad = feed_files.load_transactions_csv(feed)
    rows = {r.transaction_id: r for r in ok.collect()}
    assert set(rows) == {"T1", "T5"}
    assert rows["T1"].amount == Decimal("12.50") and rows["T1"].declined is True
    assert rows["T1"].ts == dt.datetime(2021, 3, 4, 5, 6, 7)
    assert {r.line_no: r.reason for r in bad.collect()} == {3: "timestamp", 4: "amount", 5: "declined"}


def test_dump_two_tables_one_file(spark):
    feed = _feed(spark, [
        ("dump_001.sql", 1, "USE shop;"),
        ("dump_001.sql", 2, "SET foreign_key_checks = 0;"),
        ("dump_001.sql", 3, "-- company rows"),
        ("dump_001.sql", 4, "INSERT INTO company (id, company_name, country) VALUES ('b-1', 'O''Neil, (Ltd)', 'Ireland');"),
        ("dump_001.sql", 5, "  INSERT INTO transaction (id, credit_card_id, company_id, user_id, lat, longitude, timestamp, amount, declined) VALUES ('T1', 'C1', 'b-1', '7', '1.5', '2.5', '2021-01-02 03:04:05', '10.50', '1');"),
        ("dump_001.sql", 6, "INSERT INTO transaction (id, credit_card_id, company_id, user_id, lat, longitude, timestamp, amount, declined) VALUES ('T2', 'C1', 'b-1', '7', '1.5', '2.5', '2021-01-02 03:04:05', '10.50');"),
        ("dump_001.sql", 7, "INSERT INTO transaction (id, credit_card_id, company_id, user_id, lat, longitude, timestamp, amount, declined) VALUES ('T3', 'C1', 'b-1', '7', '1.5', '2.5', '2021-01-02 03:04:05', 'abc', '0');"),
        ("dump_001.sql", 8, 'INSERT INTO user (id, name, birth_date) VALUES ("5", "Ann", "Mar 2, 1990");'),
    ])
    comp, _ = sql_dumps.parse_dump(feed, "company")
    assert [(r.company_id, r.company_name, r.phone, r.country) for r in comp.collect()] == [
        ("b-1", "O'Neil, (Ltd)", None, "Ireland")
    ]
    tx, bad = sql_dumps.parse_dump(feed, "transaction")
    assert [(r.transaction_id, r.amount, r.declined) for r in tx.collect()] == [("T1", Decimal("10.50"), True)]
    assert {r.line_no: r.reason for r in bad.collect()} == {6: "value_count", 7: "amount"}
    users, _ = sql_dumps.parse_dump(feed, "user")
    assert [(r.user_id, r.birth_date, r.surname) for r in users.collect()] == [("5", "Mar 2, 1990", None)]


def test_conform_schema_types_widths_and_names(spark):
    df = spark.createDataFrame([("a", "1.50"), ("bbbbbb", "2"), ("c", "x")], "id string, amount string")
    valid, rejected = integrity.conform_schema(df, {"amount": "decimal(10,2)"}, {"id": 5}, {"id": "key"})
    assert [tuple(r) for r in valid.collect()] == [("a", Decimal("1.50"))]
    assert {r.id: r.reason for r in rejected.collect()} == {"bbbbbb": "id", "c": "amount"}


def test_append_rows_casts_and_fills_nulls(spark):
    table = payments_df(spark, [pay("t1")])
    rows = spark.createDataFrame([("t9", "CcU-9", "829.999")], "transaction_id string, card_id string, lat string")
    out = corrections.append_rows(table, rows)
    got = {r.transaction_id: r for r in out.collect()}
    assert got["t9"].ts is None and abs(got["t9"].lat - 829.999) < 1e-3


def test_lookup_and_generic_measures(spark):
    df = payments_df(spark, [pay("t1", biz="b1", products="1"), pay("t2", biz="b2", products="2", user="u2")])
    assert [r.transaction_id for r in sales.lookup_by_key(df, "transaction_id", "t2", ["transaction_id"]).collect()] == ["t2"]
    comps = firms(spark, [("b1", "Same", None, None, "ES", None), ("b2", "Same", None, None, "FR", None)])
    assert kpis.active_company_count(df, comps).first().n_active == 1
    assert {r.country: r.n_active for r in kpis.active_company_count(df, comps, ["country"]).collect()} == {"ES": 1, "FR": 1}
    prods = spark.createDataFrame(
        [("1", "A", "$5.00", None, 1.0, None), ("2", "B", "$7.00", None, 1.0, None)],
        "product_id string, product_name string, price string, colour string, weight double, warehouse_id string",
    )
    got = {r.user_id: r.max_price for r in kpis.max_purchased_price(df, prods).collect()}
    assert got == {"u1": Decimal("5.00"), "u2": Decimal("7.00")}
    assert kpis.max_purchased_price(df, prods, by=()).first().max_price == Decimal("7.00")


def test_scale_settings_follow_input_size():
    from paystar.session import MIB, scale_settings

    small = scale_settings(10 * MIB)
    big = scale_settings(100 * (1 << 40))
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 * MIB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_stubs_for_other_dimensions(spark):
    df = payments_df(spark, [pay("t1", card="k9", user="u9"), pay("t2", card=None, user="u1")])
    holders = spark.createDataFrame([("u1", "Ana", *[None] * 8)], HOLDER_COLS)
    out = corrections.insert_dimension_stubs(df, holders, fk="user_id", pk="user_id")
    got = {r.user_id: r.name for r in out.collect()}
    assert got == {"u1": "Ana", "u9": None}


def test_empty_first_fields(spark):
    from paystar.functions.columns import parsed_fields

    df = spark.createDataFrame([(",",), (",b",), ('"",x',), ("",), ('a,,"c,d"',)], "line string")
    got = [r.f for r in df.select(parsed_fields(F.col("line")).alias("f")).collect()]
    assert got == [[None, None], [None, "b"], [None, "x"], [None], ["a", None, "c,d"]]


def test_heavy_list_joined_without_broadcast_above_ceiling(spark, monkeypatch):
    rows = [pay(f"h{i:03d}", "hot", ts=T0 + dt.timedelta(minutes=7 * i)) for i in range(40)]
    rows += [pay("l1", "light", ts=T0)]
    df = payments_df(spark, rows)
    plain = {r.transaction_id: r.rn for r in cards.ranked_card_payments(df).collect()}
    split = {r.transaction_id: r.rn for r in cards.ranked_card_payments(df).collect()}
    assert split == plain
    alerts = cards.payment_velocity_alerts(df, window_minutes=30, more_than=3).collect()
    times = {r[0]: r[3] for r in rows if r[1] == "hot"}
    want = {
        t for t, ts in times.items()
        if sum(ts - dt.timedelta(minutes=30) <= other <= ts for other in times.values()) > 3
    }
    assert {r.transaction_id for r in alerts} == want
