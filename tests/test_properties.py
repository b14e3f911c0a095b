"""Properties on random payments: brute-force agreement and invariants.

Rows are generated for the tests; ids and values are made up.
"""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paystar.operators import cards, kpis
from paystar.operators.current import current_payments
from paystar.streaming.payment_stream import PAYMENTS_SCHEMA

T0 = dt.datetime(2022, 3, 1)

row = st.tuples(
    st.sampled_from(["t1", "t2", "t3", "t4", "t5", "t6"]),
    st.sampled_from(["c1", "c2", None]),
    st.one_of(st.none(), st.integers(0, 5).map(lambda h: T0 + dt.timedelta(hours=h))),
    st.one_of(st.none(), st.integers(0, 300).map(lambda c: Decimal(c) / 100)),
    st.one_of(st.none(), st.booleans()),
    st.sampled_from(["u1", "u2"]),
    st.integers(0, 3).map(lambda m: T0 + dt.timedelta(minutes=m)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows, parts=1):
    full = [(t, c, "b1", ts, a, d, None, u, 0.0, 0.0, r) for t, c, ts, a, d, u, r in rows]
    return spark.createDataFrame(full, PAYMENTS_SCHEMA).repartition(parts)


def _key(v):
    return (v is not None, v if v is not None else 0)


def _current_brute(rows):
    best = {}
    for t, c, ts, a, d, u, r in rows:
        k = (r, _key(a), _key(d))
        if t not in best or k > best[t][0]:
            best[t] = (k, (t, c, ts, a, d, u, r))
    return {t: v[1] for t, v in best.items()}


def _version_key(r):
    return (r[6], _key(r[3]), _key(r[4]))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_current_version_matches_brute_force(spark, rows):
    got = {r.transaction_id: r for r in current_payments(_df(spark, rows, 3)).collect()}
    want = _current_brute(rows)
    assert got.keys() == want.keys()
    for t, w in want.items():
        g = got[t]
        assert _version_key((None, None, None, g.amount, g.declined, None, g.received_at)) == _version_key(w)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_card_status_matches_brute_force(spark, rows):
    # Keep one version per transaction so the brute force needs no tie-break on other columns.
    cur = list(_current_brute(rows).values())
    got = {r.card_id: r.status for r in cards.card_status(_df(spark, cur, 2)).collect()}
    by_card = {}
    for t, c, ts, a, d, u, r in cur:
        if c is not None:
            by_card.setdefault(c, []).append((ts, t, d))
    want = {}
    for c, ps in by_card.items():
        ps.sort(key=lambda p: (p[0] is not None, p[0] or T0, p[1]), reverse=True)
        top = ps[:3]
        want[c] = "inactive" if len(top) == 3 and all(p[2] is True for p in top) else "active"
    assert got == want


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_results_do_not_depend_on_partitioning(spark, rows):
    one = sorted(tuple(r) for r in cards.ranked_card_payments(_df(spark, rows, 1)).collect())
    many = sorted(tuple(r) for r in cards.ranked_card_payments(_df(spark, rows, 5)).collect())
    assert one == many


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_revenue_shares_sum_to_one(spark, rows):
    holders = spark.createDataFrame(
        [("u1", "CA"), ("u2", "US"), ("u2", "UK")], "user_id string, country string"
    )
    out = kpis.revenue_share_by_user_country(_df(spark, rows, 2), holders).collect()
    shares = [r.revenue_share for r in out if r.revenue_share is not None]
    if shares and sum(r.revenue for r in out if r.revenue is not None) > 0:
        assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)
    users = [r.user_share for r in out]
    assert all(0 < s <= 1 for s in users)


field = st.text(alphabet=st.sampled_from(list('ab ,"é;x1')), max_size=6)


@SETTINGS
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=8))
def test_field_splitting_round_trips_csv(spark, lines):
    import csv
    import io

    from pyspark.sql import functions as F

    from paystar.functions.columns import parsed_fields

    texts = []
    for fields in lines:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", parsed_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(lines):
        assert got[i] == [f if f != "" else None for f in fields], texts[i]


sql_value = st.text(alphabet=st.sampled_from(list("ab ,'\"();é1")), max_size=6)


@SETTINGS
@given(st.lists(st.lists(sql_value, min_size=1, max_size=5), min_size=1, max_size=6))
def test_dump_values_round_trip(spark, statements):
    from paystar.sources import sql_dumps

    lines = []
    for i, values in enumerate(statements):
        literals = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
        cols = ["id", "company_name", "phone", "email", "country"][: len(values)]
        lines.append((i + 1, "d.sql", i + 1, f"INSERT INTO company ({', '.join(cols)}) VALUES ({literals});"))
    feed = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string")
    rows, rejected = sql_dumps.parse_dump(feed, "company")
    assert rejected.count() == 0
    names = ["company_id", "company_name", "phone", "email", "country"]
    got = {r.line_no: [r[c] for c in names] for r in rows.collect()}
    for i, values in enumerate(statements):
        want = list(values) + [None] * (5 - len(values))
        assert got[i + 1] == want, lines[i][3]


price_text = st.one_of(
    st.from_regex(r"\$[0-9]{1,9}(\.[0-9]{1,2})?", fullmatch=True),
    st.text(alphabet=st.sampled_from(list("$0123456789., -fre")), max_size=10),
)


@SETTINGS
@given(st.lists(price_text, min_size=1, max_size=20))
def test_price_parsing_matches_python(spark, texts):
    import re
    from decimal import Decimal

    from pyspark.sql import functions as F

    from paystar.functions.columns import price_from_text

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", price_from_text(F.col("t")).alias("p")).collect()}
    for i, t in enumerate(texts):
        ok = re.fullmatch(r"\$[0-9]+(\.[0-9]{1,2})?", t) and Decimal(t[1:]) < Decimal("100000000")
        assert got[i] == (Decimal(t[1:]).quantize(Decimal("0.01")) if ok else None), t


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 33), st.integers(0, 99)), min_size=1, max_size=20))
def test_expiry_parsing_matches_python(spark, parts):
    from pyspark.sql import functions as F

    from paystar.functions.columns import expiry_date

    texts = [f"{m:02d}/{d:02d}/{y:02d}" for m, d, y in parts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.e for r in df.select("i", expiry_date(F.col("t")).alias("e")).collect()}
    for i, (m, d, y) in enumerate(parts):
        try:
            want = dt.date(1900 + y if y >= 70 else 2000 + y, m, d)
        except ValueError:
            want = None
        assert got[i] == want, texts[i]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("12 ,;a")), max_size=10)), min_size=1, max_size=20))
def test_product_lists_match_python(spark, texts):
    from pyspark.sql import functions as F

    from paystar.functions.columns import product_id_list

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: sorted(r.ids) for r in df.select("i", product_id_list(F.col("t")).alias("ids")).collect()}
    for i, t in enumerate(texts):
        want = sorted({p.strip(" ") for p in (t or "").split(",")} - {""})
        assert got[i] == want, t


@SETTINGS
@given(st.lists(st.tuples(st.dates(dt.date(1930, 1, 1), dt.date(2005, 12, 31)),
                          st.dates(dt.date(2021, 1, 1), dt.date(2023, 12, 31))), min_size=1, max_size=12))
def test_age_bands_match_python(spark, pairs):
    rows, holders = [], []
    for i, (born, day) in enumerate(pairs):
        user = f"u{i}"
        holders.append((user, born.strftime("%b ") + str(born.day) + born.strftime(", %Y")))
        noon = dt.datetime.combine(day, dt.time(12))
        rows.append((f"t{i}", "c1", noon, Decimal("10.00"), False, user, noon))
    payments = _df(spark, rows)
    cardholders = spark.createDataFrame(holders, "user_id string, birth_date string")
    got = {r.age_band: r.n_payments for r in kpis.cardholder_age_bands(payments, cardholders).collect()}
    want = {}
    for born, day in pairs:
        age = day.year - born.year - ((day.month, day.day) < (born.month, born.day))
        band = next(label for label, low, high in kpis.AGE_BANDS if low <= age <= high)
        want[band] = want.get(band, 0) + 1
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 86400 * 60), st.integers(-5_000_000_000, 3 * 86_400_000_000)),
                min_size=1, max_size=15))
def test_late_report_matches_python(spark, pairs):
    from paystar.operators import integrity

    base = dt.datetime(2022, 1, 1)
    rows = []
    for i, (ts_s, delay_us) in enumerate(pairs):
        ts = base + dt.timedelta(seconds=ts_s)
        rows.append((f"t{i}", "c1", ts, Decimal("1.00"), False, "u1", ts + dt.timedelta(microseconds=delay_us)))
    got = {r.month: (r.n_rows, r.n_late, r.max_delay_seconds) for r in integrity.late_payment_report(_df(spark, rows)).collect()}
    want = {}
    for ts_s, delay_us in pairs:
        ts = base + dt.timedelta(seconds=ts_s)
        month = dt.date(ts.year, ts.month, 1)
        n, late, mx = want.get(month, (0, 0, None))
        secs = delay_us // 1_000_000
        want[month] = (n + 1, late + (delay_us > 86_400_000_000), secs if mx is None else max(mx, secs))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["b1", "b2", "b3"]), st.integers(0, 999)), min_size=1, max_size=15))
def test_above_average_is_exact(spark, rows_in):
    from fractions import Fraction

    from paystar.operators import companies

    rows = []
    for i, (biz, cents) in enumerate(rows_in):
        rows.append((f"t{i}", biz, Decimal(cents) / 100))
    df = spark.createDataFrame(
        [(t, "c1", b, T0, a, False, None, "u1", 0.0, 0.0, T0) for t, b, a in rows], PAYMENTS_SCHEMA
    )
    firms = spark.createDataFrame([(b, b.upper()) for b in ("b1", "b2", "b3")], "company_id string, company_name string")
    got = {r.company_id for r in companies.companies_above_average_payment(df, firms).collect()}
    mean = Fraction(sum(int(a * 100) for _, _, a in rows), 100 * len(rows))
    want = {b for _, b, a in rows if Fraction(int(a * 100), 100) > mean}
    assert got == want
