"""Loaders agree with a plain-Python reading of the same lines."""

import csv
import re
from decimal import Decimal, InvalidOperation

import pytest

from paystar.sources import feed_files, sql_dumps
from paystar.tables import read_table
from tests.helpers import duck_rows

LINES_SQL = "SELECT file_name, line_no, line FROM feed_lines"


def _data_lines(base, pattern):
    for f, n, line in duck_rows(LINES_SQL, base):
        if re.search(pattern.replace(r"\z", "$"), f) and n > 1:
            if line.endswith("\r"):
                line = line[:-1]
            if line:
                yield f, n, line


def _fields(line, sep=","):
    return [v if v != "" else None for v in next(csv.reader([line], delimiter=sep, quotechar='"'))]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["users", "companies", "cards"])
def test_text_tables_match_python_csv(spark, data_root, which, table):
    base = f"{data_root}/{which}"
    loader, pattern = feed_files.FILE_LOADERS[table]
    width = {"users": 10, "companies": 6, "cards": 9}[table]
    accepted, rejected = loader(read_table(spark, base, "feed_lines"), pattern)
    want_ok, want_bad = set(), set()
    for f, n, line in _data_lines(base, pattern):
        vals = _fields(line)
        (want_ok if len(vals) == width else want_bad).add((f, n, *vals) if len(vals) == width else (f, n))
    got_ok = {(r["file_name"], r["line_no"], *[r[c] for c in accepted.columns[:width]]) for r in accepted.collect()}
    got_bad = {(r["file_name"], r["line_no"]) for r in rejected.collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


def _ok_ts(v):
    from datetime import datetime
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        return False
    try:
        datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _ok_amount(v):
    if not re.fullmatch(r"[+-]?\d+(\.\d{1,2})?", v):
        return False
    try:
        return abs(Decimal(v)) < Decimal("100000000")
    except InvalidOperation:
        return False


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_transactions_match_python(spark, data_root, which):
    base = f"{data_root}/{which}"
    accepted, rejected = feed_files.load_transactions_csv(read_table(spark, base, "feed_lines"))
    want_ok = set()
    for f, n, line in _data_lines(base, feed_files.TRANSACTIONS_FILES):
        v = _fields(line, ";")
        if len(v) != 10:
            continue
        checks = [(v[3], _ok_ts), (v[4], _ok_amount), (v[5], lambda x: x in ("0", "1")),
                  (v[8], lambda x: re.fullmatch(r"[+-]?\d+(\.\d+)?", x)), (v[9], lambda x: re.fullmatch(r"[+-]?\d+(\.\d+)?", x))]
        if all(x is None or ok(x) for x, ok in checks):
            want_ok.add((f, n, v[0], None if v[4] is None else Decimal(v[4]), None if v[5] is None else v[5] == "1"))
    got = {(r["file_name"], r["line_no"], r["transaction_id"], r["amount"], r["declined"]) for r in accepted.collect()}
    assert got == want_ok
    assert rejected.count() + accepted.count() == len(list(_data_lines(base, feed_files.TRANSACTIONS_FILES)))


def _dump_values(text, quote):
    out, i = [], 0
    pattern = re.compile(rf"\s*({quote}(?:[^{quote}]|{quote}{quote})*{quote}|[^,]*)")
    while True:
        m = pattern.match(text, i)
        v = m.group(1).strip()
        if v.startswith(quote) and v.endswith(quote) and len(v) >= 2:
            out.append(v[1:-1].replace(quote * 2, quote))
        else:
            out.append(None if v in ("", "NULL") else v)
        i = m.end()
        j = text.find(",", i)
        if j < 0:
            return out
        i = j + 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["company", "credit_card", "user"])
def test_dump_tables_match_python(spark, data_root, which, table):
    base = f"{data_root}/{which}"
    quote, names = sql_dumps.DUMP_TABLES[table]
    rows, _ = sql_dumps.parse_dump(read_table(spark, base, "feed_lines"), table)
    stmt = re.compile(rf"^\s*INSERT\s+INTO\s+{table}\s*\(([^)]*)\)\s*VALUES\s*\((.*)\)\s*;?\s*$")
    want = set()
    for f, n, line in duck_rows(LINES_SQL, base):
        if not f.endswith(".sql"):
            continue
        m = stmt.match(line)
        if not m:
            continue
        cols = [c.strip() for c in m.group(1).split(",")]
        vals = _dump_values(m.group(2), quote)
        if len(cols) == len(vals) and len(set(cols)) == len(cols):
            d = dict(zip(cols, vals))
            want.add((f, n, *[d.get(src) for src in names]))
    got = {(r["file_name"], r["line_no"], *[r[dst] for dst in names.values()]) for r in rows.collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dump_transactions_match_python(spark, data_root, which):
    base = f"{data_root}/{which}"
    rows, rejected = sql_dumps.parse_dump(read_table(spark, base, "feed_lines"), "transaction")
    stmt = re.compile(r"^\s*INSERT\s+INTO\s+transaction\s*\(([^)]*)\)\s*VALUES\s*\((.*)\)\s*;?\s*$")
    checks = {
        "timestamp": _ok_ts,
        "amount": _ok_amount,
        "declined": lambda x: x in ("0", "1"),
        "lat": lambda x: re.fullmatch(r"[+-]?\d+(\.\d+)?", x),
        "longitude": lambda x: re.fullmatch(r"[+-]?\d+(\.\d+)?", x),
    }
    want_ok, seen = set(), 0
    for f, n, line in duck_rows(LINES_SQL, base):
        if not f.endswith(".sql") or not re.match(r"^\s*INSERT\s+INTO\s+transaction\s*\(", line):
            continue
        seen += 1
        m = stmt.match(line)
        if not m:
            continue
        cols = [c.strip() for c in m.group(1).split(",")]
        vals = _dump_values(m.group(2), "'")
        if len(cols) != len(vals) or len(set(cols)) != len(cols):
            continue
        d = dict(zip(cols, vals))
        if all(d.get(c) is None or ok(d[c]) for c, ok in checks.items()):
            amount = d.get("amount")
            want_ok.add((f, n, d.get("id"), None if amount is None else Decimal(amount)))
    got = {(r.file_name, r.line_no, r.transaction_id, r.amount) for r in rows.collect()}
    assert got == want_ok
    assert len(got) + rejected.count() == seen
