"""Files read from storage agree with the line-based loaders; catalog tables round-trip."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest

from paystar.plans import catalog
from paystar.sources import csv_files, feed_files
from paystar.tables import read_table
from tests.helpers import duck_rows


def _write_files(base, prefix):
    folder = tempfile.mkdtemp(prefix="paystar-files-")
    lines = defaultdict(list)
    for f, n, line in duck_rows("SELECT file_name, line_no, line FROM feed_lines ORDER BY file_name, line_no", base):
        if f.startswith(prefix):
            lines[f].append(line)
    paths = []
    for f, content in lines.items():
        path = os.path.join(folder, f)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in content))
        paths.append(path)
    return paths


CASES = {
    "users_": (lambda s, p: csv_files.load_users_multi_country(s, p), feed_files.load_users_csv),
    "companies_": (lambda s, p: csv_files.load_csv(s, p, feed_files.COMPANY_COLUMNS), feed_files.load_companies_csv),
    "credit_cards_": (lambda s, p: csv_files.load_csv(s, p, feed_files.CARD_COLUMNS), feed_files.load_cards_csv),
    "transactions_": (csv_files.load_transactions_csv_files, feed_files.load_transactions_csv),
    "products_": (csv_files.load_products_csv_files, feed_files.load_products_csv),
}


@pytest.mark.parametrize("prefix", sorted(CASES))
def test_csv_files_match_line_loaders(spark, data_root, prefix):
    base = f"{data_root}/sf0.01"
    from_files, from_lines = CASES[prefix]
    ok_files, bad_files = from_files(spark, _write_files(base, prefix))
    ok_lines, bad_lines = from_lines(read_table(spark, base, "feed_lines"))
    value_cols = [c for c in ok_lines.columns if c not in ("file_name", "line_no")]
    a = Counter(tuple(r) for r in ok_files.select(*value_cols).collect())
    b = Counter(tuple(r) for r in ok_lines.select(*value_cols).collect())
    assert a == b
    assert bad_files.count() == bad_lines.count()


def test_catalog_tables(spark):
    location = tempfile.mkdtemp(prefix="paystar-db-")
    names = catalog.create_star_tables(spark, "paystar_test_db", location)
    assert spark.table("paystar_test_db.payments").schema == catalog.STAR_SCHEMAS["payments"]
    again = catalog.create_star_tables(spark, "paystar_test_db", location)
    assert names == again
    snap = catalog.materialize(spark.range(3).toDF("card_id"), "paystar_test_db.snapshot")
    assert snap.count() == 3
    catalog.rename_table(spark, "paystar_test_db.snapshot", "paystar_test_db.snapshot_v1")
    assert spark.table("paystar_test_db.snapshot_v1").count() == 3
