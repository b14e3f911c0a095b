"""Approximate reports stay within their stated error of the exact answer."""

import pytest

from paystar.operators import approx
from paystar.operators.current import CURRENT_PAYMENTS_SQL
from paystar.tables import Star
from tests.helpers import duck_rows


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= (1 if exact < 20 else rel * exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_users_by_company_country(spark, data_root, which):
    base = f"{data_root}/{which}"
    got = {r[0]: r[1] for r in approx.approx_distinct_users_by_company_country(
        *[getattr(Star.load(spark, base), t) for t in ("payments", "companies")]).collect()}
    exact = {r[0]: r[1] for r in duck_rows(approx.APPROX_DISTINCT_USERS_EXACT_SQL, base)}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_active_cards(spark, data_root, which):
    base = f"{data_root}/{which}"
    got = {r[0]: r[1] for r in approx.approx_daily_active_cards(Star.load(spark, base).payments).collect()}
    exact = {r[0]: r[1] for r in duck_rows(approx.APPROX_DAILY_ACTIVE_CARDS_EXACT_SQL, base)}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_amount_quantiles(spark, data_root, which):
    base = f"{data_root}/{which}"
    s = Star.load(spark, base)
    got = approx.approx_amount_quantiles_by_user_country(s.payments, s.cardholders).collect()
    sql = f"""WITH {CURRENT_PAYMENTS_SQL}
    SELECT h.country, list(p.amount ORDER BY p.amount) FROM current_payments p
    JOIN cardholders h ON h.user_id = p.user_id WHERE p.amount IS NOT NULL GROUP BY h.country"""
    sorted_amounts = {r[0]: r[1] for r in duck_rows(sql, base)}
    assert {r[0] for r in got} == sorted_amounts.keys()
    for row in got:
        values = sorted_amounts[row[0]]
        n = len(values)
        for q, est in ((0.5, row[1]), (0.9, row[2]), (0.99, row[3])):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any((q - 0.01) * n <= r <= (q + 0.01) * n + 1 for r in ranks), (row[0], q, est)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_companies(spark, data_root, which):
    base = f"{data_root}/{which}"
    got = approx.approx_top_companies_by_count(Star.load(spark, base).payments, k=10).collect()
    counts = {r[0]: r[1] for r in duck_rows(approx.APPROX_TOP_COMPANIES_EXACT_SQL, base)}
    total = sum(counts.values())
    assert len(got) == min(10, len(counts))
    assert len({r[0] for r in got}) == len(got)
    for cid, n in got:
        assert abs(n - counts[cid]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    listed = {r[0] for r in got}
    assert all(c in listed for c, n in counts.items() if n > kth + 0.002 * total)
