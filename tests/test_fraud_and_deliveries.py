"""Risk scores, the fraud review and the comparison of deliveries against plain Python on small tables."""

import collections
import random

import numpy as np
import pytest

from paystar.operators import cards, deliveries, investigations
from paystar.operators.graph import visiting_shares
from paystar.plans import jobs, reports
from paystar.tables import read_table


def plain_shares(edges, starts):
    """The same walk as a linear system."""
    nodes = sorted({("l", a) for a, _, _ in edges} | {("r", b) for _, b, _ in edges})
    at = {n: i for i, n in enumerate(nodes)}
    links = np.zeros((len(nodes), len(nodes)))
    for a, b, n in edges:
        links[at["l", a], at["r", b]] = links[at["r", b], at["l", a]] = n
    start = np.array([n in {("l", s) for s in starts} for n in nodes], float)
    shares = np.linalg.solve(np.eye(len(nodes)) - 0.85 * (links / links.sum(1, keepdims=True)).T, 0.15 * start / start.sum())
    return dict(zip(nodes, shares))


@pytest.mark.parametrize("shape", ["crowd", "chain"])
def test_visiting_shares_match_a_linear_system(spark, shape):
    pick = random.Random(5)
    if shape == "crowd":  # with an island that no start reaches
        pairs = {(f"c{pick.randrange(40)}", f"b{pick.choice([0, 0, 0, *range(9)])}") for _ in range(150)} | {("x", "y"), ("z", "y")}
    else:
        pairs = {(f"c{i:02}", f"b{i + d:02}") for i in range(3) for d in (0, 1)}
    edges, starts = [(a, b, pick.randrange(1, 5)) for a, b in sorted(pairs)], ["c00" if shape == "chain" else "c1", "c3", "unused"]
    left, right = visiting_shares(spark.createDataFrame(edges, "left string, right string, n long"), spark.createDataFrame([(s,) for s in starts], "left string"))
    got = {("l", r.left): r.score for r in left.collect()} | {("r", r.right): r.score for r in right.collect()}
    want = plain_shares(edges, starts)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1, abs=1e-9)
    for node, share in want.items():
        assert got[node] == pytest.approx(share, rel=1e-3, abs=1e-15)


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_risk_scores_cover_all_places(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = reports.card_risk_scores(spark, folder).collect()
    assert len({(r.kind, r.id) for r in rows}) == len(rows) > 0
    assert sum(r.score for r in rows) == pytest.approx(1, abs=1e-6)
    payments = read_table(spark, folder, "payments")
    assert investigations.card_risk_scores(payments.filter("NOT declined")).collect() == []


def test_deliveries_are_compared_by_their_latest_rows(spark):
    """Made-up deliveries: a header, repeated keys, empty against NULL values, keys on one side."""
    companies = ["company_id,company_name,phone,email,country,website", "b1,Ann,1,,UK,w", "b2,Old,1,e,UK,w", "b2,Bob,1,e,UK,w", "b3,Cy,2,e,UK,w"]
    dump = ["b1','Ann','1','','UK','w", "b2','Bob','7','e','FR','w", "b4','Di','2','e','UK','w"]
    insert = "INSERT INTO company (id, company_name, phone, email, country, website) VALUES ('{}');"
    lines = [("companies_000.csv", i + 1, t) for i, t in enumerate(companies)] + [("dump_000.sql", i + 1, insert.format(t)) for i, t in enumerate(dump)]
    feed = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    assert {tuple(r) for r in deliveries.compare_deliveries(feed).collect()} == {
        ("companies", "b1", None, None), ("companies", "b2", "changed", "country,phone"),
        ("companies", "b3", "only in files", None), ("companies", "b4", "only in dumps", None)}


def test_delivery_comparison_counts_agreeing_keys(spark, sf_dir, scratch):
    differences = jobs.delivery_comparison_job(spark, sf_dir, scratch)
    agreement = {r.table_name: r for r in spark.read.parquet(f"{scratch}/agreement").collect()}
    counts = {r.table_name: r["count"] for r in differences.groupBy("table_name").count().collect()}
    assert agreement and all(r.n_agreeing + counts.get(t, 0) == r.n_keys for t, r in agreement.items())
