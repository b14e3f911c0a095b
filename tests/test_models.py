"""Segments form a k-means fixed point; the decline model beats chance on held-out payments."""

import math

import pytest

from paystar.operators import models
from paystar.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_segments_are_a_kmeans_fixed_point(spark, data_root, which):
    payments = read_table(spark, f"{data_root}/{which}", "payments")
    k = 4
    seg = {r.user_id: (r.segment, r.distance) for r in models.user_behavior_segments(payments, k=k).collect()}
    pts = {r.user_id: [r.z0, r.z1, r.z2] for r in models.standardized(models.user_features(payments)).collect()}
    assert seg.keys() == pts.keys()
    members = {j: [pts[u] for u, (s, _) in seg.items() if s == j] for j in range(k)}
    assert all(members[j] for j in range(k))
    centroids = {j: [sum(x[i] for x in m) / len(m) for i in range(3)] for j, m in members.items()}
    for u, (s, d) in seg.items():
        own = math.dist(pts[u], centroids[s])
        assert abs(own - d) < 1e-6
        assert all(own <= math.dist(pts[u], centroids[j]) + 1e-6 for j in range(k))


def test_decline_model_holdout_auc(spark, data_root):
    base = f"{data_root}/sf0.01"
    _, auc = models.fit_decline_risk(read_table(spark, base, "payments"), read_table(spark, base, "cardholders"))
    # About two thirds of declines fall thinly on ordinary cards and cannot be
    # told apart from approvals; the rest come from a few mostly-declined
    # cards. That caps the attainable area near 0.7; chance is 0.5.
    assert auc > 0.65


def test_decline_model_flags_cards(spark, data_root):
    base = f"{data_root}/sf0.01"
    out = models.decline_risk_model(read_table(spark, base, "payments"), read_table(spark, base, "cardholders"))
    rows = out.collect()
    assert len({r.card_id for r in rows}) == len(rows)
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    risky = [r for r in rows if r.risky]
    assert risky and sum(r.decline_rate for r in risky) / len(risky) > 0.5
