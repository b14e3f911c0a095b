"""Connected components are right, and small graphs are held in few partitions."""

import pytest

from paystar.operators import graph

#: Two chains, a node linked to itself, and a link given twice.
EDGES = [*((i, i + 1) for i in range(30)), *((i + 2, i) for i in range(100, 140, 2)), (200, 200), (3, 4)]


@pytest.mark.parametrize("small", [True, False])
def test_small_graphs_are_held_in_few_partitions(spark, monkeypatch, small):
    stored = []
    edges = spark.createDataFrame(EDGES, "a long, b long")
    kind, checkpoint = type(edges), type(edges).checkpoint

    def noted(self, *args):
        out = checkpoint(self, *args)
        stored.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(kind, "checkpoint", noted)
    if not small:
        monkeypatch.setattr(graph, "SMALL_GRAPH", 0)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = {tuple(r) for r in graph.connected_components(edges).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {*((i, 0) for i in range(31)), *((i, 100) for i in range(100, 142, 2)), (200, 200)}
    assert len(stored) > 2 and (max(stored[1:]) <= graph.FEWEST_TASKS) == small
