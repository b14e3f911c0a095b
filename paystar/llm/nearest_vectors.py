"""Nearest neighbours by inner product: small-world graphs over shards of the vectors.

Every shard gets a hierarchical navigable small-world graph of its own, kept as
flat arrays of neighbour numbers. A query walks each shard's graph and the
shards' results are merged. The search is approximate; the scores aren't.

Vectors that are NULL, empty, all zero, or hold NULL, NaN or infinite values
take no part, nor do rows without an id. Of rows with one id, the greatest vector
counts. Shorter vectors count as filled up with zeros. Equal vectors are one node,
whatever their number. Empty tables give no rows, and other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import cut
from paystar.tables import read_table

#: Neighbours a node may have in the lowest layer and in the layers above, and those it picks when added.
LOW_LINKS, HIGH_LINKS, NEW_LINKS = 32, 16, 16
#: Nodes kept in view while a place for a new node is searched, and while a query is answered.
BUILD_WIDTH, SEARCH_WIDTH = 64, 96
#: Nodes added at once; they see each other by direct comparison.
BATCH = 1024
#: Nodes whose neighbours a walk looks at in one step.
STEP = 4
#: Marks of visited nodes held at once (four bytes each).
MARKS = 16_000_000
#: Most numbers in the vectors of one shard (64 million bytes as 4-byte numbers).
SHARD_VALUES = 16_000_000
#: Queries that one task answers on one shard.
QUERIES_AT_ONCE = 100_000

INDEX_SCHEMA = "shard int, node int, ids array<long>, vector array<double>, links array<int>"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def walk(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int):
    """The ``width`` best nodes that each query finds from its ``start`` node: numbers (-1 where none) and products, best first."""
    found = np.full((len(queries), width), -1, np.int64)
    near = np.full((len(queries), width), -np.inf, np.float32)
    some = max(1, MARKS // max(1, len(links)))
    for a in range(0, len(queries), some):
        _walk_some(links, vectors, queries[a : a + some], start[a : a + some], found[a : a + some], near[a : a + some])
    return found, near


def _walk_some(links, vectors, queries, start, found, near) -> None:
    width = found.shape[1]
    marks = np.zeros((len(queries), len(links)), np.int32)
    every = np.arange(len(queries))
    found[:, 0], near[:, 0] = start, np.einsum("ij,ij->i", queries, vectors[start])
    marks[every, start] = 1
    fresh = np.zeros(found.shape, bool)
    fresh[:, 0] = True
    while True:
        row, place = np.nonzero(fresh & (np.cumsum(fresh, axis=1) <= STEP))
        if not len(row):
            return
        fresh[row, place] = False
        node = links[found[row, place]]
        row = np.repeat(row, links.shape[1])
        node = node.ravel()
        new = node >= 0
        row, node = row[new], node[new]
        new = marks[row, node] == 0
        row, node = row[new], node[new]
        number = np.arange(1, len(row) + 1, dtype=np.int32)
        marks[row, node] = number  # a node met twice in this step keeps one of its numbers
        new = marks[row, node] == number
        row, node = row[new], node[new]
        product = np.einsum("ij,ij->i", queries[row], vectors[node])
        new = product > near[row, -1]
        row, node, product = row[new], node[new], product[new]
        if not len(row):
            continue
        rows, first, size = np.unique(row, return_index=True, return_counts=True)
        line, column = np.repeat(np.arange(len(rows)), size), width + np.arange(len(row)) - np.repeat(first, size)
        shape = (len(rows), size.max())
        all_near = np.hstack([near[rows], np.full(shape, -np.inf, np.float32)])
        all_found = np.hstack([found[rows], np.full(shape, -1)])
        all_fresh = np.hstack([fresh[rows], np.zeros(shape, bool)])
        all_near[line, column], all_found[line, column], all_fresh[line, column] = product, node, True
        best = np.argsort(-all_near, axis=1)[:, :width]
        near[rows] = np.take_along_axis(all_near, best, 1)
        found[rows] = np.take_along_axis(all_found, best, 1)
        fresh[rows] = np.take_along_axis(all_fresh, best, 1)


def spread_links(vectors: np.ndarray, found: np.ndarray, near: np.ndarray, size: int):
    """Choose ``size`` neighbours out of candidates that are sorted best first.

    A candidate closer to a chosen one than to the node itself waits, so that
    links lead in many directions; places left over go to the closest of those.
    """
    chosen = np.zeros(found.shape, bool)
    for a in range(0, len(found), BATCH):
        part = slice(a, a + BATCH)
        near_part, picked = near[part], chosen[part]
        points = vectors[found[part]]
        between = points @ points.transpose(0, 2, 1)
        left = np.full(len(points), size)
        for j in range(found.shape[1]):
            clash = ((between[:, j] > near_part[:, j, None]) & picked).any(1)
            picked[:, j] = ~clash & (left > 0) & (near_part[:, j] > -np.inf)
            left -= picked[:, j]
    best = np.argsort(~chosen, axis=1, kind="stable")[:, :size]
    return np.take_along_axis(found, best, 1), np.take_along_axis(near, best, 1)


def _sorted_candidates(found: np.ndarray, near: np.ndarray, most: int):
    best = np.argsort(-near, axis=1)[:, :most]
    return np.take_along_axis(found, best, 1), np.take_along_axis(near, best, 1)


def _link_back(links, near, vectors, nodes) -> None:
    """Let the neighbours of the newly added ``nodes`` know them too."""
    target, source, product = links[nodes].ravel(), np.repeat(nodes, links.shape[1]), near[nodes].ravel()
    known = (target < 0) | (links[np.maximum(target, 0)] == source[:, None]).any(1)
    target, source, product = target[~known], source[~known], product[~known]
    order = np.lexsort((-product, target))
    target, source, product = target[order], source[order], product[order]
    targets, first, size = np.unique(target, return_index=True, return_counts=True)
    if not len(targets):
        return
    most = links.shape[1]
    line, place = np.repeat(np.arange(len(targets)), size), np.arange(len(target)) - np.repeat(first, size)
    fits = place < most
    found = np.hstack([links[targets], np.full((len(targets), min(most, size.max())), -1)])
    close = np.hstack([near[targets], np.full((len(targets), min(most, size.max())), -np.inf, np.float32)])
    found[line[fits], most + place[fits]], close[line[fits], most + place[fits]] = source[fits], product[fits]
    found, close = _sorted_candidates(found, close, found.shape[1])
    full = found[:, most] >= 0
    links[targets[~full]], near[targets[~full]] = found[~full, :most], close[~full, :most]
    if full.any():
        links[targets[full]], near[targets[full]] = spread_links(vectors, found[full], close[full], most)


def build_layer(vectors: np.ndarray, above: list[np.ndarray], most: int) -> np.ndarray:
    """Neighbour numbers of one layer, -1 where a node has fewer than ``most``; ``above`` holds the higher layers, top first."""
    links = np.full((len(vectors), most), -1, np.int64)
    near = np.full((len(vectors), most), -np.inf, np.float32)
    for a in range(0, len(vectors), BATCH):
        nodes = np.arange(a, min(a + BATCH, len(vectors)))
        own = vectors[nodes] @ vectors[nodes].T
        np.fill_diagonal(own, -np.inf)
        found, close = np.broadcast_to(nodes, own.shape), own
        found, close = _sorted_candidates(found, close, BUILD_WIDTH)
        if a:
            others, nearness = walk(links[:a], vectors, vectors[nodes], descend(above, vectors, vectors[nodes]), BUILD_WIDTH)
            found, close = _sorted_candidates(np.hstack([found, others]), np.hstack([close, nearness]), BUILD_WIDTH)
        found, close = spread_links(vectors, found, close, min(NEW_LINKS, most))
        links[nodes, : found.shape[1]] = np.where(close > -np.inf, found, -1)
        near[nodes, : found.shape[1]] = close
        _link_back(links, near, vectors, nodes)
    return links


def descend(above: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The node from which each query enters the layer below ``above``."""
    start = np.zeros(len(queries), np.int64)
    for links in above:
        start = walk(links, vectors, queries, start, STEP)[0][:, 0]
    return start


def build_graph(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the vectors and, for vectors in that order, the links of each layer, top first.

    Products rank like distances once all vectors are equally long, so each gets
    one more number that fills it up to the longest one's length.
    """
    levels = np.random.default_rng(seed).geometric(1 - 1 / HIGH_LINKS, len(vectors)) - 1
    order = np.argsort(-levels, kind="stable")
    vectors = vectors[order].astype(np.float32)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    vectors = np.hstack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]])
    layers: list[np.ndarray] = []
    for level in range(levels.max(), -1, -1):
        layers.append(build_layer(vectors[: (levels >= level).sum()], layers, HIGH_LINKS if level else LOW_LINKS))
    return order, layers


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    size = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(size), size.max()))
    out[np.arange(out.shape[1]) < size[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _shard_graph(key: tuple, rows: pa.Table) -> pa.Table:
    shard = key[0].as_py()
    rows = rows.combine_chunks()
    order, layers = build_graph(_matrix(rows["vector"]), shard)
    flat = [np.concatenate([links[i] for links in reversed(layers) if i < len(links)]) for i in range(len(order))]
    return pa.table({
        "shard": pa.array(np.full(len(order), shard), pa.int32()), "node": pa.array(np.arange(len(order)), pa.int32()),
        "ids": rows["ids"].take(pa.array(order)).cast(pa.list_(pa.int64())),
        "vector": rows["vector"].take(pa.array(order)).cast(pa.list_(pa.float64())),
        "links": pa.array(flat, pa.list_(pa.int32())),
    })


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id``, ``vector``: one row per id, without the vectors that can't be compared."""
    value = F.col(vector).cast("array<double>")
    good = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    return rows.where(F.col(vec_id).isNotNull() & good).groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.max(value).alias("vector"))


def build_index(vectors: DataFrame, found: int = 20) -> DataFrame:
    """Graphs over ``vectors`` (columns of ``usable_vectors``): one row per node, to be stored and searched many times.

    Of equal vectors the node names the ``found`` + 1 smallest ids: no others can be
    among the ``found`` nearest of a query. ``links`` holds the neighbours in the
    lowest layer, then those in each layer above that the node reaches. The number of
    shards grows with the root of the number of vectors, and keeps a shard in one
    task's memory.
    """
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = vectors.withColumn("copy", copy).where(F.col("copy") <= found + 1)
    nodes = cut(nodes.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    count, longest = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = max(1, math.isqrt(count) // 16, math.ceil(count * longest / SHARD_VALUES))
    placed = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "ids", "vector")
    return placed.repartition(shards, "shard").groupBy("shard").applyInArrow(_shard_graph, INDEX_SCHEMA)


def search_index(index: DataFrame, queries: DataFrame, found: int = 20) -> DataFrame:
    """The ``found`` nearest ids of each query (``query_id``, ``vector``), its own id left out.

    Returns ``query_id``, ``rank``, ``vec_id``, ``score``: the exact inner product, equal
    ones by ascending id. Each shard's graph meets the queries in bounded blocks,
    one task for each shard and block. ``index`` should be stored or cut.
    """
    def answer(key: tuple, nodes: pa.Table, asked: pa.Table) -> pa.Table:
        return _search_shard(nodes.combine_chunks(), asked.combine_chunks(), found)

    shards = index.select("shard").distinct()
    blocks = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    tasks = max(1, shards.count() * blocks)
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    every = shards.agg(F.collect_list("shard").alias("every")).first()[0]
    asked = queries.select("query_id", "vector", block.alias("block"), F.explode(F.array(*map(F.lit, every)).cast("array<int>")).alias("shard"))
    nodes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["shard", "block"]
    near = nodes.repartition(tasks, *keys).groupBy(*keys).cogroup(asked.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(answer, FOUND_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= found).select("query_id", "rank", "vec_id", "score")


def _search_shard(nodes: pa.Table, asked: pa.Table, found: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(nodes) or not len(asked):
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    exact, wanted = _matrix(nodes["vector"]), _matrix(asked["vector"])
    shared = min(exact.shape[1], wanted.shape[1])
    exact, wanted = np.ascontiguousarray(exact[:, :shared]), np.ascontiguousarray(wanted[:, :shared])
    vectors, queries = exact.astype(np.float32), wanted.astype(np.float32)
    size = pc.list_value_length(nodes["links"]).to_numpy()
    flat, first = pc.list_flatten(nodes["links"]).to_numpy(), np.cumsum(size) - size
    layers, width, at = [], LOW_LINKS, 0
    while (size > at).any():
        inside = first[size > at]
        layers.insert(0, flat[inside[:, None] + at + np.arange(width)])
        at, width = at + width, HIGH_LINKS
    best, _ = walk(layers[-1], vectors, queries, descend(layers[:-1], vectors, queries), max(SEARCH_WIDTH, 2 * found))
    best = best[:, : found + 1 + found // 2]  # a few to spare: nearness was measured in single precision
    row, place = np.nonzero(best >= 0)
    node = best[row, place]
    score = np.concatenate([np.einsum("ij,ij->i", wanted[row[a : a + 65536]], exact[node[a : a + 65536]]) for a in range(0, len(row), 65536)])
    copies = pc.list_value_length(nodes["ids"]).to_numpy()
    ids, start = pc.list_flatten(nodes["ids"]).to_numpy(), np.cumsum(copies) - copies
    times = copies[node]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    vec_id, row, score = ids[np.repeat(start[node], times) + nth], np.repeat(row, times), np.repeat(score, times)
    query_id = asked["query_id"].to_numpy()[row]
    other = vec_id != query_id
    vec_id, row, score, query_id = vec_id[other], row[other], score[other], query_id[other]
    order = np.lexsort((vec_id, -score, row))
    row = row[order]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else row
    place = np.arange(len(row)) - np.repeat(first, np.diff(np.r_[first, len(row)]))
    order = order[place < found]
    return pa.table([query_id[order], vec_id[order], score[order]], schema=schema)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one in the ``embeddings`` table."""
    vectors = cut(usable_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding"))
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return search_index(cut(build_index(vectors)), queries)
