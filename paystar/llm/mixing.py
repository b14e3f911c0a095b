"""Mixing document sources to target weights.

Documents may belong to several sources at once. Those with the same set of
sources form a pattern, whose words are one supply; every source has a quota.
A minimum-cost flow routes supplies to quotas, where the first pass over a
pattern's documents is free and each further pass costs more than the last.
What a pattern has to give is then taken from its documents in a seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import broadcast_if_small, cut, row_key, running_total, word_count
from paystar.tables import read_table

#: Most times that one document may appear in the mix.
MAX_COPIES = 3

#: Source weights of the ready-made mix, given in turn to the sources by name.
WEIGHT_CYCLE = (1, 2, 3)

#: Documents of each pattern that are tried for the last words below its target, once the gap is below a mean document.
FILLERS = 100

#: Patterns are planned on the driver; more than this many is an error, not a cut.
MAX_PATTERNS = 200_000


def capped_targets(sizes: dict[str, int], weights: dict[str, float], max_copies: int = MAX_COPIES) -> dict[str, float]:
    """Share out the sum of ``sizes`` by weight, no source above ``max_copies`` times its size.

    What a capped source can't take is shared again by weight among the others.
    """
    targets = {s: 0.0 for s in sizes}
    rest, total = {s for s, n in sizes.items() if n > 0}, float(sum(sizes.values()))
    while rest:
        weight = sum(weights[s] for s in rest)
        share = {s: total * weights[s] / weight for s in rest}
        full = {s for s in rest if share[s] > max_copies * sizes[s]}
        if not full:
            return targets | share
        for s in full:
            targets[s] = float(max_copies * sizes[s])
        total -= sum(targets[s] for s in full)
        rest -= full
    return targets


def route_supplies(
    supplies: dict[tuple[str, ...], int], quotas: dict[str, int], max_copies: int = MAX_COPIES
) -> dict[tuple[str, ...], dict[str, int]]:
    """Minimum-cost flow from patterns (tuples of sources) to source quotas.

    The cost of a word depends only on how often its pattern has been used, and
    grows with each pass. So the cheapest flow is reached by opening one pass
    after another and sending as much as possible before the next is opened;
    earlier words may move to another source, but never go back unused.
    """
    flow: dict[tuple[str, ...], dict[str, int]] = {p: {s: 0 for s in p} for p in supplies}
    holders: dict[str, list[tuple[str, ...]]] = {s: [] for s in quotas}
    for p in sorted(supplies):
        for s in p:
            holders[s].append(p)
    left = dict(quotas)
    for _ in range(max_copies):
        for start in sorted(supplies):
            supply = supplies[start]
            while supply > 0:
                came: dict[str, tuple[tuple[str, ...], str | None]] = {}
                queue: deque[tuple[tuple[str, ...], str | None]] = deque([(start, None)])
                seen, end = {start}, None
                while queue and end is None:
                    pattern, via = queue.popleft()
                    for s in pattern:
                        if s in came:
                            continue
                        came[s] = (pattern, via)
                        if left[s] > 0:
                            end = s
                            break
                        for other in holders[s]:
                            if other not in seen and flow[other][s] > 0:
                                seen.add(other)
                                queue.append((other, s))
                if end is None:
                    break
                path, s = [], end
                while s is not None:
                    pattern, via = came[s]
                    path.append((pattern, s, via))
                    s = via
                amount = min([supply, left[end], *(flow[p][via] for p, _, via in path if via is not None)])
                for p, s, via in path:
                    flow[p][s] += amount
                    if via is not None:
                        flow[p][via] -= amount
                left[end] -= amount
                supply -= amount
    return flow


def _fill_wide_gaps(placed: DataFrame, size: str, order: str, max_copies: int, patterns: int) -> DataFrame:
    """Take further documents until no pattern that has any to give lacks more than its mean document.

    Each turn lays those that fit the gap end to end and takes them as far as they
    reach. What is left is smaller than the first that didn't fit, so gaps shrink fast.
    """
    while True:
        gap = F.max("_take") - F.sum(F.col("copies") * F.col(size))
        mean = F.sum(size) / F.greatest(F.lit(1), F.count_if(F.col(size) > 0))
        gaps = cut(placed.groupBy(F.col("_key").alias("_wide")).agg(gap.alias("_gap"), mean.alias("_mean")).where("_gap > _mean"))
        fits = (F.col(size) > 0) & (F.col(size) <= F.col("_gap")) & (F.col("copies") < max_copies)
        fitting = placed.join(broadcast_if_small(gaps, patterns), F.col("_key") == F.col("_wide")).where(fits)
        fitting = cut(fitting.select("_wide", "_gap", F.col(size).alias("_n"), F.col(order).alias("_turn"), F.col("_before").alias("_at")))
        rows = fitting.count()
        if not rows:
            return placed
        more = running_total(fitting, "_wide", "_turn", "_n", "_laid", rows).where(F.col("_laid") + F.col("_n") <= F.col("_gap"))
        more = cut(more.select("_wide", "_at"))
        taken = (F.col("_key") == F.col("_wide")) & (F.col("_before") == F.col("_at")) & (F.col(size) > 0)
        copies = F.col("copies") + F.col("_at").isNotNull().cast("int")
        placed = cut(placed.join(broadcast_if_small(more), taken, "left").withColumn("copies", copies).drop("_wide", "_at"))


def choose_copies(
    docs: DataFrame, members: str, size: str, order: str, quotas: dict[str, int] | None = None,
    weights: dict[str, float] | None = None, max_copies: int = MAX_COPIES,
) -> tuple[DataFrame, dict[str, int], dict[str, float]]:
    """Add ``copies`` (how often the mix takes the document) and ``served`` (the source each copy counts for).

    ``members``: array of source names, at least one; ``size``: words; ``order``:
    a seeded long that fixes the order in which documents are taken. Quotas are
    given in words, or follow from ``weights`` and the sources' sizes (a
    document of several sources counts in each). Also returns the sizes and
    targets of the sources. ``docs`` should be cut: it is read several times.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_pattern", F.array_sort(F.array_distinct(members))).withColumn("_key", F.to_json("_pattern"))
    patterns = docs.groupBy("_key", "_pattern").agg(F.sum(size).alias("words"), F.count("*").alias("n"))
    found = patterns.limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of sources; use fewer sources")
    supplies = {tuple(r._pattern): r.words for r in found}
    sizes: dict[str, int] = {}
    for p, words in supplies.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + words
    targets = (
        {s: float(quotas.get(s, 0)) for s in sizes} if quotas is not None
        else capped_targets(sizes, weights or {s: 1.0 for s in sizes}, max_copies)
    )
    flow = route_supplies(supplies, {s: round(t) for s, t in targets.items()}, max_copies)

    routes = []
    for r in found:
        ends, at = [], 0
        for s, amount in sorted(flow[tuple(r._pattern)].items()):
            at += amount
            ends.append((s, at))
        routes.append((r._key, r.words, at, ends))
    schema = "_route string, _words long, _take long, _ends array<struct<source: string, end: long>>"
    plan = spark.createDataFrame(routes, schema)

    # Copy e of a document covers [e * words of the pattern + words before it, + its size).
    placed = running_total(docs, "_key", order, size, "_before", sum(r.n for r in found))
    placed = placed.join(F.broadcast(plan) if len(routes) <= 10_000 else plan, F.col("_key") == F.col("_route"))
    room = F.col("_take") - F.col("_before") - F.col(size)
    passes = F.least(F.floor(room / F.col("_words")) + 1, F.lit(max_copies))
    whole = F.when((room >= 0) & (F.col(size) > 0), passes).otherwise(0)
    placed = cut(placed.withColumn("copies", whole.cast("int")).drop("_route"))

    # Whole documents leave a gap at each pattern's end, smaller than the document that
    # didn't fit. A few others that do fit, largest first, fill it.
    placed = _fill_wide_gaps(placed, size, order, max_copies, len(routes))
    gaps = placed.groupBy("_key").agg((F.max("_take") - F.sum(F.col("copies") * F.col(size))).alias("_gap"))
    fits = (F.col(size) > 0) & (F.col(size) <= F.col("_gap")) & (F.col("copies") < max_copies)
    # Picked in two steps, so that no task reads more than 64 times as many for any number of partitions.
    part = F.pmod(F.xxhash64("at"), F.lit(64))
    early = F.row_number().over(Window.partitionBy("_key", "_part").orderBy(order, "at"))
    first = F.row_number().over(Window.partitionBy("_key").orderBy(order, "at"))
    candidates = (
        placed.join(broadcast_if_small(gaps, len(routes)), "_key").where(fits)
        .select("_key", "_gap", F.col(size).alias("n"), F.col("_before").alias("at"), order,
                F.explode(F.array_repeat(F.lit(1), F.lit(max_copies) - F.col("copies"))).alias("_more"))
        .withColumn("_part", part).withColumn("_early", early).where(F.col("_early") <= FILLERS)
        .withColumn("_first", first).where(F.col("_first") <= FILLERS)
        .groupBy("_key").agg(F.max("_gap").alias("_gap"), F.sort_array(F.collect_list(F.struct("n", "at")), asc=False).alias("c"))
    )
    greedy = F.expr("""aggregate(c, named_struct('room', _gap, 'at', cast(array() as array<bigint>)), (s, x) ->
        if(x.n <= s.room, named_struct('room', s.room - x.n, 'at', array_append(s.at, x.at)), s)).at""")
    fillers = candidates.select(F.col("_key").alias("_fill_key"), F.explode(greedy).alias("_fill_at"))
    fillers = fillers.groupBy("_fill_key", "_fill_at").agg(F.count("*").alias("_fill"))
    is_filler = (F.col("_key") == F.col("_fill_key")) & (F.col("_before") == F.col("_fill_at")) & (F.col(size) > 0)
    chosen = placed.join(broadcast_if_small(fillers, FILLERS * len(routes)), is_filler, "left")
    copies = (F.col("copies") + F.coalesce("_fill", F.lit(0))).cast("int")
    served = F.transform(
        F.slice(F.sequence(F.lit(0), F.lit(max_copies)), F.lit(1), F.col("copies")),
        lambda e: F.coalesce(
            F.filter("_ends", lambda x: x["end"] > e * F.col("_words") + F.col("_before")).getItem(0)["source"],
            F.element_at("_ends", -1)["source"],
        ),
    )
    chosen = chosen.withColumn("copies", copies).withColumn("served", served)
    hidden = [c for c in chosen.columns if c in {"_pattern", "_key", "_before", "_words", "_take", "_ends", "_fill_key", "_fill_at", "_fill"}]
    return chosen.drop(*hidden), sizes, targets


def _source_name(source: Column) -> Column:
    """Source names for the mix; '' stands for NULL and never meets a real name."""
    return F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))


def cycle_weights(names: list[str]) -> dict[str, float]:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, NULL ('') last."""
    ordered = sorted(names, key=lambda s: (s == "", s))
    return {s: float(WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)]) for i, s in enumerate(ordered)}


def _choose_documents(docs: DataFrame, seed: int) -> tuple[DataFrame, dict[str, int], dict[str, float]]:
    """``choose_copies`` for a documents table: each row's only source is its ``source``."""
    rows = cut(
        docs.select(
            "doc_id", word_count(F.col("text")).alias("size"), _source_name(F.col("source")).alias("_source"),
            row_key(F.col("doc_id"), F.col("text")).alias("_row"),
        )
    )
    names = [r[0] for r in rows.select("_source").distinct().limit(MAX_PATTERNS + 1).collect()]
    rows = rows.withColumn("_members", F.array("_source")).withColumn("_order", F.xxhash64(F.lit(seed), "_row"))
    return choose_copies(rows, "_members", "size", "_order", weights=cycle_weights(names))


def mixed_documents(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """How many words a weighted mix takes from each document.

    Sources weigh 1, 2, 3 in turn and share as many words as there are, none
    above three times its own. NULL texts have size 0 and give nothing; NULL is
    a source of its own; repeated rows are separate documents; an empty table
    gives no rows. Only whole documents are taken, so a source misses its target
    by a few words, unless it has hardly any documents.
    """
    chosen, sizes, targets = _choose_documents(read_table(spark, base_dir, "documents"), seed)
    known = spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "_source string, source_size long, target double"
    )
    return chosen.join(broadcast_if_small(known, len(sizes)), "_source").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        F.col("copies").cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with the columns of ``docs``.

    Documents without words cannot count towards a target and are left out.
    """
    chosen, _, _ = _choose_documents(docs, seed)
    wanted = chosen.groupBy(F.col("_row").alias("_wanted")).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    wanted = cut(wanted.where("_copies > 0"))
    keyed = docs.select(F.struct("*").alias("_doc"), row_key(docs["doc_id"], docs["text"]).alias("_row"))
    found = keyed.join(wanted, F.col("_row") == F.col("_wanted"))
    # Rows with equal id and text share their copies as evenly as whole numbers allow.
    twin = F.row_number().over(Window.partitionBy("_wanted").orderBy("_row"))
    share = F.floor(F.col("_copies") / F.col("_rows")) + (F.col("_twin") <= F.col("_copies") % F.col("_rows")).cast("int")
    return (
        found.withColumn("_twin", twin).withColumn("_share", share.cast("int")).where("_share > 0")
        .select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("_share"))).alias("_copy")).select("_doc.*")
    )
