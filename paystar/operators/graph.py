"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.tables import ensure_checkpoint_dir

#: A graph of up to SMALL_GRAPH edges keeps one partition for so many edges (or FEWEST_TASKS); its labels are broadcast.
SMALL_GRAPH = 200_000
TASK_EDGES = 20_000
FEWEST_TASKS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``, of any type with an order) with the smallest node it can reach.

    Alternates between linking a node's larger neighbours and its smaller ones to
    the smallest among them, until each component is a star. The number of
    rounds grows with the logarithm of the longest path. Each round's edges are
    stored in the cluster's checkpoint folder. Small graphs are held in few partitions,
    or else most of what a round writes would be nearly empty files. Returns ``node``, ``label``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, count = None, edges.count()
    while True:
        small = count <= SMALL_GRAPH
        tasks = max(FEWEST_TASKS, -(-count // TASK_EDGES))

        def packed(df: DataFrame) -> DataFrame:
            return df.coalesce(tasks) if small else df

        def sent(df: DataFrame) -> DataFrame:
            return F.broadcast(df) if small else df

        edges = packed(edges)
        both = edges.where("a <> b").unionByName(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).withColumnRenamed("a", "n")
        larger = both.where("b > a").join(sent(least), F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = packed(larger.unionByName(edges.where("a = b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        smaller = larger.join(sent(least), F.col("a") == F.col("n"))
        ends = F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))
        edges = packed(smaller.select(F.explode(ends).alias("e")).select("e.*").distinct()).checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
        before, count = now, now[0]


def visiting_shares(edges: DataFrame, starts: DataFrame, follow: float = 0.85, tolerance: float = 5e-4) -> tuple[DataFrame, DataFrame]:
    """The share of time that a random walker spends at each node of a two-sided graph.

    ``edges`` has distinct pairs ``left``, ``right`` and their number of links ``n``; ``starts``
    has distinct ``left`` nodes. The walker follows a random link with probability ``follow``, else
    starts again. Returns ``left``, ``score`` and ``right``, ``score``; unreachable nodes have 0.

    Only the right side is iterated. Once the walker's whereabouts hardly change
    from one visit to the next, all further visits are added as a geometric series, so that
    the number of rounds depends on how well the graph is linked and not on ``follow``. Scores
    are off by ``tolerance`` of themselves at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = {side: edges.groupBy(side).agg(F.sum("n").alias(f"{side}_links")) for side in ("left", "right")}
    steps = edges.join(links["left"], "left").join(links["right"], "right").select(
        "left", "right", (F.col("n") / F.col("left_links")).alias("to_right"), (F.col("n") / F.col("right_links")).alias("to_left")).checkpoint()
    first = starts.join(steps.select("left").distinct(), "left").checkpoint()
    first = first.withColumn("p", F.lit(1.0) / max(first.count(), 1))

    def moved(at: DataFrame, here: str, there: str) -> DataFrame:
        return steps.join(at, here).groupBy(there).agg(F.sum(F.col(f"to_{there}") * F.col("p")).alias("p"))

    again, weight = follow * follow, 1.0  # from one visit of the right side to the next
    visits = moved(first, "left", "right").withColumn("total", F.col("p")).checkpoint()
    while True:
        weight *= again
        before = visits.select("right", F.col("p").alias("last"), "total")
        now = moved(moved(visits.select("right", "p"), "right", "left"), "left", "right").join(before, "right", "left")
        total = F.coalesce("total", F.lit(0.0)) + weight * F.col("p")
        visits = now.select("right", "p", F.coalesce("last", F.lit(0.0)).alias("last"), total.alias("total")).checkpoint()
        change, rest = visits.agg(F.max(F.abs(F.col("p") - F.col("last")) / F.col("p")), F.max(weight * F.col("p") / F.col("total"))).first()
        if change is None or change * rest * again / (1 - again) ** 2 <= tolerance:
            break
    score = (1 - follow) * follow * (F.col("total") + weight * again / (1 - again) * F.col("p"))
    right = visits.select("right", score.alias("p"))
    left = moved(right, "right", "left").select("left", (follow * F.col("p")).alias("p"))
    left = left.unionByName(first.select("left", ((1 - follow) * F.col("p")).alias("p")))
    every = {side: steps.select(side, F.lit(0.0).alias("p")) for side in ("left", "right")}
    shares = [df.unionByName(every[side]).groupBy(side).agg(F.sum("p").alias("score")) for side, df in (("left", left), ("right", right))]
    return shares[0], shares[1]
