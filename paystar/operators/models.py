"""Models over payments: behaviour segments and decline risk.

Both train with Spark ML on features computed by aggregates, so each user,
card or company is one row however many payments it has. Only bounded
results reach the driver: k centroids, a handful of feature statistics,
and the fitted model's coefficients.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions.columns import exact_mean, is_true
from paystar.operators.current import current_payments
from paystar.tables import ensure_checkpoint_dir

SEGMENT_FEATURES = ("n_transactions", "avg_amount", "stddev_amount")


def user_features(payments: DataFrame) -> DataFrame:
    """Per user: payment count, mean amount and population deviation (no NULL feature)."""
    rows = current_payments(payments, ["user_id", "amount"]).filter(F.col("user_id").isNotNull())
    feats = rows.groupBy("user_id").agg(
        F.count("*").cast("double").alias("n_transactions"),
        exact_mean("amount").alias("avg_amount"),
        F.stddev_pop("amount").cast("double").alias("stddev_amount"),
    )
    return feats.dropna(subset=list(SEGMENT_FEATURES))


def standardized(features: DataFrame, columns=SEGMENT_FEATURES) -> DataFrame:
    """Each feature minus its mean over users, divided by its population deviation."""
    stats = features.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    ).first()
    out = []
    for i, c in enumerate(columns):
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        scaled = (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
        out.append(scaled.cast("double").alias(f"z{i}"))
    return features.select("user_id", *out)


# Centroids that move less than this between two steps have settled.
SETTLED = 1e-9


def _distance(center: list[float], dims: int) -> Column:
    return F.sqrt(sum((F.col(f"z{i}") - F.lit(center[i])) ** 2 for i in range(dims)))


def _assign(points: DataFrame, centers: list[list[float]], dims: int) -> DataFrame:
    dists = [_distance(c, dims) for c in centers]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    seg = None
    for j, d in reversed(list(enumerate(dists))):
        seg = F.when(d == nearest, F.lit(j)) if seg is None else F.when(d == nearest, F.lit(j)).otherwise(seg)
    return points.withColumn("segment", seg.cast("int")).withColumn("distance", nearest)


def user_behavior_segments(payments: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 200) -> DataFrame:
    """Segment paying users into ``k`` groups by count, mean and deviation of amounts.

    Spark ML's k-means (k-means|| start) gives the first centroids; Lloyd
    steps then run until no centroid moves by SETTLED or more, so every
    centroid is the mean of its members and every user is nearest its own
    centroid. A segment left empty is restarted at the user farthest from
    its centroid. Each step reads the checkpointed feature table with the
    k centroids as literals, so lineage does not grow.
    """
    spark = payments.sparkSession
    ensure_checkpoint_dir(spark)
    features = user_features(payments).checkpoint()
    if len(features.select(*SEGMENT_FEATURES).distinct().take(k)) < k:
        raise ValueError(f"{k} segments need at least {k} paying users who differ in their payments")
    points = standardized(features).checkpoint()
    dims = len(SEGMENT_FEATURES)
    cols = [f"z{i}" for i in range(dims)]
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=10, featuresCol="features").fit(vectors)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    for _ in range(max_iter):
        assigned = _assign(points, centers, dims)
        means = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        new = [list(c) for c in centers]
        for row in means:
            new[row["segment"]] = [float(row[c]) for c in cols]
        filled = {row["segment"] for row in means}
        for j in range(k):
            if j not in filled:
                far = assigned.orderBy(F.col("distance").desc(), "user_id").select(*cols).first()
                new[j] = [float(far[c]) for c in cols]
        moved = max(math.dist(a, b) for a, b in zip(centers, new))
        centers = new
        if moved < SETTLED and len(filled) == k:
            break
    else:
        raise RuntimeError(f"the segments have not settled after {max_iter} steps; allow more with max_iter")
    return _assign(points, centers, dims).select("user_id", "segment", "distance")


# --------------------------------------------------------------- decline risk

# Pseudo-count that pulls a rate with few payments toward the overall rate.
RATE_PRIOR_WEIGHT = 5.0


def _loo_rate(key: str, prior: Column) -> Column:
    n, d = F.col(f"{key}_n"), F.col(f"{key}_d")
    y = F.col("label")
    return ((d - y + F.lit(RATE_PRIOR_WEIGHT) * prior) / (n - 1 + F.lit(RATE_PRIOR_WEIGHT))).alias(f"{key}_rate")


def decline_features(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """One row per current payment with its label and history features.

    Card and company decline rates leave the payment itself out, so the
    label never leaks into its own features. Rates come from per-card and
    per-company aggregates joined back by key.
    """
    rows = current_payments(payments, ["card_id", "business_id", "user_id", "amount", "declined"]).withColumn(
        "label", is_true("declined").cast("double")
    )
    prior = rows.agg(F.avg("label")).scalar()
    cards = rows.groupBy("card_id").agg(F.count("*").alias("card_n"), F.sum("label").alias("card_d"))
    firms = rows.groupBy("business_id").agg(F.count("*").alias("company_n"), F.sum("label").alias("company_d"))
    country = cardholders.groupBy("user_id").agg(F.max("country").alias("user_country"))
    return (
        rows.join(cards, "card_id", "left")
        .join(firms, "business_id", "left")
        .join(country, "user_id", "left")
        .select(
            "transaction_id",
            "card_id",
            "label",
            F.col("declined").isNotNull().alias("labelled"),
            F.coalesce(_loo_rate("card", prior), prior).alias("card_rate"),
            F.coalesce(_loo_rate("company", prior), prior).alias("company_rate"),
            F.log1p(F.coalesce(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.coalesce("user_country", F.lit("unknown")).alias("user_country"),
        )
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="user_country", outputCol="country_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["country_ix"], outputCols=["country_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["card_rate", "company_rate", "log_amount", "country_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001),
        ]
    )


def _holdout_flag() -> Column:
    """A stable fifth of transactions, by id hash, held out from training."""
    return F.pmod(F.xxhash64("transaction_id"), F.lit(5)) == 0


def fit_decline_risk(payments: DataFrame, cardholders: DataFrame):
    """Train on four fifths of payments and report the held-out area under ROC."""
    ensure_checkpoint_dir(payments.sparkSession)
    data = decline_features(payments, cardholders).checkpoint()
    model = _pipeline().fit(data.filter(~_holdout_flag() & F.col("labelled")))
    scored = model.transform(data.filter(_holdout_flag() & F.col("labelled")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return model, auc


def decline_risk_model(payments: DataFrame, cardholders: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per card: attempts, observed decline rate, model risk and a risky flag.

    The risk is the mean predicted decline probability of the card's
    payments; a card is risky when it reaches ``threshold``. The feature
    table is checkpointed once, so fitting and scoring do not rebuild it.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    data = decline_features(payments, cardholders).checkpoint()
    model = _pipeline().fit(data.filter("labelled"))
    scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
    return (
        scored.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.avg("label").alias("decline_rate"),
            F.avg("p").alias("risk"),
        )
        .withColumn("risky", F.col("risk") >= F.lit(threshold))
    )
