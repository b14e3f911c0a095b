"""Keeping current payments and their reports up to date from a stream.

Payments arrive as Parquet files read with Structured Streaming, in batches
of any size and in any order. Each micro-batch is merged into a store that
holds the current version of every transaction (latest ``received_at``,
then greater amount, then declined true). Because that choice is a maximum,
merging is associative, commutative and idempotent: the final store does
not depend on batch boundaries, arrival order, or a batch replayed after a
restart.

Layout under the target folder:

* ``current/``: the store, partitioned by ``cell``: the month of ``ts`` when
  the transaction was first stored, and a hash bucket of its id. A later
  version stays in its transaction's cell, so a batch rewrites only the cells
  its transactions live in, found from the stored ids.
* ``card_status/``: one row per used card, partitioned by a hash bucket of
  ``card_id``; a batch recomputes the cards it touched and rewrites their
  buckets.
* ``monthly_declines/``, ``daily_sales/``: per-period tables, partitioned by
  month; a batch rewrites only the months it touches, each period as its
  stored totals plus the batch's change (new version minus replaced version).
* ``_checkpoint/``: the stream's offsets and commits, so a restart resumes
  where it stopped.
* ``_staging/batch=N/``: a batch's results and the stored rows it rewrites,
  written completely before any table is overwritten. A batch replayed after a
  crash reuses them, so a half-finished overwrite is redone from the same data.
  Payments that arrive once and are not stored yet are read from the batch again.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from paystar.functions.columns import is_false, is_true, month_start
from paystar.operators.current import CURRENT_PAYMENTS_SQL, PAYMENT_COLUMNS, current_payments

PAYMENTS_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("card_id", StringType()),
        StructField("business_id", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("amount", DecimalType(10, 2)),
        StructField("declined", BooleanType()),
        StructField("product_ids", StringType()),
        StructField("user_id", StringType()),
        StructField("lat", FloatType()),
        StructField("longitude", FloatType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

_NO_MONTH = "none"

#: Transactions with several versions up to which their keys (8 bytes each) are sent to every executor.
BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class StreamOutputs:
    """Which derived tables a stream keeps besides the current store, and how finely they are cut.

    ``store_buckets`` is the number of cells in a month of the store. A late row
    rewrites its whole cell, so choose it for cells of some hundred MB. It may
    change between runs: stored transactions stay in their cells.
    """

    card_status: bool = False
    monthly_declines: bool = False
    daily_sales: bool = False
    status_buckets: int = 64
    last_n: int = 3
    store_buckets: int = 4


def payment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments files under ``source_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_payment_stream(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    outputs: StreamOutputs = StreamOutputs(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge every available payments file into the target, then stop.

    Rerunning with the same target resumes from the checkpoint: files
    already merged are not read again.
    """
    processor = _BatchMerger(target_dir.rstrip("/"), outputs)
    query = (
        payment_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(processor)
        .option("checkpointLocation", f"{target_dir.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- reading


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder created by this run of the batch.

    Staging left by an interrupted run is reused and kept.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def current_store(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged current version of every transaction."""
    path = f"{target_dir.rstrip('/')}/current"
    if not _exists(spark, path):
        return spark.createDataFrame([], PAYMENTS_SCHEMA)
    return spark.read.parquet(path).select(*PAYMENT_COLUMNS)


def card_status_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """Card statuses kept by the stream (bucket markers removed)."""
    return spark.read.parquet(f"{target_dir.rstrip('/')}/card_status").filter(F.col("card_id").isNotNull()).select(
        "card_id", "status"
    )


def monthly_declines_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """Declined current payments per month of ``ts``."""
    return spark.read.parquet(f"{target_dir.rstrip('/')}/monthly_declines").filter(F.col("_n") > 0).select(
        "month", "n_declined"
    )


def daily_sales_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """Approved sales total and count per calendar day of ``ts``."""
    return spark.read.parquet(f"{target_dir.rstrip('/')}/daily_sales").filter(F.col("n_approved") > 0).select(
        "day", "total_sales", "n_approved"
    )


# ---------------------------------------------------------------- merging


class _BatchMerger:
    def __init__(self, target_dir: str, outputs: StreamOutputs):
        self.target = target_dir
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A new checkpoint starts a new query id and numbers its batches from 0 again.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        staging = f"{self.target}/_staging/{query_id}/batch={batch_id}"
        made_here = not _exists(spark, staging)
        if not _exists(spark, f"{staging}/kept/_SUCCESS"):
            if batch.isEmpty():
                return
            self._stage(spark, batch, staging)
        self._apply(spark, batch, staging)
        if made_here:
            _remove_own(spark, staging)

    # Everything a batch changes is computed from the store as it was before
    # the batch, and written to staging; only then are tables overwritten.
    def _stage(self, spark: SparkSession, batch: DataFrame, staging: str) -> None:
        store_path = f"{self.target}/current"
        if _exists(spark, store_path):
            stored = spark.read.parquet(store_path)
        else:
            stored = spark.createDataFrame([], StructType([*PAYMENTS_SCHEMA, StructField("cell", StringType())]))
        _repeated_keys(batch, stored).write.mode("overwrite").parquet(f"{staging}/repeated")
        repeated = _staged_keys(spark, staging)

        # Only transactions with several versions need the shuffle that picks the current one.
        homes = _having(stored.select("transaction_id", "cell"), repeated)
        replaced = _having(stored.filter(F.col("cell").isin(_cells(homes))), repeated).select(*PAYMENT_COLUMNS)
        settled = current_payments(replaced.unionByName(_having(batch.select(*PAYMENT_COLUMNS), repeated)))
        settled = settled.join(homes, "transaction_id", "left").withColumn("cell", F.coalesce("cell", self._new_cell()))
        settled.write.mode("overwrite").parquet(f"{staging}/settled")
        settled, single = spark.read.parquet(f"{staging}/settled"), self._single(batch, repeated)

        if self.outputs.card_status:
            touched_cards = replaced.select("card_id").unionByName(batch.select("card_id")).distinct()
            touched_cards.write.mode("overwrite").parquet(f"{staging}/touched_cards")
        winners = settled.unionByName(single)
        if self.outputs.monthly_declines:
            self._stage_delta(spark, staging, "monthly_declines", _monthly_contribution, replaced, winners)
        if self.outputs.daily_sales:
            self._stage_delta(spark, staging, "daily_sales", _daily_contribution, replaced, winners)
        kept = _having(stored.filter(F.col("cell").isin(_cells(winners))), repeated, "left_anti")
        kept.write.mode("overwrite").option("compression", "zstd").parquet(f"{staging}/kept")

    def _new_cell(self) -> F.Column:
        return _cell(F.col("ts"), F.col("transaction_id"), self.outputs.store_buckets)

    def _single(self, batch: DataFrame, repeated: DataFrame) -> DataFrame:
        """Payments of the batch that have no other version, with their cells."""
        return _having(batch.select(*PAYMENT_COLUMNS), repeated, "left_anti").withColumn("cell", self._new_cell())

    def _stage_delta(self, spark, staging, name, contribution, replaced, winners) -> None:
        """New totals of the months this batch touches: stored totals plus the batch's change."""
        old = contribution(replaced, -1)
        new = contribution(winners, 1)
        period, measures = old.columns[0], old.columns[1:]
        delta = old.unionByName(new).groupBy(period).agg(*[F.sum(c).alias(c) for c in measures])
        delta = delta.withColumn("_part", F.trunc(F.col(period), "month"))
        table = f"{self.target}/{name}"
        if _exists(spark, table):
            stored = spark.read.parquet(table).select(period, *measures, "_part")
            touched = stored.join(delta.select("_part").distinct(), "_part", "left_semi")
            delta = (
                touched.unionByName(delta)
                .groupBy(period, "_part")
                .agg(*[F.sum(c).alias(c) for c in measures])
            )
        delta.select(*_typed_totals([period, *measures]), "_part").write.mode("overwrite").parquet(
            f"{staging}/{name}"
        )

    def _apply(self, spark: SparkSession, batch: DataFrame, staging: str) -> None:
        merged = self._single(batch, _staged_keys(spark, staging))
        for name in ("settled", "kept"):
            merged = merged.unionByName(spark.read.parquet(f"{staging}/{name}"))
        (
            merged.hint("rebalance", "cell")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")  # ids are random text, which snappy hardly shortens
            .partitionBy("cell")
            .parquet(f"{self.target}/current")
        )
        for name in ("monthly_declines", "daily_sales"):
            if getattr(self.outputs, name):
                (
                    spark.read.parquet(f"{staging}/{name}")
                    .repartition("_part")
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("_part")
                    .parquet(f"{self.target}/{name}")
                )
        if self.outputs.card_status:
            self._apply_card_status(spark, staging)

    def _apply_card_status(self, spark: SparkSession, staging: str) -> None:
        # A replay after a crash may find a bucket of the live table missing, so a
        # result that was staged in full is applied again and not computed again.
        if not _exists(spark, f"{staging}/card_status/_SUCCESS"):
            self._stage_card_status(spark, staging)
        (
            spark.read.parquet(f"{staging}/card_status")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("card_bucket")
            .parquet(f"{self.target}/card_status")
        )

    def _stage_card_status(self, spark: SparkSession, staging: str) -> None:
        n = self.outputs.status_buckets
        touched = spark.read.parquet(f"{staging}/touched_cards").filter(F.col("card_id").isNotNull())
        status_path = f"{self.target}/card_status"
        fresh = _card_status_of(spark.read.parquet(f"{self.target}/current"), touched, self.outputs.last_n)
        fresh = fresh.withColumn("card_bucket", _bucket(F.col("card_id"), n))
        buckets = touched.select(_bucket(F.col("card_id"), n).alias("card_bucket")).distinct()
        markers = buckets.select(
            F.lit(None).cast("string").alias("card_id"), F.lit(None).cast("string").alias("status"), "card_bucket"
        )
        parts = [fresh, markers]
        if _exists(spark, status_path):
            kept = (
                spark.read.parquet(status_path)
                .filter(F.col("card_id").isNotNull())
                .join(buckets, "card_bucket", "left_semi")
                .join(touched, "card_id", "left_anti")
                .select("card_id", "status", "card_bucket")
            )
            parts.append(kept)
        result = parts[0]
        for p in parts[1:]:
            result = result.unionByName(p)
        result.write.mode("overwrite").parquet(f"{staging}/card_status")


def _repeated_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys (hashes of the id) of the batch's transactions that it holds more than once or that are stored."""
    key = F.xxhash64("transaction_id").alias("key")
    arriving = batch.select(key).groupBy("key").agg(F.count("*").alias("n"))
    known = stored.select(key).join(arriving, "key", "left_semi")
    return arriving.filter("n > 1").select("key").unionByName(known).distinct()


def _staged_keys(spark: SparkSession, staging: str) -> DataFrame:
    keys = spark.read.parquet(f"{staging}/repeated")
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _having(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose transaction is among the keys, or with ``left_anti`` those whose isn't."""
    return rows.join(keys, F.xxhash64(rows["transaction_id"]) == keys["key"], how)


def _cells(rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in rows.select("cell").distinct().collect())


def _cell(ts, transaction_id, n: int) -> F.Column:
    return F.concat_ws("_", F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(_NO_MONTH)), _bucket(transaction_id, n))


def _bucket(key, n: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def _card_status_of(store: DataFrame, cards: DataFrame, last_n: int) -> DataFrame:
    rows = store.select("transaction_id", "card_id", "ts", "declined").join(cards, "card_id", "left_semi")
    newest = Window.partitionBy("card_id").orderBy(F.col("ts").desc_nulls_last(), F.col("transaction_id").desc())
    top = rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= last_n)
    return top.groupBy("card_id").agg(
        F.when((F.count("*") >= last_n) & (F.count_if(is_true("declined")) >= last_n), F.lit("inactive"))
        .otherwise(F.lit("active"))
        .alias("status")
    )


def _monthly_contribution(rows: DataFrame, sign: int) -> DataFrame:
    return rows.filter(F.col("ts").isNotNull()).select(
        month_start("ts").alias("month"),
        F.lit(sign).cast("long").alias("_n"),
        (F.when(is_true("declined"), F.lit(sign)).otherwise(F.lit(0))).cast("long").alias("n_declined"),
    )


def _daily_contribution(rows: DataFrame, sign: int) -> DataFrame:
    approved = rows.filter(F.col("ts").isNotNull() & is_false("declined"))
    return approved.select(
        F.to_date("ts").alias("day"),
        (F.coalesce(F.col("amount"), F.lit(Decimal("0.00"))) * F.lit(sign)).cast("decimal(20,2)").alias("total_sales"),
        F.lit(sign).cast("long").alias("n_approved"),
    )


def _typed_totals(columns: list[str]) -> list[F.Column]:
    out = [F.col(columns[0])]
    for c in columns[1:]:
        out.append(F.col(c).cast("decimal(20,2)" if c == "total_sales" else "long").alias(c))
    return out


# DuckDB statements of what the stream's tables hold once everything is read.
CURRENT_PAYMENTS_ALL_SQL = f"WITH {CURRENT_PAYMENTS_SQL} SELECT * FROM current_payments"

STREAMING_MONTHLY_DECLINES_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) FILTER (WHERE declined) AS n_declined
FROM current_payments WHERE ts IS NOT NULL GROUP BY 1
"""

STREAMING_DAILY_SALES_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(ts AS DATE) AS day, COALESCE(SUM(amount), 0) AS total_sales, COUNT(*) AS n_approved
FROM current_payments WHERE ts IS NOT NULL AND declined = false GROUP BY 1
"""
