"""Streaming jobs: bronze ingestion, per-micro-batch refinement into silver and
gold, a running revenue summary, and the status log of health checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline import layers as L
from tierline import schemas
from tierline.functions import money_sum
from tierline.layers import Layers
from tierline.operators.files import data_files, loadable_files, loadable_flag
from tierline.operators.star import with_attributes
from tierline.operators.status import status_rows
from tierline.plans.loads import load_run, read_increment
from tierline.session import new_work_folder
from tierline.sources.landing import DirectoryLanding
from tierline.streaming.sources import arrivals, probe_stream

BID = schemas.BATCH_ID


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def stream_bronze(
    spark: SparkSession, landing_root: str, layers: Layers, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """Ingest landed files into bronze, each file exactly once across restarts."""
    landing = DirectoryLanding(spark, landing_root)
    return _start(arrivals(spark, landing_root), lambda _, epoch: load_run(layers, landing, stages=[L.BRONZE]), checkpoint, available_now, trigger_seconds)


def stream_refine(
    spark: SparkSession,
    landing_root: str,
    layers: Layers,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int = 60,
    keep_revenue: bool = False,
) -> StreamingQuery:
    """Bronze, silver, both dimensions (before facts) and fact of newly landed
    files; optionally also the running revenue by segment and category.

    The stream only tells that files have arrived. Each micro-batch is a load
    run, which makes every file a batch of its own in order of modified_at,
    then path, lists damaged files as rejected and tries them again next time."""
    landing = DirectoryLanding(spark, landing_root)

    def handle(_: DataFrame, epoch: int) -> None:
        load_run(layers, landing)
        if keep_revenue:
            update_revenue(layers)

    return _start(arrivals(spark, landing_root), handle, checkpoint, available_now, trigger_seconds)


def rejected_objects(spark: SparkSession, landing_root: str, prefix: str = "raw/") -> DataFrame:
    """Data objects of a landing directory that a load would not take: not a
    complete Parquet file, or a footer that does not fit the declared columns.
    Streams add no rows of them; this reports them."""
    landing = DirectoryLanding(spark, landing_root)
    objects = landing.objects()
    bad_ends = data_files(objects, prefix).where(~loadable_flag(objects)).select(
        "path", "size_bytes", "modified_at", F.lit("not a complete Parquet file").alias("problem")
    )
    screened = landing.screen(loadable_files(objects, prefix).select("path", "size_bytes", "modified_at"))
    return bad_ends.unionByName(screened.where(F.col("problem").isNotNull()))


# ------------------------------------------------- running revenue summary

_GROUP = ["phan_khuc_khach_hang", "loai_san_pham"]


def update_revenue(layers: Layers) -> None:
    """Add the batches loaded since the last update to the running revenue.

    Facts, quantity and revenue add up across batches.  Distinct transactions
    do not, so each (segment, category, transaction) triple is kept with the
    first batch that has it, and counted there.  Attributes come from the
    dimensions, whose members never change once inserted."""
    log = layers.read(L.LOAD_LOG)
    after = log.where(F.col("table_name") == L.REVENUE_PARTS).agg(F.max(BID)).first()[0] or 0
    through = log.where(F.col("table_name") == L.FACT).agg(F.max(BID)).first()[0] or 0
    if through <= after:
        return
    enriched = with_attributes(
        with_attributes(read_increment(layers.read(L.FACT), after, through), layers.read(L.CUSTOMERS), schemas.CUSTOMER_KEY, ["phan_khuc_khach_hang"]),
        layers.read(L.PRODUCTS),
        schemas.PRODUCT_KEY,
        ["loai_san_pham"],
    )
    triple = [*_GROUP, schemas.TRANSACTION_ID]
    firsts = enriched.groupBy(*triple).agg(F.min(BID).alias(BID))
    earlier = layers.read_loads(L.REVENUE_TRANSACTIONS).where(F.col(L.LOAD) <= after)
    same = [firsts[c].eqNullSafe(earlier[c]) for c in triple]
    layers.write(L.REVENUE_TRANSACTIONS, firsts.join(earlier, same, "left_anti"), after + 1)
    new = read_increment(layers.read(L.REVENUE_TRANSACTIONS), after, through).groupBy(*_GROUP, BID).agg(F.count(F.lit(1)).alias("new_transactions"))
    sums = enriched.groupBy(*_GROUP, BID).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("so_luong").cast("bigint").alias("quantity"), money_sum("tong_tien").alias("revenue")
    )
    parts = sums.join(new, [*_GROUP, BID], "left").withColumn("new_transactions", F.coalesce("new_transactions", F.lit(0)).cast("bigint"))
    layers.write(L.REVENUE_PARTS, parts, after + 1)
    written = read_increment(layers.read(L.REVENUE_PARTS), after, through).count()
    done = [(L.REVENUE_PARTS, through, _now(), written, "ok")]
    layers.write(L.LOAD_LOG, layers.spark.createDataFrame(done, schemas.LOAD_LOG_SCHEMA))


def current_revenue(layers: Layers) -> DataFrame:
    """Revenue by segment and category over every batch consumed so far."""
    return (
        layers.read(L.REVENUE_PARTS)
        .groupBy(*_GROUP)
        .agg(
            F.sum("facts").cast("bigint").alias("facts"),
            F.sum("new_transactions").cast("bigint").alias("transactions"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )


# --------------------------------------------------------- status log stream


def stream_status_log(
    spark: SparkSession,
    probes_dir: str,
    status_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    trigger_seconds: int = 60,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Classify health checks arriving as files into status-log rows, appended
    to a Parquet sink whose commit log keeps each check once across restarts."""
    rows = status_rows(probe_stream(spark, probes_dir, file_glob, files_per_batch))
    writer = rows.writeStream.format("parquet").option("path", status_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def stream_status_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the status-log stream over the folder's health checks until all are
    consumed; returns the status log."""
    work = new_work_folder(spark, "status-stream")
    status_dir, checkpoint = f"{work}/status_log", f"{work}/checkpoint"
    # As a pattern, the path is read alike whether the table is one file or a folder of part files.
    stream_status_log(spark, f"{folder}/health_probes.parque[t]", status_dir, checkpoint).awaitTermination()
    return spark.read.schema(schemas.STATUS_LOG_SCHEMA).parquet(status_dir)
