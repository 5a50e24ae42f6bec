"""Incremental compaction of the agreement history.

Version rows arrive in any order. The compacted table is split into buckets of neighbouring agreement numbers,
and each row has its place in its bucket. Each batch logs its rows by bucket, compacts every bucket it touches
from that bucket's whole log, and replaces exactly those partitions. A bucket's content depends only on the log,
so a retried batch writes the same rows, and untouched agreements keep theirs.

``sk``, a dense 1..N number over the whole table, would change in all later rows with every insert. It is
therefore not stored: it is the number of rows in the buckets before plus the row's place, which takes no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators import history
from ledgerline.streaming.files import (
    EVERY_FILE,
    ensure_folder,
    path_exists,
    read_folders,
    run_until_caught_up,
    write_batch,
    written_batches,
)

BUCKET = "bucket"
# Agreement numbers in a bucket.
BUCKET_WIDTH = 100_000


def _bucket_of(key: Column, width: int) -> Column:
    """Buckets follow the order of the keys. NULL, an agreement of its own, has none."""
    return F.floor(key / F.lit(width)).cast("bigint")


def history_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    ensure_folder(spark, source)
    reader = spark.readStream.schema(schemas.AGREEMENT_HISTORY).options(**EVERY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _read_log(spark: SparkSession, log_path: str, up_to_batch: int, buckets: list[int | None]) -> DataFrame:
    batches = [folder for batch, folder in written_batches(spark, log_path).items() if int(batch) <= up_to_batch]
    bucket = T.StructField(BUCKET, T.LongType())
    # A file's rows lie in order of their buckets, so what holds others only is skipped by its statistics.
    logged = read_folders(spark, batches, T.StructType([*schemas.AGREEMENT_HISTORY.fields, bucket]))
    wanted = F.col(BUCKET).isin([b for b in buckets if b is not None])
    if None in buckets:
        wanted = wanted | F.col(BUCKET).isNull()
    return logged.where(wanted).select(*schemas.AGREEMENT_HISTORY.fieldNames())


def _numbered_sql(path: str) -> str:
    columns = ", ".join(history.VALUE_COLUMNS)
    return f"""
        SELECT CAST(earlier + place AS BIGINT) AS sk, {columns}
        FROM parquet.`{path}` AS runs JOIN (
            SELECT {BUCKET}, COALESCE(SUM(COUNT(*)) OVER (
                ORDER BY {BUCKET} NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
            FROM parquet.`{path}` GROUP BY {BUCKET}
        ) AS sizes ON runs.{BUCKET} <=> sizes.{BUCKET}"""


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The compacted table with ``sk`` numbered 1..N in agreement, start, end and attribute order."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.AGREEMENT_HISTORY)
    return spark.sql(_numbered_sql(path))


def compact_history_stream(
    spark: SparkSession,
    source: str,
    log_path: str,
    compacted_path: str,
    checkpoint: str,
    table: str | None = None,
    bucket_width: int = BUCKET_WIDTH,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the compacted rows at ``compacted_path`` current as version rows arrive under ``source``.

    ``table`` names a view that always shows the current rows with their ``sk``. It is created with the first batch.
    ``bucket_width`` sets how finely the table is split: a batch rewrites only the buckets of the agreements it
    touches, so narrower buckets mean smaller rewrites and more files.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BUCKET, _bucket_of(F.col(history.KEY), bucket_width))
        write_batch(tagged.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET), log_path, batch_id)
        touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
        if not touched:
            return
        runs = history.compact_history(_read_log(spark, log_path, batch_id, touched))
        runs = runs.withColumn(BUCKET, _bucket_of(F.col(history.KEY), bucket_width))
        # Numbers follow the buckets, so a row's place is its distance from its bucket's lowest number.
        firsts = runs.groupBy(F.col(BUCKET).alias("_of")).agg(F.min("sk").alias("_first"))
        placed = runs.join(F.broadcast(firsts), F.col(BUCKET).eqNullSafe(F.col("_of")))
        (
            placed.select(*history.VALUE_COLUMNS, (F.col("sk") - F.col("_first") + 1).alias("place"), BUCKET)
            .hint("rebalance", BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(compacted_path)
        )
        if table:
            spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS {_numbered_sql(compacted_path)}")

    return run_until_caught_up(history_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)
