"""Incremental daily distinct counts and rolling transaction counts.

Rows that arrived before are recognised by the stream's own state, one key at a time. New rows are appended, and
so is what they add to the counts (``streaming.changes``). The work of a batch therefore follows its own size,
not that of what is already there, whatever days its rows are from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators import features
from ledgerline.streaming.changes import add_changes, read_counts
from ledgerline.streaming.files import EVERY_FILE, ensure_folder, read_batches, run_until_caught_up, write_batch

KEY = features.FEATURE_KEY
KEY_SCHEMA = T.StructType([schemas.TRANSACTIONS[c] for c in KEY])
DAILY_SCHEMA = T.StructType([*[schemas.TRANSACTIONS[c] for c in ("user_id", "date")], T.StructField("cnt_daily", T.LongType())])


def new_transactions(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the distinct feature keys in the Parquet files that arrive under ``source``, each once for good."""
    ensure_folder(spark, source)
    reader = spark.readStream.schema(schemas.TRANSACTIONS).options(**EVERY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*KEY).dropDuplicates(KEY)


def daily_counts_stream(
    spark: SparkSession,
    source: str,
    daily_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the distinct ids per user and day under ``daily_path`` current.

    Late rows are never dropped, and an id arriving again for the same user and day is counted once. NULL users
    and days are values.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_changes(spark, features.daily_counts_of_rows(batch), daily_path, batch_id, DAILY_SCHEMA)

    return run_until_caught_up(new_transactions(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return read_counts(spark, daily_path, DAILY_SCHEMA)


def rolling_count_stream(
    spark: SparkSession,
    source: str,
    feature_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the rolling-count features under ``feature_path`` current as transactions arrive (see ``read_features``).

    A new row adds 1 to its user's count on its own day, which counts for the days after it wherever it is read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = write_batch(batch, f"{feature_path}/rows", batch_id)
        # Read back from the batch's own files, so that the stream's state is consulted once.
        rows = spark.read.schema(KEY_SCHEMA).parquet(written)
        add_changes(spark, features.daily_counts_of_rows(rows), f"{feature_path}/daily", batch_id, DAILY_SCHEMA)

    stream = new_transactions(spark, source, max_files_per_trigger).where("user_id is not null and date is not null")
    return run_until_caught_up(stream, handle, checkpoint, available_now)


def read_features(spark: SparkSession, feature_path: str, days: int = 7) -> DataFrame:
    """Every distinct transaction with its user's count over the ``days`` days before, as of all batches so far."""
    totals = features.lookback_sum(read_counts(spark, f"{feature_path}/daily", DAILY_SCHEMA), days)
    rows = read_batches(spark, f"{feature_path}/rows", KEY_SCHEMA)
    return features.order_features(features.daily_join_back(rows, totals, value="total"))
