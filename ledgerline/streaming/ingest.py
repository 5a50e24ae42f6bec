"""Incremental loading of the CSV exports into typed tables, with a quarantine.

Typed rows and quarantined lines are appended per micro-batch; the stream's
checkpoint records which files were read, so a rerun adds no file twice and
misses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators.quality import transaction_steps
from ledgerline.streaming.files import (
    decoded_batch,
    export_line_stream,
    read_batches,
    run_until_caught_up,
    write_batch,
)

TYPED_TRANSACTIONS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(schemas.TRANSACTIONS.fields)
)

TYPED_USERS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(schemas.USERS.fields)
)


def ingest_exports(
    spark: SparkSession,
    root: str,
    kind: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    skip_header: bool = True,
):
    """Load arriving ``kind`` ('users' or 'transactions') export files under ``root``.

    File names are recorded relative to ``root``. Lines without error are
    appended to ``table_path``; lines with an error, with their text and rule,
    to ``quarantine_path``. With ``skip_header=False`` the files have no header, and their first lines are records.
    """

    steps = transaction_steps() if kind == "transactions" else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        with decoded_batch(batch, root, kind, skip_header, steps) as (typed, quarantine):
            write_batch(typed, table_path, batch_id)
            write_batch(quarantine, quarantine_path, batch_id)

    stream = export_line_stream(spark, root, max_files_per_trigger)
    return run_until_caught_up(stream, handle, checkpoint, available_now)


def violations_stream(
    spark: SparkSession,
    users_root: str,
    transactions_root: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    skip_header: bool = True,
):
    """Append the decoding violations of arriving users and transactions files to ``table_path``.

    Each line is judged on its own, so a batch never waits for other files.
    """
    queries = []
    for kind, root in (("users", users_root), ("transactions", transactions_root)):

        def handle(batch: DataFrame, batch_id: int, kind=kind, root=root) -> None:
            with decoded_batch(batch, root, kind, skip_header) as (_, quarantine):
                write_batch(quarantine, table_path, batch_id, stream=f"{kind}-")

        stream = export_line_stream(spark, root, max_files_per_trigger)
        queries.append(run_until_caught_up(stream, handle, f"{checkpoint.rstrip('/')}/{kind}", available_now))
    return queries


def read_typed_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, TYPED_TRANSACTIONS)


def read_typed_users(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, TYPED_USERS)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, schemas.VIOLATIONS)
