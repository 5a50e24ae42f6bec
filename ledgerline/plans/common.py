"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.streaming.files import path_exists


def _location_taken(exc: Exception) -> bool:
    return isinstance(exc, PySparkException) and exc.getCondition() == "LOCATION_ALREADY_EXISTS"


def _register_complete_folder(spark: SparkSession, table: str) -> None:
    """Make the folder left at a table's place a table again, as after a restart with a catalog that forgets.

    A folder without the mark of a finished write is an error: the table can't be saved there.
    """
    database, _, name = table.rpartition(".")
    place = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{place.rstrip('/')}/{name.lower()}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        raise RuntimeError(f"cannot save table {table}: {folder} holds the remains of an unfinished write")
    spark.catalog.createTable(table, path=folder, source="parquet")


def save_if_absent_then_read(spark: SparkSession, df: DataFrame, table: str) -> tuple[DataFrame, bool]:
    """Save ``df`` as ``table`` unless that table exists.

    Returns the rows to hand back and whether they were saved now: after a
    save, the saved table is read back instead of recomputing ``df``; when the
    table existed, it is left unchanged and ``df`` itself is returned. In either
    case the table exists afterwards.
    """
    if spark.catalog.tableExists(table):
        return df, False
    try:
        df.write.mode("ignore").saveAsTable(table)
    except Exception as exc:
        if not _location_taken(exc):
            raise
        _register_complete_folder(spark, table)
        return df, False
    return spark.table(table), True
