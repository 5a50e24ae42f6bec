"""Reading the corpus tables, and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so nothing is computed twice and a lost executor costs no
    more than the tasks it ran.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``, for files that tasks write by themselves."""
    path = scratch_path(spark, label)
    filesystem, place = FileSystem.from_uri(path)
    filesystem.create_dir(place)
    return path
