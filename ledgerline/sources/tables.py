"""Typed table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": schemas.USERS,
    "transactions": schemas.TRANSACTIONS,
    "dim_dep_agreement": schemas.AGREEMENT_HISTORY,
    "dim_pool_agreement": schemas.AGREEMENT_HISTORY,
    "delivery_lines": schemas.DELIVERY_LINES,
    "user_lines": schemas.NUMBERED_LINES,
    "transaction_lines": schemas.NUMBERED_LINES,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``, with its fixed schema.

    Only the columns a plan uses are read and its filters reach the scan, since
    the projection below is a plain cast that Catalyst pushes through.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
