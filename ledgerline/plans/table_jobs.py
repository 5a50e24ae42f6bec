"""Typed table scans as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import read_table


def table_scan(spark: SparkSession, tables_dir: str, name: str = "transactions") -> DataFrame:
    """Table ``name`` read with its fixed schema: columns in order, cast to their types."""
    return read_table(spark, tables_dir, name)


TABLE_SCAN_SQL = """
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(date AS DATE) AS date,
       CAST(user_id AS VARCHAR) AS user_id, CAST(is_blocked AS BOOLEAN) AS is_blocked,
       CAST(transaction_amount AS INTEGER) AS transaction_amount,
       CAST(transaction_category_id AS INTEGER) AS transaction_category_id
FROM transactions
"""
