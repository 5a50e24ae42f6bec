"""Sinks: report CSV files and catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.sources.text_lines import read_numbered_lines


def write_single_csv(df: DataFrame, folder: str, order: list[Column]) -> str:
    """Write ``df`` as one CSV file with a header line into ``folder``; returns ``folder``.

    Meant for small results such as a report (one row per category): the rows
    are gathered into one task and sorted there. NULL is an empty field, and
    nothing is quoted. An empty result still gets its header line.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("quote", "")
        .option("nullValue", "")
        .csv(folder)
    )
    return folder


def read_back_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the CSV files in ``folder`` as ``(line_no, line)``, header as line 0."""
    return read_numbered_lines(spark, folder).select("line_no", "line")


def save_table_if_absent(df: DataFrame, table: str) -> None:
    """Save ``df`` as ``table`` only when no table of that name exists; otherwise do nothing."""
    if not df.sparkSession.catalog.tableExists(table):
        df.write.mode("ignore").saveAsTable(table)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to the existing ``table``, binding columns by position; never replaces."""
    df.write.insertInto(table, overwrite=False)
