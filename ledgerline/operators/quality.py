"""Typing and validation of the raw users and transactions exports.

Each decoder is one projection over ``(file_name, line_no, line)`` rows: the
line is right-trimmed, split on commas by position, and a ``when`` chain names
the first rule the line breaks. Validation is a column like any other, so bad
lines can be listed, quarantined or used to stop a job without a second parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    field_at,
    flag_is_true,
    parse_calendar_date,
    parse_int32,
    split_fields,
    strip_trailing_space,
    uuid_from_hex,
    uuid_hex,
)

WRONG_COLUMNS = "wrong number of columns"


def _failed(column: str) -> str:
    return f"failed to decode {column}"


def data_lines(lines: DataFrame, skip_header: bool = True) -> DataFrame:
    """The lines that hold records: all but line 0 of every file, or all lines of files without a header."""
    return lines.where(F.col("line_no") != 0) if skip_header else lines


def decode_users(lines: DataFrame, keep_line: bool = False, skip_header: bool = True) -> DataFrame:
    """Type users export lines: ``user_id,is_active`` by position.

    Fewer than two fields is ``wrong number of columns``. Only active lines must
    carry a valid UUID (``failed to decode user_id``); inactive lines are not
    checked. ``user_id`` is canonical when field 1 is a UUID, else NULL.
    """
    fields = split_fields(strip_trailing_space(F.col("line")))
    f = data_lines(lines, skip_header).select("file_name", "line_no", "line", fields.alias("_f"))
    # Each stage is its own projection so that a cleaned field is computed once per row.
    f = f.select(
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        uuid_hex(field_at(F.col("_f"), 1)).alias("_hex"),
        field_at(F.col("_f"), 2).alias("_flag"),
    )
    f = f.select(
        "file_name",
        "line_no",
        "line",
        "_n",
        uuid_from_hex(F.col("_hex")).alias("user_id"),
        F.when(F.col("_n") >= 2, flag_is_true(F.col("_flag"))).alias("is_active"),
    )
    error = F.when(F.col("_n") < 2, F.lit(WRONG_COLUMNS)).when(
        F.col("is_active") & F.col("user_id").isNull(), F.lit(_failed("user_id"))
    )
    cols = [F.col("file_name"), F.col("line_no"), F.col("user_id"), F.col("is_active"), error.alias("error")]
    if keep_line:
        cols.append(F.col("line"))
    return f.select(*cols)


def transaction_steps() -> list[list[str | Column]]:
    """The columns of each projection that ``transaction_values`` applies in turn."""
    fields = split_fields(strip_trailing_space(F.col("line")))
    split = ["file_name", "line_no", "line", fields.alias("_f")]
    raw = {i: field_at(F.col("_f"), i) for i in range(1, 7)}
    # Each stage is its own projection so that a cleaned field is computed once per row.
    cleaned = [
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        uuid_hex(raw[1]).alias("_tid_hex"),
        uuid_hex(raw[3]).alias("_uid_hex"),
        raw[2].alias("_date_text"),
        raw[4].alias("_flag"),
        raw[5].alias("_amount_text"),
        raw[6].alias("_category_text"),
    ]
    values = [
        "file_name",
        "line_no",
        "line",
        "_n",
        uuid_from_hex(F.col("_tid_hex")).alias("transaction_id"),
        parse_calendar_date(F.col("_date_text")).alias("date"),
        uuid_from_hex(F.col("_uid_hex")).alias("user_id"),
        F.when(F.col("_n") >= 6, flag_is_true(F.col("_flag"))).alias("is_blocked"),
        parse_int32(F.col("_amount_text")).alias("transaction_amount"),
        parse_int32(F.col("_category_text")).alias("transaction_category_id"),
    ]
    # Rule order: column count; blocked lines stop here; then the fields in
    # the order id, user, amount, category and, last, date.
    error = (
        F.when(F.col("_n") < 6, F.lit(WRONG_COLUMNS))
        .when(F.col("is_blocked"), F.lit(None).cast("string"))
        .when(F.col("transaction_id").isNull(), F.lit(_failed("transaction_id")))
        .when(F.col("user_id").isNull(), F.lit(_failed("user_id")))
        .when(F.col("transaction_amount").isNull(), F.lit(_failed("transaction_amount")))
        .when(F.col("transaction_category_id").isNull(), F.lit(_failed("transaction_category_id")))
        .when(F.col("date").isNull(), F.lit(_failed("date")))
    )
    names = ["transaction_id", "date", "user_id", "is_blocked", "transaction_amount", "transaction_category_id"]
    return [split, cleaned, values, ["file_name", "line_no", "line", *names, error.alias("error")]]


def transaction_values(lines: DataFrame, steps: list[list[str | Column]] | None = None) -> DataFrame:
    """Every field of transactions lines decoded on its own, plus the first broken rule."""
    for columns in steps or transaction_steps():
        lines = lines.select(*columns)
    return lines


_TYPED = ["transaction_id", "date", "user_id", "transaction_amount", "transaction_category_id"]


def decode_transactions(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Type transactions export lines and name the first rule each breaks.

    ``transaction_id,date,user_id,is_blocked,transaction_amount,transaction_category_id``
    by position; extra fields are ignored. Blocked lines are never validated.
    Typed fields are filled only on non-blocked lines without error.
    """
    v = transaction_values(data_lines(lines))
    good = ~F.coalesce(F.col("is_blocked"), F.lit(True)) & F.col("error").isNull()
    cols = [F.col("file_name"), F.col("line_no")]
    for name in _TYPED[:2]:
        cols.append(F.when(good, F.col(name)).alias(name))
    cols.append(F.when(good, F.col("user_id")).alias("user_id"))
    cols.append(F.col("is_blocked"))
    for name in _TYPED[3:]:
        cols.append(F.when(good, F.col(name)).alias(name))
    cols.append(F.col("error"))
    if keep_line:
        cols.append(F.col("line"))
    return v.select(*cols)


TYPED_COLUMNS = {
    "users": ["user_id", "is_active"],
    "transactions": ["transaction_id", "date", "user_id", "is_blocked", "transaction_amount", "transaction_category_id"],
}


def decoded_lines(
    lines: DataFrame, source: str, skip_header: bool = True, steps: list[list[str | Column]] | None = None
) -> DataFrame:
    """The lines of the ``source`` export, users or transactions, with their values, text and first broken rule.

    For many small batches of transactions, ``steps`` are the ``transaction_steps``, built once for all of them.
    """
    if source == "users":
        return decode_users(lines, keep_line=True, skip_header=skip_header)
    return transaction_values(data_lines(lines, skip_header), steps)


def typed_and_quarantined(decoded: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Split what ``decoded_lines`` gives into typed rows and quarantined lines.

    Typed rows are the lines without error. Blocked transactions are kept, each field
    holding its value where it decodes by the same rules, else NULL.
    """
    typed = decoded.where(F.col("error").isNull()).select("file_name", "line_no", *TYPED_COLUMNS[source])
    return typed, quarantine_rows(decoded, source)


def quarantine_rows(decoded: DataFrame, source: str) -> DataFrame:
    """Lines with an error, as ``(source, file_name, line_no, line, error)``."""
    return decoded.where(F.col("error").isNotNull()).select(
        F.lit(source).alias("source"), "file_name", "line_no", "line", "error"
    )


def quality_violations(user_lines: DataFrame, transaction_lines: DataFrame) -> DataFrame:
    """Every export line that breaks a decoding rule, users and transactions alike."""
    users = quarantine_rows(decode_users(user_lines, keep_line=True), "users")
    txs = quarantine_rows(decode_transactions(transaction_lines, keep_line=True), "transactions")
    return users.unionByName(txs)


def first_violation(violations: DataFrame) -> DataFrame:
    """The violation with the smallest ``(file_name, line_no)``: a top-1, no full sort."""
    return violations.orderBy("file_name", "line_no").limit(1)


def active_user_ids(decoded_users: DataFrame) -> DataFrame:
    """Distinct canonical ids of error-free users lines with ``is_active`` true."""
    return (
        decoded_users.where(F.col("error").isNull() & F.col("is_active") & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def violation_counts(violations: DataFrame) -> DataFrame:
    """Per source and rule: how many lines break it and in how many files, for alerting."""
    return violations.groupBy("source", "error").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.min(F.struct("file_name", "line_no")).alias("_first"),
    ).select(
        "source",
        "error",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_files").cast("bigint").alias("n_files"),
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.line_no").alias("first_line_no"),
    )
