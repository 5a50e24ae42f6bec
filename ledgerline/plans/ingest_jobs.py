"""Jobs over the raw users and transactions CSV exports.

Two kinds of input are accepted: export folders holding the CSV files
(``*_root``), read as numbered physical lines, and the ``user_lines`` /
``transaction_lines`` tables that hold those numbered lines already. File
names are reported relative to the export folder they were read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.errors import DataQualityError
from ledgerline.functions import field_at, split_fields, strip_trailing_space
from ledgerline.operators import features, quality, report
from ledgerline.operators.deliveries import delivery_reports
from ledgerline.plans.common import save_if_absent_then_read
from ledgerline.session import scratch_path
from ledgerline.sources.sinks import write_single_csv
from ledgerline.sources.tables import read_table
from ledgerline.sources.text_lines import number_lines, raw_lines, text_reader
from ledgerline.streaming import deliveries
from ledgerline.streaming.ingest import ingest_exports, read_typed_transactions, read_typed_users



def _report_order() -> list:
    return [F.col("sum_amount").desc_nulls_last(), F.col("transaction_category_id").asc_nulls_last()]


# -- numbered lines and fields -------------------------------------------------


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of the export files under ``root``: ``(file_name, line_no, line)``."""
    return number_lines(raw_lines(text_reader(spark).load(root)), root)


def csv_numbered_lines(spark: SparkSession, users_root: str, transactions_root: str) -> DataFrame:
    """Every physical line of both exports, header and empty lines included."""
    return export_lines(spark, users_root).unionByName(export_lines(spark, transactions_root))


def split_export_lines(lines: DataFrame, source: str, width: int = 6, skip_header: bool = True) -> DataFrame:
    """Data lines split by position: ``n_fields`` and ``field_1`` .. ``field_<width>`` as text."""
    f = quality.data_lines(lines, skip_header).select(
        "file_name", "line_no", split_fields(strip_trailing_space(F.col("line"))).alias("_f")
    )
    return f.select(
        F.lit(source).alias("source"),
        "file_name",
        "line_no",
        F.size("_f").cast("int").alias("n_fields"),
        *[field_at(F.col("_f"), i).alias(f"field_{i}") for i in range(1, width + 1)],
    )


def csv_scan(spark: SparkSession, users_root: str, transactions_root: str, skip_header: bool = True) -> DataFrame:
    """Data lines of both exports split into text fields by position, never typed or inferred.

    With ``skip_header=False`` the files have no header, and their first lines are records.
    """
    users = split_export_lines(export_lines(spark, users_root), "users", skip_header=skip_header)
    txs = split_export_lines(export_lines(spark, transactions_root), "transactions", skip_header=skip_header)
    return users.unionByName(txs)


# -- decoding and quality over the numbered-lines tables -----------------------


def decode_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed users lines with the first broken rule, from the ``user_lines`` table."""
    return quality.decode_users(read_table(spark, tables_dir, "user_lines"))


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions lines with the first broken rule, from the ``transaction_lines`` table."""
    return quality.decode_transactions(read_table(spark, tables_dir, "transaction_lines"))


def quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line that breaks a decoding rule."""
    return quality.quality_violations(
        read_table(spark, tables_dir, "user_lines"), read_table(spark, tables_dir, "transaction_lines")
    )


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and broken rule: lines, files and the first offending line."""
    return quality.violation_counts(quality_violations(spark, tables_dir))


def active_users_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical ids of users the exports list as active at least once."""
    return quality.active_user_ids(quality.decode_users(read_table(spark, tables_dir, "user_lines")))


def gate_lines(spark: SparkSession, user_lines: DataFrame, transaction_lines: DataFrame) -> DataFrame:
    """The line that stops the category report, or no row.

    Users lines are checked first; when no users line is active the
    transactions are not checked at all. Each check is a top-1 action.
    """
    decoded_users = quality.decode_users(user_lines, keep_line=True)
    first_user = quality.first_violation(quality.quarantine_rows(decoded_users, "users")).collect()
    if first_user:
        return spark.createDataFrame(first_user, schemas.VIOLATIONS)
    if quality.active_user_ids(decoded_users).isEmpty():
        return spark.createDataFrame([], schemas.VIOLATIONS)
    decoded_txs = quality.decode_transactions(transaction_lines, keep_line=True)
    first_tx = quality.first_violation(quality.quarantine_rows(decoded_txs, "transactions")).collect()
    return spark.createDataFrame(first_tx, schemas.VIOLATIONS)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first bad line of the exports, the one that stops the category report, or no row."""
    return gate_lines(
        spark, read_table(spark, tables_dir, "user_lines"), read_table(spark, tables_dir, "transaction_lines")
    )


def raise_on_violation(gate: DataFrame) -> None:
    """Stop the job with ``DataQualityError`` when the gate found a line."""
    rows = gate.collect()
    if rows:
        r = rows[0]
        raise DataQualityError(r["source"], r["file_name"], r["line_no"], r["line"], r["error"])


# -- the category report from the exports --------------------------------------


def _empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.CATEGORY_REPORT)


def _write_and_read_report(spark: SparkSession, rows: DataFrame, report_folder: str) -> DataFrame:
    write_single_csv(rows, report_folder, _report_order())
    written = spark.read.schema(schemas.CATEGORY_REPORT).option("header", "true").csv(report_folder)
    return written.orderBy(*_report_order())


def report_from_decoded(decoded_users: DataFrame, decoded_transactions: DataFrame) -> DataFrame:
    """The report over decoded lines, using only lines without error."""
    active = quality.active_user_ids(decoded_users)
    good = decoded_transactions.where(F.col("error").isNull())
    return report.category_report(good, active)


def split_by_status(spark: SparkSession, transaction_lines: DataFrame, path: str, skip_header: bool = True) -> DataFrame:
    """The transactions lines decoded once, written to ``path`` by ``status`` (good or bad) and read back.

    The text of a line is kept for bad lines only.
    """
    values = quality.transaction_values(quality.data_lines(transaction_lines, skip_header))
    bad = F.col("error").isNotNull()
    decoded = values.select(
        *[c for c in values.columns if c != "line"],
        F.when(bad, F.col("line")).alias("line"),
        F.when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("status"),
    )
    decoded.write.mode("errorifexists").partitionBy("status").parquet(path)
    return spark.read.schema(decoded.schema).parquet(path)


def category_report_from_lines(
    spark: SparkSession, user_lines: DataFrame, transaction_lines: DataFrame, report_folder: str, skip_header: bool = True
) -> DataFrame:
    """Validate every line, then write and return the category report.

    Raises ``DataQualityError`` naming the file, line and rule of the first bad
    line (users before transactions). No active user gives an empty report,
    and the transactions are then not validated.

    The users export is small and is checked first on its own. The decoded
    transactions are written once to a scratch folder: the first bad line comes
    from the bad part, and the report, if there is none, from the good part.
    """
    decoded_users = quality.decode_users(user_lines, keep_line=True, skip_header=skip_header)
    first_user = quality.first_violation(quality.quarantine_rows(decoded_users, "users")).collect()
    if first_user:
        raise_on_violation(spark.createDataFrame(first_user, schemas.VIOLATIONS))
    active = quality.active_user_ids(decoded_users)
    if active.isEmpty():
        return _write_and_read_report(spark, _empty_report(spark), report_folder)

    scratch = scratch_path(spark, "decoded-lines")
    try:
        split = split_by_status(spark, transaction_lines, scratch, skip_header)
        bad = quality.quarantine_rows(split.where(F.col("status") == "bad"), "transactions")
        raise_on_violation(quality.first_violation(bad))
        rows = report.category_report(split.where(F.col("status") == "good"), active)
        return _write_and_read_report(spark, rows, report_folder)
    finally:
        _remove_own_folder(spark, scratch)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job created in the same run."""
    p, fs = _hadoop_fs(spark, path)
    fs.delete(p, True)


def category_report(
    spark: SparkSession, users_root: str, transactions_root: str, report_folder: str, skip_header: bool = True
) -> DataFrame:
    """The category report from the CSV export folders, failing on the first bad line.

    With ``skip_header=False`` the files have no header, and their first lines are records.
    """
    return category_report_from_lines(
        spark, export_lines(spark, users_root), export_lines(spark, transactions_root), report_folder, skip_header
    )


def category_report_or_failure(spark: SparkSession, tables_dir: str, report_folder: str | None = None) -> DataFrame:
    """The category report or, where a bad line stops it, that line as a single row.

    The columns of the other kind are NULL. Without ``report_folder``, the report's CSV file goes to a new
    folder under the checkpoint root.
    """
    lines = [read_table(spark, tables_dir, name) for name in ("user_lines", "transaction_lines")]
    try:
        rows = category_report_from_lines(spark, *lines, report_folder or scratch_path(spark, "report-csv"))
        failure = {}
    except DataQualityError as bad:
        rows = spark.range(1)
        failure = {"source": bad.source, "file_name": bad.file_name, "line_no": bad.line_no, "line": bad.line, "error": bad.rule}
    return rows.select(
        *[(F.lit(None) if failure else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.CATEGORY_REPORT],
        *[F.lit(failure.get(f.name)).cast(f.dataType).alias(f.name) for f in schemas.VIOLATIONS],
    )


def delivery_category_reports(spark: SparkSession, tables_dir: str, report_folder: str | None = None) -> DataFrame:
    """The category report of every delivery in ``delivery_lines``, or the bad line that stopped it.

    The rows are also written as CSV files with a header line to ``report_folder``, by default a new folder
    under the checkpoint root.
    """
    rows = delivery_reports(read_table(spark, tables_dir, "delivery_lines")).checkpoint()
    as_stored = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.csv(report_folder or scratch_path(spark, "delivery-reports"), header=True, **as_stored)
    return rows


def load_deliveries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the new deliveries of ``delivery_lines`` and return the typed transactions loaded so far.

    ``root`` is the folder of the typed tables, the quarantine and the list of loads; by default a new one under
    the checkpoint root. A delivery with a bad line is left out whole.
    """
    root = root or scratch_path(spark, "deliveries")
    deliveries.load_deliveries(read_table(spark, tables_dir, "delivery_lines"), root)
    return deliveries.read_loaded(spark, root, "transactions")


def category_report_skip_invalid(
    spark: SparkSession,
    users_root: str,
    transactions_root: str,
    report_folder: str,
    quarantine_path: str,
    typed_path: str | None = None,
    skip_header: bool = True,
) -> DataFrame:
    """The category report from the exports, setting bad lines aside instead of failing.

    Bad lines of both exports are written to ``quarantine_path`` (Parquet) with
    their source, file, line number, text and rule. The transactions export is
    decoded once: every line is written to ``typed_path`` split into good and
    bad lines, the report reads the few columns it needs from the good part,
    and the quarantine reads the bad part. Without ``typed_path`` the split
    table goes to a scratch folder under the checkpoint root and is removed
    afterwards.
    """
    own_scratch = typed_path is None
    typed_path = typed_path or scratch_path(spark, "decoded-lines")
    user_lines = export_lines(spark, users_root)
    decoded_users = quality.decode_users(user_lines, keep_line=True, skip_header=skip_header)
    split = split_by_status(spark, export_lines(spark, transactions_root), typed_path, skip_header)
    tx_bad = quality.quarantine_rows(split.where(F.col("status") == "bad"), "transactions")
    quality.quarantine_rows(decoded_users, "users").unionByName(tx_bad).write.mode("errorifexists").parquet(
        quarantine_path
    )
    good = split.where(F.col("status") == "good")
    rows = report.category_report(good, quality.active_user_ids(decoded_users))
    result = _write_and_read_report(spark, rows, report_folder)
    if own_scratch:
        _remove_own_folder(spark, typed_path)
    return result


# -- loading the exports into typed tables -------------------------------------


def users_from_csv(
    spark: SparkSession, users_root: str, table_path: str, quarantine_path: str, checkpoint: str, skip_header: bool = True
) -> DataFrame:
    """Load users export files not loaded before; return the whole typed users table."""
    ingest_exports(spark, users_root, "users", table_path, quarantine_path, checkpoint, skip_header=skip_header)
    return read_typed_users(spark, table_path)


def transactions_from_csv(
    spark: SparkSession, transactions_root: str, table_path: str, quarantine_path: str, checkpoint: str, skip_header: bool = True
) -> DataFrame:
    """Load transactions export files not loaded before; return the whole typed table."""
    ingest_exports(spark, transactions_root, "transactions", table_path, quarantine_path, checkpoint, skip_header=skip_header)
    return read_typed_transactions(spark, table_path)


def rolling_transaction_count_from_csv(
    spark: SparkSession,
    transactions_root: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    feature_table: str | None = None,
    skip_header: bool = True,
) -> DataFrame:
    """Load new transactions files, then compute the seven-day rolling count over the loaded table.

    The features are saved as ``feature_table`` when given and absent.
    """
    loaded = transactions_from_csv(spark, transactions_root, table_path, quarantine_path, checkpoint, skip_header)
    rows = features.rolling_transaction_count(loaded, ordered=False)
    if feature_table:
        rows, _ = save_if_absent_then_read(spark, rows, feature_table)
    return features.order_features(rows)


# Check SQL (DuckDB, RE2 patterns) for the decoding rules, written
# independently of the column expressions above.
_UUID_SQL = """CASE WHEN regexp_full_match(replace(regexp_replace(replace(replace({x}, 'urn:', ''), 'uuid:', ''),
        '^[{{}}]+|[{{}}]+$', '', 'g'), '-', ''), '[0-9a-fA-F]{{32}}')
    THEN lower(regexp_replace(replace(regexp_replace(replace(replace({x}, 'urn:', ''), 'uuid:', ''),
        '^[{{}}]+|[{{}}]+$', '', 'g'), '-', ''),
        '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\\1-\\2-\\3-\\4-\\5')) END"""

_INT_SQL = """CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*')
    THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) END"""

_DATE_SQL = """CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
     AND CAST(split_part({x}, '-', 1) AS INTEGER) >= 1
    THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part({x}, '-', 1) AS INTEGER),
        CAST(split_part({x}, '-', 2) AS INTEGER), CAST(split_part({x}, '-', 3) AS INTEGER)) AS DATE) END"""

_TRUE_SQL = "coalesce(lower({x}) = 'true' OR {x} = '1', false)"


def _f(i: int) -> str:
    return f"(CASE WHEN len(f) >= {i} THEN f[{i}] END)"


DECODE_USERS_SQL = f"""
WITH l AS (
    SELECT file_name, line_no, line, string_split(regexp_replace(line, '\\s+$', ''), ',') AS f
    FROM user_lines WHERE line_no <> 0
), v AS (
    SELECT file_name, line_no, line, len(f) AS n,
           {_UUID_SQL.format(x=_f(1))} AS user_id,
           CASE WHEN len(f) >= 2 THEN {_TRUE_SQL.format(x=_f(2))} END AS is_active
    FROM l
)
SELECT file_name, line_no, user_id, is_active,
       CASE WHEN n < 2 THEN 'wrong number of columns'
            WHEN is_active AND user_id IS NULL THEN 'failed to decode user_id' END AS error
FROM v
"""

_TX_VALUES_SQL = f"""
WITH l AS (
    SELECT file_name, line_no, line, string_split(regexp_replace(line, '\\s+$', ''), ',') AS f
    FROM transaction_lines WHERE line_no <> 0
), v AS (
    SELECT file_name, line_no, line, len(f) AS n,
           CASE WHEN len(f) >= 6 THEN {_TRUE_SQL.format(x=_f(4))} END AS is_blocked,
           {_UUID_SQL.format(x=_f(1))} AS transaction_id,
           {_UUID_SQL.format(x=_f(3))} AS user_id,
           {_INT_SQL.format(x=_f(5))} AS transaction_amount,
           {_INT_SQL.format(x=_f(6))} AS transaction_category_id,
           {_DATE_SQL.format(x=_f(2))} AS date
    FROM l
), e AS (
    SELECT *, CASE WHEN n < 6 THEN 'wrong number of columns'
                   WHEN is_blocked THEN NULL
                   WHEN transaction_id IS NULL THEN 'failed to decode transaction_id'
                   WHEN user_id IS NULL THEN 'failed to decode user_id'
                   WHEN transaction_amount IS NULL THEN 'failed to decode transaction_amount'
                   WHEN transaction_category_id IS NULL THEN 'failed to decode transaction_category_id'
                   WHEN date IS NULL THEN 'failed to decode date' END AS error
    FROM v
)"""

DECODE_TRANSACTIONS_SQL = _TX_VALUES_SQL + """
SELECT file_name, line_no,
       CASE WHEN NOT is_blocked AND error IS NULL THEN transaction_id END AS transaction_id,
       CASE WHEN NOT is_blocked AND error IS NULL THEN date END AS date,
       CASE WHEN NOT is_blocked AND error IS NULL THEN user_id END AS user_id,
       is_blocked,
       CASE WHEN NOT is_blocked AND error IS NULL THEN transaction_amount END AS transaction_amount,
       CASE WHEN NOT is_blocked AND error IS NULL THEN transaction_category_id END AS transaction_category_id,
       error
FROM e
"""

QUALITY_VIOLATIONS_SQL = f"""
WITH u AS ({DECODE_USERS_SQL}), t AS ({DECODE_TRANSACTIONS_SQL})
SELECT 'users' AS source, u.file_name, u.line_no, l.line, u.error
FROM u JOIN user_lines l USING (file_name, line_no) WHERE u.error IS NOT NULL
UNION ALL
SELECT 'transactions', t.file_name, t.line_no, l.line, t.error
FROM t JOIN transaction_lines l USING (file_name, line_no) WHERE t.error IS NOT NULL
"""

VIOLATION_COUNTS_SQL = f"""
WITH v AS ({QUALITY_VIOLATIONS_SQL})
SELECT source, error, CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(COUNT(DISTINCT file_name) AS BIGINT) AS n_files,
       arg_min(file_name, (file_name, line_no)) AS first_file_name, arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM v GROUP BY source, error
"""

ACTIVE_USERS_FROM_CSV_SQL = f"""
WITH u AS ({DECODE_USERS_SQL})
SELECT DISTINCT user_id FROM u WHERE error IS NULL AND is_active AND user_id IS NOT NULL
"""

QUALITY_GATE_SQL = f"""
WITH v AS ({QUALITY_VIOLATIONS_SQL}),
first_user AS (SELECT * FROM v WHERE source = 'users' ORDER BY file_name, line_no LIMIT 1),
first_tx AS (SELECT * FROM v WHERE source = 'transactions' ORDER BY file_name, line_no LIMIT 1)
SELECT * FROM first_user
UNION ALL
SELECT * FROM first_tx
WHERE NOT EXISTS (SELECT 1 FROM first_user)
  AND EXISTS (SELECT 1 FROM ({ACTIVE_USERS_FROM_CSV_SQL}) a)
"""

CATEGORY_REPORT_SKIP_INVALID_SQL = f"""
WITH t AS ({DECODE_TRANSACTIONS_SQL}), a AS ({ACTIVE_USERS_FROM_CSV_SQL})
SELECT transaction_category_id, CAST(SUM(transaction_amount) AS BIGINT) AS sum_amount,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS num_users
FROM t WHERE error IS NULL AND NOT is_blocked AND user_id IN (SELECT user_id FROM a)
GROUP BY transaction_category_id
ORDER BY sum_amount DESC NULLS LAST, transaction_category_id ASC NULLS LAST
"""

CATEGORY_REPORT_SQL = f"""
WITH g AS ({QUALITY_GATE_SQL}), r AS ({CATEGORY_REPORT_SKIP_INVALID_SQL})
SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM g)
ORDER BY sum_amount DESC NULLS LAST, transaction_category_id ASC NULLS LAST
"""

CSV_NUMBERED_LINES_SQL = """
SELECT file_name, line_no, line FROM user_lines
UNION ALL
SELECT file_name, line_no, line FROM transaction_lines
"""

CSV_SCAN_SQL = f"""
WITH l AS (
    SELECT 'users' AS source, file_name, line_no, string_split(regexp_replace(line, '\\s+$', ''), ',') AS f
    FROM user_lines WHERE line_no <> 0
    UNION ALL
    SELECT 'transactions', file_name, line_no, string_split(regexp_replace(line, '\\s+$', ''), ',')
    FROM transaction_lines WHERE line_no <> 0
)
SELECT source, file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       {_f(1)} AS field_1, {_f(2)} AS field_2, {_f(3)} AS field_3,
       {_f(4)} AS field_4, {_f(5)} AS field_5, {_f(6)} AS field_6
FROM l
"""

USERS_FROM_CSV_SQL = f"""
WITH u AS ({DECODE_USERS_SQL})
SELECT file_name, line_no, user_id, is_active FROM u WHERE error IS NULL
"""

TRANSACTIONS_FROM_CSV_SQL = _TX_VALUES_SQL + """
SELECT file_name, line_no, transaction_id, date, user_id, is_blocked, transaction_amount, transaction_category_id
FROM e WHERE error IS NULL
"""

ROLLING_TRANSACTION_COUNT_FROM_CSV_SQL = f"""
WITH loaded AS ({TRANSACTIONS_FROM_CSV_SQL}),
base AS (
    SELECT DISTINCT transaction_id, user_id, date FROM loaded
    WHERE user_id IS NOT NULL AND date IS NOT NULL
), daily AS (
    SELECT user_id, date, COUNT(transaction_id) AS cnt_daily FROM base GROUP BY 1, 2
)
SELECT b.transaction_id, b.user_id, b.date,
       CAST(COALESCE((SELECT SUM(d.cnt_daily) FROM daily d
                      WHERE d.user_id = b.user_id AND d.date < b.date
                        AND d.date >= b.date - INTERVAL 7 DAY), 0) AS BIGINT) AS total
FROM base b
ORDER BY b.user_id, b.date, b.transaction_id NULLS LAST
"""

CATEGORY_REPORT_OR_FAILURE_SQL = f"""
WITH g AS ({QUALITY_GATE_SQL}), r AS ({CATEGORY_REPORT_SQL})
SELECT r.*, g.* FROM r FULL JOIN g ON FALSE
ORDER BY sum_amount DESC NULLS LAST, transaction_category_id ASC NULLS LAST
"""


def _of_deliveries(sql: str, table: str, kind: str) -> str:
    """Decoding SQL over the headerless files of one kind."""
    return sql.replace(f"{table} WHERE line_no <> 0", f"delivery_lines WHERE kind = '{kind}'").replace("file_name", "delivery_id")


DELIVERY_CATEGORY_REPORTS_SQL = f"""
WITH u AS ({_of_deliveries(DECODE_USERS_SQL, "user_lines", "users").replace("is_active,", "is_active, line,", 1)}),
t AS ({_of_deliveries(_TX_VALUES_SQL, "transaction_lines", "transactions")} SELECT * FROM e),
a AS (SELECT DISTINCT delivery_id, user_id FROM u WHERE error IS NULL AND is_active),
b AS (
    SELECT delivery_id, 'users' AS source, line_no, line, error FROM u WHERE error IS NOT NULL
    UNION ALL
    SELECT delivery_id, 'transactions', line_no, line, error FROM t
    WHERE error IS NOT NULL AND delivery_id IN (SELECT delivery_id FROM a)
), first_bad AS (
    SELECT * FROM b QUALIFY ROW_NUMBER() OVER (PARTITION BY delivery_id ORDER BY source DESC, line_no) = 1
)
SELECT delivery_id, transaction_category_id, CAST(SUM(transaction_amount) AS BIGINT) AS sum_amount,
       COUNT(DISTINCT user_id) AS num_users,
       NULL AS source, NULL AS line_no, NULL AS line, NULL AS error
FROM t JOIN a USING (delivery_id, user_id)
WHERE error IS NULL AND NOT is_blocked AND delivery_id NOT IN (SELECT delivery_id FROM first_bad)
GROUP BY delivery_id, transaction_category_id
UNION ALL
SELECT delivery_id, NULL, NULL, NULL, source, line_no, line, error FROM first_bad
"""
