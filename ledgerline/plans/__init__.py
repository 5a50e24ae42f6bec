"""Jobs: read tables or exports, run the operators, save or return the result.

Functions taking ``(spark, tables_dir)`` read the typed tables stored as
Parquet under ``tables_dir`` (``users.parquet``, ``transactions.parquet``,
``dim_dep_agreement.parquet``, ``user_lines.parquet``,
``transaction_lines.parquet``). Functions taking export folders read raw CSV
files.
"""
