"""Loading headerless deliveries into typed tables, each delivery whole or not at all.

Every load writes its rows to folders of its own and, last of all, the deliveries it dealt with to ``loads``.
Readers take only the loads listed there, so what a stopped load has left is never read. One load may run at a time.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators import quality
from ledgerline.operators.deliveries import DELIVERY, delivery_file
from ledgerline.session import checkpoint_root
from ledgerline.streaming.files import read_folders, write_batch, written_batches


def _placed(*fields: T.StructField) -> T.StructType:
    return T.StructType([T.StructField(DELIVERY, T.LongType()), *fields])


_LINE_NO = T.StructField("line_no", T.LongType())
_TEXT = [T.StructField(name, T.StringType()) for name in ("kind", "line", "error")]
TABLES = {
    "transactions": _placed(_LINE_NO, *schemas.TRANSACTIONS),
    "users": _placed(_LINE_NO, *schemas.USERS),
    "quarantine": _placed(_TEXT[0], _LINE_NO, *_TEXT[1:]),
    "loads": _placed(T.StructField("loaded", T.BooleanType())),
}


def read_loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of ``table`` (a key of ``TABLES``) under ``root`` from all finished loads."""
    loads = [folder.split("/")[-2:] for folder in written_batches(spark, f"{root}/loads").values()]
    return read_folders(spark, ["/".join([root, table, *load]) for load in loads], TABLES[table])


def load_deliveries(lines: DataFrame, root: str) -> None:
    """Add the deliveries of ``lines`` that no earlier load has dealt with to the tables under ``root``.

    A delivery whose lines all decode goes to ``transactions`` and ``users``, whether or not a user is active. Of
    any other, only the lines with errors are kept, in ``quarantine``. Either way it is not loaded again, so a
    corrected delivery needs a new id.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    finished = written_batches(spark, f"{root}/loads")
    new = lines.join(read_loaded(spark, root, "loads"), DELIVERY, "left_anti") if finished else lines

    def decoded(kind: str, values: DataFrame) -> DataFrame:
        text = F.when(F.col("error").isNotNull(), F.col("line"))
        return values.withColumnRenamed("file_name", DELIVERY).withColumns({"kind": F.lit(kind), "line": text}).checkpoint()

    files = {
        "transactions": decoded("transactions", quality.transaction_values(delivery_file(new, "transactions"))),
        "users": decoded("users", quality.decode_users(delivery_file(new, "users"), keep_line=True, skip_header=False)),
    }
    status = [rows.groupBy(DELIVERY).agg((F.count("error") == 0).alias("loaded")) for rows in files.values()]
    loads = status[0].union(status[1]).groupBy(DELIVERY).agg(F.bool_and("loaded").alias("loaded")).checkpoint()
    if loads.isEmpty():
        return

    place = {"batch_id": max(map(int, finished), default=-1) + 1, "attempt": uuid4().hex}
    stopped = loads.where("not loaded")
    for table, rows in files.items():
        write_batch(rows.join(stopped, DELIVERY, "left_anti").select(*TABLES[table].names), f"{root}/{table}", **place)
    bad = [rows.where("error is not null").select(*TABLES["quarantine"].names) for rows in files.values()]
    write_batch(bad[0].union(bad[1]), f"{root}/quarantine", **place)
    write_batch(loads, f"{root}/loads", **place)
