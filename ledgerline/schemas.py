"""Fixed schemas of the tables the jobs read and write.

Schemas are never inferred: CSV columns bind by position and typed tables are
cast to these types on read.
"""

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("is_blocked", T.BooleanType()),
        T.StructField("transaction_amount", T.IntegerType()),
        T.StructField("transaction_category_id", T.IntegerType()),
    ]
)

AGREEMENT_HISTORY = T.StructType(
    [
        T.StructField("sk", T.LongType()),
        T.StructField("agrmnt_id", T.LongType()),
        T.StructField("actual_from_dt", T.DateType()),
        T.StructField("actual_to_dt", T.DateType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("interest_rate", T.DecimalType(9, 4)),
    ]
)

NUMBERED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DELIVERY_LINES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CATEGORY_REPORT = T.StructType(
    [
        T.StructField("transaction_category_id", T.IntegerType()),
        T.StructField("sum_amount", T.LongType()),
        T.StructField("num_users", T.LongType()),
    ]
)

FEATURES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total", T.LongType()),
    ]
)

VIOLATIONS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Column names of the agreement history that the compaction tracks.
HISTORY_ATTRS = ("client_id", "product_id", "interest_rate")
