import os
import uuid


from ledgerline import schemas

# Made-up ids for the tests: u(n) and t(n) give distinct canonical UUIDs.


def u(n: int) -> str:
    return str(uuid.UUID(int=(1 << 120) + n))


def t(n: int) -> str:
    return str(uuid.UUID(int=(2 << 120) + n))


def lines_df(spark, files: dict[str, list[str]]):
    """A numbered-lines table from {file_name: [line, ...]}."""
    rows = [(name, i, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, schemas.NUMBERED_LINES)


def write_export(root: str, files: dict[str, list[str]], ending: str = "\n") -> None:
    for name, ls in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("".join(line + ending for line in ls))


def transactions_df(spark, rows):
    """rows of (transaction_id, date, user_id, is_blocked, amount, category)."""
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def users_df(spark, rows):
    return spark.createDataFrame(rows, schemas.USERS)


def history_df(spark, rows):
    return spark.createDataFrame(rows, schemas.AGREEMENT_HISTORY)


def collect(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def day(n: int, month: int = 1, year: int = 2020):
    import datetime as dt

    return dt.date(year, month, 1) + dt.timedelta(days=n - 1)


def no_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


