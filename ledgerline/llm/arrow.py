"""Adding columns that are computed in Python, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows handled at once: intermediate word lists take about 100 bytes a word.
SLICE_ROWS = 256


def utf8(column: pa.Array) -> list[bytes | None]:
    """The strings of a column as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def with_columns(
    df: DataFrame,
    new: str,
    compute: Callable[[pa.RecordBatch], Iterable[tuple]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` plus the columns of the DDL string ``new``; ``compute`` gives one tuple of them per row.

    Columns named in ``drop`` are left out of the result. So are columns of ``df`` whose name is
    that of a new column: the new one replaces them.
    """
    added = _parse_datatype_string(new)
    gone = {name.lower() for name in (*added.names, *drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    schema = StructType(kept + added.fields)
    names = [f.name for f in kept]
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                values = list(zip(*compute(part), strict=True)) or [[]] * len(types)
                columns = [part.column(name) for name in names]
                columns += [pa.array(v, type=f.type) for v, f in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *types.names])

    return df.mapInArrow(run, schema)
