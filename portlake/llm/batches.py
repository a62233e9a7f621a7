"""Adding Python-computed columns to a table of texts in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from portlake.storage import ship_package

#: Rows handled at once, so that long texts cannot pile up in memory.
ROWS = 200

_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
          "binary": pa.binary(), "array<double>": pa.list_(pa.float64()), "array<int>": pa.list_(pa.int32()),
          "array<struct<start:bigint,length:bigint,period:bigint>>": pa.list_(pa.struct(
              [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))}


def _values(column: pa.Array) -> list:
    """Python values; lists of numbers stay numpy arrays."""
    if pa.types.is_list(column.type):
        return [v.values.to_numpy(zero_copy_only=False) if v.is_valid else None for v in column]
    return column.to_pylist()


def add_columns(table: DataFrame, source: str, new: dict[str, str],
                start: Callable[[], Callable[[list], list[tuple]]]) -> DataFrame:
    """``table`` with the columns ``new`` (name to type) computed from column ``source``.

    ``start`` runs once per task and returns the function that turns a list of
    source values (NULL: None) into one tuple of new values each.  All other
    columns pass through; one named like a new column is replaced.
    """
    ship_package(table.sparkSession)
    table = table.drop(*new)
    schema = StructType(table.schema.fields + StructType.fromDDL(
        ", ".join(f"`{n}` {t}" for n, t in new.items())).fields)
    kept = table.columns
    types = [_ARROW[t] for t in new.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = list(zip(*compute(_values(part.column(source))), strict=True))
                yield pa.RecordBatch.from_arrays(
                    part.columns + [pa.array(v, t) for v, t in zip(made, types, strict=True)],
                    names=[*kept, *new])

    return table.mapInArrow(run, schema)
