"""Run a Python function over the rows of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_columns(
    df: DataFrame,
    source: str,
    make: Callable[[], Callable[[str | None], tuple]],
    columns: str,
    keep_source: bool = True,
) -> DataFrame:
    """`df` with new `columns` (a DDL schema) computed from the `source` column, row by row.

    `make` is called once per task and returns the function that maps a value to a tuple of the
    new columns' values. Columns of the same names are replaced; `keep_source=False` drops the
    source column, so long texts need not travel back.
    """
    new = T.StructType.fromDDL(columns)
    df = df.drop(*[c for c in new.names if c != source])
    kept = [c for c in df.columns if keep_source or c != source]
    schema = T.StructType([df.schema[c] for c in kept] + list(new.fields))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new.fields]
        function = make()
        for batch in batches:
            values = batch.column(source)
            rows = [function(v.as_py()) for v in values]
            made = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=[*kept, *new.names])

    return df.mapInArrow(run, schema)
