"""Running a function over Arrow batches of chosen columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes, one row at least, so that what a
    worker makes of them stays small."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_columns(df: DataFrame, columns: list[str], make: Callable[[], Callable], schema: str) -> DataFrame:
    """``make()`` runs once per task and returns a function from the batch's
    columns (Python lists) to the output columns (lists or arrays).

    Only ``columns`` leave the scan, so other columns of ``df``, whatever their
    names, neither cost anything nor clash.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in slices(batch):
                out = step(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(x, type=f.type) for x, f in zip(out, arrow)], schema=arrow)

    return df.select(*columns).mapInArrow(run, schema)
