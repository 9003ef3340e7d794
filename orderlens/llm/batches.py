"""Python steps on one column, while the other columns pass by unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.storage import ship_code

ROWS = 500


def mapped(df: DataFrame, source: str, made: Callable[[pa.Array], list[pa.Array]], columns: dict[str, str]) -> DataFrame:
    """``df`` with its column ``source`` replaced by ``columns`` (name: type), which ``made``
    returns for up to ROWS rows at a time.

    The other columns stay in Arrow, so that large ids beside nulls remain exact.
    """
    ship_code(df.sparkSession)
    kept = [f for f in df.schema if f.name != source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *made(part.column(source))], [*(f.name for f in kept), *columns])

    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{name} {kind}" for name, kind in columns.items())]
    return df.mapInArrow(run, ", ".join(schema))
