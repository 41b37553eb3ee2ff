"""Row-by-row work on texts in Arrow batches that keeps the other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; a null counts as an empty text."""
    column = batch.column(name)
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return pc.fill_null(column.cast(kind), b"").to_pylist()


def with_results(
    docs: DataFrame, keep: list[str], schema: str, work: Callable[[], Callable[[list[bytes]], list]]
) -> DataFrame:
    """One row ``row, <schema>`` per row of ``docs``, where ``row`` holds the columns ``keep``.

    ``work`` is called once per task and returns the function that turns the texts of one
    batch into the result columns. Keeping the row in a struct leaves names free to clash.
    """
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs["text"].cast("string").alias("text"))
    out = T.StructType([source.schema["row"], *T.StructType.fromDDL(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_batch = work()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), *per_batch(texts_of(batch))], names=out.names)

    return source.mapInArrow(run, out)
