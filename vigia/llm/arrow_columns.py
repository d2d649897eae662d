"""Add computed columns to a DataFrame in one narrow Arrow pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vigia.llm.text_bytes import raw_bytes

#: Bytes of text that one computation sees at most, a single longer text apart.
CHUNK_BYTES = 1 << 23


def text_chunks(batch: pa.RecordBatch, source: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch cut so that its ``source`` column holds about ``size`` bytes: results may be larger than texts."""
    _, bounds = raw_bytes(batch.column(batch.schema.get_field_index(source)))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def with_arrow_columns(df: DataFrame, source: str, fields: str,
                       compute: Callable[..., list[pa.Array]], size: int = CHUNK_BYTES,
                       beside: tuple[str, ...] = (), finish: Callable[[], None] = lambda: None) -> DataFrame:
    """``df`` with the columns of ``fields`` (a DDL string) computed from text column ``source``.

    Every other column passes through unchanged, so no join back is needed.  A
    column of ``df`` with the name of a computed one is replaced.  ``compute`` sees
    about ``size`` bytes of text at a time.  It also gets the columns named in
    ``beside``, which the result leaves out.  ``finish`` runs at the end of each task,
    which also gives back the memory that Arrow holds in reserve.
    """
    added = StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    carried = [c for c in df.columns if c.lower() not in new and c not in beside]
    schema = StructType([df.schema[c] for c in carried] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in text_chunks(batch, source, size):
                    columns = [part.column(part.schema.get_field_index(c)) for c in carried]
                    computed = compute(*[part.column(part.schema.get_field_index(c)) for c in (source, *beside)])
                    yield pa.RecordBatch.from_arrays(columns + computed, names=carried + added.names)
        finally:
            finish()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
