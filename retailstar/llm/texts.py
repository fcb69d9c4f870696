"""Run Python code over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

#: Text bytes handed to a function at once, unless a single text is longer.
SLICE_BYTES = 8 << 20

TextFunction = Callable[[list[bytes]], Sequence]


def map_texts(docs: DataFrame, keep: Sequence[str], text_column: str,
              fields: dict[str, DataType], make: Callable[[], TextFunction], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return the ``keep`` columns of every row with new columns computed from its whole text.

    ``make`` runs once in each task and returns a function that takes a list of
    texts as UTF-8 bytes (a null text arrives as ``None``) and returns one
    sequence of values for each of ``fields``. Texts arrive in slices of at most
    ``slice_bytes``, so memory does not depend on the table. Other columns of ``docs``
    are not read and may have any name.
    """
    schema = StructType([StructField(name, docs.schema[name].dataType) for name in keep]
                        + [StructField(name, kind) for name, kind in fields.items()])
    types = [to_arrow_type(kind) for kind in fields.values()]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, slice_bytes):
                columns = function(part.column(part.num_columns - 1).to_pylist())
                arrays = [value if isinstance(value, pa.Array) else pa.array(value, kind)
                          for value, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names)

    wanted = docs.select(*[docs[name] for name in keep], docs[text_column].cast("binary").alias("text_bytes"))
    return wanted.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch whose last column holds texts into parts of at most ``slice_bytes``, or of one row."""
    start, held = 0, 0
    for row, length in enumerate(pc.binary_length(batch.column(batch.num_columns - 1)).to_pylist()):
        if row > start and held + (length or 0) > slice_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length or 0
    if batch.num_rows > start:
        yield batch.slice(start)


def held_out(id_column, folds: int, fold: int):
    """Whether a row belongs to the held-out fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds == fold


def whole_row(docs: DataFrame) -> Column:
    """All columns of a row as one struct, whatever their names; a dot or a backtick in a name is part of it."""
    return F.struct(*[docs[f"`{name.replace('`', '``')}`"] for name in docs.columns])
