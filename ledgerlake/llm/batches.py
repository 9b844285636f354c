"""Arrow-batched Python steps: a small per-task function between two Spark operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows handed to a Python function at once; a batch of long texts stays small.
SLICE_ROWS = 512


def with_doc(df: DataFrame, carry: Sequence[str], **columns: Column) -> DataFrame:
    """The carried columns packed in ``doc``, next to the columns an operator works on."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
                     *[c.alias(name) for name, c in columns.items()])


def map_batches(df: DataFrame, start: Callable[[], Callable[[dict], dict]], added: T.StructType,
                keep: Sequence[str] = ("doc",)) -> DataFrame:
    """Append the columns ``added`` to the ``keep`` columns of ``df``, batch by batch.

    ``start`` runs once per task and returns the function that turns a batch
    (column name to list of Python values, ``keep`` left out) into lists for
    the added columns. Kept columns pass through as Arrow data.
    """
    schema = T.StructType([df.schema[c] for c in keep] + list(added))
    arrow = to_arrow_schema(schema)
    worked_on = [c for c in df.columns if c not in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                out = step({c: part.column(c).to_pylist() for c in worked_on})
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).cast(arrow.field(c).type) for c in keep]
                    + [pa.array(out[f.name], type=arrow.field(f.name).type) for f in added],
                    schema=arrow)

    return df.mapInArrow(run, schema)


def summarise_partitions(df: DataFrame, run: Callable[[Iterator[dict]], Iterator[dict]],
                         schema: T.StructType) -> DataFrame:
    """What ``run`` yields for each partition: it takes batches of Python lists and yields column lists."""
    arrow = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS))
        for out in run({c: p.column(c).to_pylist() for c in p.schema.names} for p in parts):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(task, schema)
