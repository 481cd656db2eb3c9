"""Append columns computed from Arrow arrays to a DataFrame, whatever its other columns are called."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

_ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}


def set_aside(frame: DataFrame, used: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Rename the columns outside ``used`` so that no working column clashes with them.

    Returns the renamed frame and the expressions that restore the original columns.
    """
    taken = {name.lower() for name in [*frame.columns, *used]}
    free = (name for k in count() if (name := f"extra_column_{k}") not in taken)
    names = {name: next(free) for name in frame.columns if name not in used}
    return frame.withColumnsRenamed(names), [F.col(names.get(name, name)).alias(name) for name in frame.columns]


def append_columns(
    frame: DataFrame,
    inputs: Sequence[str],
    outputs: Mapping[str, str],
    compute: Callable[[list[pa.Array]], Mapping[str, object]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Run ``compute`` on the input columns of each Arrow batch and append what it returns.

    ``outputs`` names the new columns and their Spark types; ``compute`` returns a value per row for
    each. A column of the frame with the name of an output is replaced, and columns in ``drop`` are
    left out after they were read.
    """
    gone = {*outputs, *drop}
    kept = [field for field in frame.schema.fields if field.name not in gone]
    schema = StructType(kept + [StructField(name, DataType.fromDDL(kind)) for name, kind in outputs.items()])
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute([batch.column(name) for name in inputs])
            arrays = [batch.column(name) for name in names]
            arrays += [pa.array(found[name], _ARROW[kind]) for name, kind in outputs.items()]
            yield pa.RecordBatch.from_arrays(arrays, [*names, *outputs])

    return frame.select(*{*names, *inputs}).mapInArrow(run, schema)


def small_side(frame: DataFrame, rows: int = 100_000) -> DataFrame:
    """Checkpoint one side of a join and send it to every task if it has at most ``rows`` rows.

    A larger one is returned without a hint, so that Spark shuffles both sides instead.
    """
    frame = frame.checkpoint()
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame
