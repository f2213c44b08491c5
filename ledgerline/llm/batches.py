"""Adding computed columns to a DataFrame in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows handed to Python functions at a time, so that a run of very long texts stays small.
ROWS = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_batches(frame: DataFrame) -> DataFrame:
    """``frame``, of which Spark hands at most 1,000 rows to Python at a time in this session.

    Texts and their tokens are long; Spark's usual 10,000 rows of them take hundreds of megabytes.
    """
    setting, most = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
    if not 0 < int(frame.sparkSession.conf.get(setting)) <= most:
        frame.sparkSession.conf.set(setting, str(most))
    return frame


def _values(column: pa.Array) -> list:
    """The values as Python objects; lists of whole numbers go through numpy, which is far faster."""
    kind = column.type
    if pa.types.is_list(kind) and pa.types.is_integer(kind.value_type) and not column.flatten().null_count:
        return [row.values.to_numpy().tolist() if row.is_valid else None for row in column]
    return column.to_pylist()


def add_columns(frame: DataFrame, schema: str, function: Callable[..., Iterable[tuple]],
                *inputs: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``frame`` with the columns of ``schema`` (DDL), computed from the columns ``inputs``.

    ``function`` gets one list of values per input, for at most ``ROWS`` rows, and returns one
    tuple per row. A column of ``frame`` that has the name of a new one is replaced; the columns
    in ``drop`` are read but not returned. Nulls reach ``function`` as None.
    """
    new = T.StructType.fromDDL(schema)
    kept = [f for f in frame.schema if f.name not in new.names and f.name not in drop]
    names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                rows = list(function(*(_values(batch[name]) for name in inputs)))
                values = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch[name] for name in names]
                    + [pa.array(v, t) for v, t in zip(values, types, strict=True)],
                    names=names + new.names,
                )

    return small_batches(frame).mapInArrow(run, T.StructType(kept + new.fields))
