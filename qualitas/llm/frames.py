"""Small helpers for operators that hand Arrow batches of documents to Python."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


PIECE_BYTES = 1 << 23


def pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose strings take about ``limit`` bytes, so that long texts don't add up."""
    size = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type):
            size += pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size) // limit
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for begin, end in zip(bounds, bounds[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def map_batches(
    df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[dict]], schema: T.StructType | str
) -> DataFrame:
    """``mapInArrow`` for a function that yields dicts of column values.

    Each dict maps every column of ``schema`` to an array or list; dicts become
    Arrow batches of their own, so a function can hand out results in pieces.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in (c for batch in batches for piece in pieces(batch) for c in rows(piece)):
            arrays = [
                c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                for f, c in ((f, columns[f.name]) for f in arrow)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def beside_text(df: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``df`` as (id, text, rest, ...): what a batch function reads, and the rest as one struct.

    Keeping the other columns in a struct means that none of them can clash with
    a column that an operator adds.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != text_col]
    return df.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"), F.struct(*rest).alias("rest"), *more
    )


def with_columns_back(df: DataFrame, columns: list[str], text_col: str, added: list[str]) -> DataFrame:
    """Undo :func:`beside_text`: the original columns in order, then ``added``.

    An original column named like an added one gives way to it.
    """
    kept = [
        F.col("text").alias(text_col) if c == text_col else F.col(f"rest.`{c}`").alias(c) for c in columns if c not in added
    ]
    return df.select(*kept, *added)


def digests_in_order(rows: DataFrame, key: str, order: list[str], line: Column) -> DataFrame:
    """(key, digest): SHA-256 of each key's lines, joined by line breaks in the given order.

    Lines are read one after the other, so a key with very many of them takes no more memory.
    """
    lines = rows.select(key, *order, line.alias("line")).repartition(key).sortWithinPartitions(key, *order).select(key, "line")
    schema = T.StructType([rows.schema[key]]).add("digest", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for k, text in zip(batch[key].to_pylist(), batch["line"].to_pylist()):
                if digest is None or k != current:
                    if digest is not None:
                        keys.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = k, hashlib.sha256(text.encode())
                else:
                    digest.update(b"\n" + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch[key].type), pa.array(digests, pa.string())], names=schema.names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch[key].type), pa.array([digest.hexdigest()])], names=schema.names)

    return lines.mapInArrow(run, schema)
