"""Ranking rows by whole-number keys with a distributed radix sort.

Rows lie in numbered blocks of packed columns.  A pass takes one digit of the key,
the least significant first: every block counts its digits, prefix sums over
(digit, block) give each block where its rows of a digit go, and the rows are sent
to the blocks of these places.  Rows of one digit keep their order, so after the
last pass all are in order of the whole key.  A block's size is fixed by places, not
by values, so a key that many rows share fills no task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import new_run_dir
from ratewise.sources.store import write_table

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 16
_BLOCK = "block bigint, records binary"


def _digits(records: np.ndarray, keys: list[tuple[int, int, int]], first: int) -> np.ndarray:
    """Bits ``first`` to ``first + DIGIT_BITS`` of the composite key; ``keys`` are (column, least value, bits), last key first."""
    digit, below = np.zeros(records.shape[1], np.uint64), 0
    for column, least, bits in keys:
        if below < first + DIGIT_BITS and below + bits > first:
            value = records[column].view(np.uint64) - np.uint64(least % (1 << 64))
            digit |= value >> np.uint64(first - below) if first >= below else value << np.uint64(below - first)
        below += bits
    return (digit & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.int64)


def _records(value: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int64).reshape(width, -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            records = np.stack([column.to_numpy() for column in part.columns])
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([records.tobytes()])], ["block", "records"])
            block += 1


def _pass(blocks: DataFrame, width: int, digits: partial) -> DataFrame:
    """The same rows in stable order of one digit, in blocks of ``BLOCK_ROWS``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, value in zip(batch.column("block"), batch.column("records"), strict=True):
                digit, n = np.unique(digits(_records(value, width)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(digit), block.as_py())), pa.array(digit), pa.array(n)], ["block", "digit", "n"]
                )

    counts = write_table(
        blocks.mapInArrow(counted, "block bigint, digit bigint, n bigint"), new_run_dir(blocks.sparkSession, "digits")
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(  # a row for each digit
        "digit", F.coalesce(F.sum("n").over(before.orderBy("digit")), F.lit(0)).alias("first")
    )
    in_digit = before.partitionBy("digit").orderBy("block")
    starts = (
        counts.withColumn("earlier", F.coalesce(F.sum("n").over(in_digit), F.lit(0))).join(F.broadcast(totals), "digit")
        .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("digit", F.col("first") + F.col("earlier")))).alias("starts"))
        .select("block", F.col("starts.col2").alias("starts"))
    )

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, firsts in zip(batch.column("records"), batch.column("starts"), strict=True):
                records = _records(value, width)
                digit = digits(records)
                order = np.argsort(digit, kind="stable")
                n = np.unique(digit, return_counts=True)[1]
                places = np.repeat(firsts.values.to_numpy() - np.cumsum(n) + n, n) + np.arange(len(order))
                # Places rise with the digit, so those of one block lie together.
                for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(places // BLOCK_ROWS)) + 1):
                    moved = np.vstack([places[part], records[:, order[part]]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([places[part[0]] // BLOCK_ROWS]), pa.array([moved.tobytes()])], ["block", "records"]
                    )

    def placed(rows: pa.Table) -> pa.Table:
        moved = np.hstack([_records(value, width + 1) for value in rows.column("records")])
        records = moved[1:, np.argsort(moved[0])]
        return pa.table([rows.column("block").slice(0, 1), pa.array([records.tobytes()])], ["block", "records"])

    return blocks.join(starts, "block").select("records", "starts").mapInArrow(sent, _BLOCK).groupBy("block").applyInArrow(
        placed, _BLOCK
    )


def with_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows``, all of whose columns are bigint without nulls, with ``rank`` from 1 by ascending ``keys``.

    Rows that agree in all keys get consecutive ranks in any order.
    """
    spark = rows.sparkSession
    names = rows.columns
    blocks = write_table(rows.mapInArrow(_packed, _BLOCK), new_run_dir(spark, "radix-rows"))
    bounds = rows.agg(*(f(k) for k in reversed(keys) for f in (F.min, F.max))).first()
    if bounds[0] is not None:
        parts = [
            (names.index(key), bounds[2 * i], (bounds[2 * i + 1] - bounds[2 * i]).bit_length())
            for i, key in enumerate(reversed(keys))
        ]
        for first in range(0, max(sum(bits for *_, bits in parts), 1), DIGIT_BITS):
            digits = partial(_digits, keys=parts, first=first)
            blocks = write_table(_pass(blocks, len(names), digits), new_run_dir(spark, "radix-pass"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, value in zip(batch.column("block"), batch.column("records"), strict=True):
                records = _records(value, len(names))
                ranks = block.as_py() * BLOCK_ROWS + 1 + np.arange(records.shape[1])
                yield pa.RecordBatch.from_arrays([*map(pa.array, records), pa.array(ranks)], [*names, "rank"])

    return blocks.mapInArrow(unpacked, ", ".join(f"`{name}` bigint" for name in [*names, "rank"]))
