"""Applying a Python function to every text, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.session import new_run_dir
from ratewise.sources.store import write_table

#: Bytes of text that are turned into Python strings at once.
SLICE_BYTES = 8 << 20
#: Every byte of UTF-8 as part of a word: A-Z in lower case, other ASCII than letters and digits as a blank.
_IN_WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no piece holds much more than ``SLICE_BYTES`` of text (one row at least).

    After each batch, memory that Arrow keeps for later goes back to the system:
    Python workers live on between tasks, and several share an executor.
    """
    rows, size = batch.num_rows, batch.column(column).nbytes
    step = max(1, int(rows * SLICE_BYTES / max(size, 1)))
    for start in range(0, rows, step):
        yield batch.slice(start, step)
    pa.default_memory_pool().release_unused()


def strings(texts: pa.Array, errors: str = "surrogateescape") -> list[str]:
    """``texts`` as Python strings, null as the empty one.

    Bytes that are not UTF-8 become lone surrogates, from which :func:`text_bytes` gets
    them back; ``errors="replace"`` puts replacement characters instead.
    """
    return [text.decode("utf-8", errors) if text else "" for text in texts.cast(pa.binary()).to_pylist()]


def text_bytes(text: str) -> bytes:
    """The bytes that a string of :func:`strings` stands for."""
    return text.encode("utf-8", "surrogateescape")


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column that differs in every row, and its name.

    Ids may be null or repeated, so decisions about rows are joined on this column.
    The rows are written, which keeps their keys the same whenever they are read.
    """
    name = "row_key"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    keyed = docs.withColumn(name, F.monotonically_increasing_id())
    return write_table(keyed, new_run_dir(docs.sparkSession, "keyed-documents")), name


def map_texts(
    docs: DataFrame,
    function: Callable[[str], tuple],
    results: list[tuple[str, pa.DataType, T.DataType]],
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The ``carry`` columns of every row and what ``function`` returns for its text.

    ``results`` names and types the values that ``function`` returns.  A null
    text is passed as the empty string.
    """
    schema = T.StructType([docs.schema[c] for c in carry] + [T.StructField(name, kind) for name, _, kind in results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                values = [function(text) for text in strings(piece.column("text"))]
                columns = list(zip(*values, strict=True)) or [()] * len(results)
                arrays = [pa.array(c, kind) for c, (_, kind, _) in zip(columns, results, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(c) for c in carry] + arrays, names=schema.names
                )

    return docs.select(*carry, "text").mapInArrow(run, schema)


def letter_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all ``texts`` (strings) in a row, and how many each text has.

    A-Z are lower-cased; words are runs of ASCII letters, digits and characters
    beyond ASCII.  A null text has no words, and bytes that are not UTF-8 are
    kept as they are, so the dictionary holds binary values.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    plain = data[int(ends[0]):int(ends[-1])].to_pybytes().translate(_IN_WORDS) if data else b""
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain))
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    present = pc.not_equal(flat, "")
    counts = np.bincount(
        pc.list_parent_indices(words).to_numpy()[present.to_numpy(zero_copy_only=False)], minlength=len(texts)
    )
    return flat.filter(present).cast(pa.large_binary()).dictionary_encode(), counts
