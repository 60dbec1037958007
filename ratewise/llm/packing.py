"""Packing documents into training sequences.

Training time grows linearly and, through attention, quadratically with a
document's length.  Documents are assigned in descending order to the sequence
of lowest estimated cost that has room, so that sequences are full and cost
about the same.  Each task packs the documents that it reads, a block at a time;
nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ratewise.llm.texts import slices, strings
from ratewise.sources.tables import load

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Documents are packed together once they have so many tokens.
BLOCK_TOKENS = 1 << 20
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 200_000
_MARKS = string.punctuation.replace("'", "")
#: Lower-case Latin letters; none of them combines with another.
_LETTERS = re.compile("[a-zß-öø-ſ]+")


class WordIds(dict):
    """The token ids of words, as little-endian 32-bit integers, encoded when first met.

    The tokenizer ignores case and drops white space, and letters never share a
    token with the marks behind them, so the ids of a text are those of its
    words in a row, and a word's are those of its letters and its marks.
    Latin words go straight to the tokenizer's model, in the spelling that the
    tokenizer gives each letter; normalizing and splitting would not change them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = filter(_LETTERS.fullmatch, map(chr, range(ord("ſ") + 1)))
        self.spelling = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem != word and stem.lower().isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif _LETTERS.fullmatch(lower := word.lower()):
            ids = np.array([t.id for t in self.model.tokenize(lower.translate(self.spelling))], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One memory of words for each Python worker, kept between tasks."""
    return WordIds(Tokenizer.from_str(tokenizer_json))


def cost(length: np.ndarray | int, capacity: int) -> np.ndarray | float:
    """Estimated cost of a piece: linear plus quadratic, equal parts at full length."""
    return length + length * length / capacity


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these lengths into as few sequences as hold their tokens.

    Returns pieces (document, start, length, sequence, offset).  Full sequences
    are cut off long documents first.  The rest goes by descending length to the
    cheapest sequence with room; a piece that fits nowhere whole fills up the
    emptiest sequence and its remainder goes on.
    """
    pieces = []
    sequence = 0
    rest = []
    for document, length in enumerate(lengths):
        whole = length // capacity
        pieces += [(document, k * capacity, capacity, sequence + k, 0) for k in range(whole)]
        sequence += whole
        if length % capacity:
            rest.append((length % capacity, document, whole * capacity))
    room = np.full(-(-sum(r[0] for r in rest) // capacity), capacity)
    costs = np.zeros(len(room))
    for length, document, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            at = int(np.where(room >= length, costs, np.inf).argmin())
            if room[at] < length:
                at = int(room.argmax())
            part = min(length, int(room[at]))
            pieces.append((document, start, part, sequence + at, capacity - int(room[at])))
            room[at] -= part
            costs[at] += cost(part, capacity)
            start += part
            length -= part
    return pieces


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack all ``docs`` into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, start (its document's tokens before
    it), length, ids (little-endian 32-bit token ids), doc_tokens, sequence_id
    and offset (position in the sequence).  Every document ends with
    ``END_OF_DOCUMENT``, which is all that a null or empty text has.  Rows that
    repeat an id are packed each; an empty table gives no piece.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def packed(names: list[pa.Array], encoded: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = assign([len(ids) // 4 for ids in encoded], capacity)
        document, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
        columns = [
            pa.concat_arrays(names).take(pa.array(document)), pa.array(start), pa.array(length),
            pa.array([encoded[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
            pa.array([len(encoded[d]) // 4 for d in document.tolist()], pa.int64()),
            pa.array(sequence + first), pa.array(offset),
        ]
        return pa.RecordBatch.from_arrays(columns, names=schema.names), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer.value)
        following = TaskContext.get().partitionId() << 33
        names: list[pa.Array] = []
        encoded: list[bytes] = []
        tokens = 0
        for batch in batches:
            for piece in slices(batch):
                done = 0
                for row, text in enumerate(strings(piece.column("text"), "replace")):
                    encoded.append(words.encode(text) + end)
                    tokens += len(encoded[-1]) // 4
                    if tokens >= BLOCK_TOKENS:
                        names.append(piece.column("doc_id").slice(done, row + 1 - done))
                        result, following = packed(names, encoded, following)
                        yield result
                        names, encoded, tokens, done = [], [], 0, row + 1
                names.append(piece.column("doc_id").slice(done))
        if encoded:
            yield packed(names, encoded, following)[0]

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of the packed corpus, with a checksum in place of its token ids."""
    packed = pack(load(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
