"""Cross-entropy difference of two n-gram models.

A model of the target domain and one of the whole corpus (the background) share
one vocabulary and one form: bigrams that fall back on single words.  A document
scores the difference of its mean losses by token under the two; the lower, the
more it reads like the target.

Every word and every bigram counts in both models, however rare.  No task holds
a model: a piece of the corpus sends its words and bigrams to the tasks that add
them up, each once with its count, and gets back how often they occur in all
texts.  A very common bigram thus costs no task more than one entry a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

from ratewise.llm.texts import slices
from ratewise.sources.tables import load

#: Tokens of single-word evidence that are added to each context.
BACK_OFF = 50.0
#: Tokens for each group of keys that is added up at once.
GROUP_TOKENS = 2_500_000
#: Stand for the start of a text and for any word in the key of a bigram.
START, ANY = (np.uint64(xxh3_64_intdigest(name, seed=1)) for name in (b"start", b"any"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of all texts in a row, and how many each text has."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    flat = words.flatten()
    present = pc.not_equal(flat, "")
    counts = np.zeros(len(texts), np.int64)
    owner = pc.list_parent_indices(words).to_numpy()[present.to_numpy(zero_copy_only=False)]
    np.add.at(counts, *np.unique(owner, return_counts=True))
    return flat.filter(present).dictionary_encode(), counts


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all of ``texts`` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                tokens, _ = _tokens(piece.column("text"))
                counts = np.bincount(tokens.indices.to_numpy(), minlength=len(tokens.dictionary))
                yield pa.RecordBatch.from_arrays([tokens.dictionary.cast(pa.string()), pa.array(counts)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _key(before: np.ndarray | np.uint64, word: np.ndarray | np.uint64) -> np.ndarray:
    """64-bit keys of bigrams from the hashes of their words."""
    return np.atleast_1d(before) * _FACTOR + word


class Piece:
    """The distinct bigrams, words and contexts of some texts, each with a key and its count ``n`` here.

    ``hashes`` has the hash of each distinct word, ``ids`` the place there of each
    token, and ``counts`` the tokens of each text.
    """

    def __init__(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.words = words = len(hashes)
        before = np.concatenate([[words], ids[:-1]])[:len(ids)].astype(np.int64)
        before[(np.cumsum(counts) - counts)[counts > 0]] = words
        pairs, self.pair, n = np.unique(before * (words + 1) + ids, return_inverse=True, return_counts=True)
        self.before, self.word = pairs // (words + 1), pairs % (words + 1)
        contexts = np.append(hashes, START)
        self.keys = np.concatenate(
            [_key(contexts[self.before], hashes[self.word]), _key(ANY, hashes), _key(contexts, ANY)]
        )
        self.n = np.concatenate([n, np.bincount(ids, minlength=words), np.bincount(before, minlength=words + 1)])

    def by_group(self, groups: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the keys by group, and how many each group has."""
        group = (self.keys % np.uint64(groups)).astype(np.int64)
        return np.argsort(group, kind="stable"), np.bincount(group, minlength=groups)

    def losses(self, n: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """Negative log probability of each token under a model of ``total`` tokens that has each key ``n`` times."""
        pair, word, context = np.split(n, [len(self.word), len(self.word) + self.words])
        prior = (word + 1) / (total + vocabulary)
        return -np.log((pair + BACK_OFF * prior[self.word]) / (context[self.before] + BACK_OFF))[self.pair]


def _keys(texts: DataFrame, groups: int, doc_id: T.DataType, target: bool) -> DataFrame:
    """The keys and counts of each piece of ``texts``, by group.

    A piece that is to be scored also has a row with its tokens and ids of
    documents; target texts are only counted.
    """
    schema = T.StructType([
        T.StructField("place", T.LongType()),  # the group; below 0 for the tokens of a piece
        T.StructField("piece", T.LongType()),  # -1 for target texts
        *(T.StructField(c, T.BinaryType()) for c in ("keys", "n", "ids")),
        T.StructField("docs", T.ArrayType(doc_id)),
    ])
    docs_type = to_arrow_type(schema["docs"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch):
                tokens, counts = _tokens(part.column("text"))
                words = tokens.dictionary.cast(pa.large_binary()).to_pylist()  # texts can hold bytes that are not UTF-8
                hashes = np.array([xxh3_64_intdigest(word) for word in words], np.uint64)
                ids = tokens.indices.to_numpy()
                piece = Piece(hashes, ids, counts)
                order, sizes = piece.by_group(groups)
                ends, used = np.cumsum(sizes)[:-1], np.flatnonzero(sizes)
                keys, n = np.split(piece.keys[order], ends), np.split(piece.n[order], ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(used), pa.array(np.full(len(used), -1 if target else number)),
                    pa.array([keys[g].tobytes() for g in used], pa.binary()),
                    pa.array([n[g].tobytes() for g in used], pa.binary()),
                    pa.nulls(len(used), pa.binary()), pa.nulls(len(used), docs_type),
                ], names=schema.names)
                if not target:
                    own = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("doc_id"))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([-1 - number]), pa.array([number]), pa.array([hashes.tobytes()]),
                        pa.array([counts.tobytes()]), pa.array([ids.astype(np.int32).tobytes()]), own.cast(docs_type),
                    ], names=schema.names)
                number += 1

    return texts.select(*([] if target else ["doc_id"]), "text").mapInArrow(run, schema)


def _added_up(group: pa.Table) -> pa.Table:
    """For each piece that has keys in a group, their counts in all texts: ``keys`` in the target, ``n`` in the background."""
    if group.column("place")[0].as_py() < 0:
        return group
    pieces = group.column("piece").to_numpy()
    parts = [np.frombuffer(k.as_buffer(), np.uint64) for k in group.column("keys")]
    n = np.concatenate([np.frombuffer(k.as_buffer(), np.int64) for k in group.column("n")])
    sizes = [len(p) for p in parts]
    distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
    in_target = np.repeat(pieces == -1, sizes)
    # Sums of counts are exact in doubles up to 2 ** 53.
    both = [np.bincount(at[side], n[side], len(distinct)).astype(np.int64)[at] for side in (in_target, ~in_target)]
    answers = [[part.tobytes() for part in np.split(all_, np.cumsum(sizes)[:-1])] for all_ in both]
    for column, values in zip(("keys", "n"), answers, strict=True):
        group = group.set_column(group.column_names.index(column), column, pa.array(values, pa.binary()))
    return group.filter(pc.not_equal(group.column("piece"), -1))


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score all ``docs`` by how much more likely ``target`` texts (text) make them than ``docs`` do.

    Returns doc_id, tokens, target_loss, background_loss (mean nats by token)
    and difference for every row of ``docs``.  A text without words has losses
    and difference 0; an empty target leaves its model uniform.
    """
    counted = word_counts(docs).select("word", "n", F.lit(0).alias("t")).unionByName(
        word_counts(target).select("word", F.lit(0).alias("n"), F.col("n").alias("t"))
    ).groupBy("word").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    vocabulary, *totals = counted.agg(F.count("*"), F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    groups = sum(totals) // GROUP_TOKENS + 1
    doc_id = docs.schema["doc_id"]
    sent = _keys(docs, groups, doc_id.dataType, False).unionByName(_keys(target, groups, doc_id.dataType, True))
    schema = T.StructType([
        doc_id, T.StructField("tokens", T.LongType()),
        *(T.StructField(c, T.DoubleType()) for c in ("target_loss", "background_loss", "difference")),
    ])

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")  # the tokens come first, then the answers by group
        hashes, counts, ids = (
            np.frombuffer(rows.column(c)[0].as_buffer(), kind)
            for c, kind in (("keys", np.uint64), ("n", np.int64), ("ids", np.int32))
        )
        piece = Piece(hashes, ids, counts)
        order, _ = piece.by_group(groups)
        owner = np.repeat(np.arange(len(counts)), counts)
        losses = []
        for column, total in zip(("keys", "n"), totals, strict=True):
            n = np.empty(len(order), np.int64)
            n[order] = np.concatenate([np.frombuffer(a.as_buffer(), np.int64) for a in rows.column(column)[1:]])
            losses.append(np.bincount(owner, piece.losses(n, total, vocabulary), len(counts)) / np.maximum(counts, 1))
        own = rows.column("docs")[0].values
        return pa.Table.from_arrays([own, *map(pa.array, (counts, *losses, losses[0] - losses[1]))], names=schema.names)

    return sent.groupBy("place").applyInArrow(_added_up, sent.schema).groupBy("piece").applyInArrow(score, schema)


def benchmark_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document of the corpus reads like the passages of ``benchmark``."""
    return cross_entropy_difference(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark", "text"))
