"""Toxicity by a classifier chain.

Categories are predicted one after the other by logistic regressions over word
beginnings.  From the second on, a model also sees the probabilities of the
earlier categories.  It learns from out-of-fold predictions, so that it meets
them in training as unsure as they will be later.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.texts import map_texts, slices, strings
from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

#: Labelled documents that the models learn from, at most, chosen by a hash of the id.
TRAINING_ROWS = 20_000
#: Word beginnings of these lengths, and whole words, are counted.
STEMS = range(3, 9)
FEATURES = 256
FOLDS = 4
RIDGE = 1.0
TOXIC_FROM = 0.3
_LETTERS = re.compile(r"[^\W\d_]+")


def stems(text: str) -> Counter:
    """How many distinct words of the text start with each stem; a whole word ends in a space."""
    found: Counter = Counter()
    for word in set(_LETTERS.findall(text.lower())):
        found.update([word[:n] for n in STEMS if n <= len(word)])
        found[word + " "] += 1
    return found


def telling_stems(marked: DataFrame, categories: list[str], count: int = FEATURES) -> list[str]:
    """The ``count`` stems whose share of documents differs most surely by category.

    ``marked`` has text and the categories as 0 or 1.
    """
    rows = len(categories) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                kinds = [Counter() for _ in range(rows)]
                flags = [piece.column(c).to_pylist() for c in categories]
                for i, text in enumerate(strings(piece.column("text"))):
                    present = stems(text).keys()
                    kinds[0].update(present)
                    for kind, flag in zip(kinds[1:], flags, strict=True):
                        if flag[i]:
                            kind.update(present)
                names = list(kinds[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), *(pa.array([k[s] for s in names], pa.int64()) for k in kinds)],
                    ["stem", "n", *categories],
                )

    schema = "stem string, n bigint, " + ", ".join(f"{c} bigint" for c in categories)
    counts = marked.select("text", *categories).mapInArrow(run, schema).groupBy("stem").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in categories]
    )
    totals = marked.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    total = totals[0]

    def surely(category: str, positive: int) -> Column:
        """The difference of the shares in their standard errors."""
        share = (F.col("n") + 1) / (total + 2)
        apart = F.col(category) / positive - (F.col("n") - F.col(category)) / (total - positive)
        return F.abs(apart) / F.sqrt(share * (1 - share) * (1 / positive + 1 / (total - positive)))

    sure = [surely(c, n) for c, n in zip(categories, totals[1:], strict=True) if n and n < total]
    if not sure:
        return []
    best = counts.withColumn("sure", F.greatest(*sure, F.lit(0.0))).orderBy(F.desc("sure"), "stem").limit(count)
    return sorted(r.stem for r in best.collect())


def stem_features(text: str, numbers: dict[str, int]) -> np.ndarray:
    """Logarithmic counts of the chosen stems."""
    values = np.zeros(len(numbers), np.float32)
    lengths = {len(s) for s in numbers if s[-1] != " "}
    for word in set(_LETTERS.findall(text.lower())):
        for stem in (*(word[:n] for n in lengths if n <= len(word)), word + " "):
            if stem in numbers:
                values[numbers[stem]] += 1
    return np.log1p(values)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE, steps: int = 12) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression by Newton's method, with a penalty on their squares."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(
            (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * weights
        )
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """One model for each column of ``y``; later ones have the earlier categories' probabilities as last features."""
    chain = []
    part = np.arange(len(x)) % FOLDS
    for labels in y.T:
        chain.append(logistic(x, labels))
        unseen = np.zeros(len(x))
        for fold in range(FOLDS):
            inside = part == fold
            if inside.any() and not inside.all():
                unseen[inside] = probability(x[inside], logistic(x[~inside], labels[~inside]))
        x = np.hstack([x, unseen[:, None]])
    return chain


def predict_chain(x: np.ndarray, chain: list[np.ndarray]) -> np.ndarray:
    """Probabilities of all categories, each model fed with those before it."""
    columns = x.shape[1]
    for weights in chain:
        x = np.hstack([x, probability(x, weights)[:, None]])
    return x[:, columns:]


def held_out(doc_id: Column) -> Column:
    """One document in five, by CRC-32 of its id in decimal, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Probability of every category for every row of ``docs``.

    ``labels`` has doc_id and each category as 0 or 1; rows with a null are left
    out, and a document labelled twice counts with its larger labels.  Returns
    doc_id, held_out and the categories as doubles.  Null and empty texts get
    the models' constant; a category without examples, and every one without
    labels, gets a probability near 0.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    known = (
        labels.dropna(subset=["doc_id", *categories]).where(~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in categories])
    )
    chosen = write_table(
        known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), new_run_dir(spark, "toxicity-labels")
    )
    marked = write_table(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),  # TRAINING_ROWS rows at most
        new_run_dir(spark, "toxicity-training"),
    )
    numbers = {stem: i for i, stem in enumerate(telling_stems(marked, categories))}
    vectors = map_texts(
        marked, lambda text: (stem_features(text, numbers),), [("x", pa.list_(pa.float32()), T.ArrayType(T.FloatType()))],
        carry=("doc_id", *categories),
    ).orderBy("doc_id").toArrow()
    x = vectors.column("x").combine_chunks().flatten().to_numpy().reshape(vectors.num_rows, len(numbers))
    y = np.stack([vectors.column(c).to_numpy() for c in categories], axis=1).astype(float)
    chain = fit_chain(x, y) if len(x) else [np.append(np.zeros(i), -30.0) for i in range(len(categories))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                texts = strings(piece.column("text"))
                x = np.array([stem_features(t, numbers) for t in texts], np.float32).reshape(len(texts), len(numbers))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *map(pa.array, predict_chain(x, chain).T.astype(float))],
                    ["doc_id", *categories],
                )

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.DoubleType()) for c in categories)])
    scored = docs.select("doc_id", "text").mapInArrow(run, schema)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *categories)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document of the corpus is toxic, by a chain that first predicts whether it is toxic spam.

    Spam means toxic and of low quality; its probability is one of the signs by which
    the last model decides.
    """
    labels = load(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int").alias("toxic_spam_score"),
        F.col("toxic").alias("toxic_score"),
    )
    scored = score_toxicity(load(spark, tables_dir, "documents"), labels, ["toxic_spam_score", "toxic_score"])
    return scored.select("*", (F.col("toxic_score") >= TOXIC_FROM).alias("toxic"))
