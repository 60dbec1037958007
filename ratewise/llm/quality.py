"""Document quality from text statistics.

Every document is described by a few statistics of its whole text.  Random
Fourier features of these statistics approximate a Gaussian kernel; a ridge
regression on them is solved from normal equations that each task sums over its
rows, and isotonic calibration turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.texts import map_texts, text_bytes, with_row_keys
from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

ACCEPT_FROM = 0.3
FOLDS = 5
#: Of the folds that may be learned from, this one calibrates and the others fit the ridge regression.
CALIBRATION_FOLD = 4
FEATURES = 256
RIDGE = 1e-3
SEED = 20
#: Calibration counts labels by score in steps of this width.
SCORE_STEP = 1 / 2048

_ASCII = np.arange(256)
_CLASSES = {
    "upper": (_ASCII >= 65) & (_ASCII <= 90),
    "lower": (_ASCII >= 97) & (_ASCII <= 122),
    "digit": (_ASCII >= 48) & (_ASCII <= 57),
    "stop": np.isin(_ASCII, list(b".,;:")),
    "exclaim": np.isin(_ASCII, list(b"!?")),
    "table": np.isin(_ASCII, list(b"|\t_=<>{}[]\\/")),
    "symbol": np.isin(_ASCII, list(b"#$%&*+~^@")),
    "beyond": _ASCII >= 128,
}
_CLASS_MATRIX = np.stack(list(_CLASSES.values()), axis=1).astype(np.float64)
STATISTICS = [
    "words", "word_length", "word_length_spread", "short_words", "distinct_words", "repeated_words",
    "line_words", "distinct_lines", *_CLASSES,
]


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text; all zero when it holds no word."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(text_bytes(text), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _CLASS_MATRIX / len(raw)
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    lines = [line for line in text.split("\n") if line]
    return [
        float(np.log1p(len(words))),
        float(np.log(lengths.mean())),
        float(np.log1p(lengths.std())),
        float((lengths <= 3).mean()),
        len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        float(np.log1p(len(words) / max(len(lines), 1))),
        len(set(lines)) / max(len(lines), 1),
        *shares.tolist(),
    ]


def document_statistics(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns and ``stats`` (the values of ``STATISTICS``), one row for each row of ``docs``."""
    return map_texts(
        docs, lambda text: (text_statistics(text),),
        [("stats", pa.list_(pa.float64()), T.ArrayType(T.DoubleType()))], carry,
    )


def fold(doc_id: Column) -> Column:
    """A fixed fold 0..4 of a document: CRC-32 of its id in decimal, modulo 5; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


@dataclass
class QualityModel:
    """Scaling, Fourier frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        cosines = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([cosines, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores; a thousandth of the raw score keeps the order within flat steps."""
        raw = self.raw(stats)
        return 0.999 * np.interp(raw, *self.curve) + 0.001 * np.clip((raw + 1) / 3, 0, 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(STATISTICS))


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """ZᵀZ and Zᵀy over all ``rows`` (stats, y): one matrix for each task, added row by row on Spark."""
    size = FEATURES + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                piece = batch.slice(start, 8192)
                z = model.features(_matrix(piece))
                total += z.T @ np.hstack([z, piece.column("y").to_numpy(zero_copy_only=False)[:, None]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "sums"]
        )

    def added(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1)
        for part in parts:
            total += part.column("sums").flatten().to_numpy().reshape(-1, size + 1).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total])], ["i", "sums"])

    schema = "i int, sums array<double>"
    summed = rows.mapInArrow(partial, schema).groupBy("i").applyInArrow(added, schema)
    total = np.zeros((size, size + 1))
    for row in summed.collect():  # FEATURES + 1 rows
        total[row.i] = row.sums
    return total[:, :size], total[:, size]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted least squares."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, heavy, length = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * heavy) / (last[1] + heavy)
            last[1] += heavy
            last[2] += length
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _calibrate(rows: DataFrame, model: QualityModel) -> None:
    """Fit the isotonic curve to label shares counted by score step over all ``rows`` (stats, y)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(np.clip(model.raw(_matrix(batch)), -1, 2) / SCORE_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("y")], ["step", "y"])

    counts = (
        rows.mapInArrow(scored, "step bigint, y double")
        .groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("share"))
        .orderBy("step").collect()  # at most 3 / SCORE_STEP rows
    )
    if counts:
        raw = (np.array([c.step for c in counts]) + 0.5) * SCORE_STEP
        shares = isotonic(np.array([c.share for c in counts]), np.array([float(c.n) for c in counts]))
        model.curve = (raw, shares)


def fit(stats: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit the model to the rows of ``stats`` that ``labels`` marks 0 or 1 outside fold 0.

    Rows without an id or a label are left out; a document labelled twice
    counts with its smaller label.  Without any label all scores are 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("double").alias("y"))
    rows = write_table(
        stats.where(fold(F.col("doc_id")) != 0).join(marked, "doc_id")
        .select("stats", "y", fold(F.col("doc_id")).alias("fold")),
        new_run_dir(stats.sparkSession, "quality-labelled"),
    )
    width = len(STATISTICS)
    moments = rows.agg(*[
        f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)
    ]).first()
    moments = np.array([m or 0.0 for m in moments])
    random = np.random.default_rng(SEED)
    model = QualityModel(
        mean=moments[:width],
        scale=np.maximum(moments[width:], 1e-6),
        frequencies=random.standard_normal((width, FEATURES)) / np.sqrt(width),
        phases=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
    )
    fitting = rows.where(F.col("fold") != CALIBRATION_FOLD).select("stats", "y")
    gram, target = _normal_equations(fitting, model)
    count = max(gram[-1, -1], 1.0)  # the constant's square, summed: the number of rows
    model.weights = np.linalg.solve(gram + RIDGE * count / FEATURES * np.eye(len(gram)), target)
    _calibrate(rows.where(F.col("fold") == CALIBRATION_FOLD).select("stats", "y"), model)
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``score`` (0 to 1) of every row of ``stats``, with its other columns."""
    others = [field for field in stats.schema if field.name != "stats"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in others), pa.array(model.probability(_matrix(batch)))], schema.names
            )

    schema = T.StructType([*others, T.StructField("score", T.DoubleType())])
    return stats.mapInArrow(run, schema)


def score_quality(docs: DataFrame, labels: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Quality of every row of ``docs``: the ``carry`` columns, held_out, score (0 to 1) and predicted (0 or 1).

    The model learns from labelled rows outside fold 0 (``held_out`` marks fold
    0) and sees nothing but the text.  Null and empty texts are scored by their
    all-zero statistics; a row without an id is scored and never held out.  An
    empty table gives an empty result.
    """
    stats = write_table(document_statistics(docs, carry), new_run_dir(docs.sparkSession, "quality-statistics"))
    return score(stats, fit(stats, labels)).select(
        *carry,
        F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document of the corpus."""
    return score_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality model accepts, unchanged."""
    keyed, key = with_row_keys(docs)
    rejected = write_table(
        score_quality(keyed, labels, ("doc_id", key)).where("predicted = 0").select(key),
        new_run_dir(docs.sparkSession, "quality-rejected"),
    )
    return keyed.join(rejected, key, "left_anti").select(*docs.columns)
