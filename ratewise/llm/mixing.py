"""Mixing sources to target weights.

Every source is to contribute a set number of words.  A document first gets the
whole copies that its source's ratio of target to size makes certain.  What is
left is chosen by Pareto order sampling: documents are ranked by the odds of a
uniform draw divided by the odds of being included, and each in turn is taken
if it fits in the words that its source still needs.  Longer documents have higher
odds, at a level that makes the words to be expected from a source those it needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 5
#: The odds of being included, compared with those of a text of half the bytes.
ODDS_OF_TWICE_THE_LENGTH = 1.5
#: Above every rank.
LAST = 2.0


def word_count(text: Column) -> Column:
    """Words of a text, which end at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source of ``sized`` (source, size).

    Sources take ``weights`` in turn, by code point and null last, and share all
    words by weight.  No target is above ``most`` times its source's size; what
    is cut off goes to the others by weight.  The final level (words for each
    unit of weight) is the highest that results from capping sources in order of
    size for each unit of weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = (F.sum("source_size").over(Window.partitionBy()) - capped) / F.sum("weight").over(
        by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return weighted.withColumn("level", level).select(
        "source", "source_size",
        F.least(
            F.col("source_size").cast("double") * most, F.max("level").over(Window.partitionBy()) * F.col("weight")
        ).alias("target"),
    )


def _length_class(text: Column) -> Column:
    """The number of binary digits of the text's size in bytes."""
    return F.length(F.bin(F.coalesce(F.octet_length(text), F.lit(0))))


def _odds(level: Column, length_class: Column) -> Column:
    """The odds of being included of a document, from its source's ``level`` (a logarithm)."""
    return F.exp(level + length_class * math.log(ODDS_OF_TWICE_THE_LENGTH))


def _levels(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with the ``level`` of odds at which the words expected from further copies are those still needed.

    Found by halving an interval, from each source's words by class of length.
    """
    classes = sized.groupBy("source", "length").agg(F.sum("size").alias("words")).groupBy(F.col("source").alias("of")).agg(
        F.collect_list(F.struct("length", "words")).alias("classes")  # one for each binary digit of a length
    )

    def halved(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        expected = F.aggregate(
            "classes", F.lit(0.0),
            lambda sum_, c: sum_ + c["words"] * (1 - 1 / (1 + _odds(middle, c["length"]))),
        )
        few = expected < F.col("need")
        return F.struct(F.when(few, middle).otherwise(ends["low"]).alias("low"), F.when(few, ends["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(-100.0).alias("low"), F.lit(100.0).alias("high"))
    need = F.col("target") - F.floor(F.col("target") / F.nullif("source_size", F.lit(0))) * F.col("source_size")
    return (
        sources.join(classes, F.col("source").eqNullSafe(F.col("of"))).withColumn("need", need)
        .withColumn("level", F.when(F.col("need") > 0, F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, halved)["low"]))
        .select(*sources.columns, "level")
    )


@dataclass
class Mix:
    """What decides how often a document is taken: a small table, and the seed of the ranks."""

    sources: DataFrame  # source, source_size, target, level of odds; from _plan also runs: up to which rank documents of which size fit
    seed: int
    most: int

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with doc_id, source and length), what is known of their sources, and for each its certain copies,
        the chance of one more, and its rank for that."""
        ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        sources = self.sources.withColumn("sure", F.floor(ratio))
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id"), 11).cast("double") + 0.5) / float(1 << 53)
        # The odds ratio q is kept as q / (1 + q), so that ranks lie between 0 and 1; without a need the rank is last.
        included = _odds(F.col("level"), F.col("length"))
        odds = draw / (1 - draw) / included
        return (
            rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("chance", F.coalesce(1 - 1 / (1 + included), F.lit(0.0)))
            .withColumn("rank", F.coalesce(odds / (1 + odds), F.lit(1.0)))
        )

    def copies(self, size: Column, most_words: Column | None = None) -> Column:
        """Copies of a placed document of ``size`` words; ``most_words`` is a bound that is faster to find."""
        limit = F.get(F.filter("runs", lambda run: run["until"] > F.col("rank")), F.lit(0))["size"]
        fits = size <= limit if most_words is None else (most_words <= limit) | ((limit >= 1) & (size <= limit))
        extra = F.coalesce(fits, F.lit(False)).cast("int")
        return F.least(F.col("sure") + extra, F.lit(self.most)).cast("int").alias("copies")


def _next_run(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` after each source has taken documents by rank up to the first that does not fit.

    ``ranked`` has source, rank, step (of ranks) and size.  ``state`` has for each
    source the words ``gap`` that it still needs, the size ``most`` up to which
    documents are considered, the rank ``after`` which they are, and ``runs``.
    Sums by step find the step of that first document, so only that step is sorted.
    """
    now = state.where("most >= 1").select(F.col("source").alias("of"), "gap", "most", "after")
    rows = ranked.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("of"))).where("size <= most AND rank > after")
    up_to = Window.partitionBy("source").orderBy("step")
    cuts = (
        rows.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
        .withColumn("sum", F.sum("words").over(up_to)).where("sum > gap")
        .groupBy(F.col("source").alias("cut_of")).agg(F.min(F.struct("step", (F.col("sum") - F.col("words")).alias("before"))).alias("cut"))
    )
    # Rows that repeat an id have one rank: all of them fit, or none.
    stops = (
        rows.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("cut_of")) & (F.col("step") == F.col("cut.step")))
        .groupBy("source", "rank")
        .agg(F.sum("size").alias("words"), F.max("size").alias("size"), F.first("gap").alias("gap"), F.first("cut.before").alias("before"))
        .withColumn("sum", F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("rank"))).where("sum > gap")
        .groupBy(F.col("source").alias("stop_of"))
        .agg(F.min(F.struct("rank", (F.col("sum") - F.col("words")).alias("taken"), "size")).alias("stop"))
    )
    left = F.col("gap") - F.col("stop.taken")
    run = F.struct(F.coalesce("stop.rank", F.lit(LAST)).alias("until"), F.col("most").alias("size"))
    return state.join(stops, F.col("source").eqNullSafe(F.col("stop_of")), "left").select(
        "source", F.coalesce(left, F.lit(0.0)).alias("gap"),
        F.coalesce(F.least(left, F.col("stop.size") - 1.0), F.lit(0.0)).alias("most"),
        F.coalesce("stop.rank", F.lit(LAST)).alias("after"),
        F.when(F.col("most") >= 1, F.concat("runs", F.array(run))).otherwise(F.col("runs")).alias("runs"),
    )


def _plan(sized: DataFrame, weights: tuple[int, ...], most: int, seed: int) -> Mix:
    folder = new_run_dir(sized.sparkSession, "mix-plan")
    plan = Mix(write_table(_levels(sized, source_targets(sized, weights, most)), f"{folder}/targets"), seed, most)
    # A source's steps, and its documents in one of them, grow with the root of all rows: each fits in a task.
    steps = int(sized.count() ** 0.5 / 8) + 1
    ranked = write_table(
        plan.place(sized).where("size > 0 AND level IS NOT NULL")
        .select("source", "rank", F.floor(F.col("rank") * steps).alias("step"), "size"), f"{folder}/ranked",
    )
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    need = F.col("target") - ratio * F.col("source_size")
    state = plan.sources.select(
        "source", need.alias("gap"), need.alias("most"), F.lit(-1.0).alias("after"),
        F.array().cast("array<struct<until:double,size:double>>").alias("runs"),
    )
    number = 0
    # What no longer fits is larger than what is left, so sizes fall fast from run to run.
    while not state.where("most >= 1").isEmpty():
        state = write_table(_next_run(ranked, state), f"{folder}/{number}")
        number += 1
    runs = state.select(F.col("source").alias("of"), "runs")
    plan.sources = write_table(
        plan.sources.join(runs, F.col("source").eqNullSafe(F.col("of"))).drop("of"), f"{folder}/sources"
    )
    return plan


def _sizes(docs: DataFrame) -> DataFrame:
    return write_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _length_class(F.col("text")).alias("length")),
        new_run_dir(docs.sparkSession, "mix-sizes"),
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How many copies of every document the mix takes.

    Returns a row for each row of ``docs``: doc_id, source, size (words),
    source_size, target (words of its source), chance (of being included beyond
    its certain copies) and copies (0 to ``most``).  The draw depends on the seed and
    the id alone, so reruns agree.  A null source is a source of its own; null and
    empty texts have size 0 and never change the sums; an empty table gives an empty
    result.
    """
    sized = _sizes(docs)
    plan = _plan(sized, weights, most, seed)
    return plan.place(sized).select("doc_id", "source", "size", "source_size", "target", "chance", plan.copies(F.col("size")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes from every document of the corpus."""
    mixed = mix(load(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeat_to_targets(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = SEED
) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` takes it.

    Whether a document is taken follows from its rank and size, so texts are not
    shuffled.
    """
    plan = _plan(_sizes(docs), weights, most, seed)
    rows = plan.place(docs.select("doc_id", "source", _length_class(F.col("text")).alias("length"), F.struct("*").alias("row")))
    text = F.col("row.text")
    # Two words need a byte between them.
    copies = plan.copies(word_count(text), F.coalesce(F.octet_length(text), F.lit(0)) / 2 + 1)
    taken = rows.select("row", copies).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
