"""From raw documents to packed training sequences.

Documents of poor quality go first, then exact and near copies; the sources are
mixed to their target weights, and the mix is tokenized and packed.  Each stage
reads what the stage before it wrote, so a lost executor or a stopped run never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm import exact_dedup, mixing, packing, quality, simhash
from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, load(spark, sf_dir, "labels"))


def exact_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_one_of_each(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixing.repeat_to_targets(docs)


def sequences_packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_copies_removed),
    ("SimHash near-dedup", near_copies_removed),
    ("mixing sources to target weights", sources_mixed),
    ("packing", sequences_packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is written before the next reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
