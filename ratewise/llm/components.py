"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import new_run_dir
from ratewise.sources.store import write_table


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with ``least``: the smallest of node and its others."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of ``edges`` (node, other).

    Alternates two steps that keep components whole: every node links its
    larger neighbours to its smallest one, then its smaller neighbours too.
    Each round is written, so later rounds do not repeat earlier ones.  A node
    with very many neighbours only meets a partial minimum and a join that
    adaptive execution can split.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    current = write_table(edges.where("node <> other").distinct(), f"{folder}/0")
    state = None
    for step in range(1, 1000):
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = write_table(
            _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct(),
            f"{folder}/{step}-larger",
        )
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        starred = _with_least(down)
        current = write_table(
            starred.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(starred.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct(),
            f"{folder}/{step}",
        )
        before, state = state, current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
    stars = current.select("node", F.col("other").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
