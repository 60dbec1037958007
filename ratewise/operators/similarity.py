"""Items that the same users chose: a self-join of sparse sets that bears very active users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ranking import top_k_per_group
from ratewise.session import new_run_dir
from ratewise.sources.store import write_table

#: Users with more items than this are counted for whole classes of items, not for each two items.
BUSY_USER_ITEMS = 500


def _shared_by(pairs: DataFrame, group: str, member: str) -> DataFrame:
    """How many values of ``group`` any two members have in common: a, b (a <= b) and n."""
    left, right = (pairs.select(group, F.col(member).alias(name)) for name in ("a", "b"))
    return left.join(right, group).where("a <= b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _both_ways(counts: DataFrame) -> DataFrame:
    turned = counts.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"), "n")
    return counts.unionByName(turned)


def most_shared(
    pairs: DataFrame, k: int = 10, user: str = "uid", item: str = "job_no", busy: int = BUSY_USER_ITEMS
) -> DataFrame:
    """For each item, the ``k`` others that most of its users have too: item, other, shared, users, other_users, rank.

    ``pairs`` has distinct (user, item) rows without nulls.  Ties go to the item
    with fewer users, then to the smaller one.

    A user with d items shares d * d pairs of items.  Up to ``busy`` items these are
    counted one by one.  For the busier users, items with the same busy users are one
    class, and only classes are paired: a user who has every item then costs one pair
    of classes.  Items that share busy users alone are all alike within a class, so
    its first k + 1 (the item itself may be among them) are candidates enough.
    """
    spark = pairs.sparkSession
    folder = new_run_dir(spark, "most-shared")
    sizes = write_table(pairs.groupBy(item).agg(F.count(F.lit(1)).alias("users")), f"{folder}/sizes")
    is_busy = pairs.groupBy(user).agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > busy).select(user)
    of_busy = write_table(pairs.join(is_busy, user, "left_semi"), f"{folder}/busy")
    light = _shared_by(pairs.join(is_busy, user, "left_anti"), user, item).where("a <> b")

    # A class is named by sums of two hashes of its users, which do not depend on their order.
    names = [F.sum(F.xxhash64(F.lit(seed), user).cast("decimal(38,0)")) for seed in (1, 2)]
    classes = write_table(
        of_busy.groupBy(item).agg(F.concat_ws(":", *names, F.count(F.lit(1))).alias("class")), f"{folder}/classes"
    )
    class_users = of_busy.join(classes, item).select(user, "class").distinct()
    alike = write_table(_both_ways(_shared_by(class_users, user, "class")), f"{folder}/alike")

    def class_of(name: str) -> DataFrame:
        return classes.select(F.col(item).alias(name), F.col("class").alias(f"class_{name}"))

    pairwise = (
        _both_ways(light).join(class_of("a"), "a", "left").join(class_of("b"), "b", "left")
        .join(alike.select(F.col("a").alias("class_a"), F.col("b").alias("class_b"), F.col("n").alias("more")),
              ["class_a", "class_b"], "left")
        .select("a", "b", (F.col("n") + F.coalesce("more", F.lit(0))).alias("shared"))
    )
    order = [F.asc("users"), F.asc(item)]
    first = top_k_per_group(classes.join(sizes, item), "class", k + 1, order, "_place")
    by_class = top_k_per_group(
        alike.join(first.withColumnRenamed("class", "b"), "b"), "a", k + 1, [F.desc("n"), *order], "_place"
    )
    of_class = classes.select(F.col(item).alias("_item"), F.col("class").alias("a")).join(by_class, "a").select(
        F.col("_item").alias("a"), F.col(item).alias("b"), F.col("n").alias("shared")
    ).where("a <> b")

    # A pair found both ways has its whole count in ``pairwise``, which is then the larger one.
    shared = pairwise.unionByName(of_class).groupBy("a", "b").agg(F.max("shared").alias("shared"))
    found = shared.join(sizes.select(F.col(item).alias("b"), F.col("users").alias("other_users")), "b")
    best = top_k_per_group(found, "a", k, [F.desc("shared"), F.asc("other_users"), F.asc("b")])
    return best.withColumnRenamed("a", item).withColumnRenamed("b", "other").join(sizes, item)
