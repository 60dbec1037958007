"""Near copies by SimHash.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles.  Distinct fingerprints are laid out in tiles of one population count
each.  Two fingerprints whose population counts differ by more than the radius
cannot be within it, so only tiles of near counts are compared: exactly, with
exclusive-or and bit counts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ratewise.llm.components import connected_components
from ratewise.llm.texts import map_texts, text_bytes, with_row_keys
from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints in a tile, about.
TILE = 8192
#: Tiles along a side of the squares of tile pairs that a task compares at once.
SQUARE = 8


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the text's word shingles, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles
    count each time; a text of fewer words is one shingle, one of none gives 0.
    """
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def union(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; ``roots`` has the smallest member of each element's set."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (roots != (up := roots[roots])).any():
            roots = up


def links_between(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance`` bits between two tiles.

    Every pair is compared.  Returned are fewer links than fingerprints, which
    join the same ones as all near pairs would.
    """
    nodes = np.concatenate([a, b])
    roots = np.arange(len(nodes))
    rows = max(1, (1 << 16) // max(len(b), 1))
    for start in range(0, len(a), rows):
        bits = np.bitwise_count(a[start:start + rows, None] ^ b)
        if bits.size and bits.min() <= distance:
            i, j = np.nonzero(bits <= distance)
            roots = union(roots, i + start, j + len(a))
    tied = roots != np.arange(len(nodes))
    return nodes[tied], nodes[roots[tied]]


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (node, other) that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    spark = fingerprints.sparkSession
    ones = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    parts = {r.ones: -(-r.n // tile) for r in ones.groupBy("ones").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not parts:
        return spark.createDataFrame([], "node bigint, other bigint")
    classes = spark.createDataFrame(list(parts.items()), "ones int, parts bigint")  # 65 rows at most
    tiles = write_table(
        ones.join(F.broadcast(classes), "ones")
        .groupBy("ones", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
        .agg(F.collect_list("fingerprint").alias("members")),
        new_run_dir(spark, "fingerprint-tiles"),
    )
    # A task compares a square of tile pairs, so a tile is sent once for a row of squares, not for every pair.
    pairs = [
        (p, p + d, (parts[p] - 1) // SQUARE, (parts[p + d] - 1) // SQUARE)
        for p in parts for d in range(distance + 1) if p + d in parts
    ]
    squares = (
        spark.createDataFrame(pairs, "ones bigint, ones_b bigint, last_row bigint, last_column bigint")
        .withColumn("row", F.explode(F.sequence(F.lit(0).cast("bigint"), "last_row")))
        .withColumn("column", F.explode(F.sequence(F.lit(0).cast("bigint"), "last_column")))
        .where("ones < ones_b or row <= column").select("ones", "ones_b", "row", "column")
    )
    square = ["ones", "ones_b", "row", "column"]
    tasks = max(sum((a + 1) * (b + 1) for *_, a, b in pairs) // 4, spark.sparkContext.defaultParallelism * 4)

    def sent(ones: str, line: str) -> GroupedData:
        """The tiles of each square's rows or columns; partitions follow the number of squares, as the work lies in comparing."""
        own = tiles.select(F.col("ones").alias(ones), F.floor(F.col("part") / SQUARE).alias(line), "part", "members")
        return squares.join(own, [ones, line]).select(
            *(F.col(name).alias(name) for name in [*square, "part", "members"])  # new columns: both sides come from one table
        ).repartition(tasks, *square).groupBy(*square)

    def run(rows: pa.Table, columns: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        if rows.num_rows and columns.num_rows:
            same = rows["ones"][0] == rows["ones_b"][0]
            lines = [
                [(part.as_py(), tile.values.to_numpy().view(np.uint64)) for part, tile in zip(t["part"], t["members"], strict=True)]
                for t in (rows, columns)
            ]
            found += [links_between(a, b, distance) for i, a in lines[0] for j, b in lines[1] if not same or i <= j]
        node, other = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        return pa.table([node, other], ["node", "other"])

    return sent("ones", "row").cogroup(sent("ones_b", "column")).applyInArrow(run, "node bigint, other bigint")


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, key: str | None = None
) -> DataFrame:
    """Fingerprint and component of every row of ``docs``.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    id that can be reached over links of at most ``distance`` differing bits; if
    ``key`` names a column that differs in every row, also that column and ``kept``,
    which is true for one row of each component, of the smallest id.
    Null and empty texts have fingerprint 0 and are linked like any other; an
    id that is null is never the component's; repeated rows each get a row.
    """
    spark = docs.sparkSession
    carry = ("doc_id", key) if key else ("doc_id",)
    marked = write_table(
        map_texts(docs, lambda text: (fingerprint(text, shingle),), [("fingerprint", pa.int64(), T.LongType())], carry),
        new_run_dir(spark, "fingerprints"),
    )
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), *carry)  # rows without an id come last
    distinct = write_table(
        marked.groupBy("fingerprint").agg(F.min(own).alias("first")), new_run_dir(spark, "fingerprints-distinct")
    )
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    rooted = write_table(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
        new_run_dir(spark, "fingerprints-rooted"),
    )
    components = write_table(
        rooted.join(rooted.groupBy("root").agg(F.min("first").alias("least")), "root")
        .select("fingerprint", "least"),
        new_run_dir(spark, "fingerprints-components"),
    )
    return marked.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"),
        *([key, (F.col(key) == F.col(f"least.{key}")).alias("kept")] if key else []),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document of the corpus."""
    return near_duplicates(load(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, of its smallest id, unchanged."""
    keyed, key = with_row_keys(docs)
    dropped = write_table(
        near_duplicates(keyed, key=key).where("not kept").select(key), new_run_dir(docs.sparkSession, "near-duplicates-dropped")
    )
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)
