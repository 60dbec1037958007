"""Writing job outputs and reading them back.

Jobs write their results as Parquet tables (or delimited text where a file
format is part of the result) and return a DataFrame over what was written, so
the returned frame has a short lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewise.session import new_run_dir


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """The caller's folder, or a fresh run folder under the session workspace."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a frame reading it back, with ``schema`` without a look at the files."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    return (reader.schema(schema) if schema else reader).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a few characters to the file ``path`` without a Spark job."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    stream.writeUTF(text)
    stream.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The text that :func:`write_note` wrote to ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    text = stream.readUTF()
    stream.close()
    return text
