"""Reload a table into a relational database and read it back in parallel ranges.

The write truncates the target and inserts every row (the table's
definition stays), in batches from each partition. The read splits the
table on a numeric range of a bounds column into ``partitions`` queries
that executors run side by side; with string keys, a stable hash of the
key serves as the range column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_COLUMN = "_split"


def reload_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Replace the rows of ``table`` with ``df`` (truncate, then insert)."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def split_key(key: str, buckets: int) -> F.Column:
    """A numeric range column from a string key, for parallel range reads."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` as ``partitions`` range queries on ``split_column`` in ``[lower, upper]``."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", split_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper + 1))
        .option("numPartitions", str(partitions))
        .options(**(properties or {}))
        .load()
    )


def reload_and_read_back(df: DataFrame, url: str, table: str, key: str, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Reload ``df`` with a hash-bucket column of ``key`` and read it back split on that column."""
    with_split = df.withColumn(SPLIT_COLUMN, split_key(key, partitions).cast("int"))
    reload_table(with_split, url, table, properties)
    back = read_table_in_ranges(df.sparkSession, url, table, SPLIT_COLUMN, 0, partitions - 1, partitions, properties)
    return back.drop(SPLIT_COLUMN)
