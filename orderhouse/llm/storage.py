"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderhouse.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage, so a lost executor costs a re-read and not a recomputation,
    and nothing upstream runs twice when the result is used twice.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame, size: str = "4m") -> DataFrame:
    """The same rows; from now on the session sends rows to Python in batches of ``size`` bytes, whatever their number."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return texts
