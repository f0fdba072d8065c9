"""What deleting or re-keying a row does to the rows that refer to it.

Each function returns a table's rows after the action, as a relational
store would leave them. ``orderhouse.plans.upkeep`` applies such changes to
the stored warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_null_on_delete(child: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """Child rows whose reference points at a deleted parent get a NULL reference."""
    gone = deleted.select(F.col(key).alias("_gone")).distinct().withColumn("_hit", F.lit(True))
    joined = child.join(gone, child[key] == F.col("_gone"), "left")
    ref: Column = F.when(F.col("_hit"), F.lit(None).cast(child.schema[key].dataType)).otherwise(F.col(key))
    return joined.select(*[ref.alias(c) if c == key else F.col(c) for c in child.columns])


def cascade_delete(child: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """Child rows whose parent was deleted are deleted too."""
    return child.join(deleted.select(key).distinct(), key, "left_anti")


def propagate_key_update(child: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Child references follow their parent's key change; ``mapping`` holds ``old_key``, ``new_key``.

    The mapping must give each old key one new key; the join then keeps
    the child's row count.
    """
    m = mapping.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    joined = child.join(m, child[key] == F.col("_old"), "left")
    ref = F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(key))
    return joined.select(*[ref.alias(c) if c == key else F.col(c) for c in child.columns])


def delete_keys(parent: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """The parent table without its deleted keys."""
    return parent.join(deleted.select(key).distinct(), key, "left_anti")


def rekey(parent: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """The parent table with its own keys changed by ``mapping``."""
    return propagate_key_update(parent, mapping, key)
