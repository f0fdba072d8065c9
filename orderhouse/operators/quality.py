"""Data-quality checks on the order mart.

The five checks run as one aggregation over the mart (one pass, one
row to the driver) and are reported in their fixed order; the first
failing rule is the one the job fails with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The mart checks, in the order they are reported and raised.
MART_RULES = [
    (1, "not_empty"),
    (2, "order_id_not_null"),
    (3, "customer_id_not_null"),
    (4, "num_items_non_negative"),
    (5, "order_revenue_non_negative"),
]


#: A mart row that breaks a rule.
BROKEN_ROW = "order_id IS NULL OR customer_id IS NULL OR num_items < 0 OR order_revenue < 0"


def mart_check_counts(mart: DataFrame) -> DataFrame:
    """One row with the number of rows and the violation count of every mart rule."""
    return mart.agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("not_empty"),
        F.count_if(F.col("order_id").isNull()).alias("order_id_not_null"),
        F.count_if(F.col("customer_id").isNull()).alias("customer_id_not_null"),
        F.count_if(F.col("num_items") < 0).alias("num_items_non_negative"),
        F.count_if(F.col("order_revenue") < 0).alias("order_revenue_non_negative"),
    )


def validate_mart(mart: DataFrame) -> DataFrame:
    """The five mart checks as ``(position, rule, violations, passed, first_failure)`` rows."""
    counts = mart_check_counts(mart)
    first = F.least(*[F.when(F.col(rule) > 0, F.lit(pos)) for pos, rule in MART_RULES])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(pos).cast("int").alias("position"),
                        F.lit(rule).alias("rule"),
                        F.col(rule).cast("bigint").alias("violations"),
                        first.alias("first_failing"),
                    )
                    for pos, rule in MART_RULES
                ]
            )
        ).alias("r")
    ).select("r.*")
    return stacked.select(
        "position",
        "rule",
        "violations",
        (F.col("violations") == 0).alias("passed"),
        F.coalesce(F.col("position") == F.col("first_failing"), F.lit(False)).alias("first_failure"),
    )


class QualityError(RuntimeError):
    """The order mart failed a data-quality check."""


def first_failure(mart: DataFrame) -> str | None:
    """Name of the first failing mart rule, or None when all pass (one aggregate row to the driver)."""
    row = mart_check_counts(mart).first()
    for _, rule in MART_RULES:
        if row[rule] > 0:
            return rule
    return None


def validate_or_raise(mart: DataFrame) -> None:
    """Stop with the first mart rule that fails, if any."""
    rule = first_failure(mart)
    if rule is not None:
        raise QualityError(f"final_orders breaks the rule {rule}; validate_final_orders lists how many rows do")
