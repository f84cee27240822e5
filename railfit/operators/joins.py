"""Numbering rows within groups of any size.

``number_within_groups`` gives each row its 1-based position inside its group
in a sort order, like ``row_number() over (partition by g order by o)``, but
without putting a whole group in one task: rows are range-partitioned on the
group and order columns, so a hot group spans many tasks, and each task's
local positions are shifted by the row counts of the same group in earlier
tasks. The partitioned rows are stored once, so both uses see the same tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railfit.sinks.files import store_stage

def number_within_groups(df: DataFrame, group_cols: Sequence[str],
                         order_cols: Sequence[str], out_col: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within its group.

    Rows tied on every order column get consecutive numbers in an arbitrary
    order. Works for groups of any size: no group has to fit in one task.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_cols) + list(order_cols)
    ranged = store_stage(df.repartitionByRange(n, *keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()), "numbered")
    # One row per (task, group): where the group starts in the task and how
    # many of its rows the task holds. At most (groups + tasks) rows.
    spans = (ranged.groupBy("_part", *group_cols)
             .agg(F.min("_pos").alias("_first"), F.count("*").alias("_n")))
    before = Window.partitionBy(*group_cols).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # The span table grows with the number of groups, so the planner (and
    # AQE, from runtime sizes) picks broadcast or shuffle; the join key
    # includes the task id, so a hot group is spread over many tasks.
    right = spans.select(F.col("_part").alias("_rpart"),
                         *[F.col(g).alias(f"_r{i}") for i, g in enumerate(group_cols)],
                         "_first", "_offset")
    cond = ranged["_part"] == right["_rpart"]
    for i, g in enumerate(group_cols):
        cond = cond & ranged[g].eqNullSafe(right[f"_r{i}"])
    numbered = ranged.join(right, cond, "inner").drop(
        "_rpart", *[f"_r{i}" for i in range(len(group_cols))])
    return (numbered
            .withColumn(out_col, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1)
                        .cast("int"))
            .drop("_part", "_pos", "_first", "_offset"))
