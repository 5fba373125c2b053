"""Running sums whose groups may be far larger than one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ksiega.session import ensure_checkpoint_dir

_PART = "_part"
# Rows that one task sorts, about; larger inputs are dealt to more tasks.
ROWS_PER_TASK = 1_000_000


def running_sums(df: DataFrame, group: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add running sums within each group, in ascending order (NULLs first).

    ``sums`` maps new columns to what they add up, row by row. Rows are dealt by
    ranges of group and order, so a large group spreads over several tasks. Each
    part is summed on its own and starts from the totals of the parts before it,
    of which there is one row per group and part. The group column must not be
    NULL; rows equal in all of ``order`` may come in any order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    added = {f"_add_{name}": value for name, value in sums.items()}
    rows = df.withColumns(added).checkpoint()
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_TASK + 1)
    # Ranges are drawn from a sample; stored, all later steps see the same parts.
    parts = rows.repartitionByRange(tasks, group, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy(group, _PART).agg(*[F.sum(f"_add_{name}").alias(f"_part_{name}") for name in sums])
              .select(group, _PART, *[F.coalesce(F.sum(f"_part_{name}").over(earlier), F.lit(0))
                                      .alias(f"_before_{name}") for name in sums]))
    so_far = Window.partitionBy(group, _PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.repartition(tasks, group, _PART).join(before, [group, _PART])
            .select(*df.columns, *[(F.sum(f"_add_{name}").over(so_far) + F.col(f"_before_{name}")).alias(name)
                                   for name in sums]))
