"""Dense, ordered surrogate ids without funnelling rows through one task.

Rows are range-partitioned and sorted on the id order, then materialised so
that partition membership is stable. One count per partition (a table as long
as the number of partitions) gives each partition its offset; a row's id is
``start + offset + position in partition + 1``. This is the zip-with-index
scheme written with DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_sequence(df: DataFrame, order_cols: list, start, name: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start+1, start+2, ... following ``order_cols``.

    ``start`` is an int or a Column holding one value per row (e.g. a per-table base).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    pid = F.spark_partition_id()
    tagged = ordered.select(
        "*", pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)).alias("_pos"))
    stable = tagged.checkpoint(eager=True)
    counts = stable.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a size bounded by the partition count.
    start_col: Column = start if isinstance(start, Column) else F.lit(int(start))
    return (stable.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (start_col + F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_pid", "_pos", "_off"))
