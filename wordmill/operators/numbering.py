"""Dense row numbering 1..N in a sort order, without moving all rows to one task.

A global ``row_number()`` needs a single partition. Here rows are cut into bounded
chunks of the sort key: each chunk is numbered locally by a window, the small table of
chunk sizes gets global offsets from a distributed prefix sum, and a join adds the
offset back. Nothing grows with the data inside one task except the chunk table, which
is ``rows / chunk_rows`` plus one row per leading key value, and it is itself prefix-summed
by range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import checkpoint_dir


def dense_number(
    df: DataFrame,
    group_col: str,
    order_col: str,
    id_col: str = "id",
    chunk_rows: int = 1 << 16,
    offset_partitions: int = 64,
) -> DataFrame:
    """Number rows 1..N ordered by (``group_col``, ``order_col``); rows tied on both take
    consecutive ids in either order.

    ``order_col`` must be a whole number (such as a line number); chunks are runs of
    ``chunk_rows`` values of it within one ``group_col`` value. The result does not depend
    on how the input is split.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_rows)))
    chunk_key = [group_col, "_chunk"]

    # Chunk sizes, then a distributed prefix sum: range-partition the chunk table, sum
    # each range, prefix-sum the few range totals, and add them back. The ranged table
    # is checkpointed so its partition ids stay fixed between the two uses.
    sizes = chunked.groupBy(*chunk_key).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        sizes.repartitionByRange(offset_partitions, *chunk_key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_part").orderBy(*chunk_key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_end", F.sum("_n").over(within))
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
    # One row per range partition: at most ``offset_partitions`` rows in this window.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_part_start"))
    offsets = local.join(F.broadcast(part_offsets), "_part").select(
        *chunk_key, (F.col("_part_start") + F.col("_local_end") - F.col("_n")).alias("_start")
    )

    in_chunk = Window.partitionBy(*chunk_key).orderBy(order_col)
    numbered = chunked.withColumn("_row", F.row_number().over(in_chunk))
    return numbered.join(offsets, chunk_key).select(
        (F.col("_start") + F.col("_row")).cast("long").alias(id_col),
        *[c for c in df.columns],
    )
