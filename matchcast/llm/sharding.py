"""Cut a table of documents into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.session import cut_lineage

SHARDS = 40
ROW_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: documents in order of id, cut at equal byte targets.

    A document's size is its text's UTF-8 bytes plus ``row_bytes``; a null text
    has none and counts as empty in the checksum.  It goes to the shard that its
    middle byte falls in, so a shard misses its target by at most one document.
    ``slot`` counts a shard's documents from 0.  Rows without an id come first,
    and rows that share an id keep the order of their checksums.

    Texts never move.  Sizes are sorted into ranges, each range's total gives
    the bytes before it, and running sums stay inside a range.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + row_bytes).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["doc_id", "text_crc32", "row"]
    # Written once: range bounds are sampled, and a second run could choose others.
    ranged = cut_lineage(sized.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))

    up_to_here = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(up_to_here), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(up_to_here), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everywhere).alias("all_bytes"),
        )
    )
    within = Window.partitionBy("range").orderBy(*order)
    middle = "(2 * (bytes_before + end) - size)"  # twice the position of a document's middle byte
    placed = (
        ranged.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(within))
        .join(F.broadcast(ranges), "range")  # one row for each partition
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.expr(f"cast(least({shards - 1}, {middle} * {shards} div (2 * all_bytes)) as int)").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("position"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
