"""Pack documents into training sequences of a fixed length, with little padding.

Documents are cut into full sequences and a rest.  The lengths of all pieces
form a histogram of at most ``capacity / unit`` bars; column generation finds
the patterns of lengths that fill sequences best.  Only that histogram reaches
the driver.  The pieces of each length are then ranked, and a piece's rank says
which repeat of which pattern it belongs to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.cutting_stock import cutting_plan
from matchcast.llm.token_encoding import ID_BYTES, encode_column
from matchcast.llm.word_hashing import tidily
from matchcast.session import cut_lineage

CAPACITY = 2048
UNIT = 16


def document_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False
) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens[, ids])``: each document's token ids in pieces.

    Every document ends with the end id, so a null or empty text is one piece
    of one token.  Pieces hold ``capacity`` ids, but for a document's last.
    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                encoded = encode_column(rows.column("text"), tokenizer_path)
                tokens = np.array([len(ids) // ID_BYTES for ids in encoded], np.int64)
                each = -(-tokens // capacity)
                row = np.repeat(np.arange(len(tokens)), each)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)) * capacity
                length = np.minimum(tokens[row] - start, capacity)
                parts = [
                    encoded[r][ID_BYTES * s : ID_BYTES * (s + n)]
                    for r, s, n in zip(row.tolist(), start.tolist(), length.tolist())
                ]
                columns = {
                    "doc_id": rows.column("doc_id").take(pa.array(row)),
                    "start": start,
                    "length": length,
                    "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    "doc_tokens": tokens[row],
                }
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(parts, pa.binary())} if keep_ids else {}))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(tidily(cut), schema + (", ids binary" if keep_ids else ""))


def pack(pieces: DataFrame, capacity: int = CAPACITY, unit: int = UNIT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens each.

    Pieces in a sequence stand side by side from offset 0.  Lengths are planned
    in steps of ``unit`` tokens.  Repeated rows are packed as often as they come.
    Token ids, if there are any, are joined to the finished places, so they are shuffled once at most.
    """
    spark = pieces.sparkSession
    kept = pieces.columns
    numbered = pieces.withColumn("__piece", F.monotonically_increasing_id()) if "ids" in kept else pieces
    stored = cut_lineage(numbered.withColumn("__bar", F.ceil(F.col("length") / unit).cast("int")))
    pieces = stored.drop("ids")
    blocks = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = pieces.withColumn("__block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))

    counted = placed.groupBy("__bar", "__block").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__bar").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = counted.select("__bar", "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    histogram = np.zeros(capacity // unit + 1, np.int64)
    for bar, n in pieces.groupBy("__bar").count().collect():
        histogram[bar] = n

    slots, sequence, filled = [], 0, np.zeros_like(histogram)
    for pattern, times in cutting_plan(histogram):
        for bar in np.flatnonzero(pattern).tolist():
            each = int(pattern[bar])
            slots.append((bar, int(filled[bar]), int(filled[bar]) + each * times, each, sequence))
            filled[bar] += each * times
        sequence += times
    plan = spark.createDataFrame(slots, "__bar int, __from long, __to long, __each long, __sequence long")

    in_block = Window.partitionBy("__bar", "__block").orderBy("doc_id", "start")
    ranked = (
        placed.withColumn("__row", F.row_number().over(in_block))
        .join(blocks_before, ["__bar", "__block"])
        .withColumn("__rank", F.col("__first") + F.col("__row") - 1)
    )
    # The plan has a few rows for each pattern and bar, however many pieces there are.
    assigned = ranked.alias("p").join(
        F.broadcast(plan).alias("s"), F.expr("p.__bar = s.__bar and __rank >= __from and __rank < __to")
    )
    side_by_side = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"), "doc_id", "start", "__rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = [c for c in pieces.columns if c != "__bar"]
    packed = assigned.select(
        *[F.col(f"p.{c}") for c in carried],
        "__rank",
        F.expr("__sequence + (__rank - __from) div __each").alias("sequence_id"),
    ).select(*carried, "sequence_id", F.coalesce(F.sum("length").over(side_by_side), F.lit(0)).alias("offset"))
    if "ids" in kept:
        packed = packed.hint("shuffle_hash").join(stored.select("__piece", "ids"), "__piece")
    return packed.select(*kept, "sequence_id", "offset")
