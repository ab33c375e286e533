"""Nearest vectors by cosine similarity, found by walks through graphs.

Distinct vectors are dealt by hash into shards of bounded size, so a dense
region or a vector with many copies burdens no shard more than others.  Each
shard is one graph (see ``pruned_graph``).  A search walks through every shard's
graph, and the shards' best results are merged.  Copies of a vector stand in the
index once, with as many of their ids as a search can ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from matchcast.llm.pruned_graph import DEGREE, beam_search, build_graph, searches_at_once, spread_first
from matchcast.session import cut_lineage

#: A shard holds about so many distinct vectors at most; smaller tables are spread over all cores.
SHARD_ROWS, LEAST_SHARD_ROWS = 100_000, 5_000
#: Nodes that a search keeps in view.
SEARCH_BEAM = 96
ROWS_AT_ONCE = 10_000


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    return F.expr(
        f"{vector} is not null and exists({vector}, x -> x != 0) and "
        f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


def _vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, embedding, vector_key)`` of the usable rows; equal vectors have equal keys."""
    double = isinstance(table.schema["embedding"].dataType, ArrayType) and isinstance(
        table.schema["embedding"].dataType.elementType, DoubleType
    )
    typed = table.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>" if double else "array<float>").alias("embedding"),
    )
    return typed.where(F.col("vec_id").isNotNull() & usable()).withColumn("vector_key", F.xxhash64("embedding"))


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Unbroken runs of rows that agree in their first ``keys`` columns."""
    for batch in batches:
        if batch.num_rows:
            values = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[:keys]], 1)
            edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                yield tuple(values[a].tolist()), batch.slice(a, b - a)


def _matrix(parts: list[pa.RecordBatch], column: str) -> np.ndarray:
    """List values of one length, as the rows of a matrix."""
    flat = [part.column(column).flatten().to_numpy(zero_copy_only=False) for part in parts]
    return np.concatenate(flat).reshape(sum(part.num_rows for part in parts), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in single precision."""
    wide = vectors / np.abs(vectors).max(1, keepdims=True).astype(np.float64)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine similarity of ``a[i]`` and each ``b[i, j]``, in double precision.

    Sums run in one fixed order, so equal vectors, also scaled by two, get equal values.
    """
    a, b = a.astype(np.float64)[:, None], b.astype(np.float64)
    return (a * b).sum(-1) / (np.sqrt((a * a).sum(-1)) * np.sqrt((b * b).sum(-1)))


def index_vectors(table: DataFrame, most_nearest: int) -> DataFrame:
    """Graphs over all usable rows of ``table`` (``vec_id``, ``embedding``), for up to ``most_nearest`` neighbours.

    Rows without an id, and vectors that are null, zero or hold a null or
    non-finite component, take no part.  Vectors of different lengths lie in
    different graphs.
    """
    vectors = _vectors(table)
    copies = Window.partitionBy("vector_key", "embedding").orderBy("vec_id")
    lowest = vectors.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= most_nearest + 1)
    distinct = cut_lineage(
        lowest.groupBy("vector_key", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
    )
    total = distinct.count()
    cores = table.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-total // SHARD_ROWS), min(cores, total // LEAST_SHARD_ROWS))
    dealt = distinct.select(
        F.expr(f"int(pmod(vector_key, {shards}))").alias("shard"), F.size("embedding").alias("length"), "embedding", "vec_ids"
    )

    def grow(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = _directions(_matrix(parts, "embedding"))
        order = spread_first(directions)
        edges = build_graph(directions[order])
        rows = pa.Table.from_batches(parts)
        for at in range(0, len(order), ROWS_AT_ONCE):
            own = rows.take(pa.array(order[at : at + ROWS_AT_ONCE]))
            node = pa.array(np.arange(at, at + len(own), dtype=np.int32))
            links = pa.array(list(edges[at : at + len(own)]), pa.list_(pa.int32()))
            yield from own.append_column("node", node).append_column("edges", links).combine_chunks().to_batches()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts = None, []
        for key, part in _runs(batches, 2):
            if key != own and parts:
                yield from grow(parts)
                parts = []
            own = key
            parts.append(part)
        if parts:
            yield from grow(parts)

    schema = f"shard int, length int, embedding {distinct.schema['embedding'].dataType.simpleString()}, vec_ids array<bigint>"
    placed = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "length")
    return cut_lineage(placed.mapInArrow(work, f"{schema}, node int, edges array<int>"))


def nearest_vectors(index: DataFrame, queries: DataFrame, nearest: int, beam: int = SEARCH_BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``nearest`` vectors found in ``index``, nearest first.

    ``queries`` has the columns of the indexed table.  A query's own id is no
    result of it.  ``score`` is the cosine similarity of the given vectors; ties
    go to the smaller ``vec_id``.  Queries that are no usable vectors give no rows.
    Repeated rows count once; an id with several vectors counts by the nearest.
    """
    asked = cut_lineage(_vectors(queries).distinct())
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    kind = index.schema["embedding"].dataType
    once = asked.groupBy("vector_key").agg(F.first("embedding").cast(kind).alias("embedding"))
    nodes = index.select("shard", "length", F.lit(0).alias("asks"), F.lit(0).cast("long").alias("vector_key"), "node", "embedding", "vec_ids", "edges")
    asks = once.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.size("embedding").alias("length"),
        F.lit(1).alias("asks"),
        "vector_key",
        F.lit(0).alias("node"),
        "embedding",
        F.lit(None).cast("array<bigint>").alias("vec_ids"),
        F.lit(None).cast("array<int>").alias("edges"),
    )

    def answer(graph: tuple, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        directions, edges, vectors, ids, starts = graph
        step = searches_at_once(len(vectors))
        for a in range(0, part.num_rows, step):
            some = part.slice(a, step)
            wanted = _matrix([some], "embedding")
            found, _, _ = beam_search(directions, edges, _directions(wanted), beam)
            row, at = np.nonzero(found >= 0)
            node, score = found[row, at], cosines(wanted, vectors[found])[row, at]
            copies = starts[node + 1] - starts[node]
            row, score = np.repeat(row, copies), np.repeat(score, copies)
            place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(starts[node], copies)
            order = np.lexsort((ids[place], -score, row))
            first = np.searchsorted(row[order], row[order])
            order = order[np.arange(len(order)) - first <= nearest]
            yield pa.RecordBatch.from_pydict(
                {"vector_key": some.column("vector_key").take(pa.array(row[order])), "vec_id": ids[place[order]], "score": score[order]}
            )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts, graph = None, [], None
        for (shard, length, asking), part in _runs(batches, 3):
            if own != (shard, length):
                own, parts, graph = (shard, length), [], None
            if not asking:
                parts.append(part)
            elif parts:
                if graph is None:
                    vectors = _matrix(parts, "embedding")
                    ids = pa.chunked_array([part.column("vec_ids") for part in parts]).combine_chunks()
                    starts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
                    graph = _directions(vectors), _matrix(parts, "edges").reshape(-1, DEGREE), vectors, ids.flatten().to_numpy(), starts
                yield from answer(graph, part)

    placed = nodes.unionByName(asks).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "length", "asks", "node")
    met = placed.mapInArrow(work, "vector_key long, vec_id long, score double")
    order = [F.desc("score"), F.col("vec_id")]
    merged = met.withColumn("place", F.row_number().over(Window.partitionBy("vector_key").orderBy(*order))).where(
        F.col("place") <= nearest + 1
    )
    own = asked.select(F.col("vec_id").alias("query_id"), "vector_key")
    others = own.join(merged, "vector_key").where("query_id != vec_id")
    others = cut_lineage(others.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= nearest).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
