"""The trie of all beginnings that conversations share.

A conversation's turns stand in numbered columns, and one ``ROLLUP`` over these
columns aggregates the conversations of every beginning at once.  A longer
conversation goes on in a further row with the same columns.  That row's group
is named by the node where the row before it ended: a digest of all turns up to
there, which each row can tell by itself.  A second ``ROLLUP``, over the nodes,
sums what lies below each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.ranks import number_within
from matchcast.session import cut_lineage

#: Turns in one row.
COLUMNS = 8
#: Rows of one conversation that a task reads in sequence.
ROWS_AT_ONCE = 1024
#: Conversation ids that are joined to one text.
IDS_AT_ONCE = 1 << 16

_TURNS = [f"t{k}" for k in range(COLUMNS)]
_PATH = ["path_a", "path_b"]
_PRIOR = ["prior_a", "prior_b"]
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()

#: The conversations of every beginning; ``level`` counts the turns it has in this row.
BEGINNINGS = f"""
SELECT prior_a, prior_b, block, {", ".join(_TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs
FROM {{rows}}
GROUP BY prior_a, prior_b, block, ROLLUP({", ".join(_TURNS)})
"""
#: What lies at and below every node, as far as its row of columns reaches.
BELOW = f"""
SELECT prior_a, prior_b, block, {", ".join(_TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS level,
       sum(leaves) AS n_leaves, sum(saved) AS saved_tokens
FROM {{nodes}}
GROUP BY prior_a, prior_b, block, ROLLUP({", ".join(_TURNS)})
"""


def _mark(position: Column, turn: Column, seed: int) -> Column:
    """A turn's share in the digest of a path; the shares of all its turns are XORed."""
    return F.xxhash64(F.lit(seed), position.cast("long"), turn["id"], turn["size"])


def _rows(turns: DataFrame) -> DataFrame:
    """Each conversation's turns, ``COLUMNS`` in a row, with the digest of all turns before the row."""
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.struct(
            F.xxhash64(F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("id"),
            F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).alias("size"),
        ).alias("t"),
    )
    placed = number_within(narrow, ["conv_id"], ["turn", "t"], "position")
    column = F.col("position") % COLUMNS
    rows = placed.groupBy("conv_id", F.expr(f"position div {COLUMNS}").alias("block")).agg(
        *[F.max(F.when(column == k, F.col("t"))).alias(name) for k, name in enumerate(_TURNS)],
        *[F.bit_xor(_mark(F.col("position"), F.col("t"), seed)).alias(f"own_{name}") for seed, name in enumerate("ab")],
    )
    rows = cut_lineage(rows.withColumn("stretch", F.expr(f"block div {ROWS_AT_ONCE}")))
    earlier = Window.partitionBy("conv_id", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.select("*", *[F.coalesce(F.bit_xor(f"own_{x}").over(earlier), F.lit(0)).alias(f"near_{x}") for x in "ab"])
    # Only very long conversations have more than one stretch.
    stretches = rows.groupBy("conv_id", "stretch").agg(*[F.bit_xor(f"own_{x}").alias(f"own_{x}") for x in "ab"])
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    far = stretches.select("conv_id", "stretch", *[F.bit_xor(f"own_{x}").over(before).alias(f"far_{x}") for x in "ab"]).where("stretch > 0")
    joined = within.join(far, ["conv_id", "stretch"], "left")
    prior = [F.col(f"near_{x}").bitwiseXOR(F.coalesce(f"far_{x}", F.lit(0))).alias(f"prior_{x}") for x in "ab"]
    return cut_lineage(joined.select("conv_id", "block", *_TURNS, *prior, "own_a", "own_b"))


def _paths(nodes: DataFrame) -> DataFrame:
    """Grouped rows that are nodes, with the digests of their own and of their parent's path."""
    last = F.element_at(F.array(*_TURNS), F.greatest("level", F.lit(1)).cast("int"))
    nodes = nodes.where("level > 0").withColumn("last", last).where("last is not null")
    at = F.col("block") * COLUMNS
    columns = []
    for seed, name in enumerate("ab"):
        path = F.col(f"prior_{name}")
        for k, turn in enumerate(_TURNS):
            path = path.bitwiseXOR(F.when(F.col(turn).isNull(), F.lit(0)).otherwise(_mark(at + k, F.col(turn), seed)))
        columns += [path.alias(f"path_{name}"), path.bitwiseXOR(_mark(at + F.col("level") - 1, F.col("last"), seed)).alias(f"parent_{name}")]
    return nodes.select("*", *columns)


def _later_rows(nodes: DataFrame, deepest: int) -> DataFrame:
    """``(path_a, path_b, leaves, saved)``: what hangs below nodes at the end of a row, in all later rows.

    The groups of later rows form a tree.  Each round adds up groups twice as
    far apart, so the number of rounds grows with the logarithm of the longest
    conversation.
    """
    sums = nodes.groupBy(*_PRIOR).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    above = nodes.select(F.col("path_a").alias("prior_a"), F.col("path_b").alias("prior_b"), F.col("prior_a").alias("up_a"), F.col("prior_b").alias("up_b"))
    groups = cut_lineage(sums.join(above, _PRIOR))
    for _ in range(max(deepest, 1).bit_length()):
        given = groups.groupBy(F.col("up_a").alias("prior_a"), F.col("up_b").alias("prior_b")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        next_up = groups.select(F.col("prior_a").alias("up_a"), F.col("prior_b").alias("up_b"), F.col("up_a").alias("far_a"), F.col("up_b").alias("far_b"))
        groups = cut_lineage(
            groups.join(given, _PRIOR, "left")
            .join(next_up, ["up_a", "up_b"], "left")
            .select(
                *_PRIOR,
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
                F.col("far_a").alias("up_a"),
                F.col("far_b").alias("up_b"),
            )
        )
    return groups.select(F.col("prior_a").alias("path_a"), F.col("prior_b").alias("path_b"), "leaves", "saved")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(nodes, ends)`` of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``nodes`` has one row for each distinct beginning: ``conv_id`` (the smallest
    conversation with it) and ``depth`` name it; ``parent_conv_id``, ``n_convs``,
    ``n_children``; ``n_leaves`` and ``saved_tokens`` cover all nodes from it
    downwards, the latter being the bytes of text that need not be computed again
    when a shared turn is computed once.  ``ends`` has ``(member, conv_id, depth)``:
    the node where each conversation ends.

    Turns are ordered by ``turn``, null first, ties by content; a null role or text
    counts as empty, and a repeated row is a turn of its own.  Rows without
    ``conv_id`` take no part.  ``conversations`` may list further ``conv_id``
    values, for those without turns.  There is a root unless there is no
    conversation at all.  Turns after equal beginnings are told apart by 64-bit
    hashes and sizes, beginnings by 128-bit digests.
    """
    spark = turns.sparkSession
    rows = _rows(turns)
    grouped = _paths(spark.sql(BEGINNINGS, rows=rows)).withColumn("size", F.col("last.size").cast("long"))
    nodes = cut_lineage(grouped.drop("last"))
    children = nodes.groupBy(F.col("parent_a").alias("path_a"), F.col("parent_b").alias("path_b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(
        nodes.join(children, _PATH, "left").select(
            *nodes.columns,
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        )
    )
    members = rows.select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null"))
    members = cut_lineage(members.distinct())
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    whole = nodes.agg(
        F.max("block").alias("deepest"),
        F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"),
        F.count(F.when(F.col("block") * COLUMNS + F.col("level") == 1, 1)).alias("n_children"),
    ).first()

    weighed = nodes.select(*_PRIOR, "block", *_TURNS, *_PATH, "leaves", "saved")
    if whole["deepest"]:
        later = _later_rows(weighed, whole["deepest"]).toDF(*_PATH, "later_leaves", "later_saved")
        weighed = weighed.join(later, _PATH, "left").select(
            *_PRIOR, "block", *_TURNS,
            (F.col("leaves") + F.coalesce("later_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("later_saved", F.lit(0))).alias("saved"),
        )
    below = _paths(spark.sql(BELOW, nodes=weighed)).select(*_PATH, "n_leaves", "saved_tokens")
    depth = (F.col("block") * COLUMNS + F.col("level")).cast("long").alias("depth")
    full = cut_lineage(
        nodes.join(below, _PATH).select(
            *_PATH, "parent_a", "parent_b", "conv_id", depth, "n_convs", "n_children", "n_leaves", "saved_tokens"
        )
    )
    parents = full.select(F.col("path_a").alias("parent_a"), F.col("path_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    deeper = full.where("depth > 1").join(parents, ["parent_a", "parent_b"]).select("conv_id", "depth", "parent_conv_id", *counts)
    first = full.where("depth = 1").select("conv_id", "depth", F.lit(top["conv_id"]).cast("long").alias("parent_conv_id"), *counts)
    root = [(top["conv_id"], 0, None, top["n_convs"], whole["n_children"], whole["n_leaves"], whole["saved_tokens"])]
    root = spark.createDataFrame(root if top["n_convs"] else [], ", ".join(f"{c} long" for c in first.columns))

    last = rows.groupBy(F.col("conv_id").alias("member")).agg(
        F.max(F.struct("block", *[F.col(f"prior_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"path_{x}") for x in "ab"])).alias("end")
    ).select("member", "end.path_a", "end.path_b")
    ended = last.join(full.select(*_PATH, "conv_id", "depth"), _PATH).select("member", "conv_id", "depth")
    turnless = members.join(last, F.col("conv_id") == F.col("member"), "left_anti").select(
        F.col("conv_id").alias("member"), F.lit(top["conv_id"]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth")
    )
    return root.unionByName(first).unionByName(deeper), ended.unionByName(turnless)


def member_digests(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, ends_sha256)``: the digest of the ascending, comma-joined ids that end at each node.

    Ids are first joined to long texts by all tasks, so that the one task that
    must read a node's ids in sequence has few rows to read.
    """
    text = "conv_id long, depth long, first long, ids string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def joined() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "first": ids[0], "ids": ",".join(map(str, ids))}])

        for batch in batches:
            out = []
            for conv_id, depth, member in zip(*(column.to_pylist() for column in batch.columns)):
                if ids and (node != (conv_id, depth) or len(ids) == IDS_AT_ONCE):
                    out.append(joined())
                    ids = []
                node = conv_id, depth
                ids.append(member)
            if out:
                yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
        if ids:
            yield joined()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            out = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if node == (conv_id, depth):
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, running.hexdigest()))
                node, running = (conv_id, depth), hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": running.hexdigest()}])

    partitions = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ends.select("conv_id", "depth", "member").repartitionByRange(partitions, "conv_id", "depth", "member")
    texts = ordered.sortWithinPartitions("conv_id", "depth", "member").mapInArrow(join, text)
    by_node = texts.repartition(partitions, "conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first")
    return by_node.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def summarize_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`build_trie`, each with the digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    digests = member_digests(ends)
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)))
