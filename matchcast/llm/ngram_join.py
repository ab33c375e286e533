"""Link documents whose word shingles are nearly the same, exactly and without comparing all pairs.

Two sets with a high Jaccard similarity differ in few shingles, and their sizes
say in how many at most.  Shingles are dealt by hash into segments.
With one segment more than there can be differences, two linked sets agree in
at least one whole segment.  A segment may also be looked up with one shingle
left out: then it bears one difference and stands for two segments.  Sets of
similar size share one layout of segments, which is chosen by cost.

Less similar sets would need so many segments that most are nearly empty.  They
are looked up by their rarest shingles instead: of these, each set has one more
than it can have shingles that the other lacks, so two linked sets share one.
Any order of shingles that holds for all sets finds every link.  Rarity is read
from a table of counts of fixed size, in which some shingles share a cell; this
keeps passages that many documents share from bringing those together.

Sets that agree in a segment or rare shingle form a bucket, and large groups of copies form
large buckets.  No bucket is expanded into pairs.  Its most typical member
becomes the pivot, and each member is compared with the pivot only.  That
comparison also yields the shingles in which a member differs from the pivot.
Two members linked with each other but not both with the pivot share one of
their first few such shingles, which finds the pairs that are still missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.word_hashing import (
    Words,
    batches_by_size,
    distinct_per_row,
    mix,
    rows_of,
    shingles_of,
    tidily,
    words_of,
)
from matchcast.operators.components import connected_components
from matchcast.session import cut_lineage

#: Words in a shingle, and the least similarity of linked sets in percent, unless a caller says otherwise.
SHINGLE = 3
PERCENT = 90
#: Sizes in one band differ by at most this factor.
BAND_RATIO = 1.5
#: Segments are used from this similarity on, rare shingles below it.
LEAST_SEGMENT_PERCENT = 90
#: Cost of a false meeting of two sets in a bucket, in index rows.
MEETING_COST = 20.0
STAR_ROWS = 500
#: In buckets of more members, so many of those nearest to the pivot serve as further pivots.
MORE_PIVOTS = 8
#: Bits of the filter that keeps texts without a candidate from being shuffled.
FILTER_BITS = 1 << 25


#: Cells of the table of shingle counts, as a power of two, and cells in one row of it.
COUNT_BITS, COUNTS_AT_ONCE = 22, 1 << 16


class Layout(NamedTuple):
    """How sets of up to ``largest`` shingles are cut: the first ``loose`` segments bear one difference."""

    largest: int
    segments: int
    loose: int


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> Words:
    """Each text's distinct shingles of ``width`` lower-case words, as ascending hashes."""
    return distinct_per_row(shingles_of(words_of(texts), width))


def most_differences(total_size: int, percent: int = PERCENT) -> int:
    """How many shingles two linked sets of so many shingles together can differ in."""
    return total_size * (100 - percent) // (100 + percent)


def choose_layout(largest: int, documents: int, percent: int = PERCENT) -> Layout:
    """The cheapest layout for a band of ``documents`` sets of up to ``largest`` shingles.

    More loose segments mean fewer and larger ones, hence more index rows but
    fewer chance meetings, which grow with the square of ``documents``.
    """
    needed = most_differences(2 * largest, percent) + 1
    best = None
    for loose in sorted({0, *(needed // 2 * k // 8 for k in range(1, 9)), needed // 2}):
        segments = needed - loose
        own = largest / BAND_RATIO**0.5 / segments
        rows = segments + loose * own
        # Two unrelated sets agree in a segment, if at all, when it is empty in both.
        meetings = documents * segments * np.exp(-2 * own) * (1 + own * loose / segments)
        cost = rows + MEETING_COST * meetings
        if best is None or cost < best[0]:
            best = cost, Layout(largest, segments, loose)
    return best[1]


def band_limits(largest: int) -> list[int]:
    """The largest size in each band, up to ``largest``."""
    limits = [9]
    while limits[-1] < largest:
        limits.append(int(limits[-1] * BAND_RATIO) + 1)
    return limits


def segment_keys(sets: Words, layouts: list[Layout], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Index rows ``(key, row)`` of each set, in its own band and in those that larger linked sets can be in."""
    limits = np.array([layout.largest for layout in layouts])
    sizes = np.diff(sets.offsets)
    own = np.searchsorted(limits, sizes)
    reach = np.searchsorted(limits, np.minimum(sizes * 100 // percent, limits[-1]))
    keys, rows = [], []
    item_row = rows_of(sets.offsets)
    for band, (_, segments, loose) in enumerate(layouts):
        row = np.flatnonzero((sizes > 0) & (own <= band) & (band <= reach))
        if not len(row):
            continue
        chosen = np.zeros(len(sizes), bool)
        chosen[row] = True
        inside = chosen[item_row]
        items, owner = sets.hashes[inside], item_row[inside]
        segment = (items % np.uint64(segments)).astype(np.int64)
        cell = np.searchsorted(row, owner) * segments + segment
        order = np.argsort(cell, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items[order]))])
        ends = np.searchsorted(cell[order], np.arange(len(row) * segments + 1))
        full = sums[ends[1:]] - sums[ends[:-1]]
        tag = mix(np.uint64(band << 32) + np.arange(segments, dtype=np.uint64))
        keys.append(mix(full + np.tile(tag, len(row))))
        rows.append(np.repeat(row, segments))
        if loose:
            less = segment < loose
            keys.append(mix(full[cell[less]] - mix(items[less]) + tag[segment[less]]))
            rows.append(owner[less])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(rows)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def rare_shingle_keys(sets: Words, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index rows ``(key, row)`` of each set: its rarest shingles, one of which any linked set has among its own.

    ``common`` grades the cells of :func:`_cells`; shingles of one grade are ordered by hash.
    """
    sizes = np.diff(sets.offsets)
    wanted = sizes * (100 - percent) // 100 + 1
    row = rows_of(sets.offsets)
    # Hashes ascend within each set already.
    order = np.lexsort((common[_cells(sets.hashes)], row))
    rare = np.arange(len(row)) - sets.offsets[row] < wanted[row]
    return sets.hashes[order[rare]], row[rare]


def shingle_grades(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles in each cell are: the binary logarithm of their number in all of ``docs``.

    A task counts up to 255 in a cell.  The result has a fixed size of a few megabytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for a, b in batches_by_size(batch.column("text")):
                sets = shingle_sets(batch.column("text").slice(a, b - a), width)
                np.add.at(counts, _cells(sets.hashes), 1)
        for k, part in enumerate(np.minimum(counts, 255).astype(np.uint8).reshape(-1, COUNTS_AT_ONCE)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"part": [k], "counts": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(*(column.to_pylist() for column in batch.columns)):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        for k, total in sums.items():
            yield pa.RecordBatch.from_pydict({"part": [k], "counts": [np.log2(total + 1).astype(np.uint8).tobytes()]})

    counted = _texts(docs).mapInArrow(tidily(count), "part long, counts binary")
    parts = counted.repartition("part").mapInArrow(add, "part long, counts binary").collect()
    grades = np.zeros(((1 << COUNT_BITS) // COUNTS_AT_ONCE, COUNTS_AT_ONCE), np.uint8)
    for part in parts:
        grades[part["part"]] = np.frombuffer(part["counts"], np.uint8)
    return grades.ravel()


def _set_ids(sets: Words) -> np.ndarray:
    """One number for each distinct set, from the sum of its scattered hashes and its size."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    sizes = np.diff(sets.offsets)
    return mix(sums[sets.offsets[1:]] - sums[sets.offsets[:-1]] + mix(sizes.astype(np.uint64))).view(np.int64)


def document_sets(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``(doc_id, set_id, n_shingles)``; a text without words has size 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in batches_by_size(batch.column("text")):
                sets = shingle_sets(batch.column("text").slice(a, b - a), width)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(a, b - a), "set_id": _set_ids(sets), "n_shingles": np.diff(sets.offsets)}
                )

    return _texts(docs).mapInArrow(tidily(read), "doc_id long, set_id long, n_shingles long")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _layouts(sizes: DataFrame, percent: int) -> list[Layout]:
    """A layout for each band, from the number of distinct sets in it; there are a few dozen bands."""
    largest = sizes.agg(F.max("n_shingles")).first()[0] or 0
    limits = band_limits(largest)
    band = F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < F.col("n_shingles")))
    counts = dict(sizes.where("n_shingles > 0").groupBy(band).count().collect())
    return [choose_layout(limit, counts.get(k, 0) + counts.get(k - 1, 0), percent) for k, limit in enumerate(limits)]


def _index(docs: DataFrame, layouts: list[Layout] | None, width: int, percent: int) -> DataFrame:
    """``(key, set_id)`` for every segment of every set, or without ``layouts`` for its rare shingles."""
    # A few megabytes, whatever the size of ``docs``.
    grades = None if layouts else docs.sparkSession.sparkContext.broadcast(shingle_grades(docs, width))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in batches_by_size(batch.column("text")):
                sets = shingle_sets(batch.column("text").slice(a, b - a), width)
                keys, rows = segment_keys(sets, layouts, percent) if layouts else rare_shingle_keys(sets, percent, grades.value)
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "set_id": _set_ids(sets)[rows]})

    return _texts(docs).mapInArrow(tidily(read), "key long, set_id long")


def _stars(index: DataFrame) -> DataFrame:
    """``(pivot, set_id)``: each bucket's members with the member that shares most buckets with others."""
    shared = (
        index.groupBy("key")
        .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("n"))
        .where("low != high")
        .select("key", "n")
    )
    members = cut_lineage(index.join(shared, "key").distinct())
    weight = members.groupBy("set_id").agg(F.sum("n").alias("weight"))
    weighed = members.select("key", "set_id").join(weight, "set_id")
    pivots = weighed.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("top")).select("key", F.col("top.set_id").alias("pivot"))
    return members.join(pivots, "key").where("pivot != set_id").select("pivot", "set_id").distinct()


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts that ``wanted`` may ask for, and few others.

    Wanted ids set bits in a table of fixed size, which is small enough to send
    to every executor whatever the size of ``docs``.
    """
    bit = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = (
        wanted.select(bit().alias("bit"))
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    )
    marked = _texts(docs).withColumn("bit", bit()).withColumn("word", F.expr("bit div 64"))
    found = marked.join(F.broadcast(bits), "word").where("shiftrightunsigned(bits, cast(bit % 64 as int)) & 1 = 1")
    return found.select("doc_id", "text")


_COMPARED = (
    "pivot long, set_id long, linked boolean, size long, apart long, at array<int>, shingles array<long>"
)


def _compare(
    members: DataFrame, centres: DataFrame, docs: DataFrame, firsts: DataFrame, width: int, percent: int, keep_differences: bool
) -> DataFrame:
    """Compare the texts of each crowd's ``(crowd, set_id)`` exactly with those of its few ``(crowd, centre)``.

    A text is sent once for each crowd that it is in, however many centres it is
    compared with.  The centres of a crowd with many members are copied to
    several groups of them, so that no task reads a whole crowd.  Two centres
    are compared once.  ``pivot`` is the centre, and ``shingles`` are the first few in which the
    member differs from it, those that the pivot lacks before the others.
    """
    groups = members.groupBy("crowd").agg(F.ceil(F.count("*") / STAR_ROWS).alias("groups"))
    central = centres.select("crowd", F.col("centre").alias("set_id"))
    grouped = (
        members.join(central, ["crowd", "set_id"], "left_anti")
        .join(groups, "crowd")
        .select("crowd", F.pmod(F.xxhash64("set_id"), F.col("groups")).alias("group"), F.lit(True).alias("member"), "set_id")
    )
    copied = central.join(groups, "crowd").select(
        "crowd", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.lit(False).alias("member"), "set_id"
    )
    # One document stands for all that have the same set.
    wanted = cut_lineage(grouped.unionByName(copied).join(firsts, "set_id").select("crowd", "group", "member", "set_id", "doc_id"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_crowds = (
        wanted.join(_texts_of(docs, wanted), "doc_id")
        .select("crowd", "group", "member", "set_id", "text")
        .repartition(partitions, "crowd", "group")
        .sortWithinPartitions("crowd", "group", "member")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, centres = None, {}
        for batch in batches:
            for a, b in batches_by_size(batch.column("text")):
                rows = batch.slice(a, b - a)
                sets = shingle_sets(rows.column("text"), width)
                ids = _set_ids(sets)
                out = []
                for k, (crowd, group, member, set_id) in enumerate(zip(*(rows.column(c).to_pylist() for c in range(4)))):
                    if ids[k] != set_id:
                        continue  # another text under the same doc_id
                    own = sets.hashes[sets.offsets[k] : sets.offsets[k + 1]]
                    if at != (crowd, group):
                        at, centres = (crowd, group), {}
                    for pivot, core in centres.items() if member or group == 0 else ():
                        if pivot == set_id:
                            continue
                        new = own[~np.isin(own, core, assume_unique=True)]
                        common = len(own) - len(new)
                        apart = len(own) + len(core) - 2 * common
                        linked = 100 * common >= percent * (len(own) + len(core) - common)
                        first = np.zeros(0, np.uint64)
                        if keep_differences:
                            most = len(own) * (100 - percent) // percent + 1
                            first = new[:most]
                            if len(first) < most:
                                gone = core[~np.isin(core, own, assume_unique=True)]
                                first = np.concatenate([first, gone[: most - len(first)]])
                        out.append((pivot, set_id, linked, len(own), apart, np.arange(len(first)), first.view(np.int64)))
                    if not member:
                        # A copy, as the batch's other sets needn't stay in memory.
                        centres[set_id] = own.copy()
                if out:
                    columns = list(zip(*out))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns[:5]]
                        + [pa.array(columns[5], pa.list_(pa.int32())), pa.array(columns[6], pa.list_(pa.int64()))],
                        names=[c.split()[0] for c in _COMPARED.split(", ")],
                    )

    return sorted_crowds.mapInArrow(tidily(compare), _COMPARED)


def _labels(links: DataFrame) -> DataFrame:
    """``(set_id, component)`` for every set that ``links`` name."""
    return cut_lineage(connected_components(links).withColumnRenamed("node", "set_id"))


def _links(compared: DataFrame) -> DataFrame:
    return compared.where("linked").select(F.col("pivot").alias("src"), F.col("set_id").alias("dst"))


def _chained(labels: DataFrame) -> DataFrame:
    """Links that keep the components of ``labels`` together."""
    return labels.select(F.col("component").alias("src"), F.col("set_id").alias("dst"))


def _open_crowds(compared: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Buckets of many members that lie in several components: their members, and those nearest to the pivot.

    ``(pivot, set_id, apart, component)`` and ``(pivot, next, there)``.  A crowd's pivot is a member of it, too.
    """
    around = compared.select("pivot", "set_id", "apart").join(labels, "set_id", "left").select(
        "pivot", "set_id", "apart", F.coalesce("component", "set_id").alias("component")
    )
    own = labels.select(F.col("set_id").alias("pivot"), F.col("component").alias("own"))
    crowds = around.join(own, "pivot", "left").groupBy("pivot").agg(
        F.count("*").alias("n"), F.max(F.col("component") != F.coalesce("own", "pivot")).alias("open")
    )
    members = cut_lineage(around.join(crowds.where((F.col("n") > MORE_PIVOTS) & F.col("open")).select("pivot"), "pivot"))
    nearest = F.row_number().over(Window.partitionBy("pivot").orderBy("apart", "set_id"))
    near = members.withColumn("place", nearest).where(F.col("place") <= MORE_PIVOTS)
    return members, cut_lineage(near.select("pivot", F.col("set_id").alias("next"), F.col("component").alias("there")))


def _centres(near: DataFrame, tried: DataFrame) -> DataFrame:
    """``(pivot, centre)``: of a crowd's ``near`` members, the one that differs least from those compared with it.

    What sets a pivot apart from all others is a difference that any two members
    share.  Around a typical member, few pairs share one by chance.
    """
    ends = F.explode(F.array("pivot", "set_id")).alias("next")
    typical = tried.select(ends, "apart").groupBy("next").agg(F.avg("apart").alias("mean"))
    best = near.join(typical, "next").groupBy("pivot").agg(F.min(F.struct("mean", "next")).alias("best"))
    return cut_lineage(best.select("pivot", F.col("best.next").alias("centre")))


def _around_centres(members: DataFrame, centres: DataFrame) -> DataFrame:
    """``(pivot, set_id)``: every crowd with its old pivot, around its centre."""
    crowd = members.select("pivot", "set_id").unionByName(centres.select("pivot", F.col("pivot").alias("set_id")))
    placed = crowd.join(centres, "pivot").where("set_id != centre")
    return placed.select(F.col("centre").alias("pivot"), "set_id").distinct()


def _missing_pairs(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs around one pivot that may be linked and aren't yet in one component.

    Two sets that differ from the pivot in ``apart`` places and from each other
    in at most ``d`` share a difference that stands early enough in both lists.
    """
    around = compared.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    pivots = labels.select(F.col("set_id").alias("pivot"), F.col("component").alias("own"))
    # Where all members are in the pivot's component, nothing can be missing.
    open_stars = (
        around.join(pivots, "pivot", "left")
        .groupBy("pivot")
        .agg(F.max(F.col("component") != F.coalesce("own", "pivot")).alias("open"))
        .where("open")
        .select("pivot")
    )
    places = around.join(open_stars, "pivot").select(
        "pivot", "set_id", "component", "size", "apart", F.explode(F.arrays_zip("at", "shingles")).alias("p")
    ).select("pivot", "set_id", "component", "size", "apart", F.col("p.at").alias("at"), F.col("p.shingles").alias("shingle"))
    places = cut_lineage(places)
    most = f"((x.size + y.size) * {100 - percent} div {100 + percent})"
    return (
        places.alias("x")
        .join(
            places.alias("y"),
            F.expr(
                "x.pivot = y.pivot and x.shingle = y.shingle and x.set_id < y.set_id and x.component != y.component "
                f"and 2 * x.at <= {most} + x.apart - y.apart and 2 * y.at <= {most} + y.apart - x.apart"
            ),
        )
        .select(F.col("x.set_id").alias("pivot"), F.col("y.set_id").alias("set_id"))
        .distinct()
    )


def near_copies(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents connected by links share a component.

    Two documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  A component is named by its smallest
    ``doc_id``.  A text with fewer words is one shingle; a null, empty or blank
    text has none and links with nothing.  Each input row gives one row;
    equal sets count as one set.  A row without ``doc_id`` is only compared if
    another row with the same shingles has one.  Sets and shingles are told
    apart by 64-bit hashes.
    """
    sets = cut_lineage(document_sets(docs, width))
    firsts = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    layouts = _layouts(firsts, percent) if percent >= LEAST_SEGMENT_PERCENT else None
    firsts = firsts.select("set_id", "doc_id")

    def compare(members: DataFrame, centres: DataFrame, keep_differences: bool) -> DataFrame:
        return cut_lineage(_compare(members, centres, docs, firsts, width, percent, keep_differences))

    def compare_pairs(pairs: DataFrame, keep_differences: bool) -> DataFrame:
        """Each pivot is the one centre of its own crowd."""
        pairs = cut_lineage(pairs)
        pivots = pairs.select(F.col("pivot").alias("crowd"), F.col("pivot").alias("centre")).distinct()
        return compare(pairs.withColumnRenamed("pivot", "crowd"), pivots, keep_differences)

    compared = compare_pairs(_stars(_index(docs, layouts, width, percent)), True)
    labels = _labels(_links(compared))
    if layouts is None:
        # Rare shingles gather crowds around chance pivots: these are compared with a few more
        # members and then around the most typical one.  Sets that share a segment are alike
        # already, and have so many pivots that this would cost more than it saves.
        members, near = _open_crowds(compared, labels)
        crowds = members.select(F.col("pivot").alias("crowd"), "set_id")
        tried = compare(crowds, near.select(F.col("pivot").alias("crowd"), F.col("next").alias("centre")), False)
        centres = _centres(near, tried)
        centred = compare_pairs(_around_centres(members, centres), True)
        labels = _labels(_links(tried).unionByName(_links(centred)).unionByName(_chained(labels)))
        compared = compared.join(centres, "pivot", "left_anti").select(*centred.columns).unionByName(centred)
    more = compare_pairs(_missing_pairs(compared, labels, percent), False)
    labels = _labels(_links(more).unionByName(_chained(labels)))

    placed = sets.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = firsts.join(labels, "set_id").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    own = firsts.select(F.col("set_id").alias("component"), F.col("doc_id").alias("alone"))
    return (
        placed.join(named, "component", "left")
        .join(own, "component", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("smallest", "alone")).alias("component_id"),
        )
    )


def drop_near_copies(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that have a near copy under a smaller ``doc_id``.

    One document of each group stays.  Rows that share a ``doc_id`` stay or go
    together, and rows without one stay.
    """
    others = cut_lineage(near_copies(docs, width, percent).where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
