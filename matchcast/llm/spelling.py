"""Group words with their spelling variants: words that one inserted, deleted or replaced letter apart.

Two words are one edit apart if what they have in common at the start and at the
end together reaches the longer word's length less one.  The edit lies in one
part of the word and leaves the others as they are, so words are bucketed by all
parts but one.  Each bucket is a block of padded code points, and all pairs of
its rows are compared at once.  Parts have two letters up to words of twice
``MOST_PARTS`` letters, which bounds a bucket by the square of the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.session import cut_lineage

#: A run of Latin letters, with and without accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter and rarer words are left alone.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word's variant is its form if it is at least so many times as frequent.
FORM_RATIO = 10
MOST_PARTS = 8
#: Rows of a bucket that are compared as one block, and code points compared at once.
BLOCK_ROWS, CELLS = 256, 1 << 22

# Words of m and m - 1 letters meet under m.  A key names all of a word but one part.
_KEYS = f"""
explode(flatten(transform(array(length(word), length(word) + 1), m ->
  transform(sequence(0, least((m + 1) div 2, {MOST_PARTS}) - 1), i -> named_struct(
    'longer', m,
    'start', int(i * m div least((m + 1) div 2, {MOST_PARTS})),
    'stop', int((i + 1) * m div least((m + 1) div 2, {MOST_PARTS})))))))
"""


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters in ``docs``, with A to Z in lower case."""
    runs = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def _aligned(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of each word from its start and from its end, padded to ``width``, and the lengths."""
    left = np.ascontiguousarray(words.astype(f"U{width}")).view(np.uint32).reshape(len(words), width)
    lengths = (left != 0).sum(1)
    back = lengths[:, None] - 1 - np.arange(width)
    right = np.where(back >= 0, np.take_along_axis(left, np.maximum(back, 0), 1), 0)
    return left, right, lengths


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many entries are equal before the first difference."""
    differs = a != b
    return np.where(differs.any(-1), differs.argmax(-1), a.shape[-1])


def _block_pairs(starts: np.ndarray, sizes: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers ``(blocks, rows)`` of blocks to compare with each other; -1 fills short blocks."""
    for class_ in np.unique(np.minimum(np.ceil(np.log2(sizes)).astype(int), int(np.log2(BLOCK_ROWS)))):
        rows = 1 << int(class_)
        some = (sizes <= rows) & (sizes > rows // 2) if rows < BLOCK_ROWS else sizes > rows // 2
        firsts, seconds = [], []
        for start, size in zip(starts[some].tolist(), sizes[some].tolist()) if rows == BLOCK_ROWS else ():
            tiles = [np.arange(start + k, start + k + rows) for k in range(0, size, rows)]
            tiles = [np.where(tile < start + size, tile, -1) for tile in tiles]
            for x, tile in enumerate(tiles):
                firsts += [tile] * (len(tiles) - x)
                seconds += tiles[x:]
        if rows < BLOCK_ROWS:
            place = np.arange(rows)
            firsts = seconds = np.where(place < sizes[some][:, None], starts[some][:, None] + place, -1)
        step = max(1, CELLS // (rows * rows * width))
        for at in range(0, len(firsts), step):
            yield np.asarray(firsts[at : at + step]), np.asarray(seconds[at : at + step])


def near_pairs(words: np.ndarray, keys: np.ndarray, longer: int, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``(x, y)``, both ways round, of words one edit apart whose rows share a key; equal keys are neighbours.

    ``start`` and ``stop`` bound the part that a row's key leaves out.  A pair is
    found only under the part where its words begin to differ, hence once.
    """
    left, right, lengths = _aligned(words, longer)
    edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    sizes = np.diff(edges)
    several = sizes > 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if several.any():
        for a, b in _block_pairs(edges[:-1][several], sizes[several], longer):
            ahead = _common(left[a][:, :, None], left[b][:, None])
            behind = _common(right[a][:, :, None], right[b][:, None])
            near = (ahead + behind >= longer - 1) & (ahead < longer) & (a[:, :, None] < b[:, None]) & (a[:, :, None] >= 0)
            near &= (ahead >= start[a][:, :, None]) & (ahead < stop[a][:, :, None])
            near &= np.maximum(lengths[a][:, :, None], lengths[b][:, None]) == longer
            block, x, y = np.nonzero(near)
            found.append((a[block, x], b[block, y]))
    x, y = (np.concatenate(side) for side in zip(*found))
    return np.concatenate([x, y]), np.concatenate([y, x])


def _neighbours(counts: DataFrame) -> DataFrame:
    """``(word, n_near, best)``: how many words are one edit away, and the most frequent of them."""

    def compare(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        longer, key, start, stop, n = (rows.column(c).to_numpy() for c in ("longer", "key", "start", "stop", "n"))
        words = rows.column("word").to_numpy()
        edges = [0, *(np.flatnonzero(longer[1:] != longer[:-1]) + 1), len(longer)]
        for a, b in zip(edges, edges[1:]):
            own = words[a:b]
            x, y = near_pairs(own, key[a:b], int(longer[a]), start[a:b], stop[a:b])
            if len(x):
                met, rank = np.unique(own[y].astype(str), return_inverse=True)
                order = np.lexsort((rank, -n[a:b][y], x))
                first = np.flatnonzero(np.diff(x[order], prepend=-1))
                best = order[first]
                yield pa.RecordBatch.from_pydict(
                    {"word": own[x[best]], "n_near": np.diff(np.append(first, len(x))), "near_n": n[a:b][y[best]], "near": met[rank[best]].astype(object)}
                )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            # The last bucket may go on in the next batch.
            key, longer = batch.column("key").to_numpy(), batch.column("longer").to_numpy()
            same = (key == key[-1]) & (longer == longer[-1])
            cut = 0 if same.all() else batch.num_rows - int(same[::-1].argmin())
            if parts and (parts[-1].column("key")[-1], parts[-1].column("longer")[-1]) != (batch.column("key")[0], batch.column("longer")[0]):
                yield from compare(parts)
                parts = []
            if cut:
                yield from compare([*parts, batch.slice(0, cut)])
                parts = []
            parts.append(batch.slice(cut))
        if parts:
            yield from compare(parts)

    placed = counts.select("word", "n", F.expr(_KEYS).alias("at")).select(
        "at.longer",
        F.expr("xxhash64(at.longer, at.start, substring(word, 1, at.start), right(word, at.longer - at.stop))").alias("key"),
        "at.start",
        "at.stop",
        "word",
        "n",
    )
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = placed.repartition(partitions, "key").sortWithinPartitions("longer", "key")
    met = buckets.mapInArrow(work, "word string, n_near long, near_n long, near string")
    return met.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``(word, root)``: the last word reached from form to form.

    Every form is ``FORM_RATIO`` times as frequent as the word before it, so the
    highest count bounds the chains.  Each round follows them twice as far.
    """
    longest, reached = 0, LEAST_COUNT
    while reached * FORM_RATIO <= most:
        longest, reached = longest + 1, reached * FORM_RATIO
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(longest - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def group_spellings(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the distinct values of the column ``word``.

    Words of at least ``LEAST_LETTERS`` letters that occur in at least
    ``LEAST_COUNT`` rows take part; null and other words don't.  ``n_near`` counts
    the words that one inserted, deleted or replaced code point away.  ``form`` is
    the most frequent of them (ties: the smallest in code-point order) if it is
    ``FORM_RATIO`` times as frequent as the word, else null.  ``root`` is reached
    by going from form to form, and is the word itself if it has none.
    """
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.where(F.col("n") >= LEAST_COUNT))
    near = counts.join(_neighbours(counts), "word", "left")
    frequent = -F.col("best.less") >= F.col("n") * FORM_RATIO
    told = cut_lineage(
        near.select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(told.where("form is not null"), counts.agg(F.max("n")).first()[0] or 0)
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
