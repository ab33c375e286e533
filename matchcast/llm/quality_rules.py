"""Keep documents that read like a trusted sample rather than like the raw corpus.

Two multinomials over hashed word n-grams are counted: one of the whole corpus,
one of documents that people trust.  A document's score is the mean
log-likelihood ratio of its n-grams.  Every document meets the same threshold;
nothing is drawn at random.  Before that, rules on plain measures reject texts
that are too short or repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.word_hashing import (
    PLAIN,
    WHITESPACE,
    Words,
    batches_by_size,
    mix,
    range_hashes,
    rows_of,
    shingles_of,
    text_bytes,
    word_bounds,
    words_of,
)

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
BUCKETS = 1 << 14
NGRAMS = (1, 2)
#: The trusted sample holds about so many labelled documents, or all if there are fewer.
TRUSTED_DOCUMENTS = 50_000
#: Counts added to both sides of a ratio, so that rare n-grams say little.
SMOOTHING = 5.0
#: The threshold lies so many times as far below 0 as this share of trusted documents set aside.
LOWEST_SHARE, MARGIN = 0.005, 1.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each key occurs in its row, and whether it occurred there before."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    own = mix(keys + row.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    _, first, which, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return times[which], again


def text_measures(texts: pa.Array) -> tuple[dict[str, np.ndarray], Words]:
    """The plain measures of each text, and its words.  A null text measures 0 throughout.

    ``word_chars`` counts characters in words; ``n_dup_lines`` lines with a word
    that equal an earlier line; ``n_repeat_words`` words inside some window of
    eight words that occurs more than once.
    """
    rows = len(texts)
    run, offsets = text_bytes(texts)
    starts, stops = word_bounds(run, offsets, WHITESPACE)
    words = Words(range_hashes(run, starts, stops), np.searchsorted(starts, offsets))
    counts = np.diff(words.offsets)

    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    blank, symbol = np.zeros(256, bool), np.zeros(256, bool)
    blank[list(WHITESPACE)], symbol[list(SYMBOLS)] = True, True
    begins_char = (run & 0xC0) != 0x80

    line_starts, line_stops = word_bounds(run, offsets, b"\n")
    nonblank = np.concatenate([[0], np.cumsum(~blank[run])])
    with_word = nonblank[line_stops] > nonblank[line_starts]
    line_starts, line_stops = line_starts[with_word], line_stops[with_word]
    line_row = np.searchsorted(offsets, line_starts, side="right") - 1
    _, again = _repeats(range_hashes(run, line_starts, line_stops), line_row)

    windows = shingles_of(words, WINDOW)
    window_row = rows_of(windows.offsets)
    whole = counts[window_row] >= WINDOW
    times, _ = _repeats(windows.hashes[whole], window_row[whole])
    at = (words.offsets[:-1][window_row] + np.arange(len(window_row)) - windows.offsets[:-1][window_row])[whole]
    change = np.zeros(len(words.hashes) + WINDOW + 1, np.int64)
    np.add.at(change, at[times > 1], 1)
    np.add.at(change, at[times > 1] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[: len(words.hashes)] > 0)])
    measures = {
        "n_words": counts,
        "word_chars": per_row(~blank[run] & begins_char),
        "n_symbols": per_row(symbol[run]),
        "n_dup_lines": np.bincount(line_row[again], minlength=rows)[:rows],
        "n_repeat_words": covered[words.offsets[1:]] - covered[words.offsets[:-1]],
    }
    return measures, words


class QualityModel(NamedTuple):
    """``ratios[b]`` is the log ratio of trusted to raw frequency of the n-grams in bucket ``b``."""

    ratios: np.ndarray
    threshold: float


def _buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for width in NGRAMS:
        grams = shingles_of(words, width)
        yield (grams.hashes % np.uint64(BUCKETS)).astype(np.int64), grams.offsets


def _scores(words: Words, ratios: np.ndarray) -> np.ndarray:
    total, n = np.zeros(len(words.offsets) - 1), np.zeros(len(words.offsets) - 1)
    for bucket, offsets in _buckets(words):
        sums = np.concatenate([[0.0], np.cumsum(ratios[bucket])])
        total += sums[offsets[1:]] - sums[offsets[:-1]]
        n += np.diff(offsets)
    return total / np.maximum(n, 1)


def trusted_sample(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """``(doc_id, fits)``: about ``most`` documents labelled good and not toxic, chosen by a hash of the id.

    A quarter of them has ``fits`` false: it sets the threshold instead of the ratios.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    ids = good.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    share = most / max(ids.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return ids.where(draw < share).withColumn("fits", F.pmod(F.hash("doc_id"), F.lit(4)) > 0)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Count n-grams over all of ``docs`` and over the trusted ones, and place the threshold.

    Without trusted documents all ratios are 0 and the threshold lets everything pass.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts, fits = batch.column("text"), batch.column("fits").to_numpy(zero_copy_only=False).astype(bool)
            for start, stop in batches_by_size(texts):
                for bucket, offsets in _buckets(words_of(texts.slice(start, stop - start), fold=PLAIN)):
                    raw += np.bincount(bucket, minlength=BUCKETS)
                    own = np.repeat(fits[start:stop], np.diff(offsets))
                    trusted += np.bincount(bucket[own], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "raw": raw, "trusted": trusted})

    # About TRUSTED_DOCUMENTS rows of two small columns.
    sample = F.broadcast(trusted_sample(labels))
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    flagged = read.join(sample, "doc_id", "left").select("text", F.coalesce("fits", F.lit(False)).alias("fits"))
    counts = (
        flagged.mapInArrow(count, "bucket long, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], trusted[counts["bucket"]] = counts["raw"], counts["trusted"]
    if not trusted.any():
        return QualityModel(np.zeros(BUCKETS), -np.inf)
    expected = raw * trusted.sum() / raw.sum()
    ratios = np.log((trusted + SMOOTHING) / (expected + SMOOTHING))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch.column("text") for batch in batches):
            for start, stop in batches_by_size(texts):
                words = words_of(texts.slice(start, stop - start), fold=PLAIN)
                long_enough = np.diff(words.offsets) >= FEWEST_WORDS
                yield pa.RecordBatch.from_pydict({"score": _scores(words, ratios)[long_enough]})

    aside = read.join(sample.where("not fits"), "doc_id").select("text").mapInArrow(score, "score double")
    lowest = aside.agg(F.percentile_approx("score", LOWEST_SHARE, 10_000)).first()[0]
    return QualityModel(ratios, -np.inf if lowest is None else MARGIN * min(lowest, 0.0))


def _judge(texts: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    out: dict[str, list[np.ndarray]] = {name: [] for name in [*MEASURES, "base_failed", "kept", "score"]}
    for start, stop in batches_by_size(texts):
        measures, words = text_measures(texts.slice(start, stop - start))
        failed = (measures["n_words"] < FEWEST_WORDS) | (
            100 * measures["n_repeat_words"] > MOST_REPEATED_PERCENT * measures["n_words"]
        )
        score = _scores(words, model.ratios)
        verdict = {"base_failed": failed, "kept": ~failed & (score >= model.threshold), "score": score}
        for name, values in (measures | verdict).items():
            out[name].append(values)
    return {name: np.concatenate(values) for name, values in out.items() if values}


def judge_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, measures..., base_failed, kept, score)`` of every document; a null text fails."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | _judge(batch.column("text"), model))

    schema = ", ".join(["doc_id long", *(f"{m} long" for m in MEASURES), "base_failed boolean, kept boolean, score double"])
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(judge, schema)


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_judge(batch.column("text"), model)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
