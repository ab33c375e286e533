"""Tell a text's language from the letter triples that each language uses.

Each language has a Bloom filter of its triples.  The filters share their hash
functions and are stored bit-sliced: a slot holds one bit for each language, so
one look-up gives all languages that contain a triple.  A text's hits for each
language are counted, corrected for the filter's false positives, and the
language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.word_hashing import batches_by_size, mix

UNKNOWN = "und"
#: About so many documents of each language are learned from, chosen by a hash of the id.
TRAINING_DOCUMENTS = 5_000
#: A language contains a triple used at least so often relative to the language that uses it most.
RELATIVE_USE = 0.2
FEWEST_USES = 3
HASHES = 3
SLOTS_PER_TRIPLE = 16
_ALPHABET: list[np.ndarray] = []


class LanguageFilters(NamedTuple):
    """``slots[i, j]`` has bit ``b`` set if language ``64 * j + b`` uses slot ``i``."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def letter_triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triples of lower-case letters (0: a word's edge), the row of each, and each row's letter count."""
    if not _ALPHABET:
        _ALPHABET.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    low = [(t or "").lower() for t in texts]
    lengths = np.fromiter(map(len, low), np.int64, len(low)) + 2
    codes = np.frombuffer("".join(f"\0{t}\0" for t in low).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.where(_ALPHABET[0][codes], codes, 0)
    row = np.repeat(np.arange(len(low)), lengths)
    letters = np.bincount(row[codes > 0], minlength=len(low))
    middle = np.flatnonzero(codes)  # never the first or last code
    return codes[middle - 1] << 42 | codes[middle] << 21 | codes[middle + 1], row[middle], letters


def _slots(triples: np.ndarray, size: int) -> Iterator[np.ndarray]:
    h = mix(triples.astype(np.uint64))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for k in range(HASHES):
        yield ((h + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)


def build_filters(languages: list[str], triples: dict[str, np.ndarray]) -> LanguageFilters:
    """Put each language's triples into its slice of one table."""
    most = max((len(t) for t in triples.values()), default=1)
    size = 1 << int(np.ceil(np.log2(max(most, 64) * SLOTS_PER_TRIPLE)))
    slots = np.zeros((size, -(-len(languages) // 64) or 1), np.uint64)
    filled = np.zeros(len(languages))
    for k, language in enumerate(languages):
        used = np.unique(np.concatenate(list(_slots(triples[language], size))))
        slots[used, k // 64] |= np.uint64(1) << np.uint64(k % 64)
        filled[k] = len(used) / size
    return LanguageFilters(languages, slots, filled**HASHES)


def fit_languages(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Learn every language in ``docs`` from its ``text`` and ``lang``; rows without either are left out.

    The driver gets the filters' content: one row per language and triple, from
    about ``training_documents`` documents of each language.
    """
    known = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
    ).where("lang is not null and text is not null")
    # A row for each language, fewer than the filters hold, so no task gets all texts of one language.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("n")))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit("")), F.length("text")), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(sizes, "lang").where(draw < training_documents / F.col("n")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, languages = batch.column("text"), batch.column("lang").dictionary_encode()
            names, codes = languages.dictionary, languages.indices.to_numpy()
            for start, stop in batches_by_size(texts):
                triples, row, _ = letter_triples(texts.slice(start, stop - start).to_pylist())
                for code in np.unique(codes[start:stop]):
                    found, n = np.unique(triples[codes[start:stop][row] == code], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([names[int(code)].as_py()] * len(found), pa.string()), "triple": found, "n": n})

    uses = (
        sample.mapInArrow(count, "lang string, triple long, n long")
        .groupBy("lang", "triple")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
        .withColumn("most", F.max("share").over(Window.partitionBy("triple")))
        .where((F.col("share") >= RELATIVE_USE * F.col("most")) & (F.col("n") >= FEWEST_USES))
        .select("lang", "triple")
        .toPandas()
    )
    own = {str(language): group.to_numpy(np.int64) for language, group in uses.groupby("lang")["triple"]}
    return build_filters(sorted(own), own)


def identify(texts: list[str | None], filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """Each text's language, and the corrected share of its triples that the language contains."""
    triples, row, letters = letter_triples(texts)
    found = np.full((len(triples), filters.slots.shape[1]), ~np.uint64(0))
    for slot in _slots(triples, len(filters.slots)):
        found &= filters.slots[slot]
    shares = np.zeros((len(texts), max(1, len(filters.languages))))
    for k, wrong in enumerate(filters.false_positives):
        has = (found[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)
        hits = np.bincount(row, weights=has, minlength=len(texts)) / np.maximum(letters, 1)
        shares[:, k] = np.clip((hits - wrong) / (1 - wrong), 0, 1)
    best = shares.argmax(axis=1)
    known = (letters > 0) & bool(filters.languages)
    names = [filters.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), known.tolist())]
    return names, np.where(known, shares[np.arange(len(texts)), best], 0.0)


def _identify_column(texts: pa.Array, filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    parts = [identify(texts.slice(a, b - a).to_pylist(), filters) for a, b in batches_by_size(texts)]
    return [name for names, _ in parts for name in names], np.concatenate([s for _, s in parts])


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document; only its text is looked at.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names, scores = _identify_column(batch.column("text"), shared.value)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores})

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(look, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, filters: LanguageFilters, least_score: float) -> DataFrame:
    """The rows of ``docs`` in a known language with at least ``least_score``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names, scores = _identify_column(batch.column("text"), shared.value)
                yield batch.filter(pa.array((np.array(names) != UNKNOWN) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)
