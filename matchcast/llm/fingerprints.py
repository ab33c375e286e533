"""Bottom-k sketches of texts: small fingerprints that stand for sets of word shingles.

A sketch keeps the ``SIZE`` smallest hashes of a text's shingles.  Sketches of
parts merge into the sketch of the whole, and two sketches tell how alike two
texts are, how much of one the other contains, and how many shingles each has.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.word_hashing import batches_by_size, distinct_per_row, shingles_of, words_of

SIZE = 128
SHINGLE = 5
HASH_BYTES = 6
SPACE = 1 << (8 * HASH_BYTES)


def sketches(texts: pa.Array, shingle: int = SHINGLE, size: int = SIZE) -> list[np.ndarray]:
    """The sketch of each text, ascending; a text of fewer words is one shingle, one without words has none."""
    out = []
    for start, stop in batches_by_size(texts):
        grams = shingles_of(words_of(texts.slice(start, stop - start)), shingle)
        short = grams._replace(hashes=grams.hashes >> np.uint64(64 - 8 * HASH_BYTES))
        hashes, offsets = distinct_per_row(short)
        out += [hashes[a : min(b, a + size)] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return out


def write_sketch(sketch: np.ndarray) -> str:
    """A sketch as text: its hashes as 6-byte big-endian numbers, in base64."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def read_sketch(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - HASH_BYTES :] = raw
    return wide.view(">u8").reshape(-1).astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(a, b)[:size]


def distinct_shingles(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * SPACE / float(sketch[size - 1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated Jaccard similarity; two sketches without shingles are alike."""
    both = np.concatenate([a, b])
    both.sort()
    again = both[1:] == both[:-1]
    if not len(both):
        return 1.0
    # Each side has distinct hashes, so a value stands at most twice.
    first = np.concatenate([[True], ~again])
    last = both[first][:size][-1]
    return float(np.count_nonzero(again & (both[1:] <= last))) / min(size, int(first.sum()))


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 if ``a`` has none."""
    if not len(a):
        return 1.0
    together = distinct_shingles(merge(a, b, size), size)
    return min(1.0, resemblance(a, b, size) * together / distinct_shingles(a, size))


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and its ``edited`` version, and compare it with that and with ``next``.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_shingles, kept_by_edited)``: characters of the
    text, digest of the edited one, both sketches, likenesses from 0 to 1, the
    estimated number of distinct shingles and their share in the edited text.
    Null texts count as empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                own, edited, following = (sketches(rows.column(c)) for c in ("text", "edited", "next"))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(t) for t in rows.column("text").to_pylist()], pa.int64()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in rows.column("edited").to_pylist()]),
                        pa.array(map(write_sketch, own)),
                        pa.array(map(write_sketch, edited)),
                        pa.array(map(resemblance, own, edited)),
                        pa.array(map(resemblance, own, following)),
                        pa.array(map(distinct_shingles, own)),
                        pa.array(map(containment, own, edited)),
                    ],
                    names=[c.split()[0] for c in columns],
                )

    columns = ["doc_id long", "n_chars long", "edited_sha256 string", "fingerprint string", "edited_fingerprint string"]
    columns += ["near_edited double", "near_next double", "n_shingles double", "kept_by_edited double"]
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    read = versions.select(F.col("doc_id").cast("long").alias("doc_id"), text("text"), text("edited"), text("next"))
    return read.mapInArrow(compare, ", ".join(columns))
