"""Find license statements in texts with ordered signature rules.

Known phrases are found in every text by comparing hashed words.  Texts with a
rule's keywords are then searched with its pattern.  Where detections overlap,
one that lies inside a detection of higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.license_rules import Rule, rules
from matchcast.llm.word_hashing import NOT_ASCII_ALNUM, Words, batches_by_size, rows_of, words_of

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
PHRASE_SCORE = 0.9


def normal_words(text: str) -> list[str]:
    """Runs of letters and digits, with A-Z in lower case; all non-ASCII characters count as letters."""
    return _WORD.findall(text.translate(_LOWER))


@cache
def _hashes(words: tuple[str, ...]) -> np.ndarray:
    return words_of(pa.array([" ".join(words)]), NOT_ASCII_ALNUM).hashes


def phrase_places(words: Words) -> Iterator[tuple[str, np.ndarray]]:
    """For each known phrase its label and the index of the first word of each place it stands at."""
    row = rows_of(words.offsets)
    for phrase, label in PHRASES.items():
        wanted = _hashes(tuple(phrase.split()))
        at = np.flatnonzero(words.hashes[: len(words.hashes) - len(wanted) + 1] == wanted[0])
        for k in range(1, len(wanted)):
            at = at[words.hashes[at + k] == wanted[k]]
        yield label, at[row[at] == row[at + len(wanted) - 1]]


def resolve(found: list[tuple[int, int, int]], order: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Drop detections ``(rule number, start, stop)`` inside one of an earlier rule, or a longer one of the same.

    ``starts`` and ``stops`` are those of kept detections that lie in no other one.  Both
    ascend, so the last that starts early enough reaches furthest.
    """
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    stops: list[int] = []
    for number, start, stop in sorted(found, key=lambda d: (d[0], d[1] - d[2], d[1])):
        at = bisect_right(starts, start)
        if at and stops[at - 1] >= stop:
            continue
        kept.append((start, stop, order[number]))
        first, last = bisect_left(starts, start), bisect_right(stops, stop)
        starts[first:last] = [start]
        stops[first:last] = [stop]
    return sorted(kept, key=lambda d: d[:2])


class Scanner:
    """The compiled rules, and the hashes of their keywords in every spelling."""

    def __init__(self) -> None:
        self.rules = rules()
        self.spelled: dict[str, set[str]] = {}
        for keyword in {k for rule in self.rules for k in rule.keywords}:
            for word in keyword.split("|"):
                self.spelled.setdefault(word, set()).add(keyword)
        self.keywords = sorted(self.spelled)
        hashes = np.array([_hashes((w,))[0] for w in self.keywords])
        order = np.argsort(hashes)
        self.sorted_hashes, self.order = hashes[order], order
        self.needs = [(n, frozenset(rule.keywords)) for n, rule in enumerate(self.rules)]

    def present(self, words: Words) -> dict[int, set[str]]:
        """The keywords in each row that has any."""
        at = np.minimum(np.searchsorted(self.sorted_hashes, words.hashes), len(self.sorted_hashes) - 1)
        hits = np.flatnonzero(self.sorted_hashes[at] == words.hashes)
        pairs = np.unique(rows_of(words.offsets)[hits] * len(self.keywords) + self.order[at[hits]])
        out: dict[int, set[str]] = {}
        for row, k in zip(*divmod(pairs, len(self.keywords))):
            out.setdefault(int(row), set()).add(self.keywords[k])
        return out

    def search(self, text: str, keywords: set[str]) -> list[dict]:
        """Detections in one text, by word number."""
        met = set().union(*(self.spelled[word] for word in keywords))
        candidates = [n for n, needed in self.needs if needed <= met]
        if not candidates:
            return []
        own = normal_words(text)
        joined = " ".join(own)
        begins = list(accumulate((len(word) + 1 for word in own), initial=0))
        found = [(n, *m.span()) for n in candidates for m in self.rules[n].pattern.finditer(joined)]
        return [
            {
                "label": rule.label,
                "first_word": bisect_right(begins, start) - 1,
                "last_word": bisect_left(begins, stop) - 1,
                "score": rule.score,
            }
            for start, stop, rule in resolve(found, self.rules)
        ]


_scanner: list[Scanner] = []


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements of every document, over its whole text; a null text counts as empty.

    ``n_words``: words in the text; ``n_base``: places of the known phrases, the
    first and last of which start at ``first_word`` and ``last_word`` (else
    null); ``base_labels`` and ``labels``: labels of the phrases, and of all
    detections, each once, sorted and joined by commas; ``score``: confidence
    of the surest detection, 0 without any; ``detections``: what the rules found.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not _scanner:
            _scanner.append(Scanner())
        scanner = _scanner[0]
        for batch in batches:
            for start, stop in batches_by_size(batch.column("text")):
                texts = batch.column("text").slice(start, stop - start)
                words = words_of(texts, NOT_ASCII_ALNUM)
                rows = range(stop - start)
                places: list[list[tuple[int, str]]] = [[] for _ in rows]
                for label, at in phrase_places(words):
                    row = np.searchsorted(words.offsets, at, side="right") - 1
                    for r, first in zip(row.tolist(), (at - words.offsets[row]).tolist()):
                        places[r].append((first, label))
                found: list[list[dict]] = [[] for _ in rows]
                for r, keywords in scanner.present(words).items():
                    found[r] = scanner.search(texts[r].as_py(), keywords)
                base = [{label for _, label in p} for p in places]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pa.array(np.diff(words.offsets)),
                        pa.array([len(p) for p in places], pa.int64()),
                        pa.array([min(p)[0] if p else None for p in places], pa.int64()),
                        pa.array([max(p)[0] if p else None for p in places], pa.int64()),
                        pa.array([",".join(sorted(b)) for b in base]),
                        pa.array([",".join(sorted(b | {d["label"] for d in f})) for b, f in zip(base, found)]),
                        pa.array([max([PHRASE_SCORE * bool(p), *(d["score"] for d in f)]) for p, f in zip(places, found)], pa.float64()),
                        pa.array(found, _DETECTIONS),
                    ],
                    names=_NAMES,
                )

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<struct<label: string, first_word: long, last_word: long, score: double>>",
    )


_NAMES = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
_DETECTIONS = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])
)
