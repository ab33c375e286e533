"""Spelling variants against editing every word in every way."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchcast.llm import spelling


def _plain(words):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 7 and n >= 2}
    alike, near = defaultdict(set), defaultdict(set)
    for word in counts:
        for k in range(len(word)):
            alike[word[:k] + "*" + word[k + 1 :]].add(word)
            if (shorter := word[:k] + word[k + 1 :]) in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in alike.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def _grouped(spark, words):
    frame = spark.createDataFrame([(w, "clash") for w in words], "word string, key string")
    rows = spelling.group_spellings(frame).select("word", "form", "root", "n", "n_near", "form_n").collect()
    return {tuple(r) for r in rows}, len(rows)


@pytest.mark.parametrize("block_rows", [4, 256])
def test_equals_plain_version(spark, monkeypatch, block_rows):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block_rows)
    rng = random.Random(2)
    words = [None, "", "short", "😀aaaaaaa", "😀aaaaaaab", "\U0001f601aaaaaaa", "aaaaaaa"] * 2
    # Few letters make crowded buckets and runs of equal letters; very long words differ late.
    for length in (7, 8, 9, 16, 17, 18, 40):
        words += ["".join(rng.choices("abé", k=length)) for _ in range(400)] * 2
    long = "".join(rng.choices("abcdefg", k=3000))
    words += [long, long[:2000] + long[2001:], long[:5] + "x" + long[6:]] * 2
    # A chain of ever more frequent forms.
    words += ["zzzzzza"] * 2 + ["zzzzzzab"] * 20 + ["zzzzzzabc"] * 200 + ["zzzzzzabcd"] * 2000
    expected = _plain(words)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert _grouped(spark, words) == (expected, len(expected))


def test_empty_table(spark):
    assert _grouped(spark, []) == (set(), 0)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éa-B c2d\nÿÀ"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "Éa"), (1, "b"), (1, "c"), (1, "d"), (1, "ÿÀ")]


def test_edits_at_both_ends():
    words = np.array(["abcdefg", "bcdefg", "abcdef", "abcdefx", "abcxefg"], object)
    zeros = np.zeros(5, np.int64)
    pairs = set(zip(*(side.tolist() for side in spelling.near_pairs(words, zeros, 7, zeros, zeros + 7))))
    assert pairs == {(a, b) for pair in [(0, 1), (0, 2), (0, 3), (0, 4), (2, 3)] for a, b in (pair, pair[::-1])}
