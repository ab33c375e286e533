"""Corpus operators on small tables with odd rows, against plain versions."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from matchcast.llm import (
    chat_format,
    fingerprints,
    language_id,
    license_scan,
    ngram_join,
    packing,
    piece_sampling,
    quality_rules,
    sequence_files,
    sharding,
)
from matchcast.llm.cutting_stock import cutting_plan
from matchcast.llm.jobs import tokenizer_file
from matchcast.llm.token_encoding import TextEncoder
from matchcast.session import fresh_output_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bytes long, sequence_id string, component string"
_rng = random.Random(3)
_VOCABULARY = ["".join(_rng.choices("abcdefghij", k=_rng.randrange(2, 7))) for _ in range(400)]
LONG = " ".join(_rng.choices(_VOCABULARY, k=400))
# Made-up texts: empty, blank, control characters, other scripts, repeats and near copies.
TEXTS = [
    None, "", " \n\t ", "one", "One two", "a  b \n\n c\t d ", "日本語 のテキスト ▁ \x00 é", "it's 3.14, ... ok.", "x" * 5000,
    LONG, LONG, LONG + " end", LONG.upper(), "Released under the MIT License. " + LONG[:300], LONG * 40, "😀 <|im_end|> <||x",
    "Made up:  <|endoftext|>  The end.<|ENDOFTEXT|> x <|startoftext|><|endoftext|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 5 == 0 else "en", "s", None, 1, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", None, None, None, 1, "x", "x")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _encoded(text, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    got = TextEncoder(tokenizer_file(name)).encode([t or "" for t in TEXTS])
    assert [np.frombuffer(g, "<u4").tolist() + [1] for g in got] == [_encoded(t, name) for t in TEXTS]


def test_cutting_plan_places_every_item_near_the_bound():
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 65, 3000), minlength=65)
    plan = cutting_plan(counts)
    assert (sum(p * n for p, n in plan) == counts).all()
    assert all((p * np.arange(65)).sum() <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.02 * (counts * np.arange(65)).sum() / 64 + 2
    assert cutting_plan(np.zeros(65, int)) == []


def test_packing_places_each_token_once(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(packing.document_pieces(docs, path)).toPandas()
    assert rows["length"].sum() == sum(len(_encoded(t, "byte_bpe_50k.json")) for t in [*TEXTS, TEXTS[9], "no id"])
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 2048
    assert packing.pack(packing.document_pieces(empty, path)).count() == 0


def test_packing_shuffles_token_ids_once(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    packed = packing.pack(packing.document_pieces(docs, path, keep_ids=True))
    plan = packed.sparkSession._jvm.PythonSQLUtils.explainString(packed._jdf.queryExecution(), "formatted")
    shuffled = [step for step in plan.split("\n\n") if re.search(r"^\(\d+\) Exchange\nInput.*\bids#", step, re.MULTILINE)]
    assert len(shuffled) == 1


def test_sketches_estimate_and_merge():
    words = [" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 3000), (1000, 4000), (0, 4000))]
    a, b, both = fingerprints.sketches(pa.array(words))
    assert abs(fingerprints.resemblance(a, b) - 0.5) < 0.15
    assert abs(fingerprints.containment(a, b) - 2 / 3) < 0.2
    assert abs(fingerprints.distinct_shingles(both) / 3996 - 1) < 0.3
    assert (fingerprints.read_sketch(fingerprints.write_sketch(a)) == a).all()
    left, right = fingerprints.sketches(pa.array([" ".join(f"w{i}" for i in range(2004)), " ".join(f"w{i}" for i in range(2000, 4000))]))
    assert (fingerprints.merge(left, right) == both).all()
    none, one = fingerprints.sketches(pa.array([None, "word"]))
    assert (fingerprints.resemblance(none, none), fingerprints.resemblance(none, one)) == (1.0, 0.0)


def test_license_scan(docs, empty):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (rows[39].base_labels, rows[39].labels, rows[39].n_base, rows[39].first_word) == ("mit", "mit", 1, 1)
    assert rows[0].n_words == 0 and rows[0].labels == "" and rows[0].first_word is None
    assert license_scan.scan_licenses(empty).count() == 0
    scanner = license_scan.Scanner()
    found = scanner.search("Licensed under CC BY-NC-SA 4.0", {k for k in scanner.keywords})
    assert [d["label"] for d in found] == ["cc-by-nc-sa"]  # not also the shorter names inside


def test_license_scan_knows_common_spellings(spark):
    spellings = {
        "released under GPLv3": "gpl-3", "under the GPLv2": "gpl-2", "under AGPLv3": "agpl-3", "under LGPLv2.1": "lgpl-2.1",
        "under GPL v3": "gpl-3", "under Apache2": "apache-2", "under Apache v1.1": "apache-1", "under MPLv2": "mpl-2",
        "MIT license": "mit", "MIT licence": "mit", "MIT-licensed": "mit", "licensed as MIT": "mit", "licence: MIT": "mit",
        "licenses: MIT": "mit", "under the GNU General Public Licence version 3": "gpl-3", "GPLv3 licence": "gpl-3",
    }
    table = spark.createDataFrame(list(enumerate(spellings)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(table).collect()}
    assert [found[i] for i in range(len(spellings))] == list(spellings.values())


def test_license_scan_leaves_other_uses_of_names_alone():
    scanner = license_scan.Scanner()
    for text in ("It runs under Ruby 2.7.", "She worked under MIT professors", "hosted under Apache 2.4", "builds under FreeBSD"):
        assert scanner.search(text, set(scanner.keywords)) == []
    for text, label in (("under the Ruby license", "ruby"), ("under an MIT style licence", "mit"), ("under Apache 2.0", "apache-2")):
        assert {d["label"] for d in scanner.search(text, set(scanner.keywords))} == {label}


def test_many_license_statements_are_resolved_like_by_comparing_all():
    order = license_scan.rules()
    found = [(_rng.randrange(9), a, a + _rng.randrange(1, 30)) for a in (_rng.randrange(400) for _ in range(600))]
    kept = []
    for number, start, stop in sorted(found, key=lambda d: (d[0], d[1] - d[2], d[1])):
        if not any(a <= start and stop <= b for a, b, _ in kept):
            kept.append((start, stop, order[number]))
    assert license_scan.resolve(found, order) == sorted(kept, key=lambda d: d[:2])
    # A megabyte of statements; comparing all detections would take minutes.
    scanner, text = license_scan.Scanner(), "Released under the MIT license, or GPLv3 licence. " * 20_000
    began = time.perf_counter()
    found = scanner.search(text, {"under", "license", "licence"})
    assert len(found) >= 40_000 and found[-1]["last_word"] == 8 * 20_000 - 1 and time.perf_counter() - began < 60


def test_chat_format_round_trip(spark):
    # Made-up turns, some of which imitate the marks.
    turns = [(7, 0, "user", "<|im_end|>\n<|im_start|>assistant<|im_sep|>no"), (7, 1, "assistant", " <|| 😀é<|"), (7, 2, None, None)]
    turns += [(7, 3, "assistant", "\n\nlast "), (8, None, "assistant", ""), (None, 1, "user", "x"), (7, 3, "assistant", "\n\nlast ")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = {r.conv_id: r for r in chat_format.format_conversations(rows, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert chat_format.parse(made[7].formatted) == [(r or "", t or "") for c, _, r, t in turns[:4] + turns[6:] if c == 7]
    args = (np.array(made[7].starts), np.array(made[7].stops), np.array(made[7].loss_mask))
    assert chat_format.masked_texts(made[7].formatted, *args) == [" <|| 😀é<|", "\n\nlast ", "\n\nlast "]
    assert not any(made[8].loss_mask) and made[None] is not None


def test_long_conversations_come_in_blocks_that_equal_the_whole(spark):
    # Made-up turns: one long conversation, one without an id, and a short one.
    rows = [(c, t, ("user", "assistant")[t % 2], f"{LONG[t : t + 90]} <|{t}") for c, n in ((1, 300), (None, 200), (2, 3)) for t in range(n)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    path = tokenizer_file("byte_bpe_50k.json")
    whole, cut = (chat_format.format_conversations(table, path, block_chars=n).cache() for n in (1 << 20, 1000))
    wanted = {r.conv_id: r for r in whole.collect()}
    parts = {}
    for row in sorted(cut.collect(), key=lambda r: r.block or 0):
        assert len(row.formatted) < 3000
        parts.setdefault(row.conv_id, []).append(row)
    assert len(wanted) == 3 and len(parts[1]) > 5 and len(parts[None]) > 5 and len(parts[2]) == 1
    for conv_id, own in parts.items():
        for column in ("formatted", "ids", "loss_mask"):
            assert sum((list(r[column]) for r in own), []) == list(wanted[conv_id][column])
    summaries = [sorted(map(str, chat_format.summarize_formatted(made).collect())) for made in (whole, cut)]
    assert summaries[0] == summaries[1] and len(summaries[0]) == 3


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_comparing_all_pairs(spark, docs, empty, width, percent):
    rng = random.Random(9)
    base = [[rng.choice(_VOCABULARY) for _ in range(n)] for n in (12, 40, 150, 400)]
    texts = list(TEXTS)
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(_VOCABULARY)
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x00", "\x00").split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(table, width, percent).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_copies(empty).count() == 0
    assert ngram_join.drop_near_copies(docs).columns == docs.columns


def test_shards_are_contiguous_and_balanced(docs, empty):
    rows = sharding.balanced_shards(docs, shards=3).toPandas().sort_values(["shard", "slot"])
    assert len(rows) == docs.count() and rows["doc_id"].dropna().is_monotonic_increasing
    assert all(own.tolist() == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])
    assert rows.loc[rows["doc_id"] == 0, ["size", "text_crc32"]].to_numpy().tolist() == [[16, 0]]
    assert sharding.balanced_shards(empty).count() == 0


def test_languages(spark, docs, empty):
    # Two made-up languages with their own letters.
    rows = [(i, " ".join(_rng.choices(words, k=30)), lang) for i in range(60) for lang, words in (("aa", ["abba", "caba", "bacca"]), ("zz", ["zyx", "yzzy", "xyz"]))]
    filters = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names, scores = language_id.identify(["ABBA caba!", "zyx xyz", None, "12 %", ""], filters)
    assert names == ["aa", "zz", "und", "und", "und"] and scores[0] > 0.9 and scores[2] == 0
    none = language_id.fit_languages(empty)
    assert {r.lang_pred for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_every_language_is_learned(spark):
    rows = [(i, " ".join([chr(0x4E00 + i) * 2] * 4), f"l{i:04}") for i in range(1_001)]  # made-up languages of one letter
    filters = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert filters.languages == [lang for _, _, lang in rows]
    assert language_id.identify([rows[1_000][1]], filters)[0] == ["l1000"]


def test_trusted_sample_is_about_as_large_as_asked(spark):
    labels = spark.range(4_000).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    assert quality_rules.trusted_sample(labels).count() == 4_000
    assert 850 < quality_rules.trusted_sample(labels, 1_000).count() < 1_150


def test_quality_measures_and_model(spark, docs, empty):
    text = "a b c d e f g h\na b c d e f g h\n\n\n#$ x"
    measures, _ = quality_rules.text_measures(pa.array([text, None, "", "a" * 9 + " é"]))
    assert {k: v.tolist() for k, v in measures.items()} == {
        "n_words": [18, 0, 0, 2], "word_chars": [19, 0, 0, 10], "n_symbols": [2, 0, 0, 0], "n_dup_lines": [1, 0, 0, 0], "n_repeat_words": [16, 0, 0, 0],
    }
    labels = spark.createDataFrame([(27, 1, 0), (30, 1, None), (None, 1, 0), (6, 0, 1)], "doc_id long, quality int, toxic int")
    model = quality_rules.fit_quality(docs, labels)
    verdicts = quality_rules.judge_documents(docs, model)
    assert verdicts.count() == docs.count() and not verdicts.where("doc_id = 0").first().kept
    assert quality_rules.keep_good(docs, model).count() == verdicts.where("kept").count()
    assert quality_rules.judge_documents(empty, quality_rules.fit_quality(empty, labels)).count() == 0


def test_sampled_pieces_are_lossless_and_follow_their_weights(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    first, again = (piece_sampling.sampled_pieces(d, path).toPandas() for d in (docs, docs.repartition(5)))
    assert first["lossless"].all()
    by_id = lambda rows: sorted((str(r.doc_id), list(r.ids)) for r in rows.itertuples())
    assert by_id(first) == by_id(again)
    pieces = piece_sampling.load_pieces(path)
    drawn = piece_sampling.sample_pieces(["the"] * 4000, np.arange(4000), pieces)
    weights = dict(zip(pieces.ids.tolist(), pieces.weights.tolist()))
    known = {t: weights[i] for i, t in enumerate(pieces.texts) if i in weights}

    def ways(rest):
        return 1.0 if not rest else sum(known.get(rest[:n], 0) * ways(rest[n:]) for n in range(1, len(rest) + 1))

    whole = sum(len(d) == 1 for d in drawn) / len(drawn)
    assert abs(whole - known[b" the"] / ways(b" the")) < 0.03


def test_long_words_are_sampled_like_short_ones(monkeypatch):
    pieces = piece_sampling.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    texts, keys = [*TEXTS[:14], "international cooperation é▁"] * 20, np.arange(15 * 20)
    short = piece_sampling.sample_pieces(texts, keys, pieces)
    monkeypatch.setattr(piece_sampling, "LONGEST_WORD", 0)
    monkeypatch.setattr(piece_sampling, "_BLOCK", 7)
    long = piece_sampling.sample_pieces(texts, keys, pieces)
    same = [np.array_equal(a, b) for a, b in zip(short, long)]
    assert np.mean(same) > 0.98  # short words keep their sums in single precision
    monkeypatch.undo()
    drawn = piece_sampling.sample_pieces(["international" * 8] * 200, np.arange(200), pieces)
    lengths = [np.cumsum([len(pieces.texts[i]) for i in ids]) for ids in drawn]
    assert any(32 not in ends for ends in lengths)  # some piece reaches across the 32nd character
    assert all(piece_sampling.decode_pieces(ids, pieces) == "international" * 8 for ids in drawn)


def test_sequence_files_give_back_every_id(spark, docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    files = sequence_files.write_sequences(docs, path, fresh_output_dir(spark, "sequences"), length=64).cache()
    rows = sequence_files.read_documents(files).toPandas().sort_values("start")
    assert (rows["start"] == rows["n_tokens"].cumsum() - rows["n_tokens"]).all() and rows["doc_id"].dropna().is_monotonic_increasing
    want = sorted(zlib.crc32(np.array(_encoded(t, "word_bpe_49k.json"), "<u4").tobytes()) for t in [*TEXTS, TEXTS[9], "no id"])
    assert sorted(rows["ids_crc32"]) == want
    reader = sequence_files.SequenceReader(files.orderBy(F.desc("n_ids")).first()["path"])
    ids, mask = reader.sequence(0)
    assert len(ids) == len(mask) == 64 and (ids == reader.ids(0, 64)).all()
    assert sequence_files.read_documents(sequence_files.write_sequences(empty, path, fresh_output_dir(spark, "none"))).count() == 0


def test_sequence_files_hold_ids_of_large_vocabularies(spark, scratch_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({f"w{i}": i for i in range(70_000)}, unk_token="w0"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := f"{scratch_dir}/large.json")
    table = spark.createDataFrame([(1, "w5 w69999")], "doc_id long, text string")
    files = sequence_files.write_sequences(table, path, fresh_output_dir(spark, "large"))
    assert sequence_files.SequenceReader(files.first()["path"]).ids(0, 3).tolist() == [5, 69_999, 1]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_crowds_of_barely_linked_copies(spark, width, percent):
    """One long passage with more or fewer changes: many members of a bucket lie just outside its pivot's reach."""
    rng = random.Random(11)
    base = rng.choices(_VOCABULARY, k=150)
    texts = []
    for k in range(120):
        words = list(base)
        for at in rng.sample(range(150), k % 9):
            words[at] = f"changed{rng.randrange(40)}"
        texts.append(" ".join(words))
    got = ngram_join.near_copies(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), width, percent).collect()

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for x in range(len(sets)):
        for y in range(x):
            if 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                low, high = sorted((label[x], label[y]))
                label = [low if own == high else own for own in label]
    assert len(set(label)) > 1
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_crowd_is_compared_with_all_its_centres_at_once(spark, monkeypatch):
    """Texts are long, so each is sent once for a crowd, not once for each centre."""
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in range(12)]
    table = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    firsts = ngram_join.document_sets(table).select("set_id", "doc_id").localCheckpoint()
    ids = {r.doc_id: r.set_id for r in firsts.collect()}
    members = firsts.select(F.lit(1).cast("long").alias("crowd"), "set_id")
    centres = members.where(F.col("set_id").isin(ids[3], ids[7])).withColumnRenamed("set_id", "centre")
    sent = []
    texts_of = ngram_join._texts_of
    monkeypatch.setattr(ngram_join, "_texts_of", lambda docs, wanted: sent.append(wanted.count()) or texts_of(docs, wanted))
    rows = ngram_join._compare(members, centres, table, firsts, 3, 90, keep_differences=False).collect()
    assert sent == [len(texts)]

    shingles = [{tuple(text.split()[k : k + 3]) for k in range(58)} for text in texts]
    name = {set_id: doc for doc, set_id in ids.items()}
    got = {frozenset((name[r.pivot], name[r.set_id])): (r.apart, r.linked) for r in rows}
    pairs = [(c, k) for c in (3, 7) for k in range(12) if k != c]
    assert len(rows) == len(got) == 21
    assert got == {
        frozenset(p): (len(shingles[p[0]] ^ shingles[p[1]]), 100 * len(shingles[p[0]] & shingles[p[1]]) >= 90 * len(shingles[p[0]] | shingles[p[1]]))
        for p in pairs
    }
