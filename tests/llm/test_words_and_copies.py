"""Exact copies, spelling variants and sampling against plain definitions.

All texts and misspelt words here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brindle.llm import spelling, words
from brindle.llm.corpus import saved
from brindle.llm.exact_copies import add_to_summary, document_copies, frequent_values, label_copies, remove_copies
from brindle.llm.spelling import document_spelling_variants, last_forms, near_words, spelling_variants, trie_paths
from brindle.llm.target_sampling import (bit_planes, crc32_words, documents_like_benchmark, draw_like_target, gain_sums)

SCHEMA = "doc_id long, text string, digest string, size int, kept string"


def _copies(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["hot"] * 300 + ["warm "] * 40 + [f"text {rng.randrange(80)}" for _ in range(200)] + ["", None, "x" * 200_000, "HOT"]
    rng.shuffle(texts)
    rows = [(k, t, "clash", k % 3, "clash") for k, t in enumerate(texts)]
    return rows + [rows[5]] * 3 + [(None, "hot", "", 0, ""), (None, "only here", "", 0, ""), (None, "only here", "", 1, "")]


@pytest.mark.parametrize("share", [3, 20, 10_000])
def test_exact_copies_equal_the_definition(spark, share):
    rows = _copies(share)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids: dict[str, list] = {}
    for k, t, *_ in rows:
        ids.setdefault(t or "", []).append(-1 if k is None else k)
    found = label_copies(docs, share=share).collect()
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in ids}
    assert Counter((r.doc_id, digest[r.text_sha256]) for r in found) == Counter((k, t or "") for k, t, *_ in rows)
    for r in found:
        group = ids[digest[r.text_sha256]]
        assert (-1 if r.keep_id is None else r.keep_id, r.group_size) == (max(group), len(group))
        assert r.doc_id == r.keep_id or not r.kept
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(list(digest))
    left = remove_copies(docs, share=share)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in left.collect()) == Counter(
        (None if max(g) < 0 else max(g), t) for t, g in ids.items())


def test_copies_after_normalising_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, "a  B"), (3, "ab")], "doc_id long, text string")
    plain = lambda text: F.lower(F.regexp_replace(text, " +", " "))
    assert sorted(r.doc_id for r in remove_copies(docs, plain).collect()) == [2, 3]
    assert label_copies(docs.limit(0)).count() == remove_copies(docs.limit(0)).count() == 0


def test_summaries_miss_no_frequent_value(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([np.repeat(7, 400), np.repeat(-3, 150), rng.integers(100, 2000, 3000)])
    rng.shuffle(values)
    keys = counts = np.empty(0, np.int64)
    for part in np.array_split(values, 40):
        keys, counts = add_to_summary(keys, counts, part, 30)
    found, true = dict(zip(keys.tolist(), counts.tolist())), Counter(values.tolist())
    assert len(found) <= 30 and all(true[k] - len(values) / 30 <= n <= true[k] for k, n in found.items())
    assert {k for k, n in true.items() if n > len(values) / 30} <= set(found)
    rows = spark.createDataFrame([(int(v),) for v in values], "v long").repartition(6)
    often = {r.v for r in frequent_values(rows, "v", 25).collect()}
    assert {7, -3} <= often and len(often) <= 50


def _near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def _spelling_rows(seed: int) -> tuple[list[tuple], Counter]:
    rng = random.Random(seed)
    counts: Counter = Counter()
    for _ in range(120):
        word = "".join(rng.choices("aabcé", k=rng.randint(5, 9)))
        counts[word] += rng.choice([1, 3, 5, 6, 30, 200])
        at = rng.randrange(len(word))
        counts[word[:at] + rng.choice(["", "a", "é" + word[at]]) + word[at + 1:]] += rng.choice([5, 7, 40])
    counts["z" * 3000] = counts["z" * 2999] = 6
    counts |= {"cccccbc": 150, "cccccbcb": 30, "cccccbcbb": 6}
    words = [w.capitalize() if w[0] in "abc" and rng.random() < 0.3 else w for w in counts.elements()]
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", "\n"]).join(words[k:k + 100]) for k in range(0, len(words), 100)]
    return [(k, t, "clash", k, "") for k, t in enumerate(texts + ["", None])], counts


@pytest.mark.parametrize("part_words", [7, 200_000])
def test_spelling_variants_equal_comparing_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rows, counts = _spelling_rows(part_words)
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int, path string").repartition(3)
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if v != w and _near(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling_variants(docs).collect()
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == {
        (w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}
    assert len(found) == len(n) and any(root(w) != f for w, f in form.items() if f)


def test_words_without_neighbours_and_empty_tables(spark):
    lone = spark.createDataFrame([("abcdef", 5), ("uvwxyz", 9)], "word string, n long")
    assert near_words(lone).count() == near_words(lone.limit(0)).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    chain = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(9)], "word string, form string")
    assert {r.root for r in last_forms(chain, 9).collect()} == {"w9"}


@pytest.mark.parametrize("backward", [False, True])
def test_trie_nodes_stand_for_beginnings(spark, monkeypatch, backward):
    monkeypatch.setattr(spelling, "PART_WORDS", 5)
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(150)})
    node: dict[str, int] = {}
    for row in trie_paths(spark.createDataFrame([(w,) for w in words], "word string"), backward).collect():
        word = row.word[::-1] if backward else row.word
        assert len(row.path) == len(word) + 1
        for k, number in enumerate(row.path):
            assert node.setdefault(word[:k], number) == number
    assert len(set(node.values())) == len(node) and node[""] == 0


def test_hashes_of_many_words_and_sums_by_bit_planes():
    rng = random.Random(8)
    words = [bytes(rng.randrange(256) for _ in range(rng.choice([1, 2, 9, 64, 65, 300]))) for _ in range(200)]
    ends = np.cumsum([len(w) for w in words])
    before = np.array([rng.randrange(2**32) for _ in words], np.uint32)
    found = crc32_words(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends, before)
    assert found.tolist() == [zlib.crc32(w, int(b)) for w, b in zip(words, before)]
    draw = np.random.default_rng(2)
    counts, gains = draw.integers(0, 300, (5, 130)), draw.integers(-5000, 4000, 130)
    assert gain_sums(counts, bit_planes(gains[None, :], 14)).tolist() == (counts @ gains).tolist()


def _features(text: str | None) -> list[str]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_draws_equal_the_definition(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcÑé7-", k=rng.randint(1, 5))) for _ in range(rng.choice([3, 25, 60]))) for _ in range(80)]
    texts += ["", None, " - ", "word " * 60_000, "Y" * 500 + " " + "é" * 400]
    rows = [(k, t, "clash", 1, "") for k, t in enumerate(texts)]
    target = [(None, texts[1]), (2, "abc c7 " * 30), (3, None)]
    size = 97
    bucket = lambda f: zlib.crc32(f.encode()) % size
    source = Counter(bucket(f) for _, t, *_ in rows for f in _features(t))
    wanted = Counter(bucket(f) for _, t in target for f in _features(t))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + size) / ((source[b] + 1) * (wanted.total() + size))))
            for b in range(size)]
    expected = {}
    for k, t, *_ in rows:
        held = _features(t)
        weight = sum(gain[bucket(f)] for f in held) // len(held) if held else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((k for k in expected if expected[k][0] >= 39), key=lambda k: (-expected[k][2], k))
    for place, k in enumerate(eligible[:len(eligible) * 25 // 100]):
        expected[k][3] = place + 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string, n_words int, score string").repartition(4)
    found = draw_like_target(docs, spark.createDataFrame(target, "item_id int, text string"), buckets=size).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    repeated = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    ranks = [r["rank"] for r in draw_like_target(repeated, docs.select("text")).collect() if r["rank"]]
    assert sorted(ranks) == list(range(1, 3 * len(eligible) // 4 + 1))
    assert draw_like_target(docs.limit(0), docs.limit(0)).count() == 0


def test_queries_over_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    copies = document_copies(spark, folder).collect()
    assert {r.doc_id: r.text_sha256 for r in copies} == {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs}
    assert sum(r.kept for r in copies) == len({r.text for r in docs})
    drawn = documents_like_benchmark(spark, folder).collect()
    assert {r.doc_id: r.n_features for r in drawn} == {r.doc_id: len(_features(r.text)) for r in docs}
    words = {r.word: r.n for r in document_spelling_variants(spark, folder).collect()}
    runs = Counter(w for r in docs for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    assert words == {w: n for w, n in runs.items() if n >= 5 and len(w) >= 6}


def test_rows_of_megabytes_are_saved_in_small_files(spark):
    kept = saved(spark.range(10).coalesce(1), "words_and_copies", rows_per_file=4)
    assert len(kept.inputFiles()) == 3 and kept.count() == 10


def test_hashing_a_long_text_takes_little_memory():
    # One word is longer than a piece, so pieces end at different places.
    data = np.frombuffer(b"some Words and more " * 200_000 + b"x" * 300_000 + b" some Words", dtype=np.uint8)
    starts, ends, _ = words.word_spans(data, np.array([0, len(data)]))
    tracemalloc.start()
    hashes = words.hash_words(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(data)
    assert (hashes[:800_000].reshape(-1, 4) == hashes[:4]).all() and (hashes[-2:] == hashes[:2]).all()
    assert len(set(hashes.tolist())) == 5
