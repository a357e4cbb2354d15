"""The text preparation operators against plain definitions on small tables.

All texts, secrets and ids here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from brindle.llm.components import connected_components
from brindle.llm.decontamination import benchmark_matches
from brindle.llm.language_model import TEST, TRAIN, TUNE, score_texts
from brindle.llm.near_duplicates import near_duplicate_components
from brindle.llm.packing import CAPACITIES, pack_documents, pack_pieces, sequence_cost, token_lengths
from brindle.llm.quality import fit_additive_model, score_quality, text_features
from brindle.llm.repeated_lines import letter_signs, remove_repeated_lines, sign_distance, within_edits
from brindle.llm.repeated_passages import remove_repeated_passages
from brindle.llm.search import search_texts
from brindle.llm.secrets import BASE_RULES, find_secrets, trigram_query

SCHEMA = "doc_id long, text string, n_lines string, part int"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeñ", k=rng.randint(1, 6))) for _ in range(n)]


def _texts(seed: int = 5) -> list[tuple]:
    """Random texts with near copies, exact copies, shared passages and odd rows."""
    rng = random.Random(seed)
    base = [_words(rng, rng.randint(20, 200)) for _ in range(25)]
    shared = _words(rng, 30)
    texts = [" ".join(w) for w in base]
    for k, words in enumerate(base):
        copy = list(words)
        for _ in range(k // 4):
            copy[rng.randrange(len(copy))] = "x" + str(rng.random())
        texts.append("\n".join(" ".join(copy[i:i + 12]) for i in range(0, len(copy), 12)))
        if k % 3 == 0:
            texts.append(" ".join(words[:10] + shared + words[10:]))
    texts += ["", "  \n ", "one", "one two", "one two", "ONE two", "long " * 30_000, None]
    rng.shuffle(texts)
    return [(k, t, "clash", k % 3) for k, t in enumerate(texts)] + [(None, texts[0], "no id", 0)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = {}
    for k, text, *_ in rows[:-1]:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    least = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and least[a] > least[b]:
                    least[a], changed = least[b], True
    found = near_duplicate_components(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        k: (len(sets[k]), least[k]) for k in sets}
    assert near_duplicate_components(empty).count() == 0


def test_components_of_a_long_path(spark):
    path = [(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_repeated_passages_equal_the_definition(docs, rows, empty):
    first: dict[tuple, int] = {}
    split = {k: (t or "").split() for k, t, *_ in rows[:-1]}
    for k, w in split.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), k)
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for k, w in split.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < k for j in range(i, i + 13)}
        assert (found[k].n_words, found[k].n_removed) == (len(w), len(gone))
        assert found[k].text == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert found[None].n_removed == 0 and len(found) == len(rows)
    assert remove_repeated_passages(empty).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_bit_parallel_distance(most):
    rng = random.Random(most)
    pairs = []
    for _ in range(300):
        a = "".join(rng.choices("ab", k=rng.randint(1, 9)))
        pairs.append((a, "".join(rng.choices("ab", k=rng.randint(1, 9))) if rng.random() < 0.5 else a[1:] + "b"))
    codes = lambda k: np.array([[ord(c) for c in p[k].ljust(10, "\0")] for p in pairs], np.uint32)
    size = lambda k: np.array([len(p[k]) for p in pairs])
    assert within_edits(codes(0), size(0), codes(1), size(1), most).tolist() == [_edits(a, b) <= most for a, b in pairs]


@pytest.mark.parametrize("most", [1, 2])
def test_repeated_lines_equal_the_definition(spark, empty, most):
    rng = random.Random(9)
    lines = ["".join(rng.choices("abc ñ", k=rng.randint(8, 16))) for _ in range(30)]
    for line in lines[:20]:
        changed = list(line)
        for _ in range(rng.randint(1, 3)):
            changed[rng.randrange(len(changed))] = rng.choice(["", "z", "ab"])
        lines.append("".join(changed))
    rows = [(k, "\n".join(rng.choices(lines, k=4)), "clash", k) for k in range(40)] + [(40, None, "", 0), (41, "", "", 0)]
    places: dict[str, tuple] = {}
    for k, t, *_ in rows:
        for n, line in enumerate((t or "").split("\n")):
            places.setdefault(line, (k, n))
    near = {x for x in places if len(x) >= 8 and any(
        places[y] < places[x] and len(y) >= 8 and _edits(x, y) <= most for y in places)}
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), 8, most).collect()}
    for k, t, _, part in rows:
        kept = [x for n, x in enumerate((t or "").split("\n")) if not x.strip() or places[x] == (k, n) and x not in near]
        assert (found[k].text, found[k].part) == (None if t is None else "\n".join(kept), part)
    assert remove_repeated_lines(empty).count() == 0


def test_lines_with_a_changed_word_are_repeats(spark):
    rng = random.Random(2)
    lines = [" ".join(_words(rng, n))[:200] for n in (9, 10, 12, 14, 17, 20, 25, 30, 40, 60) for _ in range(12)]
    for line in lines[:]:
        words = line.split(" ")
        words[rng.randrange(len(words))] = rng.choice(["12", "word", "changed", "ab cd"])
        lines.append(" ".join(words))
        lines.append(line[:rng.randrange(len(line))] + "x" * rng.randint(1, 9) + line[rng.randrange(len(line)):])
    lines = [x for x in dict.fromkeys(lines) if len(x) >= 30]
    near = {k for k, x in enumerate(lines) if any(
        abs(len(x) - len(y)) <= 8 and _edits(x, y) <= min(8, max(len(x), len(y)) // 10) for y in lines[:k])}
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed} == near and len(near) > 80


def test_short_lines_go_if_equal_and_blank_ones_stay(spark):
    rows = [(1, "Menu\n\nHome\n "), (2, "Menu\n\nHomes\n \nMenu"), (3, "Home")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {1: ("Menu\n\nHome\n ", 0), 2: ("\nHomes\n ", 2), 3: ("", 1)}


def test_secrets_equal_python_matches(spark, empty):
    texts = ['x password = token: abcdefgh', 'ñ "api_key": "A1b2C3d4" secret=', "token=secret=abcdefgh", "AKIA" + "Q7" * 8,
             "AKIAAKIA" + "Z" * 13, "f" * 24 + " " + "0a" * 11, "é😀 " + "ab12" * 6 + ",PassWD:'" + "z" * 6, "", None]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), BASE_RULES).collect()
    loose = {"access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for row in found:
        for rule, spans in zip(BASE_RULES, row.found):
            group = 2 if rule.kind == "assign" else 0
            assert [(s.start, s.end) for s in spans] == [
                m.span() for m in re.finditer(loose.get(rule.kind, rule.pattern), row.text or "") if len(m[group]) >= least[rule.kind]]
    assert find_secrets(empty, BASE_RULES).count() == 0


def test_trigram_queries():
    assert trigram_query("(abc|xyz1)+q") == {frozenset({"abc"}), frozenset({"xyz", "yz1"})}
    assert trigram_query("ab[0-9]+cd") == {frozenset()}
    assert trigram_query("Api_?key") == {frozenset({"api", "pi_", "i_k", "_ke", "key"}), frozenset({"api", "pik", "ike", "key"})}


def _mixed_scores(texts: dict, counts: Counter, scale: float) -> dict:
    """Scores by the definition, with the mixture weights learned token by token."""
    tokens = {k: (t or "").lower().split() + [None] for k, t in texts.items()}
    pairs = {k: list(zip([None] + t[:-1], t)) for k, t in tokens.items()}
    kept, kept_pairs, all_pairs = Counter(), Counter(), Counter()
    for k in texts:
        if k % 3:
            all_pairs.update(pairs[k])
        if k % 3 == 2:
            kept.update(tokens[k])
            kept_pairs.update(pairs[k])
    kept_scale = kept.total() + 0.1 * (len(counts) + 1)
    seen = [(kept[v].bit_length(), kept_pairs[v, w] / kept[v], (kept[w] + 0.1) / kept_scale)
            for k in texts if k % 3 == 1 for v, w in pairs[k] if kept[v]]
    weight = Counter({bucket: 0.5 for bucket, *_ in seen})
    for _ in range(50):
        shares: dict = {}
        for bucket, pair, plain in seen:
            mixed = weight[bucket] * pair
            shares.setdefault(bucket, []).append(mixed / (mixed + (1 - weight[bucket]) * plain))
        weight = Counter({bucket: min(0.999, sum(s) / len(s)) for bucket, s in shares.items()})
    out = {}
    for k in texts:
        out[k] = 0.0
        for v, w in pairs[k]:
            mix = weight[counts[v].bit_length()] if counts[v] else 0
            out[k] += math.log10(mix * all_pairs[v, w] / max(counts[v], 1) + (1 - mix) * (counts[w] + 0.1) / scale)
    return out


def test_word_scores_and_probabilities(spark, docs, rows, empty):
    docs = docs.selectExpr("doc_id", "text", f"CASE WHEN doc_id % 3 = 1 THEN {TUNE} WHEN doc_id % 3 = 2 THEN {TRAIN} ELSE {TEST} END AS role")
    counts: Counter = Counter()
    for k, t, *_ in rows[:-1]:
        if k % 3:
            counts.update((t or "").lower().split() + [None])
    scale = counts.total() + 0.1 * (len(counts) + 1)
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    for k, t, *_ in rows[:-1]:
        tokens = (t or "").lower().split() + [None]
        assert (found[k].n_tokens, found[k].n_known) == (len(tokens), sum(x in counts for x in tokens))
        assert found[k].base_score == pytest.approx(sum(math.log10((counts.get(x, 0) + 0.1) / scale) for x in tokens))
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    expected = _mixed_scores({r[0]: r[1] for r in rows[:-1]}, counts, scale)
    assert all(found[k].score == pytest.approx(s, rel=2e-3) for k, s in expected.items())
    # One-word texts over all words, one unseen word included, and the empty text.
    starts = [(0, ""), *((k, w) for k, w in enumerate([w for w in counts if w] + ["never seen"], 1))]
    added = spark.createDataFrame([(-1 - k, w, TEST) for k, w in starts], docs.schema)
    scored = {r.doc_id: r for r in score_texts(docs.union(added)).collect()}
    assert all(scored[-1 - k].score < 0 for k, _ in starts)
    assert all(scored[r[0]].base_score == pytest.approx(found[r[0]].base_score) for r in rows[:-1])
    assert score_texts(empty.selectExpr("doc_id", "text", f"{TEST} AS role")).count() == 0
    untrained = score_texts(docs.selectExpr("doc_id", "text", f"{TEST} AS role")).collect()
    assert len(untrained) == len(rows) and all(r.score == r.n_known == r.train_tokens == 0 for r in untrained)


def test_benchmark_matches(spark, docs, rows, empty):
    words = rows[2][1].split() if rows[2][1] and len(rows[2][1].split()) > 40 else max((r[1] or "" for r in rows[:40]), key=len).split()
    item = " ".join(words[5:35])
    items = [(1, item, None), (2, "never in any of these texts at all", None), (3, item, "not there"), (4, None, None), (5, "", None)]
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string, answer string")).collect()
    runs = {tuple(item.lower().split()[k:k + 5]) for k in range(26)}
    inside = lambda t: len(runs & {tuple(t.lower().split()[k:k + 5]) for k in range(len(t.split()))}) / len(runs)
    assert {r.item_id for r in found} == {1}
    assert {r.doc_id for r in found} == {r[0] for r in rows if r[1] and inside(r[1]) >= 0.75}
    assert benchmark_matches(empty, spark.createDataFrame(items, "item_id long, text string, answer string")).count() == 0


def test_search_equals_scoring_everything(docs, rows, empty):
    queries = docs.where("doc_id < 12").selectExpr("doc_id AS query_id", "text")
    split = {k: Counter((t or "").lower().split()) for k, t, *_ in rows[:-1]}
    mean = sum(c.total() for c in split.values()) / len(split)
    holding = Counter(w for c in split.values() for w in c)
    found: dict = {}
    for r in search_texts(docs, queries, 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.doc_id, r.score))
    for q in range(12):
        scores = {}
        for k, c in split.items():
            norm = 1.2 * (0.25 + 0.75 * c.total() / mean)
            s = sum(math.log1p((len(split) - holding[w] + 0.5) / (holding[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in split[q] if w in c)
            if s > 0:
                scores[k] = s
        best = sorted(scores.values(), reverse=True)[:5]
        assert [s for *_, s in sorted(found.get(q, []))] == pytest.approx(best)
        assert all(scores[k] == pytest.approx(s) for _, k, s in found.get(q, []))
    assert search_texts(empty, queries).count() == 0


def test_search_counts_repeated_rows_once(spark):
    rows = [(1, "red green blue")] * 10 + [(2, "red green"), (3, "red"), (3, "red blue"), (4, "grey"), (5, "grey")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = search_texts(docs, spark.createDataFrame([(7, "red green blue")], "query_id long, text string"), 3).collect()
    assert sorted((r["rank"], r.doc_id) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_packing_keeps_every_token(spark):
    rng = random.Random(3)
    lengths = [(k, rng.choice([1, 7, 300, 1024, 5000, 40_000])) for k in range(300)] + [(None, 9), (5, 9), (6, None), (7, 0)]
    packed = pack_documents(spark.createDataFrame(lengths, "doc_id long, n_tokens long")).collect()
    pieces = [p for s in packed for p in s.pieces]
    assert sum(p.length for p in pieces) == sum(n or 0 for _, n in lengths)
    covered = sorted((p.start, p.length) for p in pieces if p.doc_id == lengths[0][0])
    assert covered == [(k, min(8192, lengths[0][1] - k)) for k in range(0, lengths[0][1], 8192)]
    for s in packed:
        assert s.n_tokens == sum(p.length for p in s.pieces) <= s.capacity
        assert s.capacity == min(c for c in (1024, 2048, 4096, 8192) if c >= s.n_tokens)
    assert pack_pieces([]) == []


def test_several_lengths_cost_less_than_one():
    rng = random.Random(4)
    lengths = [rng.randint(1, 3000) for _ in range(3000)]
    several, single = pack_pieces(lengths), pack_pieces(lengths, (8192,))
    assert sum(sequence_cost(c) for c, _ in several) < sum(sequence_cost(c) for c, _ in single)
    assert sum(lengths) > 0.99 * sum(c for c, _ in several)


def _plain_best_fit(lengths: list[int]) -> float:
    """Cost if the length that is cheapest when full is always opened."""
    filled: list[list[int]] = []
    for size in sorted(lengths, reverse=True):
        fitting = [s for s in filled if s[0] - s[1] >= size]
        if fitting:
            min(fitting, key=lambda s: s[0] - s[1])[1] += size
        else:
            filled.append([min((c for c in CAPACITIES if c >= size), key=lambda c: sequence_cost(c) / c), size])
    return sum(sequence_cost(min(c for c in CAPACITIES if c >= used)) for _, used in filled)


def test_longer_sequences_are_opened_where_they_fill_better():
    rng = random.Random(5)
    cases = [[600] * 300, [700] * 50 + [300] * 20, [rng.choice([550, 900, 1300]) for _ in range(400)],
             [rng.randint(1, 8192) for _ in range(400)], [5000, 3000], [1500]]
    costs = [(sum(sequence_cost(c) for c, _ in pack_pieces(x)), _plain_best_fit(x)) for x in cases]
    assert all(cost <= plain for cost, plain in costs) and costs[0][0] < 0.7 * costs[0][1]
    # Three pieces fill a sequence of 2,048; the last one alone is cut down to 1,024.
    assert sorted(c for c, _ in pack_pieces([600] * 4)) == [1024, 2048]


def test_quality_model_learns_and_scores_odd_texts(docs, rows, empty):
    import pyarrow as pa

    rng = random.Random(1)
    good = [" ".join(_words(rng, 60)) for _ in range(200)]
    bad = [" ".join(w.upper() + "!!" for w in _words(rng, 60)) for _ in range(200)]
    features = text_features(pa.array(good + bad))
    labels = np.repeat([1.0, 0.0], 200)
    held = np.arange(400) % 4 == 0
    model = fit_additive_model(features[~held], labels[~held], turns=20, pair_turns=5)
    assert ((model.predict(features[held]) >= 0.3) == labels[held]).mean() > 0.95
    found = score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert score_quality(empty, model).count() == 0


def test_token_counts_equal_the_tokenizer(spark, tmp_path, monkeypatch):
    import os

    import sentencepiece

    from brindle.llm import token_counts
    from brindle.llm.token_counts import TokenCounter, read_pieces

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    data = open(path, "rb").read()
    # The same file with its model type (field 3 of the trainer settings) set to unigram.
    at = data.rindex(b"\x18\x02", 0, len(data))
    (tmp_path / "unigram.model").write_bytes(data[:at] + b"\x18\x01" + data[at + 2:])
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    counter = TokenCounter(read_pieces(path))
    rng = random.Random(2)
    texts = ["", " ", "a  b", "Hello world!", "ñandú 😀\nnew  line", *(" ".join(_words(rng, 30)) for _ in range(50))]
    expected = [len(tokenizer.encode(t)) for t in texts]
    assert counter.count_all(texts) == expected
    monkeypatch.setattr(token_counts, "SLICE_CHARS", 50)
    monkeypatch.setattr(token_counts, "CACHED_CHUNKS", 9)
    assert TokenCounter(read_pieces(path)).count_all([*texts, None]) == [*expected, 0]
    rows = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, path).collect()}
    assert counted == {**dict(enumerate(expected)), None: 0}
    lengths = {r.doc_id: r.n_tokens for r in token_lengths(rows, path).collect()}
    assert lengths == {**{k: n + 1 for k, n in enumerate(expected)}, None: 0}
    assert pack_documents(token_lengths(rows.limit(0), path)).count() == 0


def test_letter_signs_never_tell_near_lines_apart():
    def sign(line: str) -> np.ndarray:
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        return letter_signs(codes, np.array([0]), np.array([len(codes)]))

    draw = random.Random(5)
    for _ in range(300):
        line = [draw.choice("abcdefgh ijklmnopé") for _ in range(draw.randint(1, 200))]
        other, edits = list(line), draw.randint(0, 8)
        for _ in range(edits):
            at = draw.randrange(len(other) + 1)
            other[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "b"])
        assert sign_distance(sign("".join(line)), sign("".join(other)))[0] <= 2 * edits
    # Sixteen letters of each of two kinds are as many as none, modulo 16.
    assert sign_distance(sign("a" * 16 + "b" * 3), sign("c" * 2))[0] == 5
