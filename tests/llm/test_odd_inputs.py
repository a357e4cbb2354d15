"""Cases that text preparation must not stumble over.  All texts and keys are
made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from brindle.llm.decontamination import benchmark_matches
from brindle.llm.quality import learn_quality, score_quality
from brindle.llm.repeated_lines import remove_repeated_lines
from brindle.llm.secrets import BASE_RULES, document_secrets, find_secrets

CLASHES = {"_id": "mine", "_tag": 1, "_gone": 2, "_own_tag": 3, "kinds": "mine"}


def test_columns_with_the_names_of_helpers_stay(spark):
    rows = spark.createDataFrame([(1, "token=abcdefgh\nsame"), (2, "same"), (2, "same"), (None, None)], "doc_id long, text string")
    docs = rows.withColumns({name: F.lit(value) for name, value in CLASHES.items()})
    found = find_secrets(docs, BASE_RULES)
    assert found.columns == [*docs.columns, "found"] and found.where("_id = 'mine' AND kinds = 'mine'").count() == 4
    assert [len(r.found[0]) for r in found.where("doc_id = 1").collect()] == [1]
    left = remove_repeated_lines(docs)
    assert left.columns == [*docs.columns, "n_lines", "n_removed"]
    assert sorted((r.doc_id or 0, r._id, r._gone, r.n_removed) for r in left.collect()) == [
        (0, "mine", 2, 0), (1, "mine", 2, 0), (2, "mine", 2, 1), (2, "mine", 2, 1)]


def test_an_item_is_found_without_its_rarest_word(spark):
    text = "one two three four five six seven eight nine"
    items = [(1, text + " rareword"), (2, "one two three four and more"), (3, "nine eight seven one two"), (4, "three four five six"),
             (5, "eight nine one six")]
    docs = spark.createDataFrame([(7, f"start {text} end"), (8, "one two three")], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7, 1), (7, 4)}


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0), (2, 1), (None, 1)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()] == [0.5, 0.5]


def test_digest_of_the_secrets_of_a_document(spark, scratch):
    rows = [(1, "x token=abcdefgh " + "0a" * 12), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_secrets(spark, scratch).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[1].spans) == (1, 0, 1, "assign:2:16,hex:17:41")
    assert found[1].base_sha256 == hashlib.sha256(b"assign:2:16,hex:17:41").hexdigest()
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
