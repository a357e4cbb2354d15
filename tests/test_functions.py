"""Column expressions: tokenizers, hashes, Bloom rate and vector maths."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from brindle.functions.hashing import (bloom_false_positive_rate, bloom_false_positive_rate_value,
                                       length_bucket, letter_sum_bucket, unit_hash)
from brindle.functions.text import bag_of_words, normalized_category, occurrences, words


def test_words_split_on_unicode_white_space_and_keep_case(spark):
    df = spark.createDataFrame([(" A  b\tC  ",), ("",), ("  ",), ("x y　z example!",),
                                (None,)], "t string")
    got = [r[0] for r in df.select(words(F.col("t"))).collect()]
    assert got == [["A", "b", "C"], [], [], ["x", "y", "z", "example!"], None]


def test_occurrences_count_each_term_of_an_array(spark):
    df = spark.createDataFrame([(["b", "", "a", "b", "b"],), ([],), (["x"],), (None,)], "t array<string>")
    got = [r[0] and [tuple(x) for x in r[0]] for r in df.select(occurrences("t")).collect()]
    assert got == [[("", 1), ("a", 1), ("b", 3)], [], [("x", 1)], None]


def test_bag_of_words_matches_the_ml_tokenizer(spark):
    texts = [" A  b\tC  ", "", "  ", "One two", "\ttab lead", "a b c", "trailing \t",
             "MiXeD Case\nline", "ÉtÉ cafÉ"]
    df = spark.createDataFrame([(t,) for t in texts], "descript string")
    ours = [r[0] for r in df.select(bag_of_words("descript")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="descript", outputCol="t").transform(df)
              .select("t").collect()]
    assert ours == theirs
    assert ours[0] == ["", "a", "", "b", "c"]
    assert ours[1] == [""]
    assert ours[2] == []


def test_bag_of_words_treats_null_as_empty(spark):
    df = spark.createDataFrame([(None,)], "descript string")
    assert df.select(bag_of_words("descript")).first()[0] == [""]


def test_normalized_category(spark):
    df = spark.createDataFrame([("food ",), (" PAS",), ("Misc\t",), (None,)], "category string")
    assert [r[0] for r in df.select(normalized_category("category")).collect()] == \
        ["FOOD", "PAS", "MISC", None]


def test_bucket_hashes_of_example_words(spark):
    df = spark.createDataFrame([("spark",), ("map",), ("reduce",)], "w string")
    got = df.select(letter_sum_bucket(F.col("w"), 8), length_bucket(F.col("w"), 8)).collect()
    assert [tuple(r) for r in got] == [(4, 5), (3, 3), (2, 6)]


def test_bloom_rate_check_value(spark):
    assert bloom_false_positive_rate_value(8, 5, 2) == pytest.approx(0.920137, abs=1e-6)
    df = spark.createDataFrame([(8,)], "n long")
    assert df.select(bloom_false_positive_rate(F.col("n"), 5, 2)).first()[0] == \
        pytest.approx(0.920137, abs=1e-6)


def test_unit_hash_is_uniform_and_repeatable(spark):
    df = spark.range(0, 20000)
    u = df.select(unit_hash(7, "id").alias("u"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert stats[2] == pytest.approx(0.5, abs=0.01)
    again = df.repartition(3).select("id", unit_hash(7, "id").alias("u"))
    assert sorted(u.collect()) == sorted(again.select("u").collect())


def test_only_ascii_space_ends_a_bag_of_words(spark):
    from brindle.functions.text import bag_of_words

    row = spark.createDataFrame([("a  \x85",)], "t string").select(bag_of_words("t").alias("w")).first()
    assert row.w == ["a", "", "\x85"]
