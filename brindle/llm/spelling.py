"""Group spelling variants of the words of a corpus.

All frequent words form a trie, and their reversals another; the nodes of both
are numbered.  A way to cut a word in two is then a pair of integers: the node
of what comes before and the reversed node of what comes after.  Leaving out one
letter at the cut gives another pair.  Words that share such pairs differ by one
letter, and words that don't are never compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table, saved

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
FACTOR = 5               # a word's form is at least so many times as frequent
BUFFER_WORDS = 500_000   # distinct words that a task counts before it passes them on
PART_WORDS = 200_000     # words whose nodes are numbered by one task


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the runs of letters in the column ``text`` that have at least
    ``min_letters`` letters and occur ``min_count`` times.  Only A-Z are turned
    into lower case.  A null text has no words."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def rows(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                          ["word", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Bytes have lower case for ASCII letters only.
                words.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(words) > BUFFER_WORDS:
                    yield rows(words)
                    words = Counter()
        yield rows(words)

    return (docs.select("text").mapInArrow(tally, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _common(a: str, b: str) -> int:
    """The number of letters with which both words begin."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def trie_paths(words: DataFrame, backward: bool = False) -> DataFrame:
    """(word, path) for distinct words: the numbers of the trie nodes on the way
    from the root (0) to the word's end, of the trie of reversed words if
    ``backward``.

    Sorted words are cut into parts.  A node lies in one part, unless words on
    both sides of a cut share it.  Only those shared nodes are numbered ahead,
    from the first and last word of each part."""
    parts = words.count() // PART_WORDS + 1
    letters = F.reverse("word") if backward else F.col("word")
    ordered = saved(words.select("word", letters.alias("letters")).repartitionByRange(parts, "letters")
                    .withColumn("part", F.spark_partition_id()), "spelling")
    ends = ordered.groupBy("part").agg(F.min("letters"), F.max("letters")).orderBy("part").collect()
    shared, numbers = [("", [0])], count(1)
    for (_, _, last), (_, first, _) in pairwise(ends):
        stem, (before, path) = first[:_common(last, first)], shared[-1]
        known = path[:_common(before, stem) + 1]
        shared.append((stem, known + [-next(numbers) for _ in range(len(stem) + 1 - len(known))]))
    shared.append(("", [0]))
    around = {row.part: (shared[k], shared[k + 1]) for k, row in enumerate(ends)}

    def number(table: pa.Table) -> pa.Table:
        table = table.sort_by("letters")
        part = table["part"][0].as_py()
        (before, path), (ahead, ahead_path) = around[part]
        new, paths = count((part + 1) << 36), []
        for word in table["letters"].to_pylist():
            path = path[:_common(before, word) + 1]
            path += ahead_path[len(path):_common(ahead, word) + 1]
            path += [next(new) for _ in range(len(word) + 1 - len(path))]
            paths.append(path)
            before = word
        return pa.table({"word": table["word"], "path": pa.array(paths, pa.list_(pa.int64()))})

    return ordered.groupBy("part").applyInArrow(lambda t: number(t), "word string, path array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of the distinct ``words`` (word, n) that
    differ by exactly one letter inserted, deleted or replaced, both ways."""
    nodes = saved(words.join(trie_paths(words), "word")
                  .join(trie_paths(words, backward=True).withColumnRenamed("path", "back"), "word"), "spelling")
    length = F.length("word")

    def cuts(skipped: int) -> DataFrame:
        """Each word once per place at which ``skipped`` letters are left out."""
        places = F.explode(F.sequence(F.lit(0), length - skipped)).alias("at")
        node = (F.col("path")[F.col("at")], F.col("back")[length - skipped - F.col("at")])
        return nodes.select("*", places).select(node[0].alias("prefix"), node[1].alias("suffix"), "word", "n", "at")

    gaps, whole = cuts(1), cuts(0)
    other = gaps.select("prefix", "suffix", F.col("word").alias("near"), F.col("n").alias("near_n"))
    replaced = gaps.join(other, ["prefix", "suffix"]).where("word <> near").select("word", "near", "near_n")
    # Leaving out any of several equal letters in a row gives one word; the first counts.
    first = (F.col("at") == 0) | (F.expr("substr(word, at, 1)") != F.expr("substr(word, at + 1, 1)"))
    shorter = whole.select("prefix", "suffix", F.col("word").alias("near"), F.col("n").alias("near_n"))
    deleted = gaps.where(first).join(shorter, ["prefix", "suffix"])
    both = F.explode(F.array(F.struct("word", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return replaced.union(deleted.select(both.alias("pair")).select("pair.*"))


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): the end of each word's chain of ``forms`` (word, form), of
    at most ``steps`` links.  Each turn doubles the links that are followed."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling")
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return roots


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      factor: int = FACTOR) -> DataFrame:
    """Lead the words of ``docs`` (text) back to their usual spelling.

    Returns one row per word of ``count_words``: word, n, n_near (the words
    that differ by one letter), form and form_n (the most frequent of these,
    ties to the first by code point, if it is ``factor`` times as frequent as
    the word; else null) and root (where following forms ends, the word itself
    without a form).  Without any such word the result is empty."""
    words = saved(count_words(docs, min_letters, min_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.form_n") >= factor * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, F.col("best.form_n")).alias("form_n")), "spelling")
    # Frequencies grow by the factor with every link.
    most = words.agg(F.max("n")).first()[0] or min_count
    roots = last_forms(found.where("form IS NOT NULL"), math.ceil(math.log(most / min_count + 1, factor)) + 1)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of the words of all documents."""
    return spelling_variants(read_corpus_table(spark, data_dir, "documents"))
