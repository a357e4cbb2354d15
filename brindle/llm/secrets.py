"""Scan texts for secrets through a trigram inverted index.

Each rule is a regular expression.  From its syntax tree follows a Boolean
trigram query: alternatives, each a set of trigrams that every match holds.
The index lists, for each trigram that some rule needs, the documents that
hold it.  Intersecting the postings gives a rule's candidates, and only those
are searched with the expression.  A rule without mandatory trigrams is
searched in every document.

Indexing, intersection and verification are DataFrame and SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table, unused_name

# The syntax tree that Python's own regular expressions are compiled from.
_parse = re._parser.parse


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.  Matches of ``pattern`` (leftmost, not overlapping)
    count if the text of ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Keys in assignments, access key ids and long hexadecimal strings.
BASE_RULES = [
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
]

# Published token formats of widely used services.
FORMAT_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("url_login", r"://[A-Za-z0-9._-]+:[^\s:@/]{3,}@"),
]

MAX_ALTERNATIVES = 64


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which is wholly in any text
    (in lower case) that ``pattern`` matches.  An empty alternative means that
    nothing is mandatory."""
    found: set[frozenset[str]] = set()
    for strings in _literals(_parse(pattern)):
        found.add(frozenset(s[i:i + 3] for s in strings for i in range(len(s) - 2)))
    # An alternative that asks for more than another one adds no document.
    return frozenset(a for a in found if not any(b < a for b in found))


def _literals(tree) -> list[tuple[str, ...]]:
    """For each way through the tree, the unbroken literal strings on it."""
    ways: list[tuple[str, ...]] = [("",)]
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            options = [(chr(value).lower(),)]
        elif name == "SUBPATTERN":
            options = _literals(value[3])
        elif name == "BRANCH":
            options = [way for branch in value[1] for way in _literals(branch)]
        elif name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
            options = sorted({(chr(c).lower(),) for _, c in value})
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
            options = [("",), *_literals(value[2])]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
            # What is repeated occurs once at least, with anything around it.
            options = [("", *way, "") for way in _literals(value[2])]
        else:
            options = [("", "")]
        if len(ways) * len(options) > MAX_ALTERNATIVES:
            options = [("", "")]
        ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, options)]
    return ways


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, doc_id) of those trigrams."""
    held = F.array_compact(F.array(*[F.when(F.col("text").contains(t), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.lower("text").alias("text")).select("doc_id", F.explode(held).alias("trigram"))


def rule_candidates(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document fulfils.
    Rules without mandatory trigrams aren't listed."""
    wanted = [(rule.kind, n, trigram, len(grams)) for rule in rules
              for n, grams in enumerate(sorted(map(sorted, trigram_query(rule.pattern)))) for trigram in grams
              if all(trigram_query(rule.pattern))]
    spark = docs.sparkSession
    # A few dozen rows that follow from the rules alone.
    query = F.broadcast(spark.createDataFrame(wanted, "kind string, alternative int, trigram string, needed int"))
    postings = trigram_postings(docs, sorted({w[2] for w in wanted}))
    return (postings.join(query, "trigram")
            .groupBy("doc_id", "kind", "alternative")
            .agg(F.count_distinct("trigram").alias("held"), F.first("needed").alias("needed"))
            .where("held = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def rule_spans(text: Column, rule: SecretRule) -> Column:
    """All matches of a rule in ``text`` as an array of (start, kind, end), in
    characters, the end exclusive.

    Cutting the text at the matches gives the pieces between them; the lengths
    of pieces and matches add up to the positions."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    lengths = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                           F.transform(matches, F.length).alias("size"),
                           F.transform(checked, F.length).alias("checked"))
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["checked"] >= rule.min_length, F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    # Most texts have no match; they skip the cutting.
    return F.when(text.rlike(rule.pattern), F.aggregate(lengths, state, step, lambda s: s["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``docs`` (doc_id, text) with ``found``: an array of (start, kind, end)
    per rule, in the order of ``rules``.  A null text holds no secret.  Rows
    that share an id are searched one by one.  A column ``found`` is replaced."""
    own_id, kinds = unused_name(docs, "_id"), unused_name(docs, "kinds")
    candidates = rule_candidates(docs.select("doc_id", "text"), rules).toDF(own_id, kinds)
    joined = docs.join(candidates, F.col("doc_id").eqNullSafe(F.col(own_id)), "left")
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<struct<start:int,kind:string,end:int>>")
    spans = [F.when(F.array_contains(kinds, rule.kind), rule_spans(text, rule)).otherwise(none)
             if all(trigram_query(rule.pattern)) else rule_spans(text, rule) for rule in rules]
    return joined.withColumn("found", F.array(*spans)).drop(own_id, kinds)


def joined_spans(found: Column, kinds: list[str]) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, ordered by start and
    then by the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    ranked = F.transform(F.flatten(found), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["kind"].alias("kind"),
        s["end"].alias("end")))
    return F.concat_ws(",", F.transform(F.array_sort(ranked), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document.

    Returns doc_id, the numbers of base spans by kind (n_assign, n_access,
    n_hex), base_sha256 (digest of the base spans as text) and spans (all
    spans as text, those of published token formats included)."""
    rules = BASE_RULES + FORMAT_RULES
    kinds, base = [r.kind for r in rules], len(BASE_RULES)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, rules)
    return found.select(
        "doc_id", *[F.size(F.col("found")[k]).cast("long").alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)],
        F.sha2(joined_spans(F.slice("found", 1, base), kinds), 256).alias("base_sha256"),
        joined_spans(F.col("found"), kinds).alias("spans"))
