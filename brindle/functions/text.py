"""Text expressions: word splitting, bag-of-words tokens, label clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters without the Unicode White_Space
# property; (?U) makes Java's \S follow that property instead of ASCII only.
WORD_PATTERN = r"(?U)\S+"

# Known review categories, in the order reports list them.
CATEGORIES = ("FOOD", "PAS", "MISC")


def words(text: Column | str) -> Column:
    """Array of the whitespace-separated words of ``text``; case and
    punctuation are kept, blank text gives an empty array, null stays null."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                F.lit(WORD_PATTERN), 0)


def bag_of_words_sql(col: str) -> str:
    """SQL for the bag-of-words tokens of ``col``.

    Lower-cases, then cuts at every ASCII white-space character (Java's
    ``\\s``).  Leading and inner empty tokens stay, trailing ones go; text made
    only of white space gives no tokens and the empty string one empty token.
    Null text counts as empty.  This is the behaviour of ``ml.feature.Tokenizer``,
    written as a plain SQL expression so it can run in a ``SQLTransformer``
    stage and in ordinary queries alike.
    """
    text = f"coalesce({col}, '')"
    return (f"CASE WHEN {text} RLIKE '^\\\\s+\\\\z' THEN CAST(array() AS array<string>) "
            f"ELSE split(regexp_replace(lower({text}), '\\\\s+\\\\z', ''), '\\\\s', -1) END")


def bag_of_words(col: str) -> Column:
    """Column form of ``bag_of_words_sql``."""
    return F.expr(bag_of_words_sql(col))


def with_pairs_sql(tokens: str) -> str:
    """SQL for the tokens in the array ``tokens`` followed by all pairs of
    neighbouring ones, each joined by a space."""
    rest = f"greatest(size({tokens}) - 1, 0)"
    return (f"concat({tokens}, zip_with(slice({tokens}, 1, {rest}), slice({tokens}, 2, {rest}), "
            f"(a, b) -> concat(a, ' ', b)))")


def occurrences(terms: Column | str) -> Column:
    """The distinct elements of an array of non-null ``terms``, each with the
    number of its occurrences: an array of structs (term, n)."""
    def runs(row: Column) -> Column:
        # Equal terms stand side by side; each run has a first and a last place.
        ordered = row["terms"]
        places = F.transform(ordered, lambda _, i: i)
        firsts = F.filter(places, lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        lasts = F.filter(places, lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i + 1)))
        return F.zip_with(firsts, lasts, lambda first, last: F.struct(
            F.get(ordered, first).alias("term"), (last - first + 1).cast("long").alias("n")))

    # The array around the row makes Spark sort once, not once per element.
    return F.transform(F.array(F.struct(F.sort_array(terms).alias("terms"))), runs)[0]


def normalized_category_sql(col: str) -> str:
    """Category with surrounding white space removed, upper-cased."""
    return f"upper(regexp_replace({col}, '(?U)^\\\\s+|\\\\s+$', ''))"


def normalized_category(col: str) -> Column:
    """Column form of ``normalized_category_sql``."""
    return F.expr(normalized_category_sql(col))


def valid_category(col: Column) -> Column:
    """True for a normalised category that is one of the known classes."""
    return F.coalesce(col.isin(*CATEGORIES), F.lit(False))
