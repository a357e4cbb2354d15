"""Hash expressions: repeatable uniform draws and the bucket hashes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_53 = float(2 ** 53)


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A uniform value in [0, 1) that depends only on ``seed`` and the given
    columns, never on partitioning or row order (unlike ``rand(seed)``)."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_TO_53)


def letter_sum_bucket(word: Column, buckets: int) -> Column:
    """Sum of letter ranks (a = 0 ... z = 25) modulo ``buckets``.

    Meant for words of the letters a..z only; callers filter first.
    """
    ranks = F.aggregate(F.split(word, ""), F.lit(0).cast("long"),
                        lambda acc, ch: acc + F.ascii(ch) - F.lit(97))
    return F.pmod(ranks, F.lit(buckets)).cast("int")


def length_bucket(word: Column, buckets: int) -> Column:
    """Word length modulo ``buckets``."""
    return F.pmod(F.length(word), F.lit(buckets)).cast("int")


def bloom_false_positive_rate(n_keys: Column, m_bits: int, k_hashes: int) -> Column:
    """Expected false-positive rate (1 - e^(-k n / m))^k of a Bloom filter
    with ``m_bits`` bits and ``k_hashes`` hash functions holding ``n_keys``."""
    return F.pow(F.lit(1.0) - F.exp(-F.lit(float(k_hashes)) * n_keys.cast("double")
                                     / F.lit(float(m_bits))),
                 F.lit(float(k_hashes)))


def bloom_false_positive_rate_value(n_keys: int, m_bits: int, k_hashes: int) -> float:
    """The same formula on plain numbers, for sizing a filter up front."""
    return (1.0 - math.exp(-k_hashes * n_keys / m_bits)) ** k_hashes
