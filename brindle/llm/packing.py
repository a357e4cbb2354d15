"""Pack documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence that it fills
best.  If none has room, a new one is opened.  Its length is the one that will
cost least per token once the pieces still to come have filled it: a short one
costs less to train on, a long one leaves less room unused.  In the end each
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table, saved
from brindle.llm.token_counts import count_tokens, default_model_file

CAPACITIES = (1024, 2048, 4096, 8192)
GROUP_TOKENS = 8_000_000     # tokens that are packed together


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: a share per token, one that
    grows with the square of the length (attention), and a fixed one."""
    return capacity + capacity ** 2 / 16_384 + 64


class Remaining:
    """How many pieces of each length are still to be placed."""

    def __init__(self, lengths: list[int]):
        self.counts = Counter(lengths)
        self.mask = sum(1 << size for size in self.counts)    # bit n is set if a piece of length n is left

    def remove(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.mask ^= 1 << size

    def filling(self, room: int) -> int:
        """The tokens that come into this much room, always the longest piece
        that fits next."""
        start, limit = room, room
        while fitting := self.mask & ((1 << min(room, limit) + 1) - 1):
            size = fitting.bit_length() - 1
            room -= size * min(self.counts[size], room // size)
            limit = size - 1
        return start - room


def pack_pieces(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indexes of their pieces); no piece may be longer
    than the largest capacity, or empty."""
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some open sequence has room for exactly r more tokens
    contents: list[list[int]] = []
    left = Remaining(lengths)

    def shrunk(tokens: int) -> int:
        return min(c for c in capacities if c >= tokens)

    def cost_per_token(capacity: int, size: int) -> float:
        tokens = size + left.filling(capacity - size)
        return sequence_cost(shrunk(tokens)) / tokens

    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        size = lengths[piece]
        left.remove(size)
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: cost_per_token(c, size))
            sequence = len(contents)
            contents.append([])
        contents[sequence].append(piece)
        open_by_room[room - size].append(sequence)
        rooms |= 1 << (room - size)
    return [(shrunk(sum(lengths[k] for k in pieces)), pieces) for pieces in contents]


def token_lengths(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens): the tokens of each text under ``model_file``, and one
    for its end.  A null text holds nothing."""
    counted = count_tokens(docs.select(F.col("doc_id").cast("long"), "text"), model_file)
    return counted.select("doc_id", F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.col("n_tokens") + 1).alias("n_tokens"))


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Pack documents (doc_id, n_tokens) into sequences.

    Returns sequence_id, capacity, n_tokens and pieces, an array of (doc_id,
    start, length) in tokens.  Documents longer than the largest capacity are
    cut into pieces; every token is in exactly one sequence.  Rows with a null
    or no length hold nothing; rows without an id, or with a repeated one, are
    packed like others."""
    # Written once, since counting tokens costs far more than packing them.
    lengths = saved(lengths.select("doc_id", "n_tokens"), "packing").where("n_tokens > 0")
    largest, total = max(capacities), lengths.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(largest).cast("long")))
    pieces = (lengths.withColumn("start", start).select(
        "doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(largest)).alias("length"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(-(-total // GROUP_TOKENS) or 1))))
    piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])

    def pack(table: pa.Table) -> pa.Table:
        # A fixed order gives the same sequences on every run.
        rows = sorted(table.select(["doc_id", "start", "length"]).to_pylist(),
                      key=lambda r: (r["doc_id"] is None, r["doc_id"], r["start"], r["length"]) if r["doc_id"] is not None
                      else (True, 0, r["start"], r["length"]))
        packed, first = pack_pieces([r["length"] for r in rows], capacities), table["part"][0].as_py() << 32
        return pa.table({
            "sequence_id": pa.array(range(first, first + len(packed)), pa.int64()),
            "capacity": pa.array([c for c, _ in packed], pa.int32()),
            "n_tokens": pa.array([sum(rows[k]["length"] for k in p) for _, p in packed], pa.int64()),
            "pieces": pa.array([[rows[k] for k in p] for _, p in packed], pa.list_(piece))})

    return pieces.groupBy("part").applyInArrow(
        pack, "sequence_id long, capacity int, n_tokens long, pieces array<struct<doc_id:long,start:long,length:long>>")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 to 8,192 tokens."""
    return pack_documents(token_lengths(read_corpus_table(spark, data_dir, "documents"), default_model_file()))
