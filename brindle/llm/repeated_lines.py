"""Remove lines that repeat, exactly or nearly, by a segment-partition edit join.

A line cut into one segment more than the edits allowed keeps a segment
unchanged under them.  Keys taken at and around each segment, counted from both
ends of the line, bring lines together that share one.  Those whose letters are
alike enough are verified with a bit-parallel edit distance that only follows the diagonals within reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import packed_texts, read_corpus_table, saved, unpacked, unused_name
from brindle.llm.words import mix

MIN_CHARS = 30      # shorter lines only go if they equal an earlier one
CHARS_PER_EDIT = 10 # a line may differ from an earlier one by an edit for so many characters,
MOST_EDITS = 8      # and by so many in all: a changed word or number, not another sentence
BLOCK = 1000        # lines of one segment that are compared with each other in one cell
CELL_LINES = 20_000 # lines in the cells of one task
_BASE = 0xD1342543DE82EF95
LINE_KEYS = 32      # about so many keys a line
PART_KEYS = 2_000_000 # keys that one task compares
LEAST_WIDTH = 12    # narrower keys than that are shared by too many lines
_SLICE_CHARS = 1 << 20
# Marks whose distances are all numbers up to the first one.
_RULERS = [(0, [0]), (1, [0, 1]), (3, [0, 1, 3]), (6, [0, 1, 4, 6])]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes ranges of the character codes."""
    up = _powers(_BASE, len(codes) + 1)
    down = _powers(pow(_BASE, -1, 2**64), len(codes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up[:-1])])
    return lambda a, b: mix((sums[b] - sums[a]) * down[a])


def edits_allowed(length: int, max_edits: int | None = None) -> int:
    """So many edits may lie between a line of this length and a shorter one
    that count as the same; ``max_edits`` holds for all lengths if given."""
    return min(length // CHARS_PER_EDIT, MOST_EDITS) if max_edits is None else max_edits


def _length_classes(longest: int, min_chars: int, max_edits: int | None) -> list[tuple[int, int]]:
    """(least length, edits) of the classes of lines that are cut alike."""
    classes, length = [], min_chars
    while length <= longest + MOST_EDITS + (max_edits or 0):
        edits, end = edits_allowed(length, max_edits), length + 1
        while end < length * 3 // 2 and edits_allowed(end, max_edits) == edits:
            end += 1
        classes.append((length, edits))
        length = end
    return classes


def _shifts(i: int, width: int) -> tuple[list[int], int]:
    """Where to take keys around the segment that has i others before it, and
    how wide: of two lines that moved up to i against each other there, some
    pair of keys agrees."""
    marks = next(m for m in _RULERS if m[0] >= i)
    return (marks[1], width - marks[1][-1]) if width - marks[1][-1] >= LEAST_WIDTH else (list(range(-i, i + 1)), width)


def segment_keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_chars: int,
                 max_edits: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines (ranges of character codes), and the index of each key's
    line.  Lines within the edits allowed share a key, whose last four bits are
    the number of these edits (15 for more).

    With e edits and e + 1 segments, counted from both ends of the line, one
    segment is unchanged and has no more edits on its outer side than segments."""
    hashed, length = _hasher(codes), ends - starts
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    classes = _length_classes(int(length.max(initial=0)), min_chars, max_edits)
    for (least, edits), (end, _) in zip(classes, [*classes[1:], (np.inf, 0)]):
        # Lines a little too short for a class can be near its shortest ones.
        lines = np.flatnonzero((length >= max(min_chars, least - edits)) & (length < end))
        if not len(lines):
            continue
        first, last, width = starts[lines], ends[lines], least // (edits + 1)
        for k in range(edits + 1):
            i, from_end = k // 2, k % 2
            shifts, size = _shifts(i, width)
            label = mix(np.array([(least * 64 + edits) * 64 + k], np.uint64))
            for shift in shifts:
                a = last - (i + 1) * width + shift if from_end else first + i * width + shift
                fits = (a >= first) & (a + size <= last)
                keys.append((hashed(a[fits], a[fits] + size) ^ label) & ~np.uint64(15) | np.uint64(min(edits, 15)))
                owners.append(lines[fits])
    return np.concatenate(keys), np.concatenate(owners)


def letter_signs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often characters of eight kinds occur in each line, modulo 16: four
    bits each of a 32-bit number."""
    signs = np.zeros(len(starts), np.uint32)
    for kind in range(8):
        n = np.concatenate([[0], np.cumsum(codes & 7 == kind)])
        signs |= ((n[ends] - n[starts]) & 15).astype(np.uint32) << np.uint32(4 * kind)
    return signs


def sign_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least sum of differences between the counts behind two signs.  All
    eight are subtracted at once; an edit adds two at most."""
    top, low = np.uint32(0x88888888), np.uint32(0x0F0F0F0F)
    apart = ((a | top) - (b & ~top)) ^ ((a ^ ~b) & top)
    behind = (apart & top) >> np.uint32(3)
    apart = (apart ^ behind * np.uint32(15)) + behind
    return ((apart & low) + (apart >> np.uint32(4) & low)) * np.uint32(0x01010101) >> np.uint32(24)


def _with_partner(key: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Whether each line can be near another one of its key, by their signs.
    ``key`` is sorted.  Lines of keys with over ``BLOCK`` lines all stay."""
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    size = np.diff(np.append(new, len(key)))
    ends, stays = np.repeat(new + size, size), np.repeat(size > BLOCK, size)
    signs, edits = (line >> np.uint64(32)).astype(np.uint32), (key & np.uint64(15)).astype(np.uint32)
    most = np.where(edits == 15, 255, 2 * edits)
    at, step = np.flatnonzero(~stays), 1
    while len(at := at[at + step < ends[at]]):
        open_ = at[~(stays[at] & stays[at + step])]
        near = open_[sign_distance(signs[open_], signs[open_ + step]) <= most[open_]]
        stays[near] = stays[near + step] = True
        step += 1
    return stays


def _pack_keys(keys: np.ndarray, lines: np.ndarray) -> bytes:
    """Keys of 40 bits, by the bytes of their differences, and their lines."""
    order = np.argsort(keys)
    steps = np.diff(keys[order], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :5]
    return zstandard.compress(steps.T.tobytes() + lines[order].tobytes(), 1)


def _unpack_keys(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(zstandard.decompress(blob), np.uint8)
    n = len(found) // 13
    steps = np.zeros((n, 8), np.uint8)
    steps[:, :5] = found[:5 * n].reshape(5, n).T
    return np.cumsum(steps.view(np.uint64)[:, 0], dtype=np.uint64), np.frombuffer(found[5 * n:].tobytes(), np.uint64)


def within_edits(a: np.ndarray, a_size: np.ndarray, b: np.ndarray, b_size: np.ndarray, max_edits: int) -> np.ndarray:
    """Whether each pair of rows is within ``max_edits`` insertions, deletions
    and replacements.  ``a`` and ``b`` hold a line's character codes per row.

    Bit d of state e says that, with e edits, the first j characters of b can
    end up d - ``max_edits`` characters behind their place in a."""
    n, width = len(a), 2 * max_edits + 1
    mask = (1 << width) - 1
    shift = a_size.astype(np.int64) - b_size
    reach = np.abs(shift) <= max_edits
    padded = np.zeros((n, max(a.shape[1], b.shape[1]) + 2 * width), np.uint32)
    padded[:, max_edits:max_edits + a.shape[1]] = a
    state = [np.full(n, ((1 << (e + 1)) - 1) << max_edits & mask, np.int32) for e in range(max_edits + 1)]
    done, rows = np.zeros(n, dtype=bool), np.arange(n)
    final = 1 << np.clip(shift + max_edits, 0, width - 1)
    for j in range(b.shape[1] + 1):
        at_end = b_size == j
        if at_end.any():
            done[rows[at_end & ((state[-1] & final) != 0)]] = True
        if j % 16 == 15 and 2 * np.count_nonzero(open_ := (state[-1] != 0) & (b_size > j)) < len(rows):
            rows, padded, b, b_size, final = rows[open_], padded[open_], b[open_], b_size[open_], final[open_]
            state = [x[open_] for x in state]
        if j == b.shape[1] or not len(rows):
            break
        same = np.zeros(len(rows), np.int32)
        for d in range(width):
            same |= (padded[:, j + d] == b[:, j]).astype(np.int32) << d
        after = []
        for e, now in enumerate(state):
            step = now & same
            if e:
                step |= state[e - 1] | state[e - 1] >> 1 | after[e - 1] << 1 & mask
            after.append(step)
        state = after
    return reach & done


def _lines(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of the texts: its character codes, and the start, end,
    text and number of every line."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size < _SLICE_CHARS):
            size += len(texts[last]) + 1
            last += 1
        # A line feed after each text ends its last line.
        codes = np.frombuffer(("\n".join(texts[first:last]) + "\n").encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(codes == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        rows = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts[first:last]])])
        owner = np.searchsorted(rows, starts, side="right") - 1
        yield codes, starts, ends, first + owner, np.arange(len(starts)) - np.searchsorted(starts, rows[owner])
        first = last


def _names(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's hash, and its sign: letter counts, then half of the hash."""
    line = _hasher(codes)(starts, ends)
    return line, letter_signs(codes, starts, ends).astype(np.uint64) << np.uint64(32) | line & np.uint64(0xFFFFFFFF)


def _line_table(docs: DataFrame) -> DataFrame:
    """(line, letters, doc_id, tag, number) of every line that isn't blank."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, starts, ends, owner, number in _lines(batch["text"].to_pylist()):
                inked = np.append(0, np.cumsum(codes > 32))
                filled = inked[ends] > inked[starts]
                at = pa.array(owner[filled])
                line, sign = _names(codes, starts[filled], ends[filled])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line.view(np.int64)), pa.array((sign >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     batch["doc_id"].take(at), batch["tag"].take(at), pa.array(number[filled], pa.int32())],
                    ["line", "letters", "doc_id", "tag", "number"])

    return docs.where("text IS NOT NULL").mapInArrow(lines, "line long, letters int, doc_id long, tag long, number int")


def _meeting_lines(docs: DataFrame, n_lines: int, min_chars: int, max_edits: int | None) -> DataFrame:
    """(key, sign, size): sets of lines that share a segment key with one of
    similar letters, by their signs, and how many lines each has.  Near lines share most of their segment keys; ``key`` stands for the set, so that it is kept once.

    Keys are exchanged in one block for each slice of texts and part of the keys."""
    parts = -(-n_lines * LINE_KEYS // PART_KEYS) or 1

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, starts, ends, _, _ in _lines(batch["text"].to_pylist()):
                long = ends - starts >= min_chars
                line, once = np.unique(_names(codes, starts[long], ends[long])[1], return_index=True)
                found, owner = segment_keys(codes, starts[long][once], ends[long][once], min_chars, max_edits)
                part = ((found >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                found, line = found[order] & np.uint64((1 << 40) - 1), line[owner[order]]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array(
                    [_pack_keys(found[a:b], line[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], ["part", "pairs"])

    def meet(table: pa.Table) -> pa.Table:
        key, line = map(np.concatenate, zip(*(_unpack_keys(x.as_py()) for x in table["pairs"])))
        order = np.argsort(key)
        key, line = key[order], line[order]
        same = key[1:] == key[:-1]
        shared = np.append(same, False) | np.append(False, same) if len(key) else np.zeros(0, dtype=bool)
        key, line = key[shared], line[shared]
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[:len(key)]
        key, line = key[new], line[new]
        near = _with_partner(key, line)
        key, line = key[near], line[near]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        size = np.diff(np.append(start, len(key)))
        sets = np.add.reduceat(mix(line), start) if len(key) else line
        kept = np.zeros(len(start), dtype=bool)
        kept[np.unique(sets, return_index=True)[1]] = True
        kept = np.repeat(kept & (size > 1), size)
        return pa.table({"key": np.repeat(mix(sets), size)[kept].view(np.int64), "sign": line[kept].view(np.int64), "size": np.repeat(size, size)[kept]})

    return docs.where("text IS NOT NULL").select("text").mapInArrow(keys, "part int, pairs binary").groupBy("part").applyInArrow(
        meet, "key long, sign long, size long").distinct()


def _near_repeats(met: DataFrame, first: DataFrame, texts: DataFrame, max_edits: int | None) -> DataFrame:
    """Lines (line) within the edits allowed of a line that comes first earlier.

    ``met`` has the lines that share a key, by their signs, ``first`` line,
    letters and place (of its first occurrence)."""
    sign = F.shiftleft(F.col("letters").cast("long"), 32).bitwiseOR(F.col("line").bitwiseAND(F.lit(0xFFFFFFFF)))
    # The texts of the lines that met, taken from where each comes first.
    wanted = (met.select("sign").distinct().join(first.select("line", "place", sign.alias("sign")), "sign")
              .groupBy("place.doc_id", "place.tag").agg(F.collect_list(F.struct("place.number", "line", "sign", "place")).alias("lines")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for blob, lines in zip(batch["text"].to_pylist(), batch["lines"].to_pylist()):
                text = unpacked(blob).split("\n")
                rows += [{"line": x["line"], "sign": x["sign"], "place": x["place"], "content": text[x["number"]]} for x in lines]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("line", pa.int64()), ("sign", pa.int64()), ("place", pa.struct([("doc_id", pa.int64()), ("tag", pa.int64()), ("number", pa.int32())])),
                ("content", pa.string())]))

    contents = texts.join(wanted, ["doc_id", "tag"]).dropDuplicates(["doc_id", "tag"]).select("text", "lines").mapInArrow(
        cut, "line long, sign long, place struct<doc_id:long,tag:long,number:int>, content string")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    tasks = -(-met.count() // CELL_LINES) or 1
    cells = (met.join(contents, "sign").withColumn("own", F.pmod(F.xxhash64("line"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("cell", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
             .select(F.pmod("cell", F.lit(tasks)).alias("task"), "cell", (F.col("own") == F.col("other")).alias("within"), "own",
                     "line", "content", "place.doc_id", "place.tag", "place.number"))

    def compare(table: pa.Table) -> pa.Table:
        order = np.lexsort([table[c].to_numpy() for c in ("number", "tag", "doc_id", "cell")])
        table = table.take(pa.array(order))
        text, own, cell = table["content"].to_pylist(), table["own"].to_numpy(), table["cell"].to_numpy()
        within, (lines, once, line) = table["within"].to_numpy(), np.unique(
            table["line"].to_numpy(), return_index=True, return_inverse=True)
        sizes, near = np.array([len(t) for t in text]), np.zeros(len(lines), dtype=bool)
        allowed = np.array([edits_allowed(n, max_edits) for n in sizes.tolist()])
        ends, letters = np.searchsorted(cell, cell, side="right"), _letter_counts([text[k] for k in once.tolist()])

        def verify(a: np.ndarray, b: np.ndarray) -> None:
            # Pairs can meet in several cells.
            once = np.unique(line[a] * len(lines) + line[b], return_index=True)[1]
            a, b = a[once], b[once]
            edits = np.maximum(allowed[a], allowed[b])
            for most in np.unique(edits).tolist():
                some = edits == most
                near[line[b[some][_near_pairs([text[k] for k in a[some].tolist()], [text[k] for k in b[some].tolist()], most)]]] = True

        # Line k meets the next ones of its cell, one step further on each turn; what is settled drops out.
        at, step, waiting, n = np.arange(len(text)), 1, [], 0
        while len(at := at[at + step < ends[at]]):
            pairs = at[~near[line[at + step]] & (np.abs(sizes[at + step] - sizes[at]) <= np.maximum(allowed[at], allowed[at + step]))]
            pairs = pairs[within[pairs] & within[pairs + step] | (own[pairs] != own[pairs + step])]
            # An edit changes two of the counts by one at most.
            edits = np.maximum(allowed[pairs], allowed[pairs + step])
            pairs = pairs[np.abs(letters[line[pairs]] - letters[line[pairs + step]]).sum(axis=1) <= 2 * edits]
            waiting.append((pairs, pairs + step))
            n += len(pairs)
            if n >= BLOCK:
                verify(*map(np.concatenate, zip(*waiting)))
                waiting, n = [], 0
            step += 1
        if n:
            verify(*map(np.concatenate, zip(*waiting)))
        return pa.table({"line": pa.array(lines[near])})

    return cells.groupBy("task").applyInArrow(compare, "line long").distinct()


def _letter_counts(text: list[str]) -> np.ndarray:
    """How often characters of each of 32 kinds occur in some lines."""
    counts = np.zeros((len(text), 32), np.int32)
    for k in range(0, len(text), BLOCK):
        some = text[k:k + BLOCK]
        codes = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32) & 31
        rows = np.repeat(np.arange(len(some)), [len(t) for t in some])
        counts[k:k + BLOCK] = np.bincount(rows * 32 + codes, minlength=len(some) * 32).reshape(-1, 32)
    return counts


def _chunks(a: list[str], b: list[str]) -> Iterator[np.ndarray]:
    """Indexes of pairs of similar length, as many as fit a bounded matrix."""
    sizes = np.array([max(len(x), len(y)) for x, y in zip(a, b)])
    order, lo = np.argsort(sizes, kind="stable"), 0
    while lo < len(order):
        cells = sizes[order[lo:lo + BLOCK]] * np.arange(1, len(order[lo:lo + BLOCK]) + 1)
        hi = lo + max(1, int(np.searchsorted(cells, _SLICE_CHARS)))
        yield order[lo:hi]
        lo = hi


def _near_pairs(a: list[str], b: list[str], max_edits: int) -> np.ndarray:
    """Whether each pair of lines is within ``max_edits``.  Equal beginnings and
    ends, most of what near lines hold, are cut off first."""
    for _ in range(2):
        a, b = list(a), list(b)
        for some in _chunks(a, b):
            (x, x_size), (y, y_size) = _codes(a, some), _codes(b, some)
            width = min(x.shape[1], y.shape[1])
            other = np.column_stack([x[:, :width] != y[:, :width], np.ones(len(some), dtype=bool)])
            for k, same in zip(some.tolist(), np.minimum(other.argmax(axis=1), np.minimum(x_size, y_size)).tolist()):
                # Turned round, the next turn cuts the ends, and then both are the right way again.
                a[k], b[k] = a[k][same:][::-1], b[k][same:][::-1]
    near = np.zeros(len(a), dtype=bool)
    for some in _chunks(a, b):
        near[some] = within_edits(*_codes(a, some), *_codes(b, some), max_edits)
    return near


def _codes(text: list[str], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of some lines, one row each, and their lengths."""
    some = [text[k] for k in at.tolist()]
    width = max(map(len, some))
    codes = np.frombuffer("".join(t.ljust(width, "\0") for t in some).encode("utf-32-le"), np.uint32)
    return codes.reshape(len(some), width), np.array([len(t) for t in some])


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, max_edits: int | None = None) -> DataFrame:
    """Remove lines that came before, in order of doc_id and line number.

    ``docs`` has doc_id and text.  A line goes if an equal one comes earlier,
    unless it is blank.  Among lines of ``min_chars`` characters or more, those
    also go whose first occurrence is within ``max_edits`` edits of an earlier
    line's; by default an edit for every ten characters of the longer line,
    eight at most.  Returns all rows and columns of
    ``docs``, with what is left of ``text``, and n_lines and n_removed (which
    replace columns of these names).  Null texts stay null; rows without an
    id stay whole and remove nothing.  Rows equal in id and text count as one
    document, and each keeps the same lines."""
    place = F.struct("doc_id", "tag", "number")
    keys = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tag"))
    named = keys.where("doc_id IS NOT NULL")
    lines = saved(_line_table(named), "repeated_lines")
    first = saved(lines.groupBy("line").agg(F.min(place).alias("place"), F.min("letters").alias("letters")), "repeated_lines")
    met = saved(_meeting_lines(named, lines.count(), min_chars, max_edits), "repeated_lines")
    near = _near_repeats(met, first, packed_texts(keys), max_edits).withColumn("near", F.lit(True))
    removed = (lines.select("line", "doc_id", "tag", "number").join(first.select("line", "place").join(near, "line", "left"), "line")
               .where(F.col("near").isNotNull() | (place != F.col("place")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).agg(F.collect_set("number").alias("_gone")))
    docs = docs.drop("n_lines", "n_removed")
    own_id, tag, gone_lines, own_tag = (unused_name(docs, c) for c in ("_id", "_tag", "_gone", "_own_tag"))
    removed = removed.toDF(own_id, tag, gone_lines)
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for blob, gone in zip(batch["text"].to_pylist(), batch[gone_lines].to_pylist()):
                found = unpacked(blob)
                parts = [] if found is None else found.split("\n")
                counts.append((len(parts), len(gone or ())))
                if gone:
                    drop = set(gone)
                    found = "\n".join(p for k, p in enumerate(parts) if k not in drop)
                kept.append(found)
            columns = [pa.array(kept, pa.string()) if c == "text" else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1))],
                [*names, "n_lines", "n_removed"])

    joined = packed_texts(docs.withColumn(own_tag, F.xxhash64("text"))).join(
        removed, (F.col("doc_id").cast("long") == F.col(own_id)) & (F.col(own_tag) == F.col(tag)), "left")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return joined.drop(own_id, tag, own_tag).mapInArrow(keep, ", ".join([*kinds, "n_lines long", "n_removed long"]))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that an earlier document, or an earlier
    part of it, holds already: doc_id, n_lines, n_removed and text."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
