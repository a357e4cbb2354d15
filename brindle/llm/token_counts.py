"""Count the tokens of texts under a unigram vocabulary, without the tokens.

An Aho-Corasick automaton enumerates the pieces that end at each character.
Dynamic programming carries the best score so far and the number of pieces on
that path.  Scores are single-precision, the earliest start wins a tie, and a
character that is no piece counts its bytes: the rules of the tokenizer
library, so counts equal the lengths of its output.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table

SPACE = "▁"
CACHED_CHUNKS = 500_000
SLICE_CHARS = 1 << 22    # characters of texts whose chunks are looked up together
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model and their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]


class TokenCounter(dict):
    """Numbers of tokens by chunk of text, computed when first needed.

    A chunk is a run of spaces with the characters after it; no piece reaches
    from one chunk into the next, so their counts add up."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("a piece spans several words")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - 10

    def learn(self, chunks: set[str]) -> None:
        """Count the tokens of new chunks, in order, so that each goes on from
        the characters it shares with the one before."""
        best, counts, single, before = array("f", [0.0]), [0], array("f", [0.0]), ""
        for chunk in sorted(chunks):
            grown = len(chunk) + 1 - len(best)
            best.extend([0.0] * grown)
            counts.extend([0] * grown)
            same = 0
            for a, b in zip(chunk, before):
                if a != b:
                    break
                same += 1
            done, top, count, size = same, None, 0, 0
            # Pieces come by their end, the longest first, which is the order of their starts.
            for end, piece in chain(self.automaton.iter(chunk), ((len(chunk), None),)):
                if end < same:
                    continue
                while done < end:
                    if size != 1:
                        # No piece is this character alone, so it may stand for its bytes.
                        single[0] = best[done] + self.unknown
                        if top is None or single[0] > top:
                            top, count = single[0], counts[done] + len(chunk[done].encode())
                    done += 1
                    best[done], counts[done], top, size = top, count, None, 0
                if end == len(chunk):
                    break
                size, score = piece
                single[0] = best[end + 1 - size] + score
                if top is None or single[0] > top:
                    top, count = single[0], counts[end + 1 - size] + 1
            self[chunk], before = counts[done], chunk

    def count_all(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of whole texts; an empty or null one has none."""
        found: list[int] = []
        waiting: list[list[str]] = []
        size = 0

        def settle() -> None:
            new = set(chain.from_iterable(waiting)).difference(self)
            if len(self) + len(new) > CACHED_CHUNKS:
                self.clear()
                new = set(chain.from_iterable(waiting))
            self.learn(new)
            found.extend(sum(map(self.__getitem__, chunks)) for chunks in waiting)
            waiting.clear()

        for text in texts:
            waiting.append(_CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            size += len(text or "")
            if size > SLICE_CHARS:
                settle()
                size = 0
        settle()
        return found


def default_model_file() -> str:
    """The 32,000 pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, model_file: str, count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each ``text`` under the pieces and
    scores of ``model_file``, read as a unigram model with byte fallback (0 for a
    null text).  A column named ``count_col`` is replaced."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(pieces.value)
        for text in texts:
            yield pd.Series(counter.count_all(text), dtype="int64")

    return docs.withColumn(count_col, count("text"))


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every document.  ``model_file`` defaults to the
    32,000 pieces in the folder that TOKENIZER_DIR names."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, model_file or default_model_file()).drop("text")
