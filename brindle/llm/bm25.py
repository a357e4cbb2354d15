"""An in-memory BM25 index with block maxima, for one shard of texts.

Postings are grouped into blocks of neighbouring documents.  The largest
impact of a term in a block bounds what any of its documents can gain, so
blocks whose bounds add up to less than the score needed are skipped whole.
A search for the best documents reads the postings of rare words and looks
common ones up where the bound allows for a place among the best.
The index holds impacts without the terms' weights; these come with a query
and may rest on counts of all shards.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

K1, B = 1.2, 0.75
BLOCK_DOCS = 64
COMMON = 6             # words that one in so many documents holds are common
SLACK = 1 + 1e-9       # bounds stay above sums that were rounded in another order


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i]+sizes[i]-1 of all ranges, in order."""
    total = np.cumsum(sizes)
    return np.repeat(starts - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)


def idf(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that occur in ``holding`` of ``n_docs`` documents."""
    return np.log1p((n_docs - holding + 0.5) / (holding + 0.5))


def distinct_words(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct words: row, word and how often it occurs there,
    sorted by word and then row."""
    docs = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((docs, words))
    words, docs = words[order], docs[order]
    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (docs[1:] != docs[:-1])])[:len(words)])
    return docs[new], words[new], np.diff(np.append(new, len(words)))


class BlockMaxIndex:
    """Index of the texts whose words are ``words[rows[i]:rows[i+1]]``."""

    def __init__(self, words: np.ndarray, rows: np.ndarray, mean_words: float):
        self.docs, found, n = distinct_words(words, rows)
        self.lengths = np.diff(rows)
        length = self.lengths[self.docs] / max(mean_words, 1e-9)
        self.impact = n * (K1 + 1) / (n + K1 * (1 - B + B * length))
        self.n_docs = len(rows) - 1
        new_term = np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]
        self.terms = found[new_term]
        blocks = self.docs // BLOCK_DOCS
        self.start = np.flatnonzero(new_term | np.concatenate([[True], blocks[1:] != blocks[:-1]])[:len(found)])
        self.size = np.diff(np.append(self.start, len(found)))
        self.block = blocks[self.start]
        self.most = np.maximum.reduceat(self.impact, self.start) if len(found) else np.empty(0)
        self.first = np.append(np.searchsorted(self.start, np.flatnonzero(new_term)), len(self.start))

    def _entries(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block entries of a query's terms, and the weight of each."""
        if not len(self.terms) or not len(terms):
            return np.empty(0, np.int64), np.empty(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        sizes = self.first[at + 1] - self.first[at]
        return expand(self.first[at], sizes), np.repeat(weights, sizes)

    def _scores(self, entries: np.ndarray, weights: np.ndarray) -> np.ndarray:
        postings = expand(self.start[entries], self.size[entries])
        return np.bincount(self.docs[postings], np.repeat(weights, self.size[entries]) * self.impact[postings], self.n_docs)

    def above(self, terms: np.ndarray, weights: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All documents, with scores, that reach their own score in ``needed``."""
        entries, weights = self._entries(terms, weights)
        bound = np.bincount(self.block[entries], weights * self.most[entries], -(-self.n_docs // BLOCK_DOCS))
        alive = bound * SLACK >= np.minimum.reduceat(needed, np.arange(0, self.n_docs, BLOCK_DOCS))
        if not alive.any():
            return np.empty(0, np.int64), np.empty(0)
        stay = alive[self.block[entries]]
        scores = self._scores(entries[stay], weights[stay])
        found = np.flatnonzero((scores >= needed) & (scores > 0))
        return found, scores[found]

    def places(self, terms: np.ndarray) -> np.ndarray:
        """The numbers of terms in this index, -1 for those it doesn't have."""
        at = np.searchsorted(self.terms, terms)
        return np.where(np.append(self.terms, np.uint64(0))[at] == terms, at, -1) if len(self.terms) else np.full(len(terms), -1)

    def top(self, at: np.ndarray, weights: np.ndarray, k: int, needed: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the ``k`` best scores of at least ``needed``, and
        all that tie with the last, for terms given by their ``places``.

        Postings are read for rare words only.  What common words add is bounded
        by their block maxima, and looked up for documents that can still win."""
        at, weights = at[at >= 0], weights[at >= 0]
        if not len(at):
            return np.empty(0, np.int64), np.empty(0)
        column, impacts, most = self._common
        common = column[at] >= 0
        gains = np.zeros(impacts.shape[1])
        gains[column[at[common]]] = weights[common]
        rare, n = at[~common], (self.postings[at + 1] - self.postings[at])[~common]
        read = expand(self.postings[rare], n)
        partial = np.bincount(self.docs[read], np.repeat(weights[~common], n) * self.impact[read], self.n_docs)

        # Those that look best so far show which score is needed at least.
        bound = partial + np.repeat(most @ gains, BLOCK_DOCS)[:self.n_docs]
        likely = np.argpartition(bound, -2 * k)[-2 * k:] if self.n_docs > 2 * k else np.arange(self.n_docs)
        if len(likely) >= k:
            needed = max(needed, np.partition(partial[likely] + impacts[likely] @ gains, -k)[-k])
        found = np.flatnonzero((bound > 0) & (bound * SLACK >= needed))
        scores = partial[found] + impacts[found] @ gains
        if len(found) > k:
            needed = max(needed, np.partition(scores, -k)[-k] / SLACK)
        found = found[(scores > 0) & (scores * SLACK >= needed)]
        return found, self._full(found, at, weights)

    def _full(self, docs: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of a few documents for the terms ``at``, added up in the order
        of the terms, so that equal texts have equal scores in any index."""
        places, impact = self._by_doc
        wanted = docs * len(self.terms) + at[:, None]
        found = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
        return np.add.accumulate(np.where(places[found] == wanted, weights[:, None] * impact[found], 0))[-1]

    @cached_property
    def postings(self) -> np.ndarray:
        """Where each term's postings start, and the end of the last."""
        return np.append(self.start, len(self.docs))[self.first]

    @cached_property
    def _by_doc(self) -> tuple[np.ndarray, np.ndarray]:
        """Document and term as one number, in ascending order, and the impacts."""
        places = self.docs * len(self.terms) + np.repeat(np.arange(len(self.terms)), np.diff(self.postings))
        order = np.argsort(places)
        return places[order], self.impact[order]

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For terms that a sixth of the documents hold: each term's column
        (-1 for others), and the impacts by document and their block maxima.
        There are at most six times as many columns as terms in an average document."""
        n = np.diff(self.postings)
        common = np.flatnonzero(n * COMMON >= self.n_docs) if self.n_docs > COMMON else np.empty(0, np.int64)
        column = np.full(len(n), -1)
        column[common] = np.arange(len(common))
        held = expand(self.postings[common], n[common])
        impacts = np.zeros((-(-self.n_docs // BLOCK_DOCS) * BLOCK_DOCS, len(common)))
        impacts[self.docs[held], np.repeat(np.arange(len(common)), n[common])] = self.impact[held]
        return column, impacts, impacts.reshape(len(impacts) // BLOCK_DOCS, BLOCK_DOCS, len(common)).max(axis=1)
