"""Token counts without tokens: a linear automaton for greedy longest-match word pieces.

The vocabulary's trie gets failure links. Each link knows how many pieces are settled when
it is taken, so a word is counted in one pass and none of its pieces is built.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.tables import with_text_columns, word_codes

WORD_START = "▁"


class PieceAutomaton:
    """Counts the pieces of words: at each place the longest piece of the vocabulary.

    A character that is no piece itself counts one piece for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: set[str]):
        self.next: list[dict[str, int]] = [{}]
        parent, accepts = [(0, "")], [0]
        for piece in pieces:
            at = 0
            for c in piece:
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    parent.append((at, c))
                    # A character by itself is always settled, by its bytes if need be.
                    accepts.append(0 if at else len(c.encode()))
                at = self.next[at][c]
            accepts[at] = 1
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = deque(self.next[0].values())
        while queue:
            node = queue.popleft()
            queue.extend(self.next[node].values())
            if accepts[node]:
                self.popped[node] = accepts[node]
                continue
            # The longest piece here is the parent's; its rest and this character go on.
            before, c = parent[node]
            count, at = self.popped[before], self.fail[before]
            while at and c not in self.next[at]:
                count, at = count + self.popped[at], self.fail[at]
            if c in self.next[at]:
                self.fail[node], self.popped[node] = self.next[at][c], count
            else:
                self.fail[node], self.popped[node] = 0, count + len(c.encode())

    def count(self, word: str) -> int:
        """The number of pieces of a word."""
        nexts, fail, popped = self.next, self.fail, self.popped
        at = total = 0
        for c in word:
            while c not in nexts[at] and at:
                total += popped[at]
                at = fail[at]
            if c in nexts[at]:
                at = nexts[at][c]
            else:
                total += len(c.encode())
        while at:
            total += popped[at]
            at = fail[at]
        return total


def count_pieces(docs: DataFrame, pieces: set[str], text_column: str = "text", returned: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to the ``returned`` columns (all by default).

    Words are what ASCII white space separates, and start with the vocabulary's mark for a
    word's beginning. NULL and empty texts have neither, and repeated rows are counted each.
    Columns of ``docs`` with these names are replaced. An empty table gives an empty result.
    """

    def compute():
        automaton = PieceAutomaton(pieces)

        def run(texts: pa.Array) -> dict:
            words, codes, starts = word_codes(texts)
            counts = np.array([automaton.count(WORD_START + w) for w in words.to_pylist()], dtype=np.int64)
            sums = np.concatenate([[0], np.cumsum(counts[codes])]) if len(codes) else np.zeros(1, dtype=np.int64)
            return {"n_words": np.diff(starts), "n_tokens": np.diff(sums[starts])}

        return run

    return with_text_columns(docs, text_column, "n_words long, n_tokens long", compute, returned)
