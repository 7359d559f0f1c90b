"""Byte-pair encoders built from a tokenizer file, fast enough for whole corpora.

Both read the vocabulary of a ``tokenizers`` JSON file and merge bytes by rank. Texts with
characters outside common Latin ones take the slower library itself, whose Unicode tables
define the result.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import json
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Latin letters and common typographic marks, which all Unicode versions class alike.
LATIN = "\u00a1-\u00ac\u00ae-\u012f\u0132-\u0148\u014a-\u017e\u2010-\u2027\u20ac"
PLAIN_TEXT = re.compile(f"[\t\n\r -~{LATIN}]*")
PLAIN_WORD = re.compile(f"[!-~{LATIN}]*")
#: The split pattern that byte-level tokenizer files imply.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The last place where a text is split whatever surrounds it: a word's end before a blank, or before
#: a full-width mark in scripts without blanks.
SURE_SPLIT = re.compile(r".*(?:[\w!-~](?=[ \n])|[ぁ-んァ-ヶ一-龥](?=[、。！，：；？]))", re.DOTALL)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others are numbered from U+0100.
    """
    visible = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return [chr(b) if seen else chr(256 + visible[:b].count(False)) for b, seen in enumerate(visible)]


class ByteEncoder:
    """Encodes and decodes with a byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        if content["model"]["type"] != "BPE" or content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer without a normaliser is needed")
        self.tokenizer_json = tokenizer_json
        self.letters = byte_letters()
        byte = {c: b for b, c in enumerate(self.letters)}
        self.vocabulary = {i: bytes(map(byte.get, piece)) for piece, i in content["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        if any(SURE_SPLIT.match(s) for s in special):
            raise ValueError("special tokens must not hold a word's end before a blank")
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.longest_special = max(map(len, special), default=0)
        self.bytes_of = self.vocabulary | {i: s.encode() for s, i in special.items()}

    # Both are built at first use: tasks that only decode need neither.
    @functools.cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def ranks(self) -> tiktoken.Encoding:
        ranks = {piece: i for i, piece in self.vocabulary.items()}
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; special tokens written in it get their own ids."""
        if self.special.search(text) or not PLAIN_TEXT.fullmatch(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.ranks.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def leaves(self, text: str, size: int) -> list[str]:
        """Cut a text into leaves of about ``size`` characters, anywhere but inside special tokens."""
        special = [found.span() for found in self.special.finditer(text)]
        found, start = [], 0
        for end in range(size, len(text), size):
            before = bisect.bisect_left(special, (end,))
            end = max(end, special[before - 1][1]) if before else end
            if end > start:
                found.append(text[start:end])
                start = end
        return found + [text[start:]] * (start < len(text))

    def _splits(self, text: str) -> list[int]:
        """The places where the tokenizer splits a text, its end included."""
        ends, at = [], 0
        for found in [*self.special.finditer(text), None]:
            plain = text[at : found.start() if found else len(text)]
            ends += [at + end for _, (_, end) in self.library.pre_tokenizer.pre_tokenize_str(plain)] if plain else []
            if found:
                at = found.end()
                ends.append(at)
        return ends

    def _merged(self, piece: bytes) -> list[int]:
        """The ids of a part that the tokenizer doesn't split."""
        return [t.id for t in self.library.model.tokenize("".join(map(self.letters.__getitem__, piece)))]

    def _part(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids if self.special.fullmatch(text) else self._merged(text.encode())

    def _text(self, ids: list[int]) -> str:
        """The text of some ids from a longer row, without characters cut at either end."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "ignore")

    def _count(self, ids: Iterable[int], text: str) -> int:
        """How many of the ids make up a text that ends where one of them does."""
        size, count = len(text.encode()), 0
        for i in ids if size else ():
            size -= len(self.bytes_of[i])
            count += 1
            if size <= 0:
                break
        return count

    def _last_words(self, ids: list[int]) -> str:
        """The end of a text, from a place where it is split whatever follows."""
        width = 16
        while True:
            text = self._text(ids[-width:])
            place = SURE_SPLIT.match(text)
            if place or width >= len(ids):
                return text[place.end() :] if place else text
            width *= 2

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of a text from those of its two halves, which may be cut at any character.

        A window around the join is split again. Up to some place its splits are the left
        half's own, and from the first place that it shares with the right half they are
        the right half's own; the window grows until it holds such a place. The ids outside
        these two places stand, and only what lies between them is encoded again.
        """
        before = self._last_words(left)
        old_before, cut = self._splits(before), len(before)
        width = max(16, cut // 4)
        while True:
            after = self._text(right[:width])
            old_after, new = self._splits(after), self._splits(before + after)
            if width < len(right):
                # Near the window's end the whole text may be split otherwise.
                sure = len(after) - self.longest_special
                old_after = [e for e in old_after[:-2] if e < sure]
                new = [e for e in new[:-2] if e < cut + sure]
            shared = {cut, *(cut + e for e in old_after)}
            end = next((e for e in new if e in shared), None)
            if end is not None or width >= len(right):
                break
            width *= 2
        end = cut + len(after) if end is None else end
        start = 0
        for old, e in zip(old_before, new):
            if old != e:
                break
            start = e
        kept = len(left) - self._count(reversed(left), before[start:])
        taken = self._count(right, after[: end - cut])
        parts = [start, *(e for e in new if start < e <= end)]
        if len(parts) == 2 and old_before[-2:-1] in ([], [start]) and min(old_after, default=end - cut) >= end - cut:
            return left[:kept] + self._join_unsplit(left[kept:], right[:taken]) + right[taken:]
        text = before + after
        return left[:kept] + [i for a, b in itertools.pairwise(parts) for i in self._part(text[a:b])] + right[taken:]

    def _join_unsplit(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of a part that the tokenizer doesn't split, from those of its two halves.

        A window around the join is encoded again and grows until it begins with the left
        side's token there and ends with the right side's. Merges are then settled: every
        two neighbours in the result are neighbours in some encoding, so no merge between
        them is left to do.
        """
        width = 2
        while True:
            a, b = left[-width:], right[:width]
            window = self._merged(b"".join(map(self.bytes_of.__getitem__, a + b)))
            if (width >= len(left) or window[0] == a[0]) and (width >= len(right) or window[-1] == b[-1]):
                return left[:-width] + window + right[width:]
            width *= 2

    def join_all(self, leaves: list[list[int]]) -> list[int]:
        """The ids of a text from those of its leaves in order, joined as a tree of pairs."""
        while len(leaves) > 1:
            odd = leaves[len(leaves) // 2 * 2 :]
            leaves = [self.join(a, b) for a, b in zip(leaves[::2], leaves[1::2])] + odd
        return leaves[0] if leaves else []


class WordEncoder:
    """Encodes words with a lower-casing BPE file whose vocabulary marks the ends of words.

    A NUL byte stands for the end mark. Joining it to a word's last byte ranks before all
    merges, since the vocabulary begins with each byte alone and each byte at a word's end.
    """

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        vocab, suffix = content["model"]["vocab"], content["model"]["end_of_word_suffix"]
        if content["model"]["type"] != "BPE" or not suffix:
            raise ValueError("a BPE tokenizer with an end-of-word suffix is needed")
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        byte = {c: b for b, c in enumerate(byte_letters())}
        pieces = {}
        for piece, i in vocab.items():
            stem = piece.removesuffix(suffix)
            pieces[bytes(map(byte.get, stem)) + b"\0" * (stem != piece)] = i
        # Ranks: bytes at a word's end, single bytes, then the merges in the file's order.
        first = sorted(pieces, key=lambda p: (0 if len(p) == 2 and p[1] == 0 else 1 if len(p) == 1 else 2, pieces[p]))
        self.ids = np.array([pieces[p] for p in first], dtype=np.uint32)
        self.ranks = tiktoken.Encoding(
            "word-end", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks={p: r for r, p in enumerate(first)}, special_tokens={}
        )
        self.newline = first.index(b"\n")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or "(?!)")
        plain = [c for c in map(chr, range(33, 0x20AD)) if PLAIN_WORD.fullmatch(c)]
        letters, numbers = ("".join(c for c in plain if unicodedata.category(c)[0] == kind) for kind in "LN")
        self.split = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\n{letters}{numbers}]+")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words in one row, and how many each word has.

        Words hold no ASCII white space, so a text's ids are those of its words in order.
        """
        text = "\n".join(words)
        if PLAIN_WORD.fullmatch(text.replace("\n", "")) and not self.special.search(text):
            ranks = self.ranks.encode_to_numpy(self.split.sub("\\g<0>\0", text.lower()) + "\n")
            ends = np.flatnonzero(ranks == self.newline)
            return self.ids[ranks[ranks != self.newline]], np.diff(ends, prepend=-1) - 1
        plain = np.array([bool(PLAIN_WORD.fullmatch(w)) and not self.special.search(w) for w in words])
        counts = np.zeros(len(words), dtype=np.int64)
        other = [e.ids for e in self.library.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False)]
        counts[~plain] = list(map(len, other))
        ids = np.empty(0, dtype=np.uint32)
        if plain.any():
            ids, counts[plain] = self.encode_words([w for w, p in zip(words, plain) if p])
        whole = np.empty(counts.sum(), dtype=np.uint32)
        mine = np.repeat(plain, counts)
        whole[mine] = ids
        whole[~mine] = np.concatenate([np.empty(0), *other])
        return whole, counts


@functools.lru_cache(maxsize=4)
def byte_encoder(tokenizer_json: str) -> ByteEncoder:
    """One encoder for each file in a Python worker, which keeps it for later tasks."""
    return ByteEncoder(tokenizer_json)


@functools.lru_cache(maxsize=4)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each file in a Python worker, which keeps it for later tasks."""
    return WordEncoder(tokenizer_json)
