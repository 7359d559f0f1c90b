"""The encoders give the same ids as the tokenizers library, on odd texts too."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewater.llm.bpe import ByteEncoder, WordEncoder


def content(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


BYTES, WORDS = ByteEncoder(content("byte_bpe_50k.json")), WordEncoder(content("word_bpe_49k.json"))
BYTE_LIBRARY = Tokenizer.from_str(content("byte_bpe_50k.json"))
WORD_LIBRARY = Tokenizer.from_str(content("word_bpe_49k.json"))

PIECES = st.sampled_from(
    ["the", " The", "'s", "'ll", "'", "  ", "\n", "\n\n", "\t", "é", "ß", "²", "½", "12", "7", "__", "...", "–", "İ", "中文",
     "e\u0301", "\u00a0", "\u0085", "\x1c", "\x00", "😀", "<|endoftext|>", "<|end", "aaaa", "abab", "ing", "tion", "Σ", "ς"]
)
TEXTS = st.lists(PIECES | st.characters(codec="utf-8"), max_size=40).map("".join)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_byte_encoder_equals_library_and_decodes(text):
    ids = BYTE_LIBRARY.encode(text, add_special_tokens=False).ids
    assert BYTES.encode(text) == ids
    assert BYTES.decode(ids) == BYTE_LIBRARY.decode(ids, skip_special_tokens=False) == text


def in_leaves(text, size):
    leaves = BYTES.leaves(text, size)
    assert "".join(leaves) == text
    return BYTES.join_all([BYTES.encode(leaf) for leaf in leaves])


@settings(max_examples=800, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_joined_leaves_equal_the_whole(text, size):
    assert in_leaves(text, size) == BYTE_LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aeinrstohlé", min_size=2, max_size=200), st.integers(1, 30))
def test_joins_inside_one_long_word(text, size):
    assert in_leaves(text, size) == BYTE_LIBRARY.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("piece", ["the cat's 12 hats, ", "word", "中文。", "文", " ", "\n\n ", "'ll", "<|endoftext|>", "<|end", "ab-12 "])
@pytest.mark.parametrize("size", [333, 1000])
def test_joins_of_long_halves_re_encode_growing_windows(piece, size):
    text = piece * 700
    assert in_leaves(text, size) == BYTE_LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_word_encoder_equals_library(text):
    words = [w for w in text.encode().split() if w]
    words = [w.decode() for w in words]
    ids, counts = WORDS.encode_words(words) if words else ([], [])
    assert list(ids) == WORD_LIBRARY.encode(text, add_special_tokens=False).ids
    assert sum(counts) == len(ids)


@pytest.mark.parametrize("code", [*range(0x20, 0x180), *range(0x2010, 0x2028), 0x20AC])
def test_every_plain_character_is_classed_as_the_library_does(code):
    c = chr(code)
    for text in (f"a{c}b", f" {c} 1{c}2", f"{c}{c}!{c}", f"x {c}'s"):
        assert BYTES.encode(text) == BYTE_LIBRARY.encode(text, add_special_tokens=False).ids
        ids, _ = WORDS.encode_words([w.decode() for w in text.encode().split()])
        assert list(ids) == WORD_LIBRARY.encode(text, add_special_tokens=False).ids
