"""The methods inside the corpus operators, compared with plain versions that try everything."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import language, packing, quality, sharding, toxicity


def one_edit(term, alphabet):
    """The term and all that one missing, added, wrong or swapped letter makes of it."""
    cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
    yield term
    for a, b in cuts:
        yield from (a + c + b for c in alphabet)
        if b:
            yield a + b[1:]
            yield from (a + c + b[1:] for c in alphabet)
        if len(b) > 1:
            yield a + b[1] + b[0] + b[2:]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=4, max_size=8), min_size=1, max_size=4),
    st.lists(st.text("abc", min_size=4, max_size=5), max_size=2),
    st.lists(st.text("abc", max_size=10), min_size=1, max_size=20),
)
def test_automaton_finds_every_word_one_edit_away(stems, whole, words):
    automaton = toxicity.TermAutomaton(stems, whole)
    exact = [*stems, *(w + toxicity.END for w in whole)]
    edited = {e for s in stems if len(s) >= toxicity.FUZZY_LETTERS for e in one_edit(s, "abc" + toxicity.END)}
    edited |= {e for w in whole for e in one_edit(w + toxicity.END, "abc" + toxicity.END)}
    for word in words:
        written = word + toxicity.END
        want = toxicity.EXACT if written.startswith(tuple(exact)) else toxicity.MISSPELLED if written.startswith(tuple(edited)) else 0
        assert automaton.resemblance(word)[0] == want, word


def squares(gaps):
    return sum(n * n for gap, n in Counter(gaps).items() if gap)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_every_piece_goes_where_the_sum_of_squares_stays_smallest(lengths):
    sequence, offset = packing.pack_lengths(np.array(lengths, dtype=np.int64), 12)
    gaps = []
    for n, own, at in zip(lengths, sequence, offset):
        open_now = [*gaps, 12]
        results = {i: squares([*gaps[:i], gap - n, *gaps[i + 1 :]]) for i, gap in enumerate(open_now) if gap >= n}
        assert results[own] == min(results.values()) and at == 12 - open_now[own]
        open_now[own] -= n
        gaps = open_now if own == len(gaps) else open_now[:-1]


def test_estimated_quality_tells_good_from_bad_by_unequal_rules():
    random = np.random.default_rng(4)
    good = random.random(20_000) < 0.8
    # The chance of a bad vote for good and for bad documents; a third of all votes is withheld.
    chances = np.array([[0.01, 0.9], [0.02, 0.8], [0.01, 0.7], [0.05, 0.3]])
    votes = np.where(random.random((len(good), 4)) < np.where(good[:, None], chances[:, 0], chances[:, 1]), -1, 1)
    votes[random.random(votes.shape) < 1 / 3] = 0
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = quality.estimate(patterns, counts)
    # What the true chances say of each pattern.
    likely = []
    for pattern in patterns:
        parts = [share * np.prod([p if v < 0 else 1 - p for v, p in zip(pattern, chances[:, k]) if v]) for k, share in ((0, 0.8), (1, 0.2))]
        likely.append(parts[0] / sum(parts))
    sure = np.abs(np.array(likely) - 0.5) > 0.4
    assert ((found > 0.5) == (np.array(likely) > 0.5))[sure].all()
    assert np.mean((found > 0.5)[place.ravel()] == good) > 0.93
    # Counting patterns is the same as judging each document.
    singly = quality.estimate(votes[:500], np.ones(500))
    few, where, times = np.unique(votes[:500], axis=0, return_inverse=True, return_counts=True)
    assert np.allclose(singly, quality.estimate(few, times)[where.ravel()])


def test_boundaries_lie_as_near_as_whole_texts_allow(spark):
    random = np.random.default_rng(6)
    hashes = random.integers(-(2**63), 2**63 - 1, 300)
    rows = [(int(h), i, int(random.integers(1, 500))) for i, h in enumerate(hashes[random.integers(0, 300, 900)])]
    total = sum(size for *_, size in rows)
    below = np.array([sum(size for h, _, size in rows if h < edge) for edge in [*sorted(set(hashes.tolist())), 2**63]])
    wanted = [total * k // 7 for k in range(1, 7)]
    keys = spark.createDataFrame(rows, "_h long, _i long, _size long")
    found = sharding.find_bounds(keys, wanted, 0, total, len(rows), together=total)
    for want, (bound, count) in zip(wanted, found):
        under = [size for h, i, size in rows if ((h + 2**63) << 64) + i + 2**63 < bound]
        assert len(under) == count and abs(sum(under) - want) == np.abs(below - want).min()


def lowest(value, low=-100.0, high=100.0):
    """Where convex functions of one number each are smallest, by narrowing in on it."""
    low, high = np.full(value(0.0).shape, low), np.full(value(0.0).shape, high)
    for _ in range(120):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        left = value(a) <= value(b)
        low, high = np.where(left, low, a), np.where(left, b, high)
    return (low + high) / 2


def test_weights_minimise_what_the_regularised_leader_is_charged():
    texts = ["river stone", "zug klar", "stone light", "klar schnee"]
    labels = ["en", "de", "en", "de"]
    grams = [language.ngram_counts(t) for t in texts]
    model = language.fit_language_model(grams, labels, np.ones(language.BUCKETS), epochs=2, alpha=0.7, beta=1.2, l1=0.03, l2=0.05)
    buckets = np.unique(np.concatenate([used for used, _ in grams]))
    weights, bias, bias_squares = np.zeros((len(buckets), 2)), np.zeros(2), np.zeros(2)
    squares, past = np.zeros_like(weights), []
    order = np.random.default_rng(0)
    for i in [i for _ in range(2) for i in order.permutation(4)]:
        used, counts = grams[i]
        values = np.zeros(len(buckets))
        values[np.searchsorted(buckets, used)] = model.features(used, counts)
        powers = np.exp(values @ weights + bias)
        error = powers / powers.sum() - [labels[i] == "de", labels[i] == "en"]
        gradient = np.outer(values, error)
        pull = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / 0.7
        squares += gradient**2
        past.append((gradient, pull, weights))

        def charged(w):
            # All gradients so far, a pull towards each earlier choice, and both penalties.
            steps = sum(g * w + pull * (w - before) ** 2 / 2 for g, pull, before in past)
            return steps + 1.2 / 0.7 * w**2 / 2 + 0.03 * np.abs(w) + 0.05 * w**2 / 2

        weights = lowest(charged)
        bias_squares += error**2
        bias = bias - 0.1 * error / (1 + np.sqrt(bias_squares))
    assert np.allclose(model.weights[buckets], weights, atol=1e-5) and np.abs(weights).max() > 0.05
