"""Document quality by weak supervision: rules vote, and their accuracies are estimated.

Each rule looks at one property of a text and votes good, bad, or abstains. Expectation
maximisation over how often each pattern of votes occurs finds how reliable every rule is;
a document's posterior probability of being good then decides, not a single rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved, with_text_columns, word_codes

SYMBOLS = "[#*$%&|<>]"
ASCII_SPACE = " \t\n\x0b\x0c\r"
COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_letter_words long, n_letters long, n_capitals long"


#: Per rule: a count, what it is divided by, then the range in which the ratio is a vote
#: for good, and the wider one beyond which it is a vote for bad.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", (0, 0.05), (0, 0.1)),
    "word_length": ("word_chars", "n_words", (3.5, 8), (2.5, 12)),
    "words_with_letters": ("n_letter_words", "n_words", (0.85, 1), (0.7, 1)),
    "letters": ("n_letters", "word_chars", (0.8, 1), (0.65, 1)),
    "repeated_words": ("n_repeat_words", "n_words", (0, 0.15), (0, 0.3)),
    "repeated_lines": ("n_dup_lines", "n_lines", (0, 0.2), (0, 0.5)),
    "capitals": ("n_capitals", "n_letters", (0, 0.2), (0, 0.5)),
}


def repeated_words(codes: np.ndarray, distinct: int, window: int = 3) -> int:
    """How many words lie in a window of words that occurs twice or more, first one included."""
    count = len(codes) - window + 1
    if count < 2:
        return 0
    keys = codes[:count].astype(np.int64)
    for shift in range(1, window):
        if int(keys.max()) >= 2**62 // max(distinct, 1):
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * distinct + codes[shift : shift + count]
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    if len(times) == count:
        return 0
    marks = np.zeros(len(codes) + 1, dtype=np.int64)
    starts = np.flatnonzero(times[inverse] > 1)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + window, -1)
    return int((np.cumsum(marks) > 0).sum())


def count_properties(docs: DataFrame, text_column: str = "text", returned: list[str] | None = None) -> DataFrame:
    """Add the counts that the rules use to the ``returned`` columns (all by default).

    Words are what ASCII white space separates. NULL and empty texts count zero everywhere.
    """

    def compute():
        def run(texts: pa.Array) -> dict:
            words, codes, starts = word_codes(texts)

            def total(each: pa.Array) -> np.ndarray:
                values = each.to_numpy(zero_copy_only=False).astype(np.int64)
                return np.diff(np.concatenate([[0], np.cumsum(values[codes])])[starts])

            lines = [[line for line in t.split("\n") if line.strip(ASCII_SPACE)] for t in texts.to_pylist()]
            return {
                "n_words": np.diff(starts),
                "word_chars": total(pc.utf8_length(words)),
                "n_symbols": total(pc.count_substring_regex(words, SYMBOLS)),
                "n_lines": [len(x) for x in lines],
                "n_dup_lines": [len(x) - len(set(x)) for x in lines],
                "n_repeat_words": [repeated_words(codes[a:b], len(words)) for a, b in zip(starts, starts[1:])],
                "n_letter_words": total(pc.match_substring_regex(words, r"\p{L}")),
                "n_letters": total(pc.count_substring_regex(words, r"\p{L}")),
                "n_capitals": total(pc.count_substring_regex(words, r"\p{Lu}")),
            }

        return run

    return with_text_columns(docs, text_column, COUNTS, compute, returned)


def votes() -> Column:
    """One vote per rule: 1 for good, -1 for bad, 0 to abstain."""
    cast = []
    for part, whole, good, bad in RULES.values():
        ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        cast.append(F.when(ratio.between(*good), 1).when(~ratio.between(*bad), -1).otherwise(0))
    return F.array(*cast)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The posterior probability of good for each pattern of votes.

    ``patterns`` has one row per pattern and one column per rule. A vote's chance to be bad
    is estimated for good and for bad documents. It starts from rules that are usually
    right, and a bad vote never speaks for a document: so one without bad votes is good.
    """
    bad, voted = patterns < 0, patterns != 0
    posterior = np.where(bad.any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        weight = np.stack([posterior * counts, (1 - posterior) * counts])
        share_good = max(0.5, (weight[0].sum() + 2) / (counts.sum() + 3))
        # As if each rule had also voted on a hundred good documents and a few bad ones.
        in_good = (weight[0] @ bad + 1) / (weight[0] @ voted + 100)
        in_bad = np.maximum((weight[1] @ bad + 1) / (weight[1] @ voted + 2), in_good)
        chance = [np.prod(np.where(bad, p, np.where(voted, 1 - p, 1)), axis=1) for p in (in_good, in_bad)]
        found = share_good * chance[0] / (share_good * chance[0] + (1 - share_good) * chance[1])
        if np.abs(found - posterior).max(initial=0) < 1e-9:
            break
        posterior = found
    return posterior


def judge_quality(
    docs: DataFrame, text_column: str = "text", threshold: float = 0.5, min_words: int = 50, returned: list[str] | None = None
) -> DataFrame:
    """Add the counted properties, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    A document with fewer than ``min_words`` words, or over half of whose words lie in
    repeated three-word windows, fails the base rules and isn't kept; others are kept if
    their quality reaches the threshold. So NULL and empty texts aren't kept. Repeated rows
    get the same verdict, and columns of ``docs`` with the added names are replaced.
    An empty table gives an empty result.
    """
    added = ("quality", "base_failed", "kept", "_votes")
    returned = [c for c in (returned or docs.columns) if c.lower() not in added]
    voted = saved(count_properties(docs, text_column, returned).withColumn("_votes", votes()), "votes")
    # There are at most 3 ** len(RULES) patterns, however many documents.
    found = voted.groupBy("_votes").count().collect()
    posterior = estimate(np.array([r["_votes"] for r in found]).reshape(-1, len(RULES)), np.array([r["count"] for r in found]))
    rows = [(r["_votes"], float(p)) for r, p in zip(found, posterior)]
    table = docs.sparkSession.createDataFrame(rows, "_votes array<int>, quality double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.join(F.broadcast(table), "_votes").drop("_votes").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
