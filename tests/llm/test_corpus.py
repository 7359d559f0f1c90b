"""The corpus operators against brute force, exact round trips and odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_bpe import content
from tidewater.llm import components, exact_dedup, language, packing, piece_counts, quality, sharding, simhash, tables, tokenize, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, kept string"
WORDS = "the river runs past old mills while herons wait in cold shallow water near bright reeds".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, empty, NULL, blank and very long texts, with a clashing column."""
    found = [(i, prose(i % 40, 60 + i % 7), "en", "x") for i in range(120)]
    found += [(200, None, None, None), (201, "", "en", "x"), (202, " \t\n", "en", "x"), (203, "word", "en", "x")]
    found += [(204, prose(1, 20_000), "en", "x"), (205, "ab" * 50_000, "en", "x"), (206, "é😀 " * 300, "fr", "x")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)], ids=["md5", "colliding"])
def test_exact_duplicates_equal_grouping_by_text(docs, rows, none, content_hash):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    found = by_id(exact_dedup.mark_exact_duplicates(docs, keep="largest", content_hash=content_hash))
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        group = groups[text or ""]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(group), len(group), i == max(group))
    assert exact_dedup.mark_exact_duplicates(none).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs, keep="smallest")
    assert kept.columns == docs.columns
    want = {min(g): next(r for r in rows if r[0] == min(g)) for g in groups.values()}
    assert {r["doc_id"]: tuple(r) for r in kept.collect()} == want


def test_encoding_in_leaves_round_trips(docs, rows, none):
    file = content("byte_bpe_50k.json")
    library = Tokenizer.from_str(file)
    tokens = tokenize.encode_texts(docs, file, returned=["doc_id"], leaf_chars=500)
    found = by_id(tokens)
    for i, text, *_ in rows:
        assert found[i]["token_ids"] == library.encode(text or "", add_special_tokens=False).ids
    decoded = by_id(tokenize.decode_ids(tokens, file))
    assert {i: r["text"] for i, r in decoded.items()} == {i: t or "" for i, t, *_ in rows}
    assert tokenize.encode_texts(none, file).count() == 0


def fingerprint(text):
    words = (text or "").encode().lower().split()
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, links):
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_near_duplicates_equal_comparing_all_pairs(docs, rows, none):
    prints = {i: fingerprint(t) for i, t, *_ in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = classes(prints, pairs)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in found.items()} == {i: (prints[i], want[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("crowd", [2, 10_000])
@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_join_all_close_fingerprints(spark, crowd, max_bits):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(5)}
    signed = {v - 2**64 if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = [tuple(r) for r in simhash.similar_fingerprints(df, max_bits, crowd).collect()]

    def bits(a, b):
        return ((a ^ b) % 2**64).bit_count()

    assert all(bits(a, b) <= max_bits for a, b in links)
    assert classes(signed, links) == classes(signed, [(a, b) for a in signed for b in signed if a < b and bits(a, b) <= max_bits])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {n: c for n, c in classes({n for link in links for n in link}, links).items() if n != c}
    assert found == want


def test_archives_round_trip_and_revisit(spark, tmp_path):
    page, tricky = "<p>" + prose(3, 300), "x\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n" * 40
    pages = [(1, "http://a.org/x", page), (2, None, page), (3, "http://b.a.org/ y\n", page), (4, "http://a.org/x", tricky), (5, "u", None), (6, "u", "é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df.repartition(3), f"{tmp_path}/w", F.timestamp_seconds("page_id"))
    index = warc.capture_index(spark, f"{tmp_path}/w").collect()
    assert [tuple(r)[:3] for r in index] == sorted(tuple(r)[:3] for r in index)
    found = {int(r["record_id"]): r for r in index}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", "3"), 2: ("revisit", "3"), **{i: ("response", None) for i in (3, 4, 5, 6)}}
    warc.write_archives(df.limit(0), f"{tmp_path}/e", F.timestamp_seconds("page_id"))
    assert warc.capture_index(spark, f"{tmp_path}/e").count() == 0


def test_loser_tree_merges_like_sorting():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(12))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(e for run in runs for e in run)


def test_piece_counts_equal_greedy_matching(docs, rows):
    rng = random.Random(5)
    pieces = {"▁", "▁the", "er", "ed", "s", "riv", "rive", "old", "herons", "he", "r", "ab", "aba"} | {rng.choice(WORDS)[:k] for k in range(1, 9) for _ in range(5)}

    def greedy(word):
        count, at = 0, 0
        while at < len(word):
            size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0) if len(word) < 1000 else next(
                (n for n in range(min(12, len(word) - at), 0, -1) if word[at : at + n] in pieces), 0)
            count, at = count + (1 if size else len(word[at].encode())), at + max(size, 1)
        return count

    found = by_id(piece_counts.count_pieces(docs, pieces))
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        assert (found[i]["n_words"], found[i]["n_tokens"]) == (len(words), sum(greedy("▁" + w) for w in words))


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs, none):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int"))).alias("text"))
    for part_rows in (100, 10_000):
        shards = defaultdict(list)
        for r in sharding.shard_by_bytes(many, 8, part_rows=part_rows).collect():
            shards[r["shard"]].append((r["slot"], len(r["text"]) + 1))
        sizes = [sum(n for _, n in s) for s in shards.values()]
        assert len(sizes) == 8 and max(sizes) - min(sizes) <= 202
        assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in shards.values())
    assert sharding.shard_by_bytes(docs).count() == docs.count()
    assert sharding.shard_by_bytes(none).count() == 0


def test_packing_fills_sequences_and_keeps_every_token(docs, rows, none):
    file = content("word_bpe_49k.json")
    library = Tokenizer.from_str(file)
    packed = packing.pack_documents(docs, file, length=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in rows:
        total = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert sorted(pieces[i]) == [(k, k * 256, min(256, total - k * 256)) for k in range(-(-total // 256))]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in packed) / 256 + 1
    assert packing.pack_documents(none, file).count() == 0


def test_quality_counts_equal_a_plain_count(docs, rows, none):
    extra = {300: "a b c a b c\n\n a\n a\nx | y", 301: "### $$$ " * 60}
    df = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(extra.items()), "doc_id long, text string"))
    found = by_id(quality.judge_quality(df))
    for i, text in {**{i: t for i, t, *_ in rows}, **extra}.items():
        words = [w.decode() for w in (text or "").encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {k for at, w in enumerate(windows) if times[w] > 1 for k in (at, at + 1, at + 2)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"], found[i]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert found[i]["n_symbols"] == sum((text or "").count(s) for s in "#*$%&|<>")
        assert not (found[i]["kept"] and found[i]["base_failed"])
    assert all(found[i]["kept"] for i in range(120)) and not found[301]["kept"]
    assert quality.judge_quality(none).count() == 0


def test_languages_are_told_apart_on_rows_not_trained_on(spark, none):
    made_up = {"en": WORDS, "xx": "zug klar schnee über grün weiß mühle fluß kalt schilf".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(made_up[lang], k=12)), lang) for i in range(300) for lang in ["en" if i % 2 else "xx"]]
    rows += [(900, None, "en"), (901, "123 !", "en"), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(df, F.col("doc_id") % 5 != 0)
    found = by_id(language.identify_language(df, model))
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[:300] if i % 5 == 0]) > 0.95
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i in (900, 901, 902))
    assert 0 < (model.weights == 0).mean() < 1
    assert language.train_language_model(none, F.lit(True)) is None


def test_toxicity_finds_misspelled_terms_and_spares_clean_texts(spark, docs, none):
    terms = ["grumblefink", "snorkwit", "blatherdolt"]  # invented insults
    rng = random.Random(3)

    def text(i, toxic):
        words = prose(i, 60).split()
        for _ in range(4 if toxic else 0):
            words[rng.randrange(60)] = rng.choice(terms)
        return " ".join(words)

    rows = [(i, text(i, i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    rows += [(900, prose(9, 30) + " grumblfink you snorkwitt and blatherdolt", None), (901, None, None), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(df.drop("toxic"), df.drop("text"), F.col("doc_id") % 4 != 2)
    found = by_id(toxicity.score_toxicity(df, model))
    assert all(found[i]["predicted"] == toxic for i, _, toxic in rows[:500])
    assert found[900]["predicted"] == 1 and found[901]["predicted"] == found[902]["predicted"] == 0
    automaton = toxicity.TermAutomaton(terms)
    assert [automaton.match(w) for w in ("snorkwits", "snorkwt", "snorkxwit", "norkwit", "river", "")] == [1, 2, 2, 2, 0, 0]
    assert toxicity.score_toxicity(none, model).count() == 0


def test_toxicity_finds_short_and_masked_misspellings_but_not_clean_neighbours(spark):
    terms, neighbours = ["glorb", "snerf", "quib", "grumblefink"], ["glory", "serf", "quip"]  # invented insults, and words close to them
    rng = random.Random(4)

    def text(i, chosen):
        words = prose(i, 60).split()
        for at in rng.sample(range(60), 4):
            words[at] = rng.choice(chosen)
        return " ".join(words)

    rows = [(i, text(i, terms if i % 5 == 0 else neighbours), int(i % 5 == 0)) for i in range(500)]
    only = {
        900: ["golrb", "snrf", "quiib", "snerrf"],
        901: ["gl*rb,", "sn3rf!", "qu1b", "gl-orb"],
        902: ["gr*mblefink", "grumbl3finks", "(grumb1efink)", "gurmblefink"],
        903: neighbours,
    }
    rows += [(i, text(i, words), None) for i, words in only.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(df.drop("toxic"), df.drop("text"), F.col("doc_id") % 4 != 2)
    found = by_id(toxicity.score_toxicity(df, model))
    assert [found[i]["predicted"] for i in only] == [1, 1, 1, 0]
    assert all(found[i]["predicted"] == toxic for i, _, toxic in rows[:500])
    assert all(model.terms.kind(w) == toxicity.MISSPELLED for i in (900, 901, 902) for w in only[i])
    assert not any(map(model.terms.kind, [*neighbours, "river", "glorious", "12", "--", ""]))


def test_documents_stay_if_none_states_its_language(spark):
    rows = [(1, prose(1, 20), None, "x"), (2, "été", None, "x"), (3, "123 !", None, "x"), (4, "", None, "x"), (5, None, None, "x")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_near_copies_go_by_row_where_ids_are_shared_or_missing(spark):
    first, second, third = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(2, first.upper()), (2, second), (1, first), (None, first.title()), (None, third), (None, third.upper()), (7, third.title())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, first), (2, second), (7, third.title())]
    nameless = corpus_pipeline.drop_near_copies(spark, docs.filter("doc_id IS NULL"), "").collect()
    assert sorted(r["text"].lower() for r in nameless) == sorted([first, third])


def test_saved_steps_keep_their_schema(none):
    assert tables.saved(none, "empty").dtypes == none.dtypes
    assert os.environ["TOKENIZER_DIR"]
