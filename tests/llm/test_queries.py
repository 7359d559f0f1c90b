"""Every corpus query over a folder of small tables, column by column against plain Python.

All texts, labels and vectors are made up for these tests. The tables hold a repeated row,
copies, NULL, empty and very long texts, and columns named like those that the queries add.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.test_bpe import content
from tests.llm.test_corpus import classes, fingerprint, prose
from tidewater.llm import queries

FOREIGN = "zug klar schnee über grün weiß mühle fluß kalt schilf nebel".split()
INSULTS = ["grumblefink", "snorkwit", "blatherdolt"]  # invented
CLASHES = ["kept", "score", "shard", "piece", "fingerprint", "n_words", "keep_id", "token_ids", "length"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHES)


def documents():
    rng = random.Random(11)
    rows = []
    for i in range(200):
        words = rng.choices(FOREIGN, k=80) if i % 4 == 3 else prose(i % 150, 80).split()
        if i % 5 == 0:
            words[3] = words[40] = words[71] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), "xx" if i % 4 == 3 else "en"))
    odd = [None, "", " \n\t", "½ ² Ⅷ", "word", prose(5, 12_000), "ab" * 40_000, "é😀 <|end|> " * 200, "a b c a b c\n\n a\n a\nx | y", "### $$$ " * 60]
    rows += [(300 + i, text, None) for i, text in enumerate(odd)]
    return [(*r, "s", *CLASHES) for r in [*rows, rows[7]]]


ROWS = documents()
TEXTS = [(r[0], r[1] or "") for r in ROWS]


def write(spark, folder, rows, vectors):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(any(x in text for x in INSULTS)), 1) for i, text in {r[0]: r[1] or "" for r in rows if r[0] < 300}.items()]
    spark.createDataFrame(marks, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, None if i % 9 == 0 else f"http://a{i % 7}.org/p?q={i}", r[1]) for i, r in enumerate(rows[:-1])]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, score string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def made_vectors():
    random_ = np.random.default_rng(3)
    found = [(i, random_.standard_normal(12).tolist(), "x") for i in range(300)]
    found += [(400 + i, found[5][1], "x") for i in range(40)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, [float("inf")] * 12, [1.0, 2.0]]
    return found + [(500 + 20 * i, v, "x") for i, v in enumerate(odd)] + [found[20]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("tables"), ROWS, made_vectors())


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    tables = {
        "documents": SCHEMA,
        "labels": "doc_id long, toxic int, quality int",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>, score string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def part(i, parts):
    return zlib.crc32(str(i).encode()) % parts


QUERIES = [
    queries.exact_duplicates, queries.encoded_documents, queries.near_duplicates, queries.archived_pages, queries.token_counts, queries.toxic_documents,
    queries.document_shards, queries.packed_documents, queries.document_languages, queries.document_quality, queries.embedding_neighbours,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[text].append(i)
    want = [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in TEXTS]
    assert rows_of(queries.exact_duplicates(spark, folder)) == sorted(want, key=repr)


def test_encoded_documents(spark, folder):
    library = Tokenizer.from_str(content("byte_bpe_50k.json"))
    want = []
    for i, text in TEXTS:
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded)]
        want.append((i, len(ids), *digests))
    assert rows_of(queries.encoded_documents(spark, folder)) == sorted(want, key=repr)


def test_near_duplicates(spark, folder):
    prints = {i: fingerprint(t) for i, t in TEXTS}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    least = classes(prints, links)
    assert rows_of(queries.near_duplicates(spark, folder)) == sorted(((i, f"{prints[i]:016x}", least[i]) for i, _ in TEXTS), key=repr)


def test_archived_pages(spark, folder):
    payloads = [(r[1] or "").encode() for r in ROWS[:-1]]
    holder = {p: i for i, p in enumerate(payloads) if len(p) >= 1000}
    found = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    want = []
    for i, payload in enumerate(payloads):
        other = holder.get(payload, i)
        want.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if other == i else "revisit", None if other == i else other))
    assert rows_of(found) == sorted(want, key=repr)


def test_token_counts(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    longest = max(map(len, pieces))

    def greedy(word):
        count = at = 0
        while at < len(word):
            size = next((n for n in range(min(longest, len(word) - at), 0, -1) if word[at : at + n] in pieces), 0)
            count, at = count + (1 if size else len(word[at].encode())), at + max(size, 1)
        return count

    known = {}
    want = []
    for i, text in TEXTS:
        words = [w.decode() for w in text.encode().split()]
        known |= {w: greedy("▁" + w) for w in set(words) - known.keys()}
        want.append((i, len(words), sum(known[w] for w in words)))
    found = queries.token_counts(spark, folder).select("doc_id", "n_words", "n_tokens")
    assert rows_of(found) == sorted(want, key=repr)


def changed_where(spark, tmp_path, chosen):
    """The same tables with other texts, languages and labels for the chosen documents."""
    rows = [(r[0], " ".join(INSULTS * 20), "zz", *r[3:]) if chosen(r[0]) else r for r in ROWS]
    return write(spark, tmp_path / "changed", rows, [])


def learned(rows):
    """The results for documents that are learned from, but for rounding errors."""
    return [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows if not r[1]]


def test_toxic_documents(spark, folder, tmp_path):
    found = rows_of(queries.toxic_documents(spark, folder))
    assert [(i, held) for i, held, _, _ in found] == sorted(((i, part(i, 4) == 2) for i, _ in TEXTS), key=repr)
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, _, score, predicted in found)
    texts = dict(TEXTS)
    assert all(predicted == any(x in texts[i] for x in INSULTS) for i, _, _, predicted in found if i < 300)
    again = rows_of(queries.toxic_documents(spark, changed_where(spark, tmp_path, lambda i: part(i, 4) == 2)))
    assert learned(again) == learned(found)


def test_document_shards(spark, folder):
    found = queries.document_shards(spark, folder).collect()
    assert found[0].__fields__ == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    want = sorted((i, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None) for i, t in TEXTS)
    assert sorted((r["doc_id"], r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in found) == want
    slots, homes = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_packed_documents(spark, folder):
    library = Tokenizer.from_str(content("word_bpe_49k.json"))
    want = []
    for i, text in TEXTS:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        cut = [ids[k : k + 4096] for k in range(0, len(ids), 4096)]
        want += [(i, k, k * 4096, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(cut)]
    found = queries.packed_documents(spark, folder)
    assert rows_of(found.select("doc_id", "piece", "start", "length", "ids_crc32")) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in found.collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))]).tolist()
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(w[3] for w in want) // 4096) + 1


def test_document_languages(spark, folder, tmp_path):
    found = rows_of(queries.document_languages(spark, folder))
    assert [(i, held) for i, held, _, _ in found] == sorted(((i, part(i, 5) == 0) for i, _ in TEXTS), key=repr)
    lang = {r[0]: r[2] for r in ROWS}
    assert all(predicted == lang[i] and 0.5 < score <= 1 for i, _, predicted, score in found if i < 300)
    letterless = {i for i, text in TEXTS if not any(c.isalpha() for c in text)}
    assert {300, 301, 302, 303, 309} == letterless == {i for i, _, predicted, _ in found if predicted == "und"}
    again = rows_of(queries.document_languages(spark, changed_where(spark, tmp_path, lambda i: part(i, 5) == 0)))
    assert learned(again) == learned(found)


def test_document_quality(spark, folder):
    want = []
    for i, text in TEXTS:
        words = [w.decode() for w in text.encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = len({k for at, w in enumerate(windows) if times[w] > 1 for k in (at, at + 1, at + 2)})
        lines = [line for line in text.split("\n") if line.encode().split()]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want.append((i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w), len(lines) - len(set(lines)), repeated, failed))
    found = queries.document_quality(spark, folder)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows_of(found.select(*columns)) == sorted(want, key=repr)
    assert all(r["kept"] != r["base_failed"] for r in found.filter(F.col("doc_id") < 300).collect())
    assert found.filter("kept and base_failed").count() == 0


def test_embedding_neighbours(spark, folder):
    known = {}
    for i, vector, _ in made_vectors():
        values = np.array(vector if vector and None not in vector else [np.nan], dtype=np.float32).astype(float)
        if np.isfinite(values).all() and values.any():
            known[i] = np.pad(values, (0, 12 - len(values)))
    hits = total = 0
    found = defaultdict(list)
    for query, rank, i, score in sorted(map(tuple, queries.embedding_neighbours(spark, folder).collect())):
        found[query].append((rank, i, score))
    assert set(found) == {i for i in known if i % 20 == 0}
    for query, rows in found.items():
        want = sorted((-float(known[i] @ known[query]), i) for i in known if i != query)[:20]
        assert [rank for rank, _, _ in rows] == list(range(1, 21))
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        assert np.allclose([s for _, _, s in rows], [known[i] @ known[query] for _, i, _ in rows], rtol=0, atol=1e-12)
        hits, total = hits + len({i for _, i, _ in rows} & {i for _, i in want}), total + 20
    assert hits / total >= 0.9
    assert {i for _, i, _ in found[400]} <= {5, *range(401, 440)}
