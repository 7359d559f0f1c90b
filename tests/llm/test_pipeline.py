"""The stages from documents to packed sequences, one after the other. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus import prose

CLASHES = [
    "quality", "n_words", "n_lines", "kept", "base_failed", "_votes", "score", "lang_pred", "keep_id", "group_size", "fingerprint",
    "component_id", "component", "_key", "_place", "_h", "_id",
]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHES)


def row(i, text, lang="en"):
    return (i, text, lang, "s", *(f"{c} {i}" for c in CLASHES))


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    good = {i: prose(i, 90) for i in range(60)}
    rows = [row(i, t) for i, t in good.items()]
    rows += [row(100, good[3]), row(101, good[4].upper()), row(102, None), row(103, ""), row(104, "too short"), row(105, "# $ % " * 90), row(106, "12 34 5 " * 90)]
    rows += [rows[7]]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(path)

    docs = spark.read.parquet(path)
    known = {r[0]: r for r in rows}
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema == spark.read.parquet(path).schema
        found = [tuple(r) for r in docs.collect()]
        assert all(r == known[r[0]] for r in found)
        left.append(sorted(r[0] for r in found))
    both = sorted([*good, 7, 100, 101])
    # The copy with the larger id stays of equal texts, that with the smaller one of near copies.
    assert left == [both, both, sorted({*good, 100, 101} - {3}), sorted({*good, 100} - {3})]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == left[-1]


def test_an_empty_table_stays_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
