"""Stages of the corpus pipeline on small made-up rows with null and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], DOCUMENTS)


def test_documents_without_id_are_cleaned_and_mixed(spark):
    # Made-up texts and credential.
    rows = [(None, 'one password = "hunter2" here'), (None, "two of three"), (7, "three of the four"), (7, "three of the four")]
    docs = _documents(spark, rows)
    clean = corpus_pipeline.remove_secrets(spark, docs, "")
    want = [(None, 'one password = "[SECRET]" here'), *rows[1:]]
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter(want)
    # With one source every document is taken once.
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == Counter(rows)


def test_one_row_of_each_group_of_similar_texts_stays(spark):
    # Made-up texts.
    long, other, third = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(5, long), (5, long), (8, f"{long} more"), (None, long), (None, other), (None, other), (None, f"{other} more")]
    docs = _documents(spark, [*rows, (9, third), (9, third), (3, "")])
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 4 and {(5, long), (9, third), (3, "")} < set(got)
    assert [t.startswith(other) for i, t in got if i is None] == [True]
