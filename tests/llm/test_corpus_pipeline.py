"""All stages in turn on a small corpus; its texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, words=80):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts, shouted ones labelled bad, copies, repeated rows, and rows with nulls."""
    rng = random.Random(21)
    rows = [(k, _text(rng), "en", "ab"[k % 2], 1) for k in range(400)]
    rows += [(k, _text(rng).upper().replace(" ", "!! $$ "), "en", "a", 1) for k in range(400, 600)]
    rows += [(1000 + k, rows[k][1] + " end", "en", "a", 1) for k in range(30)]
    rows += [rows[7], rows[7], (None, rows[8][1], None, None, None), (2000, None, None, None, None), (2001, "", "en", "b", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 400), 0) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_decides_on_what_the_one_before_kept(spark, corpus):
    docs, ids = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, corpus).checkpoint()
        assert kept.schema == docs.schema
        docs = kept
        ids.append([row.doc_id for row in kept.collect()])
    judged, ruled, single = ids
    assert not set(judged) & set(range(400, 600))
    assert len(set(judged) & set(range(400))) >= 390
    assert set(ruled) <= set(judged) and 2000 not in ruled and 2001 not in ruled
    assert len(single) == len(set(single)) and not set(single) & set(range(1000, 1030)) - {1000 + k for k in range(30) if k not in ruled}


def test_the_whole_run_ends_with_tokens(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    rows = found.collect()
    assert found.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(found.columns) > 5
    assert {row.source for row in rows} == {"a", "b"}
    assert all(row[5] for row in rows)


def test_an_empty_corpus_gives_an_empty_result(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
