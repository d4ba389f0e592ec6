"""Tests for each pipeline stage on a corpus with known edge cases. The email address is fake."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    split_words,
    write_tables,
    with_extra_columns,
)
from tests.support import row_counts
from trailkeep.llm.jobs import PIECE_MODEL, read_table, tokenizer_file
from trailkeep.session import materialize

CLEAN_DOC_IDS = range(120)
REJECTED_DOCS = {200: None, 201: "", 202: "12 34", 203: "незнакомое письмо"}
COPY, PRIVATE, LONG = 300, 301, 302


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 40
    rows = [
        (i, generate_text(rng, 60, languages[i]), languages[i], ["x", None][i % 2])
        for i in CLEAN_DOC_IDS
    ]
    rows += [
        *REJECTED_DOCS.items(),
        *rows[:10],
        (COPY, rows[0][1].upper(), "aa", "x"),
        (PRIVATE, f"{generate_text(rng, 30)} someone@example.com", "aa", "x"),
        (LONG, generate_text(rng, 2000), None, "x"),
        (None, generate_text(rng, 30), "aa", "x"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs = with_extra_columns(
        docs, "score fingerprint identity row masked copies size pieces ids"
    )
    return write_tables(tmp_path_factory.mktemp("corpus"), documents=docs)


@pytest.fixture(scope="module")
def after(spark, folder):
    docs = read_table(spark, folder, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, folder))
    return stage_outputs


def test_intermediate_stages_preserve_schema(spark, folder, after):
    *intermediate_dfs, _ = after.values()
    assert all(
        df.dtypes == read_table(spark, folder, "documents").dtypes
        for df in intermediate_dfs
    )


def test_language_filter_drops_only_unidentified_texts(after):
    expected = Counter([*CLEAN_DOC_IDS, *CLEAN_DOC_IDS[:10], COPY, PRIVATE, LONG, None])
    assert row_counts(after["language_id"], "doc_id") == expected


def test_removes_exact_and_near_duplicates(after):
    assert row_counts(after["simhash_near_dedup"], "doc_id") == Counter(
        [*CLEAN_DOC_IDS, PRIVATE, LONG, None]
    )


def test_masking_changes_only_rows_with_pii(after):
    assert after["pii"].count() == after["simhash_near_dedup"].count()
    (changed,) = after["pii"].exceptAll(after["simhash_near_dedup"]).collect()
    assert (changed.doc_id, changed.n_chars) == (PRIVATE, len(changed.text))
    assert changed.text.endswith(" [EMAIL]")


def test_source_word_counts_match_target_weights(after):
    word_counts = Counter()
    for row in after["source_mixing"].collect():
        word_counts[row.source] += len(split_words(row.text))
    total = sum(len(split_words(row.text)) for row in after["pii"].collect())
    assert word_counts == pytest.approx(
        {"x": total * 5 / 7, None: total * 2 / 7}, rel=0.02
    )


def test_run_encodes_every_mixed_row(spark, folder, after):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    encoded_rows = corpus_pipeline.run(spark, folder).collect()
    decoded = Counter((row.doc_id, tokenizer.decode(row.ids)) for row in encoded_rows)
    assert decoded == row_counts(after["source_mixing"], "doc_id", "text")


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    stage_calls = []

    def select_ids(spark, docs, sf_dir):
        stage_calls.append("shorten")
        return docs.select("doc_id")

    def fail_once(spark, docs, sf_dir):
        stage_calls.append("die_once")
        return (
            docs
            if len(stage_calls) > 2
            else docs.filter(F.raise_error("lost").isNull())
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", select_ids), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert stage_calls == ["shorten", "die_once", "die_once"]
    assert row_counts(resumed_df) == row_counts(
        read_table(spark, folder, "documents"), "doc_id"
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=documents(spark, []))
    ).isEmpty()
