"""Tests for the corpus jobs on sample tables with injected nulls and on empty tables."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.support import sample_folder
from trailkeep.llm import jobs
from trailkeep.llm.plain_sql import HIGHEST_INNER_PRODUCTS

JOBS = [
    jobs.simhash_groups,
    jobs.license_scan,
    jobs.exact_neighbours,
    jobs.quality_verdicts,
    jobs.personal_data_spans,
    jobs.language_predictions,
    jobs.source_mix,
    jobs.token_shards,
    jobs.piece_round_trip,
    jobs.url_verdicts,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    dirty_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    rng = np.random.default_rng(0)
    for name in ("documents", "embeddings", "labels", "pages"):
        table = pq.read_table(f"{sample_folder('sf0.01')}/{name}.parquet")
        ids, *value_columns = table.columns
        with_nulls = [
            column.take(pa.array(np.arange(len(ids)), mask=rng.random(len(ids)) < 0.02))
            for column in value_columns
        ]
        pq.write_table(
            pa.table([ids, *with_nulls], schema=table.schema),
            dirty_dir / f"{name}.parquet",
        )
        pq.write_table(table.schema.empty_table(), empty_dir / f"{name}.parquet")
    return {"odd": dirty_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run all jobs concurrently, since a single job leaves most cores idle."""

    def run_job(job, dataset):
        return job(spark, str(folders[dataset])).toArrow().to_pandas()

    with ThreadPoolExecutor(4) as pool:
        return {
            (job, dataset): pool.submit(run_job, job, dataset)
            for dataset in folders
            for job in JOBS
        }


@pytest.fixture
def beside_documents(folders, results):
    """Return a function that joins per-document job output to documents and labels, sorted by id."""

    def join_with_documents(job):
        docs, labels = (
            pq.read_table(folders["odd"] / f"{name}.parquet").to_pandas()
            for name in ("documents", "labels")
        )
        result_df = results[job, "odd"].result()
        assert sorted(result_df.doc_id) == sorted(docs.doc_id)
        joined_df = result_df.merge(docs, on="doc_id", suffixes=("", "_given")).merge(
            labels, "left"
        )
        return joined_df.fillna({"text": ""}).sort_values("doc_id")

    return join_with_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_same_columns(results, job):
    empty_df = results[job, "empty"].result()
    assert empty_df.empty
    assert list(empty_df) == list(results[job, "odd"].result())


def test_duplicates_share_min_doc_id_as_component_id(beside_documents):
    docs = beside_documents(jobs.simhash_groups)
    assert docs.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert docs.groupby("text").component_id.nunique().max() == 1
    assert (
        docs.groupby("component_id").doc_id.transform("min") == docs.component_id
    ).all()


def test_detects_licenses_only_in_documents_with_notices(beside_documents):
    docs = beside_documents(jobs.license_scan)
    assert (
        (docs.licenses != "") == docs.text.str.contains("License|All rights reserved")
    ).all()


def test_neighbours_match_reference_sql(folders, results):
    with duckdb.connect() as conn:
        conn.read_parquet(str(folders["odd"] / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = conn.sql(HIGHEST_INNER_PRODUCTS).fetchall()
    result_df = results[jobs.exact_neighbours, "odd"].result()
    assert sorted(result_df.itertuples(index=False)) == sorted(expected)


def test_calibrated_rules_drop_low_quality_and_keep_high_quality_documents(
    beside_documents,
):
    docs = beside_documents(jobs.quality_verdicts)
    assert not docs.kept[docs.base_failed].any()
    eval_df = docs[~docs.base_failed]
    assert eval_df.kept[eval_df.quality == 1].mean() >= 0.99
    assert eval_df.kept[(eval_df.quality == 0) & (eval_df.lang == "en")].mean() <= 0.1


def test_reports_spans_only_for_documents_with_pii_patterns(beside_documents):
    for doc in beside_documents(jobs.personal_data_spans).itertuples():
        base_spans = re.findall(r"(?:email|ip|card|phone):\d+:\d+", doc.spans)
        assert doc.base_sha256 == digest(",".join(base_spans))
        assert doc.n_email + doc.n_ip + doc.n_card + doc.n_phone == len(base_spans)
        assert bool(doc.spans) == bool(re.search(r"@|\d{3}|\d\.\d+\.\d", doc.text))


def test_predicts_language_of_held_out_documents(beside_documents):
    docs = beside_documents(jobs.language_predictions)
    assert list(docs.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert ((docs.lang_pred == "und") == (docs.text == "")).all()
    eval_df = docs[docs.held_out & docs.lang.notna() & (docs.text != "")]
    assert (eval_df.lang_pred == eval_df.lang).mean() >= 0.99


def test_source_mix_matches_targets_within_tolerance(beside_documents):
    sources = beside_documents(jobs.source_mix).groupby("source", dropna=False)
    assert np.allclose(sources.taken.sum(), sources.target.first(), rtol=0.01)


def test_stored_token_ids_match_reference_tokenizer(beside_documents):
    docs = beside_documents(jobs.token_shards)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch_fast(list(docs.text), add_special_tokens=False)
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    assert list(docs.ids_crc32) == list(map(zlib.crc32, ids))
    assert list(docs.start + docs.n_tokens) == list(np.cumsum(list(map(len, ids))))


def test_piece_digests_match_sentencepiece(beside_documents):
    tokenizer = SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_MODEL))
    for doc in beside_documents(jobs.piece_round_trip).itertuples():
        ids = tokenizer.encode(doc.text)
        assert (doc.n_tokens, doc.ids_sha256) == (
            len(ids),
            digest(",".join(map(str, ids))),
        )
        assert doc.decoded_sha256 == digest(tokenizer.decode(ids))
        assert doc.spanned_bytes == len(doc.text.encode())


def test_every_page_is_allowed_or_blocked(folders, results):
    result_df = results[jobs.url_verdicts, "odd"].result()
    pages = pq.read_table(folders["odd"] / "pages.parquet")
    assert sorted(result_df.page_id) == sorted(pages["page_id"].to_pylist())
    assert set(result_df.verdict) == {"allow", "block"}
