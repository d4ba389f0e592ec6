"""Jobs that run each operator on a full table, called as `job(spark, data_dir)`.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id,
quality, toxic), `embeddings.parquet` (vec_id, embedding) and `pages.parquet` (page_id, url).
Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.llm import quality
from trailkeep.llm.language import identify_language, train_language_model
from trailkeep.llm.licenses import find_license_matches
from trailkeep.llm.mixing import cycled_weights, plan_mix
from trailkeep.llm.neighbours import nearest_neighbours
from trailkeep.llm.pieces import encode_pieces
from trailkeep.llm.pii import find_pii_spans, train_span_classifier
from trailkeep.llm.pii_labelers import BASE_KINDS
from trailkeep.llm.simhash import find_near_duplicate_groups
from trailkeep.llm.token_store import TokenStore
from trailkeep.llm.urls import UrlRule, extract_host_and_path, classify_urls
from trailkeep.operators.joins import join_by_key
from trailkeep.session import generate_scratch_path, materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Flag the 25% of documents held out from language ID training. False for a null `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, maximum containment and spans as `license:start:end`."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_license_matches("text").alias("found")).select(
        "doc_id",
        F.size("found").cast("long").alias("n_notices"),
        F.concat_ws(",", F.sort_array(F.array_distinct("found.license"))).alias(
            "licenses"
        ),
        F.array_max("found.containment").alias("containment"),
        _format_spans(F.col("found"), "license").alias("spans"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantised to 1/256 steps."""
    scaled = F.transform("embedding", lambda x: _finite_floor(256 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", scaled.alias("vector")
    )
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated cutoffs."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metrics = materialize(quality.measure(docs, stratum=F.col("lang")))
    results = quality.apply_cutoffs(metrics, quality.calibrate(metrics, labels))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII spans per document as `kind:start:end`, plus counts and a hash for base kinds."""
    docs = read_table(spark, data_dir, "documents")
    spans_col = F.col("found")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    spans = find_pii_spans("text", train_span_classifier(docs))
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans_col, "kind").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and segment count. Training excludes the holdout."""
    docs = read_table(spark, data_dir, "documents")
    prediction = identify_language(
        "text", train_language_model(docs.filter(~held_out()))
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.segments").cast("long").alias("n_segments"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to sample for a source-weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write token ids to `target`, then read back each document's offset and checksum."""
    store = TokenStore(spark, target or generate_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), END_ID
    )
    checksums = (
        store.documents(packed=True).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return store.with_start(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's piece ids and decoded text, and the byte length spanned."""
    encoded = encode_pieces("text", tokenizer_file(PIECE_MODEL), with_decoded=True)
    pieces = read_table(spark, data_dir, "documents").select(
        "doc_id", encoded.alias("pieces")
    )
    id_strings = F.col("pieces.ids").cast("array<string>")
    offsets = F.col("pieces.offsets")
    return pieces.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", id_strings), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        (F.element_at(offsets, -1) - offsets[0]).cast("long").alias("spanned_bytes"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the path, as in `/en/7817.html`.
    A page is labelled bad if its document is toxic or low quality.
    """
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    doc_id = F.regexp_extract(
        extract_host_and_path("url")[1], r"/([0-9]+)(/|\.html?)?\z", 1
    )
    page_docs = pages.select("url", doc_id.try_cast("long").alias("doc_id")).dropna()
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    return classify_urls(
        pages, join_by_key(page_docs, doc_labels, ["doc_id"]), URL_RULES
    )


def _format_spans(spans: Column, label: str) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label], s["start"], s["end"])
    )
    return F.concat_ws(",", formatted)


def _finite_floor(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), F.floor(value))
