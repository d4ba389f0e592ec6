"""Corpus pipeline: language filtering, deduplication, PII masking, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and fits any models or statistics it needs on its input.
All stages except the last preserve the input columns, including extra ones. Empty input produces
empty output.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.llm import jobs
from trailkeep.llm.language import identify_language, train_language_model
from trailkeep.llm.mixing import apply_mix, cycled_weights, plan_mix
from trailkeep.llm.pieces import encode_pieces
from trailkeep.llm.pii import mask_spans, find_pii_spans, train_span_classifier
from trailkeep.llm.simhash import drop_near_duplicates
from trailkeep.llm.stages import load_or_compute
from trailkeep.session import generate_scratch_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows with at least half their words in one learned language, regardless of label.

    Texts that are null or contain no letters are dropped. If no row is labeled, the rest are kept.
    """
    model = train_language_model(docs.filter(~jobs.held_out()))
    return docs.filter(identify_language("text", model)["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts.

    `n_chars`, if present, is recomputed for rows whose text changes.
    """
    masked = mask_spans("text", find_pii_spans("text", train_span_classifier(docs)))
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", masked)
    original_col = f"text_{uuid.uuid4().hex}"
    length = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    masked_df = docs.withColumns({original_col: F.col("text"), "text": masked})
    return masked_df.withColumn("n_chars", length).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so each source, including null, gets its target word share."""
    return apply_mix(docs, plan_mix(docs, cycled_weights(docs, jobs.SOURCE_WEIGHTS)))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into `doc_id`, `n_tokens`, `ids` and byte `offsets`, treating null text as empty."""
    pieces = encode_pieces("text", jobs.tokenizer_file(jobs.PIECE_MODEL))
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"), "pieces.*"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Output is written under `target`, which defaults to a new shared scratch directory. Rerunning
    with the same `target` resumes after the last completed stage, so different input documents
    require a different `target`.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    root = (target or generate_scratch_path(spark, "corpus")).rstrip("/")
    for index, (name, stage) in enumerate(STAGES, 1):
        docs = load_or_compute(
            spark, f"{root}/{index}_{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
