"""Tests for the quality rule metrics and the statistical guarantee of their calibration."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    split_words,
    with_extra_columns,
)
from tests.support import row_counts
from trailkeep.llm.quality import apply_cutoffs, binomial_cdf, calibrate, measure
from trailkeep.session import materialize, create_local_dataframe

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "b ", "a\n", "\n", "\r\n", " \n", "#É😀 ", "<|>\t"]
    texts = [*EDGE_CASE_TEXTS, *("a " * count for count in (7, 8, 9, 19, 20))]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(150)]
    passage = generate_text(rng, 15)
    texts += [
        f"{passage} {generate_text(rng, count, 'bb')} {passage}" for count in (69, 70)
    ]
    texts.append(f"{passage} {generate_text(rng, 60_000)} {passage}")
    rows = [*enumerate(texts), (0, texts[0]), (None, passage)]
    docs = with_extra_columns(
        documents(spark, rows), "counts stratum n_words base_failed kept"
    )
    metrics_df = measure(docs.repartition(2), F.col("lang"))
    assert_no_python_udfs(metrics_df)
    assert row_counts(metrics_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (i, *reference_counts(text)) for i, text in rows
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (20, 20), (4_095, 16_500), (4_200, 16_500)]
    result_df = create_local_dataframe(spark, cases, "k long, n long").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.25)
    )
    for (k, n), (probability,) in zip(cases, result_df.collect(), strict=True):
        term = numerator = 3**n
        for i in range(1, k + 1):
            term = term * (n - i + 1) // (3 * i)
            numerator += term
        assert probability == pytest.approx(float(Fraction(numerator, 4**n)), rel=1e-8)


def test_drops_low_quality_documents_only_in_strata_with_enough_labels(spark):
    rng = random.Random(2)
    transforms = [str.upper, lambda text: text.replace(" ", "$$ "), *[str] * 6]
    rows, labels = [], []
    for lang, count in (("large", 300), (None, 300), ("small", 24)):
        for index in range(count):
            transform = transforms[index % len(transforms)]
            labels.append((len(rows), int(transform is str)))
            rows.append((len(rows), transform(generate_text(rng, 40)), lang))
    expected = Counter(
        (i, bool(quality) or rows[i][2] == "small") for i, quality in labels
    )
    labels += [*labels[-24:] * 20, (None, 0), (2, None), (2, 0), (9_999, 1)]
    metrics_df = materialize(measure(documents(spark, rows), F.col("lang")))
    calibration_df = calibrate(
        metrics_df, create_local_dataframe(spark, labels, "doc_id long, quality int")
    )
    assert row_counts(calibration_df, "stratum", "slack") == {
        ("large", 1.0): 1,
        (None, 1.0): 1,
    }
    result_df = apply_cutoffs(metrics_df, calibration_df)
    assert_no_python_udfs(result_df)
    assert row_counts(result_df, "doc_id", "kept") == expected


def test_calibration_bounds_false_rejection_rate_in_every_stratum(spark):
    # Good documents score uniformly over a range that grows with the stratum, so the true risk
    # (false rejection rate) is known.
    metrics_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "id % 30 AS stratum",
        "false AS base_failed",
        "int(rand(1) < 0.6) AS quality",
        "IF(quality = 1, rand(2) * (0.1 + stratum / 100), 0.2 + rand(3) * 0.2) AS noise",
    )
    strata = calibrate(
        metrics_df.drop("quality"), metrics_df, rules={"noise": "noise"}
    ).collect()
    risks = [1 - row.cutoffs["noise"] / (0.1 + row.stratum / 100) for row in strata]
    assert len(strata) == 30
    assert max(risks) <= 0.05
    assert len({row.slack for row in strata}) > 2
    assert all(
        row.p_value <= 0.05 / 30 and not math.isnan(row.p_value) for row in strata
    )
