"""PII detection and masking with a weakly supervised classifier that needs no labelled data.

Regexes generate candidate spans. Valid email addresses, IP addresses, card numbers and
international phone numbers are always treated as PII. Labelers vote on all candidates using
regexes, gazetteers and context. Expectation-maximisation estimates each labeler's accuracy over the
whole corpus, and the resulting soft labels train a logistic classifier for the other candidates.

Text is processed with Spark built-in functions only and is never shuffled. Training collects one
count per distinct feature combination, and the learned weights are inlined in a column expression.
"""

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.columns import bind, prefix_scan, sanitize_text
from trailkeep.llm.label_model import estimate_accuracies, fit_logistic, logit
from trailkeep.llm.pii_labelers import (
    BASE_KINDS,
    CANDIDATE_PATTERNS,
    LABELERS,
    LEARNED_KINDS,
    PREFILTERS,
    AUXILIARY_FEATURES,
    CandidatePattern,
    extract_digits,
    is_valid,
)

FEATURES = (
    *(labeler.name for labeler in LABELERS),
    *AUXILIARY_FEATURES,
    *LEARNED_KINDS,
)

_CONTEXT_CHARS = 32

# Minimum digits for a card or phone number that fails validation to remain a candidate.
_NUMBER_DIGITS = 9

# Prior probability that a candidate is PII when all labelers abstain.
_NO_VOTE_PRIOR = 0.3


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated accuracy of each labeler, and the weight of each of the `FEATURES`."""

    accuracies: dict[str, float]
    weights: dict[str, float]


def train_span_classifier(
    docs: DataFrame, text: Column | str = "text"
) -> SpanClassifier:
    """Train on all candidates in the corpus, falling back to labeler priors if there are none."""
    candidate = F.col("candidate")
    features_df = docs.select(
        F.explode_outer(_find_candidates(text)).alias("candidate")
    ).select(
        candidate["kind"].isin(*BASE_KINDS).alias("certain"),
        _extract_features(candidate).alias("features"),
    )
    # explode_outer stops Spark from re-evaluating every regex to filter out empty arrays.
    count_rows = features_df.groupBy("certain", "features").count().collect()
    rows = sorted(row for row in count_rows if row.certain is not None)
    is_known_pii = np.array([row.certain for row in rows], bool)
    counts = np.array([row["count"] for row in rows], float)
    features = np.array([row.features for row in rows], float).reshape(
        -1, len(FEATURES)
    )

    signs = np.array([labeler.vote for labeler in LABELERS])
    prior_accuracies = np.array([labeler.accuracy for labeler in LABELERS])
    votes = features[:, : len(LABELERS)] * signs
    accuracies, posteriors = estimate_accuracies(
        votes, counts, is_known_pii, prior_accuracies
    )

    targets = np.where(votes.any(axis=1), posteriors, _NO_VOTE_PRIOR)
    intercepts = np.full(len(LEARNED_KINDS), logit(_NO_VOTE_PRIOR))
    initial_weights = np.concatenate(
        (signs * logit(accuracies), np.zeros(len(AUXILIARY_FEATURES)), intercepts)
    )
    weights = fit_logistic(
        features[~is_known_pii],
        targets[~is_known_pii],
        counts[~is_known_pii],
        initial_weights,
    )
    return SpanClassifier(
        dict(zip(FEATURES, accuracies.tolist(), strict=False)),
        dict(zip(FEATURES, weights.tolist(), strict=True)),
    )


def find_pii_spans(text: Column | str, classifier: SpanClassifier) -> Column:
    """Return the PII spans in a text: `kind`, plus `start` and exclusive `end` in code points.

    Spans are sorted by start, with `BASE_KINDS` first on ties, in their declared order. Base-kind
    spans are always kept, even if they overlap. Other spans are dropped if contained in another
    span. Null or empty text returns an empty array.
    """
    weights = F.lit([classifier.weights[name] for name in FEATURES])

    def is_pii(candidate: Column) -> Column:
        terms = F.zip_with(
            _extract_features(candidate), weights, lambda x, w: x.cast("int") * w
        )
        score = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return candidate["kind"].isin(*BASE_KINDS) | (score > 0)

    def to_sortable_span(candidate: Column) -> Column:
        base_rank = F.array_position(F.lit(list(BASE_KINDS)), candidate["kind"])
        tiebreaker = F.struct(base_rank == 0, base_rank, -candidate["end"]).alias(
            "place"
        )
        start, end, kind = (
            candidate[name].alias(name) for name in ("start", "end", "kind")
        )
        return F.struct(start, tiebreaker, end, kind)

    spans = F.sort_array(
        F.transform(F.filter(_find_candidates(text), is_pii), to_sortable_span)
    )
    filtered_spans = F.filter(
        _with_max_prior_end(spans),
        lambda span: span["kind"].isin(*BASE_KINDS) | _extends_prior_spans(span),
    )
    return F.transform(filtered_spans, lambda span: span.dropFields("place", "reach"))


def mask_spans(text: Column | str, spans: Column) -> Column:
    """Replace each of the sorted spans with a placeholder such as `[EMAIL]`.

    Spans contained in an earlier span are skipped. Text without spans, or null text, is unchanged.
    """
    original = F.col(text) if isinstance(text, str) else text

    def apply_masks(sorted_spans: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def build_segment(span: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat(slice_text(span["reach"], span["start"]), placeholder)

        segments = F.transform(
            F.filter(_with_max_prior_end(sorted_spans), _extends_prior_spans),
            build_segment,
        )
        return F.concat_ws(
            "", segments, slice_text(F.array_max(sorted_spans["end"]), F.length(utf32))
        )

    # UTF-32 allows constant-time indexing; UTF-8 would be rescanned from the start for each slice.
    utf32_text = F.encode(sanitize_text(original), "UTF-32")
    return bind(
        spans,
        lambda bound_spans: F.when(
            F.size(bound_spans) > 0,
            bind(utf32_text, lambda utf32: apply_masks(bound_spans, utf32)),
        ).otherwise(original),
    )


def _with_max_prior_end(spans: Column) -> Column:
    """Add a `reach` field to each sorted span: the maximum end of all preceding spans, or 0."""

    def add_max_end(sorted_spans: Column) -> Column:
        prior_ends = F.slice(
            F.array_prepend(sorted_spans["end"], 0), 1, F.size(sorted_spans)
        )
        max_ends = prefix_scan(prior_ends, F.greatest)
        return F.zip_with(
            sorted_spans, max_ends, lambda span, end: span.withField("reach", end)
        )

    return bind(spans, add_max_end)


def _extends_prior_spans(span: Column) -> Column:
    return span["end"] > span["reach"]


def _extract_features(candidate: Column) -> Column:
    """Return the candidate's boolean feature vector, in `FEATURES` order."""
    predicates = [*(labeler.test for labeler in LABELERS), *AUXILIARY_FEATURES.values()]
    kind_flags = [candidate["kind"] == kind for kind in LEARNED_KINDS]
    return F.array(*(predicate(candidate) for predicate in predicates), *kind_flags)


def _find_candidates(text: Column | str) -> Column:
    """Return all candidates in a text. Those returned with a base kind have passed validation."""

    def match_patterns(sanitized: Column) -> Column:
        prefilter_flags = F.struct(
            *(check(sanitized).alias(name) for name, check in PREFILTERS.items())
        )
        return bind(
            prefilter_flags,
            lambda flags: F.array(
                *(
                    _split_on_matches(sanitized, flags, spec)
                    for spec in CANDIDATE_PATTERNS
                )
            ),
        )

    splits = F.array_compact(bind(sanitize_text(text), match_patterns))
    return F.filter(
        F.flatten(F.transform(splits, _locate_matches)),
        lambda candidate: candidate["kind"].isNotNull(),
    )


def _split_on_matches(
    text: Column, prefilter_flags: Column, spec: CandidatePattern
) -> Column:
    """Return a pattern's matches and the text around them, or null if there are no matches."""

    def with_gaps(matches: Column) -> Column:
        gaps = F.split(text, spec.pattern).alias("gaps")
        split = F.struct(F.lit(spec.kind).alias("kind"), matches.alias("values"), gaps)
        return F.when(F.size(matches) > 0, split)

    split = bind(F.regexp_extract_all(text, F.lit(spec.pattern), 0), with_gaps)
    return F.when(prefilter_flags[spec.needs], split) if spec.needs else split


def _locate_matches(cut: Column) -> Column:
    """Convert one pattern's matches to candidates, deriving offsets from cumulative lengths."""
    kind = cut["kind"]
    matches = cut["values"]
    gaps = cut["gaps"]

    def build_candidate(end: Column, i: Column) -> Column:
        value = matches[i]
        is_number = kind.isin("card", "phone") & (
            F.length(extract_digits(value)) >= _NUMBER_DIGITS
        )
        keep_kind = kind.isin(*LEARNED_KINDS) | is_valid(kind, value)
        return F.struct(
            F.when(keep_kind, kind).when(is_number, "number").alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.lower(F.right(gaps[i], F.lit(_CONTEXT_CHARS))).alias("before"),
            F.lower(F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS))).alias("after"),
        )

    lengths = F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))
    return F.transform(
        prefix_scan(lengths, lambda acc, length: acc + length), build_candidate
    )
