"""Quality rules whose cutoffs come with a guarantee on how many good documents they cost.

The labelled documents are split in two. The smaller part proposes a cutoff for each rule that
helps. The holdout then decides, per stratum, how far these cutoffs must be slackened before an
exact binomial test certifies that together they reject few enough good documents. See Angelopoulos
et al., "Learn then Test: Calibrating Predictive Algorithms to Achieve Risk Control" (2021).

Everything is made of built-in functions, and no text is shuffled.
"""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.llm.columns import WORD_PATTERN, bind, sanitize_text, words
from trailkeep.operators.joins import join_by_key
from trailkeep.session import materialize, materialize_measuring

# The base rules, which hold without any labels.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each calibrated rule as a score from 0 to 1 on the measures of a text. Higher is worse.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "non_letters": "try_divide(n_non_letters, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_passages": "try_divide(n_repeat_words, n_words)",
    "repeated_words": "1 - try_divide(n_distinct_words, n_words)",
}

# The factors by which a stratum may slacken the proposed cutoffs.
SLACK_FACTORS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

_CUTOFF_STEPS = 500
_TERMS_PER_ARRAY = 4096

# In proposing cutoffs, losing a good document weighs as much as keeping this many bad ones.
_FALSE_REJECTION_COST = 3


def measure(docs: DataFrame, stratum: Column) -> DataFrame:
    """Each row's `doc_id` and `stratum`, the counts that the rules use, and `base_failed`.

    A null text has no words, and so fails. Repeated rows stay, and other columns are ignored.
    """
    counts = bind(sanitize_text("text"), _text_counts).alias("counts")
    measured = docs.select("doc_id", stratum.alias("stratum"), counts).select(
        "doc_id", "stratum", "counts.words.*", "counts.characters.*", "counts.lines.*"
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return measured.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """The strictest certified `cutoffs` of each stratum, by rule, with the test that backs them.

    Except with `error_probability`, it holds for all strata at once that their cutoffs reject at
    most `max_false_rejection` of the good documents that pass the base rules. The strata share that
    probability equally (Bonferroni). The slacks of one stratum are nested, so testing them in fixed
    sequence costs nothing more. A stratum with too few labels for any guarantee gets no row.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Null ids and labels are ignored,
    repeated rows count once, and a document with both labels is good. Null is a stratum too.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "needs a rate between 0 and 1, and a probability between 0 and 0.5"
        )
    verdicts = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    labelled = join_by_key(measured.filter("NOT base_failed"), verdicts, ["doc_id"])
    labelled = materialize(labelled.distinct())
    proposing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    proposed = _propose_cutoffs(labelled.filter(proposing), rules)

    slackened = [F.lit(cutoff) * F.col("slack") for cutoff in proposed.values()]
    cutoffs = F.map_from_arrays(F.lit(list(proposed)), F.array(*slackened))
    cutoffs = cutoffs.cast("map<string, double>")
    trials = (
        labelled.filter(~proposing & F.col("good"))
        .withColumn("slack", F.explode(F.lit(list(SLACK_FACTORS))))
        .groupBy("stratum", "slack")
        .agg(
            F.count("*").alias("good_documents"),
            F.count_if(_exceeds_any_cutoff(cutoffs, rules)).alias("false_rejections"),
        )
    )
    trials, strata = materialize_measuring(
        trials, F.count_if(F.col("slack") == SLACK_FACTORS[0])
    )
    p_value = binomial_cdf(
        F.col("false_rejections"), F.col("good_documents"), max_false_rejection
    )
    strictest = F.min(
        F.struct("slack", "good_documents", "false_rejections", "p_value")
    )
    return materialize(
        trials.withColumn("p_value", p_value)
        .filter(F.col("p_value") * strata <= error_probability)
        .groupBy("stratum")
        .agg(strictest.alias("trial"))
        .select("stratum", "trial.*")
        .withColumn("cutoffs", cutoffs)
    )


def apply_cutoffs(
    measured: DataFrame, calibration: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """The rows that `measure` gave, each with the verdict `kept`.

    A score that ties with its cutoff passes. In a stratum without cutoffs, only base rules reject.
    """
    cutoffs = calibration.select("stratum", "cutoffs")
    joined = join_by_key(measured, cutoffs, ["stratum"], "left", nulls_match=True)
    kept = ~F.col("base_failed") & ~_exceeds_any_cutoff(F.col("cutoffs"), rules)
    return joined.withColumn("kept", kept).drop("cutoffs")


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """The exact probability of at most so many successes, summed term by term in logarithms.

    It is at most p just where the one-sided Clopper-Pearson bound at level p is at most `rate`.
    """

    def state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(before: Column, count: Column) -> Column:
        term = before["term"] + F.log(
            (trials - count + 1) / count * (rate / (1 - rate))
        )
        total = F.greatest(term, before["total"]) + F.log1p(
            F.exp(-F.abs(term - before["total"]))
        )
        return F.when(count == 0, before).otherwise(state(term, total))

    def add_terms(before: Column, first: Column) -> Column:
        counts = F.sequence(first, F.least(first + _TERMS_PER_ARRAY - 1, successes))
        return F.aggregate(counts, before, add_term)

    no_success = trials * math.log1p(-rate)
    firsts = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_ARRAY))
    return F.exp(F.aggregate(firsts, state(no_success, no_success), add_terms)["total"])


def _exceeds_any_cutoff(cutoffs: Column, rules: Mapping[str, str]) -> Column:
    """Whether any rule that has a cutoff scores above it."""
    above = [F.expr(score) > cutoffs[name] for name, score in rules.items()]
    return F.array_max(F.array(F.lit(False), *above))


def _propose_cutoffs(labelled: DataFrame, rules: Mapping[str, str]) -> dict[str, float]:
    """Take the rule and cutoff that gain most among the documents still kept, while any does."""
    proposed = {}
    downwards = Window.partitionBy("rule").orderBy(F.desc("step"))
    while unused := [name for name in rules if name not in proposed]:
        steps = [F.ceil(F.expr(rules[name]) * _CUTOFF_STEPS) for name in unused]
        by_rule = F.map_from_arrays(F.lit(unused), F.array(*steps))
        # The cutoff lies halfway between the lowest rejected score and the highest kept one.
        halfway = (
            (F.col("step") - 1 + F.lead("step").over(downwards)) / 2 / _CUTOFF_STEPS
        )
        best = (
            labelled.select("good", F.explode(by_rule).alias("rule", "step"))
            .groupBy("rule", "step")
            .agg(
                F.sum(F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1)).alias(
                    "gain"
                )
            )
            .select(
                "rule",
                halfway.alias("cutoff"),
                F.sum("gain").over(downwards).alias("gain"),
            )
            .filter("gain > 0 AND cutoff IS NOT NULL")
            .orderBy(F.desc("gain"), "rule", F.desc("cutoff"))
            .first()
        )
        if best is None:
            break
        proposed[best.rule] = best.cutoff
        labelled = labelled.filter(F.expr(rules[best.rule]) <= best.cutoff)
    return proposed


def _struct_of_longs(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _text_counts(text: Column) -> Column:
    unusual = F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        bind(words(text), _word_counts).alias("words"),
        bind(unusual, _character_counts).alias("characters"),
        bind(lines, _line_counts).alias("lines"),
    )


def _character_counts(unusual: Column) -> Column:
    """Counts among the few characters that are neither white space nor small letters."""
    non_letters = F.length(F.regexp_replace(unusual, r"\p{L}+", ""))
    return _struct_of_longs(
        n_symbols=F.length(F.regexp_replace(unusual, "[^#*$%&|<>]+", "")),
        n_capitals=F.length(unusual) - non_letters,
        n_non_letters=non_letters,
    )


def _line_counts(lines: Column) -> Column:
    distinct = F.size(F.array_distinct(lines))
    return _struct_of_longs(n_lines=F.size(lines), n_dup_lines=F.size(lines) - distinct)


def _word_counts(found: Column) -> Column:
    def counts(hashes: Column) -> Column:
        may_repeat = (F.size(found) > REPEAT_WINDOW) & _has_duplicate_window_hashes(
            hashes
        )
        return _struct_of_longs(
            n_words=F.size(found),
            word_chars=F.length(F.concat_ws("", found)),
            n_distinct_words=F.size(F.array_distinct(hashes)),
            n_repeat_words=F.when(may_repeat, _count_repeated_words(found)).otherwise(
                0
            ),
        )

    return bind(F.transform(found, lambda word: F.xxhash64(word)), counts)


def _has_duplicate_window_hashes(hashes: Column) -> Column:
    """Whether two windows hash alike. In most texts none do, which spares them the exact count."""

    def widen(narrow: Column, by: int) -> Column:
        count = F.size(narrow) - by
        halves = F.slice(narrow, 1, count), F.slice(narrow, by + 1, count)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = bind(hashes, partial(widen, by=step))
        width = width + step
    return bind(
        hashes, lambda windows: F.size(F.array_distinct(windows)) < F.size(windows)
    )


def _count_repeated_words(found: Column) -> Column:
    """The words in windows that come twice or more. Sorting puts equal windows side by side."""

    def window(start: Column) -> Column:
        spelled = F.concat_ws(
            " ", *(found[start + shift] for shift in range(REPEAT_WINDOW))
        )
        return F.struct(spelled.alias("words"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, i: Column) -> Column:
            return own["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, count: total + count)

    every_start = F.sequence(F.lit(0), F.size(found) - REPEAT_WINDOW)
    return bind(
        bind(F.sort_array(F.transform(every_start, window)), repeated_starts), covered
    )
