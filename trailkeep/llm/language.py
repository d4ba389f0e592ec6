"""Word-level language identification with support for mixed-language texts.

A linear-chain conditional random field (CRF) computes emission scores from each word's prefixes,
suffixes, character trigrams and lexicon entry, and learns transition scores between adjacent words.
Forward-backward gives each word a probability per language. See King and Abney, "Labeling the
Languages of Words in Mixed-Language Documents using Weakly Supervised Methods" (2013).

Labels are only available per document, so the CRF trains on randomly concatenated word spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm import crf
from trailkeep.llm.batches import TextFunction, map_texts, expand_ranges
from trailkeep.llm.columns import sanitize_text
from trailkeep.llm.words import TokenizedTexts, WordSplitter, mix64

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_RESULT_SCHEMA = (
    "struct<lang: string, score: double, "
    "segments: array<struct<start: long, end: long, lang: string>>>"
)
_SLICE_BYTES = 1 << 20
_FEATURE_BITS = 17
_AFFIX_LENGTHS = (1, 2, 3, 4)
_MIN_LEXICON_COUNT = 3

_MEAN_RUN_WORDS = 12
_BATCH_WORDS = 4096
_MIN_STEPS = 40
_EPOCHS = 2
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF, about 0.5 MB per language.

    `lexicon` holds the sorted hashes of frequent words. For each, `lexicon_classes` encodes the
    language that uses it most and whether it is nearly exclusive to that language. `alphabet` holds
    the letters seen in training.
    """

    languages: tuple[str, ...]
    alphabet: np.ndarray
    lexicon: np.ndarray
    lexicon_classes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame, max_documents: int = 2000, excerpt_chars: int = 500, seed: int = 0
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, with at most `MAX_LANGUAGES` languages.

    Samples up to `max_documents` documents, roughly balanced across languages, and takes an excerpt
    of `excerpt_chars` characters from a random offset in each. The sample is independent of row
    order and partitioning. Duplicates and rows with no label or no letters are dropped. If no rows
    remain, the model's only language is `und`.
    """
    excerpts, doc_langs = _sample_excerpts(docs, max_documents, excerpt_chars, seed)
    languages = tuple(sorted(set(doc_langs))) or (UNDETERMINED,)
    words = WordSplitter(digits=False).split(excerpts)
    labels = np.array([languages.index(lang) for lang in doc_langs], int)[
        words.text_numbers()
    ]
    model = LanguageModel(
        languages,
        np.unique(words.codes[words.codes != 0]),
        *_build_lexicon(words.hashes(), labels, len(languages)),
        weights=np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(languages) > 1 and len(labels):
        _fit(model, words, labels, np.random.default_rng(seed))
    return model


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a text's dominant `lang`, its `score` and its single-language `segments`.

    Segment offsets are in code points. The score is the expected fraction of words in the dominant
    language. Words in a script unseen in training count towards no language. Ties are broken by
    language name. A text that is null or has no letters gets `und`, a score of 0 and no segments.
    """

    def make_predictor() -> TextFunction:
        splitter = WordSplitter(digits=False)
        return lambda texts: _identify(model, splitter.split(texts.to_pylist()))

    return map_texts(text, make_predictor, _RESULT_SCHEMA, _SLICE_BYTES)


def _sample_excerpts(
    docs: DataFrame, max_documents: int, excerpt_chars: int, seed: int
) -> tuple[list[str], list[str]]:
    labelled = docs.select(
        sanitize_text("text").alias("text"), F.col("lang").cast("string")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 53)) / (1 << 53)
    stats = (
        labelled.groupBy("lang")
        .agg(F.count("*"), F.min(sample_key))
        .take(MAX_LANGUAGES + 1)
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not stats:
        return [], []
    languages, counts, min_keys = (
        F.lit(list(column)) for column in zip(*stats, strict=True)
    )
    lang_index = F.array_position(languages, F.col("lang")).cast("int") - 1
    # Approximate each document's zero-based rank within its language to avoid a sort.
    approx_rank = (sample_key - min_keys[lang_index]) * counts[lang_index]
    num_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text", F.lit(seed)), num_offsets) + 1, excerpt_chars
    )
    sampled = labelled.filter(approx_rank < max_documents).select(
        approx_rank, excerpt, "lang"
    )
    sampled = sampled.toDF("turn", "excerpt", "lang").distinct()
    rows = sampled.orderBy(*sampled.columns).take(max_documents)
    return [row.excerpt for row in rows], [row.lang for row in rows]


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, num_languages: int
) -> tuple[np.ndarray, ...]:
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_frequent = counts >= _MIN_LEXICON_COUNT
    in_lexicon = is_frequent[inverse]
    rows = np.cumsum(is_frequent)[inverse] - 1
    freqs = np.zeros((is_frequent.sum(), num_languages))
    np.add.at(
        freqs,
        (rows[in_lexicon], labels[in_lexicon]),
        1 / np.bincount(labels)[labels[in_lexicon]],
    )
    nearly_exclusive = freqs.max(axis=1) > 0.8 * freqs.sum(axis=1)
    return unique_hashes[is_frequent], (
        2 * freqs.argmax(axis=1) + nearly_exclusive
    ).astype(np.uint64)


def _extract_features(
    model: LanguageModel, words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' hashed features and each feature's position in `word_indices`."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    positions = np.arange(len(word_indices))
    hashes = mix64(words.hash_spans(starts, ends))
    lexicon_indices = (
        pc.index_in(hashes, pa.array(model.lexicon)).fill_null(-1).to_numpy()
    )
    char_offsets = expand_ranges(starts, ends - starts)
    feature_groups = [
        (
            model.lexicon_classes[lexicon_indices[lexicon_indices >= 0]],
            positions[lexicon_indices >= 0],
        ),
        (
            words.hash_spans(char_offsets - 1, char_offsets + 2),
            positions.repeat(ends - starts),
        ),
    ]
    for length in _AFFIX_LENGTHS:
        feature_groups.append(
            (words.hash_spans(starts, np.minimum(starts + length, ends)), positions)
        )
        feature_groups.append(
            (words.hash_spans(np.maximum(ends - length, starts), ends), positions)
        )
    salts = mix64(np.arange(1, len(feature_groups) + 1, dtype=np.uint64))
    features = [
        mix64(values + salt) >> (64 - _FEATURE_BITS)
        for (values, _), salt in zip(feature_groups, salts, strict=True)
    ]
    return np.concatenate(features).view(np.int64), np.concatenate(
        [pos for _, pos in feature_groups]
    )


def _word_scores(
    model: LanguageModel, features: np.ndarray, word_positions: np.ndarray
) -> np.ndarray:
    scores = [
        np.bincount(word_positions, weights.take(features)) for weights in model.weights
    ]
    return np.array(scores, np.float32)


def _fit(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place with AdaGrad, maximising the likelihood of concatenated word spans."""
    weight_accumulators = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_WORDS)):
        run_lengths = rng.geometric(
            1 / _MEAN_RUN_WORDS, _BATCH_WORDS // _MEAN_RUN_WORDS
        )
        run_starts = rng.integers(len(labels), size=len(run_lengths))
        word_indices = expand_ranges(run_starts, run_lengths) % len(labels)
        features, word_positions = _extract_features(model, words, word_indices)
        scores = _word_scores(model, features, word_positions)
        is_start = np.arange(len(word_indices)) == 0
        score_grads, transition_grad = crf.log_likelihood_gradients(
            scores, model.transitions, is_start, labels[word_indices]
        )
        for weights, accumulator, grad in zip(
            model.weights, weight_accumulators, score_grads, strict=True
        ):
            weight_grad = np.bincount(features, grad[word_positions], len(weights))
            _adagrad_step(weights, accumulator, weight_grad, _LEARNING_RATE)
        # Scale up the rate: a word score sums about ten updated weights, a transition only one.
        _adagrad_step(
            model.transitions,
            transition_accumulator,
            transition_grad,
            10 * _LEARNING_RATE,
        )


def _adagrad_step(
    params: np.ndarray, accumulator: np.ndarray, grad: np.ndarray, lr: float
) -> None:
    accumulator += np.square(grad)
    params += lr * grad / np.sqrt(accumulator)


def _word_probabilities(
    model: LanguageModel, words: TokenizedTexts, is_text_start: np.ndarray
) -> np.ndarray:
    """Return the marginals for all words, extracting features once per distinct word."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    unique_word_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_word_indices[vocab_ids] = np.arange(len(vocab_ids))
    scores = _word_scores(model, *_extract_features(model, words, unique_word_indices))
    return crf.marginals(
        scores.take(vocab_ids, axis=1), model.transitions, is_text_start
    )


def _identify(model: LanguageModel, words: TokenizedTexts) -> pa.StructArray:
    text_indices = words.text_numbers()
    word_counts = np.diff(words.first_words)
    is_text_start = np.diff(text_indices, prepend=-1) != 0
    probabilities = _word_probabilities(model, words, is_text_start)
    in_alphabet = np.isin(words.codes[words.starts], model.alphabet) | (
        len(model.alphabet) == 0
    )
    expected_counts = np.array(
        [
            np.bincount(text_indices, p * in_alphabet, len(word_counts))
            for p in probabilities
        ]
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    dominant_lang = languages.take(
        np.where(word_counts > 0, expected_counts.argmax(axis=0), len(model.languages))
    )
    score = (expected_counts.max(axis=0) / np.maximum(word_counts, 1)).round(4)

    labels = probabilities.argmax(axis=0)
    is_segment_start = is_text_start | (np.diff(labels, prepend=-1) != 0)
    start_words = np.flatnonzero(is_segment_start)
    end_words = np.flatnonzero(np.roll(is_segment_start, -1))
    text_offsets = words.text_starts[text_indices[start_words]]
    spans = (
        words.starts[start_words] - text_offsets,
        words.ends[end_words] - text_offsets,
    )
    segments = pa.ListArray.from_arrays(
        np.searchsorted(start_words, words.first_words),
        pa.StructArray.from_arrays(
            [*spans, languages.take(labels[start_words])], ["start", "end", "lang"]
        ),
    )
    return pa.StructArray.from_arrays(
        [dominant_lang, score, segments], ["lang", "score", "segments"]
    )
