"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed character n-grams, estimated from labelled documents. A document is
split into short spans, each assumed to be monolingual. Expectation-maximisation (EM) estimates each language's
mixture weight from the spans' n-gram likelihoods. Forward selection then adds languages by descending weight
while the log-likelihood gain exceeds a penalty. A uniform background component, ``und``, accounts for text that
matches none of the trained languages.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from flowsieve.frames import collect_bounded
from flowsieve.llm.buffers import (
    SPACE_CODE,
    bounded_slices,
    build_character_class_table,
    lengths_to_offsets,
    segment_ids,
    extract_words,
)
from flowsieve.llm.corpus import (
    doc_id,
    limit_arrow_batch_size,
    map_slices,
    apply_text_kernel,
    select_texts,
    sanitized_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_UNIFORM_SMOOTHING = 0.01
_SPAN_CHARACTERS = 32
# In nats: the cap on one span's evidence against a language, and the gain required to add another language.
_MAX_SPAN_EVIDENCE = 15.0
_LANGUAGE_PENALTY = 15.0
_EM_ITERATIONS = 6
_MARK, _LETTER = 1, 2
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per language and n-gram bucket, relative to the uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray
    classes: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams per ``lang`` over the full ``text``, ignoring rows with no label or no words.

    Each task emits at most one count per language and bucket, so a dominant language causes no shuffle skew. The
    model uses half a megabyte per language. More than ``MAX_LANGUAGES`` distinct labels raises an error.
    """
    labelled = docs.filter(col("lang").isNotNull())
    collect_bounded(labelled.select("lang").distinct(), MAX_LANGUAGES, "languages")
    classes = build_character_class_table(r"\p{M}", r"\p{L}")
    texts = select_texts(labelled, col("lang").cast("string"))
    counts = map_slices(
        texts, partial(_count_ngrams, classes), "lang string, bucket int, n long"
    )
    totals = (
        counts.groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .select(col("lang"), col("bucket"), col("n").cast("double"))
        .toArrow()
    )
    languages = tuple(sorted(totals["lang"].unique().to_pylist()))
    count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    language_ids = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    count_matrix[language_ids.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    ratios = count_matrix / count_matrix.mean(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log((1 - _UNIFORM_SMOOTHING) * ratios + _UNIFORM_SMOOTHING),
        classes,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one prediction (doc_id, lang_pred, score, mixture) per row of ``docs``, based only on its full text.

    ``mixture`` lists the selected languages by descending ``share`` (mixture weight). ``lang_pred`` is the trained
    language with the largest share, with ties broken by likelihood and then by name. ``score`` is that share times
    the posterior probability of the language given the spans assigned to it.

    Text that is null or has no letters is labelled ``und`` with score 0 and an empty mixture, as is all text if the
    model has no languages. Null ids and duplicate rows pass through, empty input returns no rows, and other
    columns are ignored.
    """
    return apply_text_kernel(
        select_texts(docs, doc_id()),
        lambda: partial(_identify_batch, model),
        _RESULT_SCHEMA,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter ``docs`` to rows predicted as one of ``languages`` with at least ``min_score``, preserving all columns.

    By default, any trained language is accepted; if the model has none, only texts without letters are dropped.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    allowed_languages = pa.array(
        list(model.languages if languages is None else languages), pa.string()
    )

    @arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        accepted = np.zeros(len(texts), bool)
        for rows in bounded_slices(pc.binary_length(texts)):
            predictions, scores, _ = _identify_batch(model, texts[rows])
            accepted[rows] = pc.is_in(predictions, allowed_languages).to_numpy(
                zero_copy_only=False
            ) & (scores >= min_score)
        return pa.array(accepted)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(is_accepted(sanitized_text()))


def _words(classes: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return extract_words(pc.utf8_lower(texts), classes >= _MARK)[:2]


def _ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n, the hash bucket of the n-gram ending at each character, truncated at the start of its word."""
    continues_word = np.roll(codes, 1) != SPACE_CODE
    hashes = np.zeros_like(codes)
    for length in range(_MAX_NGRAM_LENGTH):
        hashes = (
            np.roll(hashes, 1) * continues_word + codes + np.uint32(length << 24)
        ) * np.uint32(0x9E3779B1)
        yield (hashes >> 32 - _BUCKET_BITS).astype(np.intp)


def _count_ngrams(
    classes: np.ndarray, slices: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    counts = defaultdict(partial(np.zeros, 1 << _BUCKET_BITS, np.int64))
    for batch in slices:
        for language in batch["lang"].unique().to_pylist():
            codes, _ = _words(
                classes, batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for buckets in _ngram_buckets(codes):
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield [pa.repeat(language, len(buckets)), buckets, bucket_counts[buckets]]


def _identify_batch(model: LanguageModel, texts: pa.Array) -> list:
    labels = pa.array([*model.languages, UNDETERMINED])
    codes, char_offsets = _words(model.classes, texts)
    nonempty_rows = np.flatnonzero(np.diff(char_offsets))
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    weights = np.zeros((len(texts), len(labels)))
    if len(nonempty_rows) and model.languages:
        log_likelihoods, span_offsets = _span_log_likelihoods(
            model, codes, np.unique(char_offsets)
        )
        mixtures = _select_mixtures(np.exp(log_likelihoods), span_offsets)
        top_language, confidence = _dominant_language(
            log_likelihoods, span_offsets, mixtures
        )
        has_letters = (
            np.maximum.reduceat(model.classes.take(codes), char_offsets[nonempty_rows])
            == _LETTER
        )
        scored_rows = nonempty_rows[has_letters]
        predictions[scored_rows], weights[scored_rows] = (
            top_language[has_letters],
            mixtures.T[has_letters],
        )
        scores[scored_rows] = np.clip(
            weights[scored_rows, top_language[has_letters]] * confidence[has_letters],
            0,
            1,
        )

    text_ids, language_ids = np.nonzero(weights)
    order = np.lexsort([-weights[text_ids, language_ids], text_ids])
    components = pa.StructArray.from_arrays(
        [labels.take(language_ids[order]), weights[text_ids, language_ids][order]],
        ["lang", "share"],
    )
    return [
        labels.take(predictions),
        scores,
        pa.ListArray.from_arrays(
            lengths_to_offsets((weights > 0).sum(axis=1)), components
        ),
    ]


def _span_log_likelihoods(
    model: LanguageModel, codes: np.ndarray, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's per-language log-likelihoods, relative to its maximum, and each text's span offsets."""
    lengths = np.diff(char_offsets)
    span_offsets = lengths_to_offsets(-(-lengths // _SPAN_CHARACTERS))
    text_ids = segment_ids(span_offsets)
    starts = (
        char_offsets[text_ids]
        + (np.arange(len(text_ids)) - span_offsets[text_ids])
        * lengths[text_ids]
        // np.diff(span_offsets)[text_ids]
    )
    log_likelihoods = np.zeros((len(model.languages) + 1, len(starts)))
    unigram_buckets, *higher_order_buckets = _ngram_buckets(codes)
    for row, log_ratios in zip(log_likelihoods, model.log_ratios, strict=False):
        char_scores = log_ratios.take(unigram_buckets)
        for buckets in higher_order_buckets:
            char_scores += log_ratios.take(buckets)
        # Average the n-grams that end at the same character so that they count as one observation.
        row[:] = np.add.reduceat(char_scores, starts) / _MAX_NGRAM_LENGTH
    return (
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_SPAN_EVIDENCE),
        span_offsets,
    )


def _fit_mixture_weights(
    likelihoods: np.ndarray, span_offsets: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``language_mask`` and return each text's mixture weights and log-likelihood."""
    n_spans = np.diff(span_offsets)
    weights = language_mask / language_mask.sum(axis=0)
    joint = likelihoods * np.repeat(weights, n_spans, axis=1)
    for _ in range(_EM_ITERATIONS):
        joint *= 1 / joint.sum(axis=0)
        weights = np.add.reduceat(joint, span_offsets[:-1], axis=1) / n_spans
        joint = likelihoods * np.repeat(weights, n_spans, axis=1)
    return weights, np.add.reduceat(np.log(joint.sum(axis=0)), span_offsets[:-1])


def _select_mixtures(likelihoods: np.ndarray, span_offsets: np.ndarray) -> np.ndarray:
    """Choose each text's languages by forward selection on penalised likelihood and return their mixture weights."""
    n_spans = np.diff(span_offsets)
    full_weights, full_loglik = _fit_mixture_weights(
        likelihoods, span_offsets, np.ones((len(likelihoods), len(n_spans)))
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    weights = (ranks == 0).astype(float)
    loglik = np.add.reduceat(
        np.log((likelihoods * np.repeat(weights, n_spans, axis=1)).sum(axis=0)),
        span_offsets[:-1],
    )
    penalty = _LANGUAGE_PENALTY + np.log(n_spans) / 2
    is_active = np.ones(len(n_spans), bool)
    for n_languages in range(2, len(likelihoods) + 1):
        # The gain from using all languages is an upper bound on the gain from adding one more.
        is_active &= full_loglik - loglik > penalty
        if not is_active.any():
            break
        active_likelihoods = likelihoods[:, np.repeat(is_active, n_spans)]
        candidate_weights, candidate_loglik = _fit_mixture_weights(
            active_likelihoods,
            lengths_to_offsets(n_spans[is_active]),
            ranks[:, is_active] < n_languages,
        )
        is_improved = candidate_loglik - loglik[is_active] > penalty[is_active]
        is_active[is_active] = is_improved
        weights[:, is_active], loglik[is_active] = (
            candidate_weights[:, is_improved],
            candidate_loglik[is_improved],
        )
    return weights


def _dominant_language(
    log_likelihoods: np.ndarray, span_offsets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's highest-weighted trained language and its posterior given the spans assigned to it."""
    rows = np.arange(len(span_offsets) - 1)
    text_ids = segment_ids(span_offsets)
    text_log_likelihoods = np.add.reduceat(
        log_likelihoods[:-1], span_offsets[:-1], axis=1
    )
    top_language = np.where(
        weights[:-1] == weights[:-1].max(axis=0), text_log_likelihoods, -np.inf
    ).argmax(axis=0)
    joint = np.exp(log_likelihoods) * weights[:, text_ids]
    responsibility = joint[
        top_language[text_ids], np.arange(len(text_ids))
    ] / joint.sum(axis=0)
    weighted_log_likelihoods = np.add.reduceat(
        log_likelihoods * responsibility, span_offsets[:-1], axis=1
    )
    odds = np.exp(weighted_log_likelihoods - weighted_log_likelihoods.max(axis=0))
    return top_language, odds[top_language, rows] / odds.sum(axis=0)
