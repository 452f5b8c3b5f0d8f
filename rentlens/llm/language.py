"""Language identification with support for multilingual texts.

Each language is modelled as a smoothed distribution over hashed byte trigrams and whole words, counted over all
training texts. A text is modelled as a mixture in which each word comes from one language. Expectation-maximisation
(EM) estimates the proportions, and a language is added only if it raises the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.blocks import (
    TextBlock,
    iter_block_slices,
    build_byte_lookup,
    map_blocks,
    concat_ranges,
)

BUCKET_BITS = 16
# Limits the size of the broadcast model to 64 MB.
MAX_LANGUAGES = 256
UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, languages map<string, double>"

_LETTER_BYTES = build_byte_lookup(b"abcdefghijklmnopqrstuvwxyz", non_ascii=True)
# A word's features overlap, so their log-likelihoods overcount the evidence by about this factor.
_OVERLAP = 3.0
# Likelihood floor, so that a single word such as a proper noun or loanword cannot rule out a language.
_FLOOR = 1e-3
# Scripts without spaces between words, such as Chinese and Thai, use at least three bytes per character. In a
# run of letters, this many such characters count as one word.
_CHARACTERS_PER_WORD = 3
_EM_STEPS, _EM_TOLERANCE = 50, 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Feature distributions, where `log_probabilities[i, bucket]` is a feature's log-probability in `languages[i]`."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.02) -> "LanguageModel":
        """Train on all rows with non-null text and lang. Feature counts are pre-aggregated within each task."""
        labelled = docs.select(F.make_valid_utf8("text").alias("text"), "lang").dropna()
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        partial_counts = labelled.mapInArrow(
            _count_features, "lang string, bucket long, count long"
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(totals["lang"].unique().to_pylist())
        counts = np.zeros((len(languages), 1 << BUCKET_BITS))
        rows = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
        counts[rows, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        # Smooth towards the pooled distribution so that unseen features do not favour low-resource languages.
        pooled = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
        smoothed = (1 - smoothing) * counts / counts.sum(
            axis=1, keepdims=True
        ) + smoothing * pooled
        return cls(languages, np.log(smoothed).astype(np.float32))

    def predict(
        self, spark: SparkSession, text: Column, penalty: float = 4.0
    ) -> Column:
        """Return a struct of lang_pred, score and `languages`, a map of each selected language to its word proportion.

        lang_pred is the language with the highest proportion, with ties broken by name. The score is that proportion,
        multiplied by the single-language posterior if only one language is selected. Each additional language costs
        `penalty` plus half the log of the word count. Returns 'und' and 0 if the text is null or has no letters, or
        if the model has no languages. Texts are never truncated.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.languages, self.log_probabilities)
        )
        valid_text = F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))
        return map_blocks(
            lambda texts: _predict(texts, *broadcast_model.value, penalty),
            PREDICTION_SCHEMA,
            valid_text,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id and the `LanguageModel.predict` fields for every row, regardless of id; other columns are ignored."""
    predictions = docs.select(
        "doc_id", model.predict(docs.sparkSession, F.col("text")).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature buckets of all words, each word's offset into them, and the word count of each text.

    A run of letters yields one space-padded trigram centred on each byte, followed by a feature for the whole run.
    It counts as one word unless its script does not separate words with spaces.
    """
    block = TextBlock(pc.utf8_lower(texts))
    starts, ends, bounds = block.tokens(_LETTER_BYTES)
    feature_mask = _LETTER_BYTES.take(block.data)
    padded = np.pad(block.data * feature_mask, 1).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = (trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)).astype(np.intp)
    buckets[ends], feature_mask[ends] = (
        block.hashes(starts, ends) >> np.uint64(64 - BUCKET_BITS),
        True,
    )
    lengths = ends - starts + 1
    n_wide_chars = np.bincount(
        np.searchsorted(ends, np.flatnonzero(block.data >= 0xE0)), minlength=len(ends)
    )
    n_words = np.maximum(n_wide_chars // _CHARACTERS_PER_WORD, 1)
    offsets_in_run = (
        concat_ranges(np.zeros_like(n_words), n_words)
        * np.repeat(lengths, n_words)
        // np.repeat(n_words, n_words)
    )
    word_offsets = np.repeat(np.cumsum(lengths) - lengths, n_words) + offsets_in_run
    return (
        buckets[feature_mask],
        word_offsets,
        np.diff(np.append(0, np.cumsum(n_words))[bounds]),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in iter_block_slices(texts):
                totals[lang] = totals.get(lang, 0) + np.bincount(
                    _extract_features(texts[rows])[0], minlength=1 << BUCKET_BITS
                )
    for lang, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def fit_mixtures(
    likelihoods: np.ndarray, n_words: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their proportions [language, text] and log-likelihoods.

    `likelihoods` is [language, word], with `n_words` contiguous columns per text; `language_mask` is [language, text].
    """
    text_offsets = np.cumsum(n_words) - n_words
    proportions = (language_mask / language_mask.sum(axis=0)).astype(likelihoods.dtype)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(proportions, n_words, axis=1)
        evidence = joint.sum(axis=0)
        previous = proportions
        proportions = np.add.reduceat(
            joint / evidence, text_offsets, axis=1
        ) / n_words.astype(likelihoods.dtype)
        if np.abs(proportions - previous).max() < _EM_TOLERANCE:
            break
    return proportions, np.add.reduceat(
        np.log(evidence), text_offsets, dtype=np.float64
    )


def select_languages(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages by penalised likelihood and return the proportions [language, text] and scores.

    Greedy forward selection starts from the most likely single language. Each step tries the language with the
    largest log-likelihood gradient, and continues only for the texts where the gain exceeds the penalty.
    """
    single_loglik = np.add.reduceat(
        np.log(likelihoods), np.cumsum(n_words) - n_words, axis=1, dtype=np.float64
    )
    best_loglik = single_loglik.max(axis=0)
    confidence = 1 / np.exp(single_loglik - best_loglik).sum(axis=0)
    proportions = (
        np.arange(len(single_loglik))[:, None] == single_loglik.argmax(axis=0)
    ).astype(likelihoods.dtype)
    active_texts = np.arange(len(n_words))
    costs = penalty + np.log(n_words) / 2
    for _ in range(len(single_loglik) - 1):
        counts = n_words[active_texts]
        active_proportions = proportions[:, active_texts]
        evidence = (likelihoods * np.repeat(active_proportions, counts, axis=1)).sum(
            axis=0
        )
        gradients = np.add.reduceat(
            likelihoods / evidence, np.cumsum(counts) - counts, axis=1
        ) * (active_proportions == 0)
        # The log-likelihood is concave, so the gradient gives an upper bound on the gain.
        may_improve = gradients.max(axis=0) - counts > costs[active_texts]
        if not may_improve.any():
            break
        language_mask = (
            (active_proportions > 0)
            | (np.arange(len(single_loglik))[:, None] == gradients.argmax(axis=0))
        )[:, may_improve]
        active_texts = active_texts[may_improve]
        likelihoods = likelihoods.compress(np.repeat(may_improve, counts), axis=1)
        fitted, new_loglik = fit_mixtures(
            likelihoods, n_words[active_texts], language_mask
        )
        improved = new_loglik - best_loglik[active_texts] > costs[active_texts]
        active_texts, likelihoods = active_texts[improved], likelihoods.compress(
            np.repeat(improved, n_words[active_texts]), axis=1
        )
        if not len(active_texts):
            break
        (
            proportions[:, active_texts],
            best_loglik[active_texts],
            confidence[active_texts],
        ) = (fitted[:, improved], new_loglik[improved], 1.0)
    return proportions, np.minimum(proportions.max(axis=0) * confidence, 1.0)


def _predict(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.Array:
    buckets, word_offsets, n_words = _extract_features(texts)
    proportions = np.zeros((len(texts), len(languages) + 1))
    scores = np.zeros(len(texts))
    if languages and len(word_offsets):
        word_loglik = (
            np.stack(
                [
                    np.add.reduceat(row.take(buckets), word_offsets)
                    for row in log_probabilities
                ]
            )
            / _OVERLAP
        )
        fitted, scores[n_words > 0] = select_languages(
            np.exp(word_loglik - word_loglik.max(axis=0)) + _FLOOR,
            n_words[n_words > 0],
            penalty,
        )
        proportions[n_words > 0, 1:] = fitted.T
    names = pa.array([UNDETERMINED, *languages])
    rows, columns = np.nonzero(proportions)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    language_maps = pa.MapArray.from_arrays(
        offsets, names.take(columns), proportions[rows, columns]
    )
    fields = [names.take(proportions.argmax(axis=1)), scores, language_maps]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "languages"])
