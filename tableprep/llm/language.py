"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword. For each bit, a naive Bayes classifier over hashed byte n-grams
separates the languages with that bit set from the rest. The Hamming distance between codewords is
large enough to tolerate some misclassified bits (Dietterich and Bakiri, 1995). Loss-weighted
decoding selects the codeword with the lowest loss, weighting each bit by its accuracy on that
language (Escalera, Pujol and Radeva, "On the decoding process in ternary error-correcting output
codes", 2010).
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col
from tableprep.llm.frames import (
    broadcast,
    decode_utf8,
    apply_text_udf,
    text_or_empty,
    deterministic_uniform,
    unwrap_row,
    with_struct_fields,
    wrap_row,
)
from tableprep.sources.scratch import temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 255
_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_BATCH_SIZE = 1 << 16
_SMOOTHING = 0.05
_PRIOR_NGRAMS = 6
_SHARPNESS = 4.0
_LETTER_PATTERN = regex.compile(r"\p{L}")
# Maps ASCII characters other than letters to a space.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``code`` and ``reliability`` have one row per language and one column per bit. ``weights`` has
    one row per n-gram bucket: a weight for each bit, then 1 if the bucket was seen in training.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each bit's mean n-gram weight in [-1, 1], near 0 for short texts or unknown languages."""
        weight_sums = np.zeros(self.weights.shape[1])
        num_ngrams = 0
        for buckets in _iter_ngram_buckets(text):
            weight_sums += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            num_ngrams += len(buckets)
        num_seen = weight_sums[-1]
        return (
            np.clip(weight_sums[:-1] / max(num_seen, 1), -1, 1)
            * num_seen
            / (num_ngrams + _PRIOR_NGRAMS)
        )

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the nearest codeword's language, its probability and the gap to the second best."""
        losses = (self.reliability * np.exp(-self.code * margins)).sum(axis=1)
        scores = np.exp(-_SHARPNESS * losses)
        second_best, best = np.sort(np.append(scores / scores.sum(), 0))[-2:]
        return (
            self.languages[int(losses.argmin())],
            float(best),
            float(best - second_best),
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one codeword of -1 and 1 per language, such that any two differ in about half their bits.

    Up to six languages use an exhaustive code, with one bit per binary split. Larger sets use the
    rows of a Hadamard matrix.
    """
    row_indices = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        bits = (np.arange(1, 2 ** max(num_languages - 1, 0)) >> row_indices) & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 1 << (num_languages - 1).bit_length()) & row_indices
            )
            & 1
        )
    return 2 * bits.astype(np.int8) - 1


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 4000,
    label: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train a classifier on the full texts of a sample of labeled rows that contain a letter.

    Samples about ``texts_per_language`` distinct texts per language by hash, or all of them if there
    are fewer. Only per-language aggregates are collected to the driver. If no rows qualify, the
    model has no languages and classifies every text as undetermined.
    """
    label_col = F.col("label")
    text_col = F.col("text")
    labeled_df = docs.select(
        col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    )
    labeled_df = labeled_df.filter(label_col.isNotNull() & text_col.rlike(r"\p{L}"))
    text_counts = labeled_df.groupBy(label_col).agg(
        F.approx_count_distinct(F.xxhash64(text_col), 0.02)
    )
    text_counts = dict(
        text_counts.orderBy(label_col).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name over {MAX_LANGUAGES} languages")
    languages = tuple(text_counts)
    code = build_codewords(len(text_counts))
    if not languages:
        return LanguageModel(
            languages, code, np.zeros((_NUM_BUCKETS, 1), np.float32), code
        )

    index = F.array_position(F.lit(list(languages)), label_col).cast("int") - 1
    rate = F.lit(
        [texts_per_language / max(count, 1) for count in text_counts.values()]
    )[index]
    sample_df = (
        labeled_df.filter(deterministic_uniform(text_col) < rate)
        .select(index.alias("language"), text_col)
        .distinct()
    )
    with temporary_tables(docs.sparkSession) as materialize:
        sample_df = materialize(sample_df.withColumn("text", text_col.cast("binary")))
        ngram_counts = _aggregate_by_language(
            sample_df, (len(languages), _NUM_BUCKETS), _count_ngrams
        )
        model = LanguageModel(
            languages,
            code,
            _fit_bit_classifiers(ngram_counts, code),
            np.ones(code.shape),
        )

        def count_correct_bits(total: np.ndarray, language: int, text: str) -> None:
            total += model.margins(text) * code[language] > 0

        # Add-one smoothing ensures that a language's reliability weights never sum to zero.
        correct_counts = (
            _aggregate_by_language(sample_df, code.shape, count_correct_bits) + 1
        )
    return replace(
        model, reliability=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.25,
    text: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` in [0, 1] and an ``ambiguous`` flag.

    Predictions use the full text and no other column. A prediction is ambiguous if its score exceeds
    the second best by less than ``min_score_gap``. Exact ties go to the first language by name. A
    text that is null or has no letters is labeled ``und``, with score 0, and flagged as ambiguous.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict(text: str) -> dict:
        language = UNDETERMINED
        score = 0.0
        score_gap = -1.0
        if broadcast_model.value.languages and _LETTER_PATTERN.search(text):
            language, score, score_gap = broadcast_model.value.decode(
                broadcast_model.value.margins(text)
            )
        return {
            "lang_pred": language,
            "score": score,
            "ambiguous": score_gap < min_score_gap,
        }

    return_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    return with_struct_fields(docs, apply_text_udf(predict, text, return_type))


def filter_identified(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, leaving the rest unchanged."""
    return unwrap_row(
        identify_language(wrap_row(docs, text=text_or_empty(text)), model).filter(
            "NOT ambiguous"
        )
    )


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all byte n-grams of the lowercased letters, in bounded batches."""
    normalized = b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
    padded = b" " + normalized + b"   "
    # Read each sliding four-byte window as one integer; shorter n-grams are its low bytes.
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    for start in range(0, len(windows), _NGRAM_BATCH_SIZE):
        batch = windows[start : start + _NGRAM_BATCH_SIZE].copy()
        ngrams = np.concatenate([batch & (256**order - 1) for order in _NGRAM_ORDERS])
        # Fibonacci hashing: multiply by 2**32 over the golden ratio and keep the top bits.
        yield (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)


def _count_ngrams(total: np.ndarray, _language: int, text: str) -> None:
    for buckets in _iter_ngram_buckets(text):
        np.add.at(total, buckets, 1)


def _aggregate_by_language(
    sample_df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, int, str], None],
) -> np.ndarray:
    """Update per-language counters by calling ``accumulate`` on each text, then sum across partitions."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(shape[1], np.int64))
        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"]):
                accumulate(totals[language], language, decode_utf8(text))
        for language, total in totals.items():
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": language * shape[1] + nonzero_indices,
                    "count": total[nonzero_indices],
                }
            )

    counts_df = (
        sample_df.mapInArrow(aggregate_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    flat_indices, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    totals = np.zeros(shape)
    totals.flat[flat_indices] = counts
    return totals


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit, scaled so the languages nearest the boundary average -1 and 1."""
    is_seen = counts.any(axis=0)
    frequencies = counts[:, is_seen] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * frequencies.mean(axis=0)
    weights = np.zeros((_NUM_BUCKETS, code.shape[1] + 1), np.float32)
    weights[is_seen, -1] = 1
    for bit, is_positive in enumerate(code.T > 0):
        log_odds = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        expected = frequencies @ log_odds
        min_pos = expected[is_positive].min()
        max_neg = expected[~is_positive].max()
        weights[is_seen, bit] = (log_odds - (min_pos + max_neg) / 2) / max(
            (min_pos - max_neg) / 2, 0.05
        )
    return weights
