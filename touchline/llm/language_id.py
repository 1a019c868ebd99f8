"""Language identification using one unigram model per language over a shared public vocabulary.

A text's likelihood in a language is the product of that language's piece probabilities, summed over
all segmentations. Words are lowercased, stripped of surrounding punctuation and prefixed with a space.
Pieces never cross word boundaries, so the sum factorizes and each distinct word is scored only once
per chunk. A uniform background model is scored alongside the trained ones to represent all other languages.
"""

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from touchline.errors import TouchlineError
from touchline.frames.checkpoints import stored
from touchline.llm.ragged import split_by_size, sum_segments
from touchline.llm.segmentation import Lattice, Vocabulary
from touchline.llm.texts import (
    iter_chunks,
    prepare_for_udf,
    apply_text_udf,
    to_valid_utf8,
    split_words,
    utf8_bytes,
)

UNDETERMINED = "und"

# With 50,000 pieces, this limits the model sent to each task to about 50 MB.
MAX_LANGUAGES = 256

# Larger chunks benefit more from word deduplication. With many languages, both sizes scale down proportionally.
_CHUNK_BYTES = 16 << 20
_LATTICE_BYTES = 128 << 10
_LANGUAGES_AT_FULL_SIZE = 8

# Interpolation weights for the per-language, pooled and uniform piece distributions.
_OWN_SHARE = 0.99
_POOLED_SHARE = 0.009
_UNIFORM_SHARE = 0.001

# The background model gives every piece this fraction of the uniform probability. That is above the smoothing floor
# and far below any known piece, so it only scores highest when most pieces are unseen in every language.
_UNKNOWN_SHARE = 0.03

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "lang_score": pa.float64()})


@dataclass(frozen=True, eq=False)
class LanguageModels:
    """Unigram models sorted by language, each with a log prior and a column of piece log-probabilities."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_pieces: np.ndarray

    def scaled(self, size: int) -> int:
        """Scale down a buffer size so that memory usage does not grow with the number of languages."""
        return (
            size
            * _LANGUAGES_AT_FULL_SIZE
            // max(len(self.languages), _LANGUAGES_AT_FULL_SIZE)
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's natural log-likelihood per language, with the background model in the last column."""
        words, codes, offsets = _dictionary_encode_words(texts)
        background = np.full(
            self.vocabulary.size,
            np.log(_UNKNOWN_SHARE / self.vocabulary.size),
            self.log_pieces.dtype,
        )
        piece_log_probs = np.column_stack([self.log_pieces, background])
        word_log_probs = np.zeros((piece_log_probs.shape[1], len(words)))
        for rows, lattice in _build_lattices(
            self.vocabulary, words, self.scaled(_LATTICE_BYTES)
        ):
            word_log_probs[:, rows] = lattice.log_likelihoods(piece_log_probs).T
        return np.column_stack(
            [
                sum_segments(log_probs.take(codes), offsets)
                for log_probs in word_log_probs
            ]
        )

    def predictions(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely trained language and its posterior probability.

        The background model uses the prior of the rarest language.
        """
        log_joint = self.log_likelihoods(texts) + np.append(
            self.log_priors, self.log_priors.min()
        )
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        best_language = pa.array(self.languages).take(log_joint[:, :-1].argmax(axis=1))
        has_letters = pc.match_substring_regex(texts, r"\pL")
        columns = [
            pc.if_else(has_letters, best_language, UNDETERMINED),
            pc.if_else(has_letters, posterior, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, _PREDICTION_TYPE.names)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct normalized words, the dictionary index of each input word, and the per-text offsets."""
    raw_words, offsets = split_words(texts)
    encoded = pc.dictionary_encode(raw_words)
    normalized = pc.dictionary_encode(
        pc.ascii_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
    )
    return (
        normalized.dictionary,
        normalized.indices.take(encoded.indices).to_numpy(),
        offsets,
    )


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array, lattice_bytes: int
) -> Iterator[tuple[slice, Lattice]]:
    prefixed_words = pc.utf8_replace_slice(words, 0, 0, " ")
    for rows in split_by_size(
        pc.binary_length(prefixed_words).to_numpy(), lattice_bytes
    ):
        yield rows, Lattice(vocabulary, *utf8_bytes(prefixed_words[rows]))


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_idx in pc.unique(batch["language"]).to_pylist():
            yield language_idx, batch.filter(pc.equal(batch["language"], language_idx))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language_idx, batch in _split_by_language(batches):
        for _, texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            words, codes, _ = _dictionary_encode_words(texts)
            columns = [np.full(len(words), language_idx), words, np.bincount(codes)]
            yield pa.record_batch(columns, names=["language", "word", "uses"])


def _expected_piece_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, piece_log_probs: np.ndarray
) -> np.ndarray:
    """Run one E-step over the word counts, collecting at most one value per piece and language to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(piece_log_probs.shape)
        for language_idx, batch in _split_by_language(batches):
            log_probs = np.ascontiguousarray(piece_log_probs[:, language_idx])
            word_counts = batch["uses"].to_numpy()
            for rows, lattice in _build_lattices(
                vocabulary, batch["word"], _LATTICE_BYTES
            ):
                totals[:, language_idx] += lattice.expected_counts(
                    log_probs, word_counts[rows]
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "uses": totals.flat[flat_indices]})

    totals_df = (
        word_counts_df.mapInArrow(run_e_step, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    flat_indices, piece_counts = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    return np.bincount(flat_indices, piece_counts, piece_log_probs.size).reshape(
        piece_log_probs.shape
    )


def _smoothed_log_probs(expected_counts: np.ndarray) -> np.ndarray:
    probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
    smoothed = (
        _OWN_SHARE * probs
        + _POOLED_SHARE * probs.mean(axis=1, keepdims=True)
        + _UNIFORM_SHARE / len(probs)
    )
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)


def fit_language_models(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModels:
    """Fit piece probabilities by expectation-maximization on rows with non-null ``text`` and ``lang``.

    The texts are scanned once to compute word counts, which every iteration reuses. Rows are not
    deduplicated. With no labelled rows, the result has no languages and every prediction is undetermined.
    """
    labelled_df = docs.select("lang", "text").dropna()
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise TouchlineError(f"The documents name more than {MAX_LANGUAGES} languages")
    piece_log_probs = np.full(
        (vocabulary.size, len(doc_counts)), -np.log(vocabulary.size), np.float32
    )
    if doc_counts:
        language_idx = array_position(lit(list(doc_counts)), col("lang")) - 1
        texts_df = prepare_for_udf(labelled_df).select(
            language_idx.alias("language"), to_valid_utf8().alias("text")
        )
        partial_counts_df = texts_df.mapInArrow(
            _count_words, "language bigint, word string, uses bigint"
        )
        word_counts_df = stored(
            partial_counts_df.groupBy("language", "word").agg(
                F.sum("uses").alias("uses")
            ),
            "words",
        )
        for _ in range(iterations):
            piece_log_probs = _smoothed_log_probs(
                _expected_piece_counts(word_counts_df, vocabulary, piece_log_probs)
            )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModels(
        vocabulary, tuple(doc_counts), np.log(priors), piece_log_probs
    )


def _prediction_column(models: LanguageModels) -> Column:
    if not models.languages:
        return struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("lang_score")
        )
    return apply_text_udf(
        models.predictions, _PREDICTION_TYPE, chunk_bytes=models.scaled(_CHUNK_BYTES)
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``lang_score``, based only on each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0. Texts made of unseen pieces, such as another
    script, get the highest-scoring language with a score near 0. Ties are broken alphabetically by language.
    """
    prediction = _prediction_column(models)
    return prepare_for_udf(docs).withColumns(
        {name: prediction[name] for name in _PREDICTION_TYPE.names}
    )


def filter_identified_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows identified as one of ``languages`` (default: any) with at least ``min_score``, unchanged."""
    prediction = _prediction_column(models)
    allowed_languages = sorted(
        set(models.languages if languages is None else languages) - {UNDETERMINED}
    )
    return prepare_for_udf(docs).filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["lang_score"] >= min_score)
    )
