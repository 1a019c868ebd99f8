"""Text quality scoring with an additive model over language-agnostic signals that need no word list."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast

from touchline.frames.checkpoints import stored
from touchline.llm.additive_model import AdditiveModel
from touchline.llm.dart_minhash import shingle_counts
from touchline.llm.ragged import get_parent_indices
from touchline.llm.tables import sample_training_rows
from touchline.llm.texts import CodePoints, prepare_for_udf, is_visible, apply_text_udf

_LOWER, _UPPER, _DIGIT, _SENTENCE_END, _PUNCTUATION, _SYMBOL, _SPACE, _LINE_BREAK = (
    _CLASSES
) = range(8)

# Listed in model feature order. Shares are fractions of non-whitespace characters unless the name says otherwise.
QUALITY_SIGNALS = (
    *("words", "mean_word_length", "words_per_line", "words_per_sentence"),
    *(
        "letter_share",
        "digit_share",
        "punctuation_share",
        "symbol_share",
        "capital_share_of_letters",
    ),
    *("repeated_word_share", "repeated_phrase_share", "top_word_share"),
)

_NGRAM_SIZE = 3


def _classify_char(char: str) -> int:
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    if char.isspace():
        return _LINE_BREAK if char == "\n" else _SPACE
    if char in ".!?。":
        return _SENTENCE_END
    return (
        _DIGIT
        if char.isdigit()
        else _PUNCTUATION if char in ",;:'\"()-’“”«»、，" else _SYMBOL
    )


def compute_quality_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`QUALITY_SIGNALS` per text in a chunk. All signals are 0 for an empty text."""
    code_points = CodePoints(texts, keep_case=True)
    bin_indices = get_parent_indices(np.diff(code_points.offsets)) * len(
        _CLASSES
    ) + code_points.mapped(_classify_char, np.uint8)
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    n_letters = counts[_LOWER] + counts[_UPPER]
    n_visible = counts[:_SPACE].sum(axis=0)

    hashes, offsets = code_points.word_hashes(is_visible)
    n_words = np.diff(offsets)
    n_ngrams = np.maximum(np.diff(offsets) - _NGRAM_SIZE + 1, 1)
    unigram_counts, ngram_counts = (
        shingle_counts(hashes, offsets, n) for n in (1, _NGRAM_SIZE)
    )
    ratios = [
        *(
            (n_words, 1),
            (n_visible, n_words),
            (n_words, counts[_LINE_BREAK]),
            (n_words, counts[_SENTENCE_END]),
        ),
        *(
            (count, n_visible)
            for count in (
                n_letters,
                counts[_DIGIT],
                counts[_PUNCTUATION],
                counts[_SYMBOL],
            )
        ),
        (counts[_UPPER], n_letters),
        (np.maximum(n_words - np.diff(unigram_counts.offsets), 0), n_words),
        (n_ngrams - np.diff(ngram_counts.offsets), n_ngrams),
        (
            np.maximum.reduceat(unigram_counts.weights, unigram_counts.offsets[:-1])
            - 1,
            n_words,
        ),
    ]
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in ratios]
    )


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 100_000
) -> AdditiveModel:
    """Fit the model on the full text of up to ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels_df`` has ``doc_id`` and a ``quality`` of 0 or 1. Rows with a null in either are ignored, and
    multiple labels for one document are averaged. With no training examples, every text scores 0.5.
    """
    mean_labels_df = (
        labels_df.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels_df = stored(
        mean_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels_df = docs_df.sparkSession.createDataFrame(
        sample_training_rows(matched_labels_df, ["doc_id"], max_examples)
    )

    def compute_signal_lists(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            compute_quality_signals(texts).reshape(-1), len(QUALITY_SIGNALS)
        )

    labelled_df = prepare_for_udf(docs_df.select("doc_id", "text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    signals_df = labelled_df.select(
        "doc_id",
        "label",
        apply_text_udf(compute_signal_lists, pa.list_(pa.float64())).alias("signals"),
    )
    examples = sample_training_rows(
        stored(signals_df.distinct(), "examples"), ["doc_id", "signals"], max_examples
    )
    features = (
        pc.list_flatten(examples["signals"])
        .to_numpy()
        .reshape(-1, len(QUALITY_SIGNALS))
    )
    return AdditiveModel.fit(features, examples["label"].to_numpy())


def score_quality(docs_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 given only the full text. Null text is treated as empty."""
    score = apply_text_udf(
        lambda texts: pa.array(model.probabilities(compute_quality_signals(texts))),
        pa.float64(),
    )
    return prepare_for_udf(docs_df).withColumn("quality_score", score)
