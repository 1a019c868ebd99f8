"""Score text likelihood under the byte model of :mod:`ppm` and a unigram baseline."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log10

from touchline.llm.lookups import (
    MAX_FREQUENT_KEYS,
    Lookup,
    count_keys,
    collect_frequent_keys,
    sum_lookup_values,
)
from touchline.llm.ppm import ByteModel
from touchline.llm.texts import split_words


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class WordModel:
    """Unigram model with add-one smoothing. Tokens are ASCII-lowercased words plus an end-of-text token."""

    counts: DataFrame
    ends: int
    tokens: int
    different_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordModel":
        """Fit the model by counting the words in all rows. Null text is treated as empty."""
        counts = count_keys(docs, _words, "string")
        num_docs = docs.count()
        num_words, vocab_size = counts.selectExpr(
            "coalesce(sum(uses), 0)", "count(*)"
        ).first()
        return cls(counts, num_docs, num_words + num_docs, vocab_size + (num_docs > 0))

    def lookup(self, max_frequent_keys: int = MAX_FREQUENT_KEYS) -> Lookup:
        """Build a lookup that maps each in-vocabulary word to ``log10(count + 1)``."""
        log_counts = self.counts.withColumn("value", log10(col("uses") + 1))
        return Lookup(
            _words,
            collect_frequent_keys(log_counts, max_frequent_keys),
            lambda _keys: log_counts,
        )


def score_texts(
    docs: DataFrame,
    model: ByteModel,
    baseline: WordModel,
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return ``doc_id`` and full-text likelihood scores for every row, including those with duplicate or null ids.

    ``score`` is the byte model's log10 probability and ``bits_per_byte`` is the code length per symbol.
    ``base_score`` is the baseline's log10 probability of the ``n_tokens`` tokens, ``n_known`` of which are
    in its vocabulary. Null text is treated as empty, so only its end-of-text token is scored. Models fitted
    on no rows give uniform probabilities. Other columns are ignored. ``max_frequent_keys`` affects only
    performance, not results.
    """
    sums = sum_lookup_values(
        docs,
        {
            "bytes": model.lookup(max_frequent_keys),
            "words": baseline.lookup(max_frequent_keys),
        },
    )
    num_tokens = col("words.keys") + 1
    log_numerator = col("words.total") + math.log10(baseline.ends + 1)
    return sums.select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (col("words.found") + int(baseline.ends > 0)).alias("n_known"),
        (
            log_numerator
            - num_tokens * math.log10(baseline.tokens + baseline.different_tokens + 1)
        ).alias("base_score"),
        col("bytes.total").alias("score"),
        (col("bytes.total") / col("bytes.keys") / -math.log10(2)).alias(
            "bits_per_byte"
        ),
    )
