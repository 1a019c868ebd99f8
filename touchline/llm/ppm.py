"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), pretrained on a corpus.

A symbol is encoded in the longest context in which it was observed. Each longer context that exists emits an
escape, whose count is the number of distinct symbols that context predicts (method C, Moffat, 1990). Symbols
predicted by a longer context are excluded from shorter ones. Below the empty context, all remaining symbols
are equally likely. The context trie is stored as a DataFrame, so it need not fit on one machine.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from touchline.frames.checkpoints import stored
from touchline.llm.lookups import (
    MAX_FREQUENT_KEYS,
    Lookup,
    count_keys,
    collect_frequent_keys,
)
from touchline.llm.texts import utf8_bytes

# The 256 byte values, plus a boundary symbol that terminates each text and pads the context before its start.
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257

# Symbols are packed into a signed 64-bit integer, with the most recent in the lowest bits.
_BITS_PER_SYMBOL = 9
MAX_ORDER = 6

# Broadcast the contexts up to this order: nearly every lookup hits them, and there are at most 258.
_BROADCAST_ORDER = 1

# Computes an n-gram's log10 probability from its ``path`` of existing contexts, longest first. Any symbol
# observed in a context is also observed in its suffix, so only the previous context's symbols need excluding.
_CODE_LENGTH = f"""aggregate(
    path,
    named_struct('chance', 1D, 'coded', false, 'symbols', 0L, 'uses', 0L),
    (gone, node) -> IF(gone.coded, gone, named_struct(
        'chance', gone.chance * IF(node.symbols = gone.symbols, 1D,
            coalesce(node.hits, node.symbols - gone.symbols) / (node.uses - gone.uses + node.symbols - gone.symbols)),
        'coded', node.hits IS NOT NULL, 'symbols', node.symbols, 'uses', node.uses_in_suffix)),
    gone -> log10(gone.chance / IF(gone.coded, 1, {ALPHABET_SIZE} - gone.symbols)))"""


def _pack_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters, then pack each symbol and the ``order`` preceding symbols into one integer."""
    byte_values, offsets = utf8_bytes(pc.ascii_lower(texts))
    symbols = np.insert(byte_values.astype(np.int16), offsets[1:], BOUNDARY_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    ngrams = symbols.astype(np.int64)
    lagged_symbols = symbols
    for lag in range(1, order + 1):
        lagged_symbols = np.roll(lagged_symbols, 1)
        lagged_symbols[offsets[:-1]] = BOUNDARY_SYMBOL
        ngrams |= np.left_shift(lagged_symbols, _BITS_PER_SYMBOL * lag, dtype=np.int64)
    return pa.array(ngrams), offsets


def _context_key_sql(symbols: str, order: str) -> str:
    """Build SQL for the context key of the last ``order`` packed symbols. A leading 1 bit distinguishes the orders."""
    marker = f"shiftleft(1L, {_BITS_PER_SYMBOL} * ({order}))"
    return f"({symbols} & ({marker} - 1) | {marker})"


def _expand_context_orders(ngrams: DataFrame, order: int) -> DataFrame:
    exploded_df = ngrams.withColumn("order", explode(sequence(lit(0), lit(order))))
    context_sql = _context_key_sql(f"shiftright(key, {_BITS_PER_SYMBOL})", "order")
    return exploded_df.selectExpr(
        "*",
        f"{context_sql} AS context",
        f"smallint(key % {1 << _BITS_PER_SYMBOL}) AS symbol",
    )


@dataclass(frozen=True)
class ByteModel:
    """A PPM model stored as a trie, with one row per ``context`` of up to ``order`` symbols.

    Each row has the next-symbol ``counts``, the number of distinct ``symbols``, their total count in this context
    (``uses``), and their total count in the suffix context (``uses_in_suffix``), which is excluded after an escape.
    """

    trie: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> "ByteModel":
        """Fit on every byte of every row. Null text is treated as empty and contributes only a boundary symbol."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(
                f"The order of a byte model must lie between 0 and {MAX_ORDER}"
            )
        ngrams = count_keys(docs, partial(_pack_ngrams, order=order), "bigint")
        edges = (
            _expand_context_orders(ngrams, order)
            .groupBy("order", "context", "symbol")
            .agg(F.sum("uses").alias("uses"))
        )
        suffix_counts = edges.selectExpr(
            "context AS suffix", "symbol", "uses AS uses_in_suffix"
        )
        edges_with_suffix = edges.withColumn(
            "suffix", expr(_context_key_sql("context", "greatest(order - 1, 0)"))
        )
        contexts = edges_with_suffix.join(suffix_counts, ["suffix", "symbol"]).groupBy(
            "order", "context"
        )
        trie = contexts.agg(
            map_from_entries(collect_list(struct("symbol", "uses"))).alias("counts"),
            count("*").alias("symbols"),
            *[F.sum(name).alias(name) for name in ("uses", "uses_in_suffix")],
        )
        return cls(stored(trie, "trie"), order)

    def _seen_grams(self) -> DataFrame:
        """Return ``key``, ``uses`` and ``value`` for the n-grams encoded at the highest order without an escape."""
        longest_contexts = self.trie.filter(col("order") == self.order)
        seen_df = longest_contexts.selectExpr(
            "context", "uses + symbols AS chances", "explode(counts) AS (symbol, uses)"
        )
        key_sql = f"shiftleft(context - {1 << _BITS_PER_SYMBOL * self.order}L, {_BITS_PER_SYMBOL}) + symbol AS key"
        return seen_df.selectExpr(key_sql, "uses", "log10(uses / chances) AS value")

    def _with_escapes(self, ngrams: DataFrame) -> DataFrame:
        contexts = _expand_context_orders(ngrams, self.order)
        is_low_order = col("order") <= _BROADCAST_ORDER
        low_order_df = contexts.filter(is_low_order).join(
            broadcast(self.trie.filter(is_low_order)), ["order", "context"], "left"
        )
        joined_df = low_order_df.union(
            contexts.filter(~is_low_order).join(self.trie, ["order", "context"])
        )
        node_sql = "struct(order, try_element_at(counts, symbol) AS hits, symbols, uses, uses_in_suffix)"
        paths = joined_df.groupBy("key").agg(
            expr(
                f"sort_array(collect_list(nvl2(uses, {node_sql}, NULL)), false) AS path"
            )
        )
        return paths.selectExpr("key", f"{_CODE_LENGTH} AS value")

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the log10 probability of each distinct ``key`` (a packed context and symbol) as ``value``.

        Only n-grams unseen in training back off to shorter contexts.
        """
        joined_df = stored(
            ngrams.join(self._seen_grams().drop("uses"), "key", "left"), "seen-grams"
        )
        backoff_df = stored(
            self._with_escapes(joined_df.filter("value IS NULL").select("key")),
            "unseen-grams",
        )
        return joined_df.filter("value IS NOT NULL").union(backoff_df)

    def lookup(self, max_frequent_keys: int = MAX_FREQUENT_KEYS) -> Lookup:
        """Build a lookup whose values sum to the log10 probability of a text, including its final boundary symbol."""
        frequent_keys = collect_frequent_keys(self._seen_grams(), max_frequent_keys)
        return Lookup(
            partial(_pack_ngrams, order=self.order),
            frequent_keys,
            self.log_probabilities,
        )
