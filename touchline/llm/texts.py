"""Helpers for passing text to Python UDFs in size-bounded chunks and tokenizing it on the workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from touchline.frames.hot_groups import repartition_if_small
from touchline.llm.ragged import GOLDEN_GAMMA, lengths_to_offsets, split_by_size, mix64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20

# Small enough for the working arrays to stay in the CPU cache.
CHUNK_BYTES = 256 << 10

# Per-row overhead added to each text's size, so the number of rows in a chunk is bounded too.
_ROW_BYTES = 1024

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

# Thai and Lao, kana, and Han ideographs: scripts that are written without spaces.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x323AF),
)


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across the cores, and cap the session's Arrow batch size if not already set.

    Spark's default suits narrow rows. With text, the JVM and each worker would hold several copies of a 64 MB batch.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return repartition_if_small(df)


def to_valid_utf8(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, chunk)`` pairs of about ``chunk_bytes`` each, without splitting any text."""
    for row_slice in split_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes
    ):
        yield row_slice, texts[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    col_name: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. Nulls are passed as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(chunk).cast(return_type)
            for _, chunk in iter_chunks(texts, chunk_bytes)
        ]
        # Workers are reused and would otherwise hold this operator's scratch memory during all later operators.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(return_type))(
        to_valid_utf8(col_name)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pc.list_flatten(words), lengths_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, with per-text offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class CodePoints:
    """The code points of a chunk of texts, with a newline after each text. Case-folded unless ``keep_case`` is set."""

    def __init__(self, texts: pa.Array, keep_case: bool = False):
        strings = [text if keep_case else text.casefold() for text in texts.to_pylist()]
        self.points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int], dtype) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet.tolist()
        ]
        return lookup[self.points]

    def word_hashes(
        self, is_word_char: Callable[[str], bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a case-insensitive 64-bit hash of each run of ``is_word_char`` characters, with per-text offsets.

        In scripts written without spaces, each character is treated as a word.
        """
        codes = self.mapped(
            lambda char: ord(char.lower()[0]) + 1 if is_word_char(char) else 0,
            np.uint64,
        )
        is_word_start = codes != 0
        can_merge = is_word_start
        if self._alphabet[-1] >= _UNSPACED_SCRIPTS[0][0]:
            can_merge = is_word_start & ~self.mapped(_is_unspaced, bool)
        is_word_start[1:] &= ~(can_merge[1:] & can_merge[:-1])
        starts = np.flatnonzero(is_word_start)

        # Compute polynomial hash terms for the whole chunk, then rescale each word's sum to be position-independent.
        powers = np.cumprod(np.full(len(codes), GOLDEN_GAMMA))
        codes *= powers
        inverse_power = np.uint64(pow(int(_GOLDEN_INVERSE), len(codes), 1 << 64))
        hashes = (
            np.add.reduceat(codes, starts)
            * powers[len(codes) - 1 - starts]
            * inverse_power
        )
        return mix64(hashes), np.searchsorted(starts, self.offsets)


def _is_unspaced(char: str) -> bool:
    return any(first <= ord(char) <= last for first, last in _UNSPACED_SCRIPTS)


def is_visible(char: str) -> bool:
    """Return True if the character is not whitespace."""
    return not char.isspace()


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each window of ``n`` consecutive word hashes, indexed by start position."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + count]
    return ngram_hashes
