"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often each token kind occurs in the main content
of labelled pages. A single scan finds the token span with the highest sum. Pages are never shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.html_tokens import Token, tokenize
from touchline.llm.page_outline import ARTICLE, FURNITURE, INSERT, ZONES
from touchline.llm.texts import prepare_for_udf, apply_text_udf, to_valid_utf8

# A tag that never occurs in the main content cancels out this many words that always do.
_TAG_COST = 4.0


@dataclass(frozen=True)
class TokenWeights:
    """The fraction of tokens that are main content, per kind and per zone. Unseen kinds fall back to their zone."""

    shares: Mapping[str, float]

    def score(self, token: Token) -> float:
        """Return the token's contribution to a span's score."""
        content_prob = self.shares.get(token.kind) or self.shares[token.zone]
        return (
            content_prob * token.words if token.text else (content_prob - 1) * _TAG_COST
        )


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice, without any zero-sum prefix or suffix. It is empty if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_sum:
            best, best_sum = slice(start, i + 1), total
    return best


def _extract_text_blocks(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the non-blank blocks by id, with whitespace normalized.

    Boilerplate such as adverts is dropped, even inside the main content.
    """
    parts_by_block = defaultdict(list)
    for token in tokens:
        if token.text and token.zone not in (FURNITURE, INSERT):
            parts_by_block[token.block].append(token.text)
    return {
        block_id: text
        for block_id, parts in parts_by_block.items()
        if (text := " ".join("".join(parts).split()))
    }


def _extract_page_text(page: str, weights: TokenWeights) -> str:
    tokens = tokenize(page)
    span = tokens[max_sum_subarray(map(weights.score, tokens))]
    block_ids = range(span[0].block, span[-1].block + 1) if span else ()
    return "\n\n".join(
        _extract_text_blocks(
            token for token in tokens if token.block in block_ids
        ).values()
    )


def _find_labelled_span(tokens: Sequence[Token], text: str) -> range:
    """Return the token range from the first block of the ground-truth text to the last, including enclosing tags.

    Container tags outside the article zone are excluded, since they separate content from its surroundings.
    """
    labelled_blocks = {" ".join(block.split()) for block in text.split("\n\n")}
    block_ids = {
        block_id
        for block_id, block in _extract_text_blocks(tokens).items()
        if block in labelled_blocks
    }
    indices = [i for i, token in enumerate(tokens) if token.block in block_ids]
    if not indices:
        return range(0)

    def count_enclosing_tags(outer_tokens: Iterable[Token], side: str) -> int:
        def is_enclosing_tag(token: Token) -> bool:
            return token.form.endswith(side) and (
                token.zone == ARTICLE or "box" not in token.form
            )

        return len(list(takewhile(is_enclosing_tag, outer_tokens)))

    start, stop = indices[0], indices[-1] + 1
    return range(
        start - count_enclosing_tags(reversed(tokens[:start]), "start"),
        stop + count_enclosing_tags(tokens[stop:], "end"),
    )


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts = Counter()
    content_counts = Counter()
    for batch in batches:
        for page, text in zip(batch["html"], batch["text"]):
            tokens = tokenize(page.as_py())
            span = _find_labelled_span(tokens, text.as_py())
            total_counts.update(token.kind for token in tokens)
            content_counts.update(tokens[i].kind for i in span)
    if total_counts:
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "kind": kind,
                    "seen": total_counts[kind],
                    "inside": content_counts[kind],
                }
                for kind in total_counts
            ]
        )


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on all rows of ``html`` and ground-truth ``text``, whose blocks are separated by blank lines.

    Nulls are treated as empty. Only two counts for each of the few hundred token kinds are collected to the driver.
    With no training pages, all words get the same weight, as do all tags.
    """
    pages = labelled_pages.select(
        to_valid_utf8("html").alias("html"), to_valid_utf8().alias("text")
    )
    partial_counts = pages.mapInArrow(
        _count_token_kinds, "kind string, seen bigint, inside bigint"
    )
    kind_counts = (
        partial_counts.groupBy("kind")
        .agg(F.sum("seen").alias("seen"), F.sum("inside").alias("inside"))
        .collect()
    )
    content_probs = {}
    for zone in ZONES:
        zone_counts = [row for row in kind_counts if row.kind.startswith(zone)]
        content_probs[zone] = (sum(row.inside for row in zone_counts) + 0.5) / (
            sum(row.seen for row in zone_counts) + 1
        )
        content_probs |= {
            row.kind: (row.inside + content_probs[zone]) / (row.seen + 1)
            for row in zone_counts
        }
    return TokenWeights(content_probs)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a ``text`` column with the highest-scoring span of each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    by a blank line. A page that is null or has no content gives an empty string. Ties go to the first span.
    """

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(page, weights) for page in chunk.to_pylist()]
        )

    return prepare_for_udf(pages).withColumn(
        "text", apply_text_udf(extract_chunk, pa.string(), "html")
    )
