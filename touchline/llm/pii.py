"""PII detection and redaction using only SQL expressions, with no Python UDFs and no shuffle.

Well-formed addresses, card numbers and phone numbers are always flagged. Permissive generators produce further,
overlapping candidate spans. Boosted trees score those by format and context, and a calibrated threshold per
PII kind filters them. The trees are fitted once on a bounded sample and compiled into the query.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.frames.hot_groups import repartition_if_small
from touchline.llm.array_sql import let, prefix_scan
from touchline.llm.boosted_trees import BoostedTrees
from touchline.llm.pii_candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
    FEATURES,
    PII_KINDS,
    SPAN_FEATURES,
    bind_text_column,
    candidate_spans_sql,
)

_KIND_NAMES = f"array({', '.join(map(repr, PII_KINDS))})"

# One in this many labelled texts is held out from training for calibration.
_CALIBRATION_FOLD = 3

# No probability reaches this threshold.
_REJECT_ALL_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated boosted trees, with the minimum probability to accept a candidate for each of ``PII_KINDS``."""

    trees: BoostedTrees
    thresholds: Sequence[float]


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold that achieves ``min_precision``, searching from 0.5 in steps of 0.01."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return _REJECT_ALL_THRESHOLD


def fit_detector(
    labelled_df: DataFrame, min_precision: float = 0.95, max_candidates: int = 100_000
) -> PiiDetector:
    """Fit a detector on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    A candidate is positive if it overlaps a ground-truth span of the same kind. Null spans are treated as empty.
    At most ``max_candidates`` are used, sampled by hash. A kind that cannot reach ``min_precision`` on the
    calibration fold, or has no examples, is detected only by its high-confidence pattern.
    """
    overlap_sql = "truth.start < span.end AND span.start < truth.end"
    label_sql = f"exists(spans, truth -> truth.kind = {_KIND_NAMES}[span.kind] AND {overlap_sql})"
    example_sql = f"named_struct('features', {SPAN_FEATURES}, 'label', coalesce({label_sql}, false))"
    examples_sql = bind_text_column(
        f"transform({candidate_spans_sql(AMBIGUOUS_GENERATORS)}, span -> {example_sql})"
    )
    candidates = labelled_df.selectExpr(
        "xxhash64(text) AS ticket", f"inline({examples_sql})"
    )
    sample = (
        candidates.orderBy("ticket", "features", "label")
        .limit(max_candidates)
        .collect()
    )

    features = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([row.label for row in sample], float)
    is_holdout = np.array([row.ticket % _CALIBRATION_FOLD == 0 for row in sample], bool)
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout]).calibrated(
        features[is_holdout], labels[is_holdout]
    )
    probabilities = trees.probabilities(features)
    kinds = features[:, list(FEATURES).index("kind")]
    holdout_masks = (is_holdout & (kinds == kind) for kind in range(len(PII_KINDS)))
    return PiiDetector(
        trees,
        tuple(
            _select_threshold(probabilities[mask], labels[mask], min_precision)
            for mask in holdout_masks
        ),
    )


def _preceding_max_ends_sql(spans: str) -> str:
    """Build SQL for the maximum end offset before each span, plus a final entry covering all spans."""
    return f"array_prepend({prefix_scan(f'{spans}.end', 'greatest({}, {})')}, 0)"


def _selected_spans_sql(detector: PiiDetector) -> str:
    """Build SQL for all high-confidence spans and non-nested accepted candidates, by start and then longest first."""

    def sortable_span_sql(is_high_confidence: bool, probability_sql: str) -> str:
        return f"""named_struct('start', span.start, 'shortness', -span.end, 'doubtful', {not is_high_confidence},
            'doubt', 1 - ({probability_sql}), 'kind', span.kind, 'end', span.end)"""

    thresholds_sql = (
        f"array({', '.join(f'{threshold!r}D' for threshold in detector.thresholds)})"
    )
    probability_sql = let(detector.trees.formula("features"), features=SPAN_FEATURES)
    high_confidence_sql = f"transform({candidate_spans_sql(HIGH_CONFIDENCE_GENERATORS)}, span -> {sortable_span_sql(True, '1D')})"
    scored_sql = f"transform({candidate_spans_sql(AMBIGUOUS_GENERATORS)}, span -> {sortable_span_sql(False, probability_sql)})"
    outermost_sql = let(
        "filter(taken, (span, nth) -> NOT span.doubtful OR span.end > reach[nth])",
        taken=f"sort_array(concat({high_confidence_sql}, filter({scored_sql}, span -> 1 - span.doubt >= {thresholds_sql}[span.kind])))",
        reach=_preceding_max_ends_sql("taken"),
    )
    return bind_text_column(outermost_sql)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` column with the PII in each row's full text, sorted by start and then in ``PII_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag for high-confidence
    matches, and a ``probability``. High-confidence spans of different kinds may overlap. If two accepted candidates
    have the same offsets, the more probable one is kept. Null or empty text has no spans.
    """
    sorted_spans_sql = f"sort_array(transform({_selected_spans_sql(detector)}, span -> struct(span.start, span.kind, span AS found)))"
    span_sql = f"""named_struct('kind', {_KIND_NAMES}[entry.found.kind], 'start', entry.found.start, 'end', entry.found.end,
        'certain', NOT entry.found.doubtful, 'probability', 1 - entry.found.doubt)"""
    return repartition_if_small(docs).withColumn(
        "spans", expr(f"transform({sorted_spans_sql}, entry -> {span_sql})")
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Texts without spans,
    including nulls, and all other columns are unchanged.
    """

    # Slicing UTF-8 requires a scan from the start, whereas fixed-width UTF-32 allows random access.
    def slice_sql(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    segment_sql = f"concat({slice_sql('reach[nth]', 'span.start')}, '[', upper({_KIND_NAMES}[span.kind]), ']')"
    joined_segments_sql = f"array_join(transform(chosen, (span, nth) -> IF(span.start >= reach[nth], {segment_sql}, '')), '')"
    rebuilt_text_sql = let(
        f"concat({joined_segments_sql}, {slice_sql('element_at(reach, -1)', 'length(text)')})",
        wide="encode(text, 'UTF-32')",
        reach=_preceding_max_ends_sql("chosen"),
    )
    redacted_sql = let(
        f"IF(size(chosen) > 0, {rebuilt_text_sql}, text)",
        chosen=_selected_spans_sql(detector),
    )
    return repartition_if_small(docs).withColumn("text", expr(redacted_sql))
