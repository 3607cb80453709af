"""Classification of candidate PII spans and redaction of the accepted spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from countinghouse.llm.batches import text_or_empty
from countinghouse.llm.learning import sigmoid, fit_platt_scaling
from countinghouse.llm.pii.boosting import BoostedTrees, fit_trees
from countinghouse.llm.pii.candidates import PII_TYPES, features, generate_candidates
from countinghouse.llm.pii.expressions import let, prefix_scan
from countinghouse.parameters import validate_int

_THRESHOLDS = np.arange(30, 100) / 100
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling coefficients and a decision threshold per PII type."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]


def train_pii_model(
    annotated_df: DataFrame, min_precision: float = 0.97, max_examples: int = 50_000
) -> PiiModel:
    """Train a model on texts with ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Candidates are labelled and aggregated by feature vector in Spark, and at most ``max_examples``
    aggregated rows are sampled by hash. Three quarters of the texts are used to fit the trees. The
    rest are held out to calibrate them and to select, for each PII type, the lowest threshold that
    reaches ``min_precision``.
    """
    candidate = col("proposal")
    spans = col("spans")
    is_positive = exists(
        spans,
        lambda span: (span["kind"] == lit(list(PII_TYPES))[candidate["kind"]])
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    ).eqNullSafe(True)
    is_calibration = (pmod(xxhash64("text"), lit(4)) == 0).alias("calibrates")
    label_counts = (
        annotated_df.select(text_or_empty().alias("text"), spans)
        .select(
            is_calibration,
            spans,
            explode(generate_candidates(col("text"))).alias("proposal"),
        )
        .where(~candidate["certain"])
        .groupBy(features(candidate).alias("features"), "calibrates")
        .agg(count_if(is_positive), count_if(~is_positive))
        .orderBy(xxhash64("features", "calibrates"))
        .take(validate_int("max_examples", max_examples))
    )
    if len({row.calibrates for row in label_counts}) < 2:
        raise ValueError("too few annotated texts to fit and calibrate a model")
    feature_matrix, is_holdout, positives, negatives = map(np.array, zip(*label_counts))
    trees = fit_trees(
        feature_matrix[~is_holdout], positives[~is_holdout], negatives[~is_holdout]
    )
    feature_matrix, positives, negatives = (
        feature_matrix[is_holdout],
        positives[is_holdout],
        negatives[is_holdout],
    )
    margins = trees.margins(feature_matrix)
    slope, intercept = fit_platt_scaling(margins, positives, negatives)
    is_accepted = sigmoid(slope * margins + intercept) >= _THRESHOLDS[:, None]
    precision_slack = positives - min_precision * (positives + negatives)
    thresholds = (
        _THRESHOLDS[
            is_accepted @ (precision_slack * (feature_matrix[:, 0] == type_index)) >= 0
        ].min(initial=1.0)
        for type_index in range(len(PII_TYPES))
    )
    return PiiModel(trees, slope, intercept, tuple(map(float, thresholds)))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` array column with fields ``kind``, ``start``, ``end``, ``certain``, ``score``.

    Offsets are zero-based code points, end exclusive. Spans are sorted in ``PII_TYPES`` order, then
    by start. Well-formed emails, IPv4 addresses, card numbers and international phone numbers are
    ``certain`` and always kept. Any other candidate is kept if its score reaches the threshold for
    its type and no other span contains it. A null or empty text has no spans.
    """
    return docs.withColumn("spans", _detect_spans(text_or_empty(), model))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact detected PII in the ``text`` column. Nulls and texts without PII are unchanged."""
    return docs.withColumn(
        "text", redact_spans(col("text"), _detect_spans(text_or_empty(), model))
    )


def _detect_spans(text: Column, model: PiiModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        margin = model.slope * model.trees.margin(features(candidate)) + model.intercept
        score = when(candidate["certain"], 1.0).otherwise(1 / (1 + exp(-margin)))
        # This field order sorts each span before any span that it contains.
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("minus_end"),
            (~candidate["certain"]).alias("doubtful"),
            (-score).alias("minus_score"),
            candidate["kind"].alias("kind"),
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["minus_end"], least),
            lambda running_min: F.filter(
                sorted_spans,
                lambda span, i: (i == 0)
                | ~span["doubtful"]
                | (span["minus_end"] < get(running_min, i - 1)),
            ),
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (~span["doubtful"]).alias("certain"),
            (-span["minus_score"]).alias("score"),
        )

    thresholds = lit(list(model.thresholds))
    type_names = lit(list(PII_TYPES))
    spans = transform(generate_candidates(text), score_candidate)
    spans = F.filter(
        spans, lambda span: -span["minus_score"] >= thresholds[span["kind"]]
    )
    spans = sort_array(
        transform(let(sort_array(spans), drop_nested_spans), to_output_span)
    )
    return transform(
        spans, lambda span: span.withField("kind", type_names[span["kind"]])
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and use the placeholder of the first span.
    """

    def replace_spans(utf32: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
            encoded_slice = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded_slice), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    def redact_sorted_spans(spans: Column) -> Column:
        # A fixed-width encoding allows slicing without scanning from the start of the text.
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        max_ends = prefix_scan(spans["end"], greatest)
        redacted = let(
            utf32,
            lambda utf32: let(
                max_ends, lambda max_ends: replace_spans(utf32, spans, max_ends)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    sort_fields = ("start", "end", "kind")
    sortable_spans = transform(
        spans, lambda span: struct(*(span[f].alias(f) for f in sort_fields))
    )
    return let(sort_array(sortable_spans), redact_sorted_spans)
