"""Personal data (PII) detection using weak supervision (Ratner et al., 2016), with all text processing in Spark SQL.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each one. Spark counts
each combination of votes and features across the corpus, producing at most a few thousand rows. From these counts,
expectation-maximisation (EM) estimates the reliability of each labeling function, and the resulting soft labels train
a logistic regression span classifier. Inference runs as a Spark column expression.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from tillhouse.functions.sharing import let, with_shared_column
from tillhouse.llm.batches import text_or_empty
from tillhouse.llm.personal_data_kinds import (
    COUNTER_CUES,
    KINDS,
    PREFILTERS,
    PersonalDataKind,
    any_of,
)

CONTEXT_CHARS = 40
# Prior accuracy of each labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = {
    "format": 0.9,
    "placeholder": 0.9,
    "gazetteer": 0.8,
    "cue": 0.85,
    "counter_cue": 0.85,
}
PRIOR_VOTES = 50
# Classifier features in addition to the votes. Each is a regex on the matched value or the context before or after it.
FEATURES = {
    "assigned": ("before", r"""[:=]\s*["']?\z"""),
    "opens_sentence": ("before", r"(?:\A|[.!?\n])\s*\z"),
    "has_unit": ("after", r"\A\s*(?:[%$€£]|[kMG]B\b)"),
    "has_separator": ("value", r"[ .-]"),
}
EVIDENCE_WIDTH = len(PRIOR_RELIABILITY) + len(FEATURES) + 1
EM_ROUNDS = 100
NEWTON_ROUNDS = 200
RIDGE = 5.0

_SPAN_ARRAY_TYPE = "array<struct<start: int, uncertain: boolean, kind: int, end: int>>"


@dataclass(frozen=True)
class SpanClassifier:
    """Model for one PII kind: labeling function reliabilities, and weights for the votes, features and intercept."""

    reliability: Mapping[str, float]
    weights: tuple[float, ...]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a numeric array by doubling, since appending would take quadratic time."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values, scan)


def _find_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches, with ``value``, ``start``, ``end`` and ``before``/``after`` context."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(_prefix_scan(segment_lengths, operator.add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0, let(split(text, pattern), partial(locate_matches, values))
        ).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)


def _build_evidence(kind: PersonalDataKind, match: Column) -> Column:
    """Build the classifier input: votes (1 positive, -1 negative, 0 abstain), then features and an intercept term."""
    value, before = match["value"], match["before"]

    def regex_indicator(target: Column, pattern: str | None) -> Column:
        return target.rlike(pattern).cast("int") if pattern else lit(0)

    def preceded_by(cue_pattern: str) -> Column:
        return regex_indicator(
            before,
            rf"(?iU)\b{cue_pattern}\b(?:\W+(?:at|is|me|no|number|on|to|us)\b){{0,2}}\W*\z",
        )

    votes = {
        "format": (
            2 * kind.well_formed(value).cast("int") - 1 if kind.well_formed else lit(0)
        ),
        "placeholder": -regex_indicator(value, r"(\w)(?:\W?\1){7}|\A(\p{L}++) \2\z"),
        "gazetteer": when(
            regex_indicator(value, kind.listed_against) == 1, -1
        ).otherwise(regex_indicator(value, kind.listed)),
        "cue": preceded_by(any_of(kind.cues)),
        "counter_cue": -preceded_by(COUNTER_CUES),
    }
    features = [
        regex_indicator(match[field], pattern) for field, pattern in FEATURES.values()
    ]
    return F.array(*(votes[name] for name in PRIOR_RELIABILITY), *features, lit(1))


def _flat_map_kinds(
    text: Column, extract: Callable[[PersonalDataKind], Column]
) -> Column:
    """Concatenate the arrays that ``extract`` returns for each kind, skipping kinds whose prefilter fails."""

    def concat_results(prefilter_flags: Column) -> Column:
        return concat(
            *(
                (
                    when(prefilter_flags[kind.sign], extract(kind)).otherwise(F.array())
                    if kind.sign
                    else extract(kind)
                )
                for kind in KINDS
            )
        )

    return let(
        struct(
            *(predicate(text).alias(name) for name, predicate in PREFILTERS.items())
        ),
        concat_results,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliability(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions, from ``votes`` rows weighted by ``counts``.

    Assumes that labeling functions make independent errors and that the class prior is 0.5.
    """
    reliability = prior = np.array([*PRIOR_RELIABILITY.values()])
    for _ in range(EM_ROUNDS):
        posterior = _sigmoid(votes @ _log_odds(reliability))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        reliability = (expected_correct + PRIOR_VOTES * prior) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        reliability = np.clip(reliability, 0.5, 0.999)
    return reliability


def _fit_classifier(evidence: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    """Fit a logistic regression on the label model's soft labels.

    L2 regularization keeps the weights close to those of the label model where there is little data.
    """
    votes = evidence[:, : len(PRIOR_RELIABILITY)]
    reliability = estimate_reliability(votes, counts)
    soft_labels = _sigmoid(votes @ _log_odds(reliability))
    weights = prior_weights = np.pad(
        _log_odds(reliability), (0, evidence.shape[1] - votes.shape[1])
    )
    hessian_bound = (evidence.T * counts) @ evidence / 4 + RIDGE * np.eye(
        len(prior_weights)
    )
    for _ in range(NEWTON_ROUNDS):
        gradient = evidence.T @ (
            counts * (_sigmoid(evidence @ weights) - soft_labels)
        ) + RIDGE * (weights - prior_weights)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return SpanClassifier(
        dict(zip(PRIOR_RELIABILITY, reliability.tolist())), tuple(weights.tolist())
    )


def train_span_classifiers(
    documents: DataFrame, text_col: str = "text"
) -> dict[str, SpanClassifier]:
    """Train one classifier per kind on all candidate spans. Kinds with no candidates fall back to the priors."""

    def extract_evidence(kind: PersonalDataKind) -> Column:
        matches = concat(
            *(
                _find_matches(col("text"), pattern)
                for pattern in (kind.certain, kind.possible)
                if pattern
            )
        )
        return transform(
            matches,
            lambda match: struct(
                lit(kind.name).alias("kind"),
                _build_evidence(kind, match).alias("evidence"),
            ),
        )

    texts = documents.select(text_or_empty(text_col).alias("text"))
    candidates = texts.select(inline(_flat_map_kinds(col("text"), extract_evidence)))
    evidence_counts = sorted(candidates.groupBy("kind", "evidence").count().collect())
    classifiers = {}
    for kind in KINDS:
        kind_rows = [
            (*evidence, count)
            for name, evidence, count in evidence_counts
            if name == kind.name
        ]
        training_data = np.array(kind_rows, float).reshape(-1, EVIDENCE_WIDTH + 1)
        classifiers[kind.name] = _fit_classifier(
            training_data[:, :-1], training_data[:, -1]
        )
    return classifiers


def _drop_covered_spans(spans: Column) -> Column:
    """Drop uncertain spans that are fully contained in an earlier span. ``spans`` must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: ~span["uncertain"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(_prefix_scan(spans["end"], greatest), filter_spans)


def with_personal_data(
    documents: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add or replace a ``spans`` column with the personal data detected in each full text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``certain`` flag that is
    true if it matched a strict pattern and passed validation. Certain spans are always kept, even if two kinds
    overlap. Other candidates are kept if they score at least ``threshold`` and are not contained in an earlier span.
    Spans are sorted by start offset, then by position in ``KINDS``.

    Null and empty texts have no spans. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output.
    """
    text = text_or_empty(text_col)

    def detect_spans(kind: PersonalDataKind) -> Column:
        def meets_threshold(match: Column) -> Column:
            terms = zip_with(
                _build_evidence(kind, match),
                lit(list(classifiers[kind.name].weights)),
                lambda a, b: a * b,
            )
            return aggregate(terms, lit(0.0), lambda acc, term: acc + term) >= float(
                _log_odds(threshold)
            )

        def extract_spans(
            pattern: str, predicate: Callable[[Column], Column], uncertain: bool
        ) -> Column:
            def to_span(match: Column) -> Column:
                return struct(
                    match["start"], lit(uncertain), lit(KINDS.index(kind)), match["end"]
                )

            return transform(
                F.filter(_find_matches(text, pattern), predicate), to_span
            ).cast(_SPAN_ARRAY_TYPE)

        predicted_spans = extract_spans(kind.possible, meets_threshold, True)
        if not kind.certain:
            return predicted_spans
        return concat(
            extract_spans(
                kind.certain, lambda match: kind.well_formed(match["value"]), False
            ),
            predicted_spans,
        )

    def to_sort_key(span: Column) -> Column:
        return struct(
            *(
                span[field].alias(field)
                for field in ("start", "kind", "end", "uncertain")
            )
        )

    def to_output_span(span: Column) -> Column:
        kind = lit([kind.name for kind in KINDS])[span["kind"]]
        fields = {
            "kind": kind,
            "start": span["start"],
            "end": span["end"],
            "certain": ~span["uncertain"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    filtered_spans = let(
        sort_array(_flat_map_kinds(text, detect_spans)), _drop_covered_spans
    )
    return with_shared_column(
        documents,
        "spans",
        transform(sort_array(transform(filtered_spans, to_sort_key)), to_output_span),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including nulls, are returned
    unchanged. The text is sliced as UTF-32, which allows constant-time access by code point offset.
    """

    def replace_spans(inputs: Column) -> Column:
        utf32_bytes = inputs["wide"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = unhex(lit("0000FEFF"))
            return decode(
                concat(
                    byte_order_mark,
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), tag),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    inputs = struct(
        encode(text, "UTF-32").alias("wide"),
        _prefix_scan(spans["end"], greatest).alias("reach"),
    )
    return when(size(spans) > 0, let(inputs, replace_spans)).otherwise(text)
