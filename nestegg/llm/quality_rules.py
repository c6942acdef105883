"""Heuristic quality rules, evaluated as a short-circuit cascade using built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. A single pass over a
sample measures each rule's cost and rejection rate; the rules then run in descending order of rejections per
nanosecond. The order affects the cost and which rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    java_method,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from nestegg.llm.columns import let, text_or_empty, with_struct_fields
from nestegg.operators.frames import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
UPPERCASE_PATTERN = r"\p{Lu}"
REPEAT_WINDOW_WORDS = 8
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class TextMetrics:
    """Access to a text's ``METRICS`` by name. Metrics not precomputed in ``known`` are computed at each use."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name] if name in self.known else METRICS[name](self).cast("long")
        )

    def count(self, pattern: str) -> Column:
        return regexp_count(self.text, lit(pattern))

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(split(self.text, "\n"), lambda line: line.rlike(WORD_PATTERN))


METRICS: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda metrics: size(metrics.words),
    "word_chars": lambda metrics: F.length(concat_ws("", metrics.words)),
    "n_symbols": lambda metrics: metrics.count(SYMBOL_PATTERN),
    "n_non_letters": lambda metrics: metrics.count(NON_LETTER_PATTERN),
    "n_capitals": lambda metrics: metrics.count(UPPERCASE_PATTERN),
    "n_distinct_words": lambda metrics: size(array_distinct(metrics.words)),
    "n_lines": lambda metrics: size(metrics.lines()),
    "n_dup_lines": lambda metrics: let(metrics.lines(), _count_duplicates),
    "n_repeat_words": lambda metrics: _count_words_in_repeated_windows(metrics.words),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that rejects a document when ``rejects`` is true for its metrics. Null is treated as false."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def make_ratio_rule(
    name: str, numerator: str, max_percent: int, denominator: str
) -> Rule:
    """Build a rule that rejects documents whose ``numerator`` metric exceeds ``max_percent`` of ``denominator``."""
    return Rule(
        name,
        lambda metrics: 100 * metrics[numerator] > max_percent * metrics[denominator],
    )


BASE_RULES = (
    Rule("too_short", lambda metrics: metrics["n_words"] < 20),
    make_ratio_rule("repeated_passages", "n_repeat_words", 30, "n_words"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    make_ratio_rule("symbols", "n_symbols", 20, "n_words"),
    make_ratio_rule("repeated_lines", "n_dup_lines", 50, "n_lines"),
    make_ratio_rule("few_letters", "n_non_letters", 50, "word_chars"),
    make_ratio_rule("shouting", "n_capitals", 50, "word_chars"),
    Rule(
        "odd_word_length",
        lambda metrics: ~try_divide(metrics["word_chars"], metrics["n_words"]).between(
            2, 15
        ),
    ),
    # The vocabulary of prose grows at least with the square root of its length.
    Rule(
        "small_vocabulary",
        lambda metrics: metrics["n_distinct_words"] < 2 * sqrt(metrics["n_words"]),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejected_share: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = ("n_words",),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the metrics named in ``report``, ``rejected_by`` (the first failed rule, or null) and ``kept``.

    Words are split on ASCII whitespace. Null text is treated as empty: its metrics are zero, and the default
    rules reject it as too short. Rows are evaluated independently, so duplicates get the same result and no
    shuffle is needed. The worst-case cost for a long text is that of sorting its words. The rules are ranked
    on a sample of about ``sample_rows`` rows.
    """
    ranked_rules = [
        estimate.rule for estimate in rank_rules(docs, rules, report, sample_rows)
    ]

    def build_result(metrics: TextMetrics) -> Column:
        return struct(
            *alias_columns(**metrics.known),
            _first_rejection(ranked_rules, metrics).alias("rejected_by"),
        )

    return with_struct_fields(
        docs, _evaluate_with_metrics(report, build_result)
    ).withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, without adding columns."""
    ranked_rules = [
        estimate.rule for estimate in rank_rules(docs, rules, (), sample_rows)
    ]
    return docs.filter(
        _evaluate_with_metrics(
            (), lambda metrics: _first_rejection(ranked_rules, metrics)
        ).isNull()
    )


def rank_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Return rule estimates in execution order, breaking ties by lower cost and then by input order.

    Metrics in ``report`` are computed for every document anyway, so they do not count toward a rule's cost.
    """
    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=1
    )
    trials = _evaluate_with_metrics(
        report,
        lambda metrics: array(*(_timed(rule.rejects(metrics)) for rule in rules)),
    )
    by_rule = sample.select(posexplode(trials).alias("rule", "trial")).groupBy("rule")
    means = {
        index: stats
        for index, *stats in by_rule.agg(
            avg("trial.rejected"), avg("trial.nanoseconds")
        ).collect()
    }
    estimates = [
        RuleEstimate(rule, *means.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejection_per_cost, estimate.nanoseconds),
    )


def _first_rejection(ranked_rules: Sequence[Rule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule, or null. ``coalesce`` short-circuits, so later rules are skipped."""
    return coalesce(
        *(when(rule.rejects(metrics), rule.name) for rule in ranked_rules),
        lit(None).cast("string"),
    )


def _evaluate_with_metrics(
    report: Sequence[str], build_expr: Callable[[TextMetrics], Column]
) -> Column:
    """Apply ``build_expr`` to the text's metrics, computing the words and the metrics in ``report`` only once."""

    def bind_metrics(words: Column) -> Column:
        metrics = TextMetrics(text_or_empty(), words)
        values = array(*(metrics[name] for name in report))
        return let(
            values,
            lambda cached: build_expr(
                TextMetrics(
                    metrics.text, words, {n: cached[i] for i, n in enumerate(report)}
                )
            ),
        )

    return let(regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0), bind_metrics)


def _timed(predicate: Column) -> Column:
    """Return the result of ``predicate`` and its executor time. Nesting forces a clock read before and after it."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def run_trial(start_ns: Column) -> Column:
        outcome = when(predicate, 1).otherwise(0)
        return let(
            outcome,
            lambda rejected: struct(
                *alias_columns(rejected=rejected, nanoseconds=nano_time() - start_ns)
            ),
        )

    return let(nano_time(), run_trial)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows of ``REPEAT_WINDOW_WORDS`` words, including first occurrences.

    Most texts have no repeats and are ruled out by their window hashes. For the rest, the windows are sorted
    so that duplicates are adjacent.
    """
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW_WORDS + 1)

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, index - 1)["words"],
                get(sorted_windows, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        lengths = transform(
            repeat_starts,
            lambda start, i: least(
                get(repeat_starts, i + 1) - start, lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    exact_count = let(
        let(sort_array(transform(starts, build_window)), find_repeat_starts),
        count_covered_words,
    )
    return when(
        (size(words) > REPEAT_WINDOW_WORDS)
        & (let(_window_hashes(words), _count_duplicates) > 0),
        exact_count,
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each window by repeatedly combining n-gram hashes to double their width. Requires at least one window."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        def combine(ngrams: Column) -> Column:
            count = size(ngrams) - step
            return zip_with(
                F.slice(ngrams, 1, count),
                F.slice(ngrams, 1 + step, count),
                lambda a, b: xxhash64(a, b),
            )

        return let(hashes, combine)

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        hashes, width = extend_hashes(hashes, step), width + step
    return hashes
