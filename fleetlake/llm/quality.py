"""Rule-based document quality filtering using only built-in Spark functions.

A single pass over the texts computes metrics and a bitmask of the rules each document fails.
Policies are masks over those bits, so a new policy or an ablation never has to rescan the texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.columns import bind, text_or_empty

WINDOW_WORDS = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Failure condition for each rule. Append only: a rule's position is its bit in stored bitmasks.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]


MINIMAL = QualityPolicy(1, ("too_short", "repeated_passages"))
_NON_PROSE_RULES = (
    "repeated_lines",
    "many_symbols",
    "odd_word_length",
    "few_letters",
    "shouting",
)
STANDARD = QualityPolicy(2, (*MINIMAL.rules, *_NON_PROSE_RULES))
STRICT = QualityPolicy(3, (*STANDARD.rules, "bullet_list", "cut_off_lines", "too_long"))


def compute_quality_metrics(
    documents: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return ``doc_id``, quality metrics and ``failed_rules`` for every row, without a shuffle.

    Words are split on ASCII whitespace, characters are code points, and blank lines are ignored.
    ``n_dup_lines`` counts lines equal to an earlier line. ``n_repeat_words`` counts words in an
    eight-word window that occurs at least twice. A text exactly at a rule's threshold passes.

    A null or empty text has all-zero metrics and is too short; long texts are not truncated.
    Duplicate rows and rows with a null id each get a result, other columns are ignored, and empty
    input returns no rows.
    """
    if len(rules) > 63:
        raise ValueError("a ledger has room for 63 rules")
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: _ends_in_ellipsis(F.rtrim(line)))
        ),
    }
    failure_bits = [
        F.when(F.expr(condition), 1 << bit).otherwise(0)
        for bit, condition in enumerate(rules.values())
    ]
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
        .select(
            "doc_id",
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        )
        .withColumn("failed_rules", sum(failure_bits, F.lit(0).cast("bigint")))
    )


def passes_policy(policy: QualityPolicy, rules: Mapping[str, str] = RULES) -> Column:
    """Check whether a metrics row computed with the same ``rules`` passes the policy."""
    return _failed_rules_mask(policy, rules) == 0


def ablate_rules(
    metrics: DataFrame, policy: QualityPolicy, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Report how much data each ``rule`` of the policy filters out. Empty input returns no rows.

    ``n_failed`` counts documents that fail the rule. ``n_regained`` counts those that fail no other
    rule of the policy and would be kept without it; ``words_regained`` is their total word count.
    """
    counts_by_mask = metrics.groupBy(
        _failed_rules_mask(policy, rules).alias("failures")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
    rule_structs = [
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(_rule_bit(name, rules)).cast("bigint").alias("bit"),
        )
        for name in policy.rules
    ]
    fails_rule = F.col("failures").bitwiseAND(F.col("bit")) != 0
    is_only_failure = F.col("failures") == F.col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        counts_by_mask.select("*", F.inline(F.array(*rule_structs)))
        .groupBy(F.lit(policy.version).alias("policy_version"), "rule")
        .agg(
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", is_only_failure).alias("n_regained"),
            sum_if("words", is_only_failure).alias("words_regained"),
        )
    )


def _rule_bit(name: str, rules: Mapping[str, str]) -> int:
    return 1 << list(rules).index(name)


def _failed_rules_mask(policy: QualityPolicy, rules: Mapping[str, str]) -> Column:
    return F.col("failed_rules").bitwiseAND(
        sum(_rule_bit(name, rules) for name in set(policy.rules))
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Most texts have no repeated window, so a hash-based distinct check lets them skip the sort.
    """

    def count_repeated_words(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
        )
        starts = F.sort_array(bind(F.sort_array(indexed), find_repeated_starts))
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(has_duplicates, bind(starts, count_covered_words)).otherwise(0)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def matches_adjacent(window: Column, i: Column) -> Column:
            before = F.get(sorted_windows, i - 1)
            after = F.get(sorted_windows, i + 1)
            return (window["text"] == before["text"]) | (
                window["text"] == after["text"]
            )

        return F.filter(sorted_windows, matches_adjacent)["at"]

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind(windows, count_repeated_words)
    ).otherwise(0)
