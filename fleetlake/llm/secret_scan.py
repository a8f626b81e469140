"""Detect and redact credentials using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. The index returns the candidate
documents for that query, and the regex runs only on those. A rule with no required trigrams, such
as one for long hexadecimal numbers, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import trigrams
from fleetlake.llm.columns import bind, prefix_scan, text_or_empty
from fleetlake.scratch import materialize

MASK = "[REDACTED]"

_CHUNK_SIZE = 1024
_SPANS_SCHEMA = "array<struct<start:int,rule:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``least_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans sorted by start, then rule order.

    Each span has a ``kind``, a ``rule`` index, and a ``start`` and exclusive ``end`` in code
    points. ``index`` is an optional precomputed ``trigrams.build_index`` of these documents.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are
    not indexed, so every rule runs on them. Duplicate rows each get a result, other columns are
    ignored, and empty input returns no rows.
    """
    return _with_spans(documents, rules, index).select("doc_id", "spans")


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping spans get a single mask. Texts without spans, including nulls, are unchanged.
    """

    def redact_spans(spans: Column) -> Column:
        max_ends = prefix_scan(
            spans["end"], lambda left, right: F.greatest(left, right)
        )
        chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
        segments = bind(
            F.struct(chunks.alias("chunks"), max_ends.alias("covered")),
            lambda text: _extract_text_between_spans(
                text["chunks"], spans["start"], text["covered"]
            ),
        )
        return F.when(F.size(spans) > 0, F.array_join(segments, mask)).otherwise(
            F.col("row.text")
        )

    row = F.col("row").withField("text", bind(F.col("spans"), redact_spans))
    return _with_spans(documents, rules, index).select(row.alias("row")).select("row.*")


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    if not rules:
        raise ValueError("a scan needs at least one rule")
    rows = documents.select(
        "doc_id", text_or_empty().alias("text"), F.struct("*").alias("row")
    )
    queries = {
        rule: query
        for rule in rules
        if (query := trigrams.build_trigram_query(rule.pattern))
    }
    should_scan = dict.fromkeys(rules, F.lit(True))
    if queries:
        index = trigrams.build_index(documents) if index is None else index
        candidates = materialize(trigrams.search_index(index, list(queries.values())))
        rows = rows.join(candidates, trigrams.posting_block() == F.col("block"), "left")
        for query_index, rule in enumerate(queries):
            is_candidate = (
                F.col("candidates")[query_index].bitwiseAND(trigrams.posting_bit()) != 0
            )
            should_scan[rule] = F.col("doc_id").isNull() | is_candidate

    text = F.col("text")
    rule_matches = [
        F.when(
            should_scan[rule] & text.rlike(rule.pattern),
            _match_rule(text, rule, rule_index),
        )
        for rule_index, rule in enumerate(rules)
    ]
    spans = F.flatten(
        F.transform(F.array_compact(F.array(*rule_matches)), _matches_to_spans)
    )
    return rows.withColumn("spans", F.sort_array(spans))


def _match_rule(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return rule metadata and ``parts``: the gaps between matches, the matches and their groups."""
    extracted = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    return F.struct(
        F.lit(rule_index).alias("rule"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.least_length).alias("least_length"),
        F.array(F.split(text, rule.pattern), *extracted).alias("parts"),
    )


def _matches_to_spans(found: Column) -> Column:
    """Convert matches to spans, using a prefix sum of gap and match lengths as the end offsets."""

    def build_spans(lengths: Column) -> Column:
        gap_lengths = lengths[0]
        match_lengths = lengths[1]
        group_lengths = lengths[2]
        steps = F.transform(
            match_lengths, lambda match_length, i: gap_lengths[i] + match_length
        )
        ends = F.slice(
            prefix_scan(steps, lambda left, right: left + right),
            2,
            F.size(match_lengths),
        )

        def to_span(end: Column, i: Column) -> Column:
            fields = F.struct(end - match_lengths[i], found["rule"], end, found["kind"])
            return F.when(group_lengths[i] >= found["least_length"], fields)

        return F.array_compact(F.transform(ends, to_span))

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    return bind(F.transform(found["parts"], get_lengths), build_spans).cast(
        _SPANS_SCHEMA
    )


def _extract_text_between_spans(
    chunks: Column, starts: Column, max_ends: Column
) -> Column:
    """Return the text before each span and after the last, or null where spans overlap.

    Seeking to a code point scans from the start of a string, so the text is in short ``chunks``.
    """

    def slice_text(start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            (offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
        )
        chunk_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.when(
            start <= end, F.substr(chunk_text, start % _CHUNK_SIZE + 1, end - start)
        )

    return F.zip_with(
        max_ends, F.array_append(starts, F.size(chunks) * _CHUNK_SIZE), slice_text
    )
