"""Detect and redact credentials using only native Spark expressions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm import trigrams
from loadloom.llm.documents import text_or_empty, temp_column_name, with_text
from loadloom.llm.expressions import gaps, let, prefix_scan
from loadloom.workspace import materialize_for_join

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    A match counts only if its capture ``group`` has at least ``min_length`` characters. The pattern
    must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer_token", r"(?i)\bauthorization: ?bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and all secret ``spans`` in its text, as ``(kind, start, end)``.

    Positions are 0-based code point offsets with an exclusive end. Spans are sorted by start, then
    by rule order; spans from different rules may overlap.

    Each rule's pattern is converted to a trigram index query and runs only on matching documents.
    A rule with no required trigrams runs on every document. Pass ``index`` to reuse a stored
    `trigrams.build_index` result for these documents; otherwise one is built for just these rules.

    A null or empty text has no spans. Each row is verified against its own text, so null ids and
    duplicate rows pass through.
    """
    spans_col = temp_column_name()
    return _with_secret_spans(documents, rules, index, spans_col).select(
        "doc_id", F.col(spans_col).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each `find_secrets` span with a placeholder, merging adjacent or overlapping spans.

    All rows are kept, and rows without secrets are unchanged.
    """
    spans_col = temp_column_name()
    spans = F.col(spans_col)

    # Slice fixed-width UTF-32, since every UTF-8 slice rescans the text from the start.
    def redact_spans(utf32_text: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        return F.array_join(
            F.transform(gaps(spans, F.length("text")), extract_gap_text), placeholder
        )

    redacted = F.when(F.size(spans) > 0, let(F.encode("text", "UTF-32"), redact_spans))
    return with_text(
        _with_secret_spans(documents, rules, index, spans_col), redacted
    ).drop(spans_col)


def _with_secret_spans(
    documents: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    output_col: str,
) -> DataFrame:
    if not rules:
        raise ValueError("there are no rules to scan for")
    queries = {rule: trigrams.trigram_query(rule.pattern) for rule in rules}
    indexable_queries = {
        rule: query for rule, query in queries.items() if query != trigrams.ANY_TEXT
    }
    is_candidate = dict.fromkeys(rules, F.lit(True))
    if indexable_queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in indexable_queries.values())
            )
            index = trigrams.build_index(documents, query_trigrams)
        candidates = trigrams.find_candidates(index, list(indexable_queries.values()))
        candidate_blocks = materialize_for_join(
            candidates.select(F.struct("*").alias(output_col))
        )
        join_condition = trigrams.document_block() == F.col(output_col)["block"]
        documents = documents.join(candidate_blocks, join_condition, "left")
        for query_idx, rule in enumerate(indexable_queries):
            candidate_mask = F.col(output_col)["candidates"][query_idx]
            is_candidate[rule] = (
                candidate_mask.bitwiseAND(trigrams.document_bitmask()) != 0
            )

    rule_spans = [
        F.when(is_candidate[rule], _match_rule(rule, i)) for i, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans)))),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return documents.withColumn(output_col, spans)


def _match_rule(rule: Rule, rule_idx: int) -> Column:
    """Return the rule's ``(start, rule, end)`` spans in a row's text, or null if nothing matches.

    Spark returns the matches and the text between them, but not their positions. Each match's end
    offset is therefore computed as the cumulative length of the gaps and matches so far.
    """
    text = text_or_empty()
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_span(end: Column, length: Column) -> Column:
        start = end - length
        return F.struct(
            start.alias("start"), F.lit(rule_idx).alias("rule"), end.alias("end")
        )

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = prefix_scan(
            F.zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length),
            operator.add,
        )
        nullable_spans = F.zip_with(
            F.zip_with(ends, match_lengths, build_span),
            get_lengths(F.regexp_extract_all(text, pattern, rule.group)),
            lambda span, group_length: F.when(group_length >= rule.min_length, span),
        )
        return F.when(
            F.size(match_lengths) > 0,
            F.filter(nullable_spans, lambda span: span.isNotNull()),
        )

    return let(get_lengths(F.regexp_extract_all(text, pattern, 0)), locate_matches)
