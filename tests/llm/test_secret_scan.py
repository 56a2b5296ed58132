import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import jobs
from loadloom.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from loadloom.llm.trigrams import (
    ANY_TEXT,
    Query,
    build_index,
    find_candidates,
    trigram_query,
)
from tests.llm.corpus import (
    create_documents_df,
    collect_edited_rows,
    load_dataset_rows,
    sort_rows,
    make_edge_case_rows,
    sha256,
)
from tests.support import get_dataset_dir, get_physical_plan, collect_tuples

# All credentials in this module are synthetic test data.
FAKE_AWS_ACCESS_KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef"
SECRET_EDGE_CASES = [
    f"😀é PassWord = 'Zq9/Zq9+Zq9=Zq9' and {FAKE_AWS_ACCESS_KEY}, {HEX}",
    "token=secret: zzzzzzzzzzzzzzzz",
    'token=short apikey:zzzzzzzzzzzz API_KEY"="zzzzzzzzzzz',
    f"secret={HEX}{HEX} {HEX[1:]} {HEX.upper()} {FAKE_AWS_ACCESS_KEY.lower()} {FAKE_AWS_ACCESS_KEY[:17]} {FAKE_AWS_ACCESS_KEY[:18]}",
    f"{HEX}api_key=zzzzzzzzzzzz",
    "toKen=zzzzzzzzzzzzzz paſſwd=zzzzzzzzzzzzzz token\t=zzzzzzzzzzzzzz",
]


def reference_base_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(findings_df) -> list[tuple]:
    return sort_rows(
        (doc_id, [tuple(span) for span in spans])
        for doc_id, spans in findings_df.collect()
    )


def satisfies(text: str, term: Query | str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


def test_spans_match_full_scan_reference(spark):
    repeated_secrets = f"é {HEX} token={FAKE_AWS_ACCESS_KEY}\n" * 20_000
    rows = [
        *make_edge_case_rows(),
        *enumerate(SECRET_EDGE_CASES, 60),
        (None, FAKE_AWS_ACCESS_KEY),
        (22, FAKE_AWS_ACCESS_KEY),
        (-70, repeated_secrets),
    ]
    expected = sort_rows((doc_id, reference_base_spans(text)) for doc_id, text in rows)
    assert collect_spans(find_secrets(create_documents_df(spark, rows))) == expected


def test_known_secret_formats_are_matched_in_full(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-" + "Z-" * 8 + "Z",
        "web_token": "eyJZZZZZZZZZ.eyJZZZZZZZZZ.ZZZZZZZZZ",
        "bearer_token": "Authorization: Bearer " + "Z" * 24,
        "url_password": "://user:ZZZZZZ@",
    }
    rows = [
        (doc_id, f"see {secret} here") for doc_id, secret in enumerate(secrets.values())
    ]
    actual = [
        spans
        for _, spans in collect_spans(find_secrets(create_documents_df(spark, rows)))
    ]
    assert actual == [[(kind, 4, 4 + len(secret))] for kind, secret in secrets.items()]


def test_redaction_replaces_only_matched_spans(spark):
    expected_by_text = {
        f"😀 {FAKE_AWS_ACCESS_KEY}﻿, é {HEX}": "😀 #﻿, é #",
        f"{HEX}api_key=zzzzzzzzzzzz rest": "# rest",
        f"a secret=zz{HEX}zz{FAKE_AWS_ACCESS_KEY}zz b": "a # b",
        FAKE_AWS_ACCESS_KEY: "#",
        f"é {HEX}" * 30_000: "é #" * 30_000,
    }
    documents_df = create_documents_df(
        spark, [*make_edge_case_rows(), *enumerate(expected_by_text, 100)]
    )
    redacted = collect_edited_rows(redact_secrets(documents_df, placeholder="#"))
    assert redacted == sort_rows(
        [*make_edge_case_rows(), *enumerate(expected_by_text.values(), 100)]
    )


def test_only_documents_with_required_trigrams_are_candidates(spark):
    rows = [
        (1, "TOKEN:"),
        (2, "tok ken"),
        (3, "oke ken tok"),
        (64, "secret"),
        (200, "nothing"),
    ]
    index_df = build_index(create_documents_df(spark, rows))
    candidates_df = find_candidates(
        index_df, [trigram_query("token|secret"), trigram_query("cret+")]
    )
    assert collect_tuples(candidates_df, "block") == [(0, [0b1010, 0]), (1, [1, 1])]


def test_prebuilt_index_filters_documents_per_rule(spark):
    documents_df = create_documents_df(spark, [(1, "pin 1234"), (2, "pin 5678")])
    rules = [Rule("pin", r"pin \d+"), Rule("digits", r"\d{4}")]
    findings_df = find_secrets(
        documents_df, rules, index=build_index(documents_df.filter("doc_id = 1"))
    )
    assert collect_spans(findings_df) == [
        (1, [("pin", 0, 8), ("digits", 4, 8)]),
        (2, [("digits", 4, 8)]),
    ]


def test_only_hex_rule_has_no_required_trigram():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)?", "[^a]bc", r"\p{L}abc", "[a[b]]cd", "(?iu)token", "äöü"],
)
def test_pattern_without_required_trigram_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == ANY_TEXT


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "ab", "abc", "bca", "[ab]", "[a-c]", "[^a]", ".", r"\d"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {1,2} {4}".split())
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcC1"))
    assert satisfies(text, trigram_query(pattern))


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_report_counts_and_hashes_findings_without_python_udfs(spark):
    expected = []
    for doc_id, text in load_dataset_rows():
        spans = reference_base_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    report_df = jobs.secret_findings(spark, get_dataset_dir("sf0.01"))
    assert collect_tuples(report_df, "doc_id") == sorted(expected)
    assert any(row[-1] for row in expected)
    assert "Python" not in get_physical_plan(report_df)
