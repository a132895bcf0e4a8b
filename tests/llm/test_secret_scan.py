"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.secret_scan import (
    BASE_KINDS,
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import assert_values, create_df, read_stored_rows

RANDOM_KEY = "q7Zp2XvR9mKt4LwY8bNc3HsJ6gDf"
RULES = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
FRAGMENTS = [
    *"=: '\n😀",
    "token",
    "API_key",
    "ſecret",
    "toKen",
    "passwd=",
    "AKIA",
    "0123456",
    "abcdef01",
    "QQQQQQQ",
]


def reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def scan(text, scanner=SecretScanner()):
    return scanner.scan(pa.array([text]))[0]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10).map("".join))
def test_base_findings_match_reference_patterns(text):
    assert [
        finding for finding in scan(text) if finding.kind in BASE_KINDS
    ] == reference_findings(text)


def test_match_below_min_length_still_consumes_input():
    assert scan("token=secret: long-enough-value") == []


@given(st.text("abcd", max_size=40))
def test_incremental_entropy_matches_full_recomputation(text):
    windows = [Counter(text[i : i + 8]).values() for i in range(len(text) - 7)]
    expected = [
        -sum(count / 8 * math.log2(count / 8) for count in counts) for counts in windows
    ]
    assert list(window_entropies(text, 8)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys(alphabet):
    rng = random.Random(1)
    findings = SecretScanner().scan(
        pa.array(["".join(rng.choices(alphabet, k=40)) for _ in range(300)])
    )
    assert sum(map(bool, findings)) >= 294


def test_sliding_window_detects_key_inside_padding():
    padded = "x" * 200 + RANDOM_KEY + "x" * 200
    assert scan(f"é {padded}") == [("entropy_base64", 2, 2 + len(padded))]


@pytest.mark.parametrize(
    "harmless",
    [
        "123e4567-e89b-42d3-a05c-f26614174000",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "/usr/share/java/openjdk-17/lib/config",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ],
)
def test_allowlist_suppresses_false_positives(harmless):
    assert scan(harmless) == []


def test_allowlist_never_suppresses_base_findings():
    assert scan(f"token={RANDOM_KEY} {RANDOM_KEY}", SecretScanner(allowed=(".*",))) == [
        ("assign", 0, 34)
    ]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, ""),
        *[(2, "😀 " + "ab" * 8)] * 2,
        (3, "word " * 200_000 + RANDOM_KEY),
    ]
    result = find_secrets(documents(spark, rows), SecretScanner())
    exploded_df = result.selectExpr("doc_id", "inline_outer(secrets)")
    rows_without_findings = [(doc_id, None, None, None) for doc_id in (1, None)]
    assert_values(
        exploded_df,
        [
            *rows_without_findings,
            *[(2, "hex", 2, 18)] * 2,
            (3, "entropy_base64", 1_000_000, 1_000_028),
        ],
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_redaction_merges_overlaps_and_preserves_clean_rows(spark):
    rows = [
        (1, f'é token = "{"ab" * 10}" and {RANDOM_KEY}', 0),
        (2, "clean", 99),
        (None, None, None),
        (3, "0" * 16, 16),
    ]
    docs = with_colliding_columns(
        create_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (1, 'é [REDACTED]" and [REDACTED]', 28),
        *rows[1:3],
        (3, "[REDACTED]", 10),
    ]
    assert_values(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert_colliding_columns_preserved(redacted_df)


def test_query_matches_reference_patterns(spark, data_dir):
    expected = []
    for row in read_stored_rows(data_dir, "documents"):
        findings = reference_findings(row["text"])
        kind_counts = Counter(kind for kind, *_ in findings)
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append(
            (
                row["doc_id"],
                *map(kind_counts.__getitem__, BASE_KINDS),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert_values(queries.document_secrets(spark, data_dir).drop("spans"), expected)
