"""Tests for credential scanning. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

from starloom.llm.credentials import find_credentials
from starloom.llm.queries import secret_scan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows_of

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_high_confidence_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def collect_reported_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = rows_of(find_credentials(documents(spark, enumerate(texts))))
    return [
        [(span.kind, texts[i][span.start : span.end], *span.partners) for span in spans]
        for i, spans in rows
    ]


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "ToKeN",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n\n",
        "😀",
        "abc",
    ]
    fragments += ["f0" * 11, "1", FAKE_ACCESS_KEY, FAKE_ACCESS_KEY[:19]]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "token=token = abcdefg", "é token=abcdef " * 3000]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    for (_, *counts, digest, spans, _), text in zip(
        rows_of(secret_scan(spark, str(tmp_path))), texts, strict=True
    ):
        expected = find_high_confidence_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("weak_")
        ] == expected


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    documents(spark, [(0, f'😀 token = "{"f0" * 12}" user=ann')]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (result,) = secret_scan(spark, str(tmp_path)).collect()
    assert result.spans == "assign:2:35,hex:11:35,weak_user:42:45"
    assert result.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_low_confidence_spans_require_nearby_complementary_match(spark):
    cases = {
        "user=ann": [],
        "pin: 4711": [],
        "user=ann at host=db.invalid": [],
        "pwd=a1 and pin=4711": [],
        "user=ann\n \npwd=a1": [],
        "user=ann" + " " * 300 + "pwd=a1": [],
        "user=ann\npwd=a1": [
            ("user", "ann", "secret"),
            ("passcode", "a1", "identifier"),
        ],
        "password=abc at 192.0.2.7:22": [
            ("assign", "abc", "endpoint"),
            ("address", "192.0.2.7:22", "secret"),
        ],
        f"{FAKE_ACCESS_KEY} {'xY7/' * 10}": [
            ("access", FAKE_ACCESS_KEY, "secret"),
            ("opaque", "xY7/" * 10, "identifier"),
        ],
        FAKE_ACCESS_KEY: [("access", FAKE_ACCESS_KEY)],
        "db://ann:pw@db.invalid:1/x": [
            ("url_user", "ann", "endpoint", "secret"),
            ("url_password", "pw", "endpoint", "identifier"),
            ("host", "db.invalid:1", "identifier", "secret"),
        ],
    }
    assert dict(zip(cases, collect_reported_spans(spark, list(cases)))) == cases


def test_returns_spans_for_each_input_row(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (None, FAKE_ACCESS_KEY),
                (1, FAKE_ACCESS_KEY),
                (1, FAKE_ACCESS_KEY),
                (1, "plain"),
                (None, None),
            ],
        )
    )
    counts_df = find_credentials(docs_df).selectExpr("doc_id", "size(spans)")
    assert rows_of(counts_df) == [(None, 0), (None, 1), (1, 0), (1, 1), (1, 1)]
    assert find_credentials(docs_df.limit(0)).count() == 0
