"""Test credential detection against reference regular expressions. All credentials here are fake."""

import hashlib
import random
import re

from sparkdocs.llm import jobs
from sparkdocs.llm.credentials import HIGH_CONFIDENCE_KINDS, find_credentials
from tests.llm.corpora import table, with_clashing_columns
from tests.support import assert_same_rows

ACCESS = "AKIA" + "EXAMPLE0" * 2
RANDOM = "madeUp0" * 6
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_high_confidence_spans(text: str | None) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text or "")
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_on_edge_cases(spark, tiny_pieces):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "=",
        " : ",
        '"',
        "abc",
        "0f" * 7,
        "AKIA",
        "Z9" * 5,
        "😀é",
        "\n",
        " ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=150))) for n in range(200)]
    rows += [
        (None, ACCESS),
        (1, ACCESS),
        (1, ACCESS),
        (300, None),
        (301, ""),
        (302, "token=token = abcdefgh"),
    ]
    rows += [
        (303, f"user=a {ACCESS} secret={'f' * 30} " * 4_000),
        (304, "a" * 300_000 + ":"),
    ]
    actual = find_credentials(with_clashing_columns(table(spark, rows))).collect()
    high_confidence = [
        (doc_id, [tuple(span) for span in spans if span.kind in HIGH_CONFIDENCE_KINDS])
        for doc_id, spans in actual
    ]
    assert_same_rows(
        high_confidence,
        [(doc_id, find_high_confidence_spans(text)) for doc_id, text in rows],
    )


def test_low_confidence_spans_require_complementary_span_in_scope(spark):
    cases = {
        RANDOM: [],
        "user=ann host=db.example.org": [],
        f"pwd=x1 {RANDOM}": [],
        f"{ACCESS}\n{RANDOM}": [("access", ACCESS), ("secret", RANDOM)],
        f"{ACCESS}\n \n{RANDOM}": [("access", ACCESS)],
        "[one]\nuser=ann\n[two]\npwd=x1\nlogin: bob": [
            ("secret", "pwd=x1"),
            ("identifier", "login: bob"),
        ],
        "😀 host=db:5432 password=abc": [
            ("endpoint", "host=db:5432"),
            ("secret", "password=abc"),
        ],
        "token=abcdef for https://example.org/v1": [
            ("assign", "token=abcdef"),
            ("endpoint", "https://example.org"),
        ],
        "see ftp://ann:x1@example.org": [
            ("endpoint", "ftp://ann:x1@example.org"),
            ("secret", "ann:x1"),
        ],
        f"https://example.org/{RANDOM}": [],
    }
    texts = list(cases)
    actual = find_credentials(table(spark, list(enumerate(texts)))).collect()
    assert {
        texts[n]: [(kind, texts[n][start:end]) for kind, start, end in spans]
        for n, spans in actual
    } == cases


def test_span_pairing_matches_brute_force(spark):
    rng, max_gap = random.Random(6), 12
    rows, expected = [], []
    for doc_id in range(60):
        text, spans = "", []
        for kind, name in rng.choices(
            [("identifier", "user"), ("secret", "pwd"), ("endpoint", "host")], k=12
        ):
            text += " " * rng.randrange(1, 2 * max_gap)
            assignment = f"{name}={'x' * rng.randrange(1, 3 * max_gap)}"
            spans.append(
                {
                    "kind": kind,
                    "start": len(text),
                    "end": len(text := text + assignment),
                }
            )

        def is_credential_pair(left: dict, right: dict) -> bool:
            gap = max(left["start"] - right["end"], right["start"] - left["end"])
            return (left["kind"] == "secret") != (
                right["kind"] == "secret"
            ) and gap <= max_gap

        rows.append((doc_id, text))
        expected.append(
            (
                doc_id,
                [
                    span
                    for span in spans
                    if any(is_credential_pair(span, other) for other in spans)
                ],
            )
        )
    assert_same_rows(find_credentials(table(spark, rows), max_gap), expected)


def test_secret_spans_job_matches_reference(spark, sample):
    expected = []
    for doc_id, text in sample.sql("SELECT doc_id, text FROM documents"):
        spans = find_high_confidence_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in HIGH_CONFIDENCE_KINDS
                ),
                digest,
            )
        )
    assert_same_rows(jobs.secret_spans(spark, sample.folder).drop("spans"), expected)


def test_empty_table(spark):
    assert find_credentials(table(spark, [])).collect() == []
