import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from pitchcast.llm import queries
from pitchcast.llm.secrets import find_secrets, redact_secrets, format_spans
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows

# All credentials in this file are fake test values.
FAKE_AWS_ACCESS_KEY = "AKIA" + "Q7TESTONLY4X2Z9W"
FAKE_HEX_SECRET = "0f1e2d3c4b5a6978" * 2
FAKE_GITHUB_TOKEN = "ghp_" + "MadeUp4Tests9xQ2"

SECRET_RULES = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def test_base_spans_match_reference(make):
    texts = [
        f'😀é token = "{FAKE_HEX_SECRET}" and {FAKE_AWS_ACCESS_KEY}',
        "PassWord:short api_key='long-enough' APIKEY = 12345678 apikey=1234567",
        "token=token: swallowed-by-the-first-match",
        "ſecret=abcdefgh1 toKen=abcdefgh1 secret\t=abcdefgh1",
        f"{FAKE_AWS_ACCESS_KEY[:15]} {FAKE_AWS_ACCESS_KEY[:16]} {FAKE_HEX_SECRET[:31]} x{FAKE_HEX_SECRET}{FAKE_HEX_SECRET}",
        f"passwd={FAKE_AWS_ACCESS_KEY}",
        f"{generate_prose(1, 20_000)} {FAKE_HEX_SECRET}",
        f"{FAKE_HEX_SECRET} " * 3000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (0, texts[0]), (None, texts[5])]
    secrets_df = find_secrets(documents(make, rows))
    base_spans_df = secrets_df.select(
        "doc_id", format_spans(F.expr("filter(secrets, s -> s.base)"))
    )
    assert collect_sorted_rows(base_spans_df) == sort_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )
    assert reference_secret_spans(texts[0]) == "assign:3:44,hex:12:44,access:50:70"


def test_ownership_separates_examples_from_live_credentials(make, no_broadcasts):
    rows = [
        (i, f"{FAKE_AWS_ACCESS_KEY} {FAKE_GITHUB_TOKEN}A", f"owner{i % 3}")
        for i in range(5)
    ]
    rows += [(10 + i, f"{FAKE_GITHUB_TOKEN}B", "owner0") for i in range(6)] + [
        (10, f"{FAKE_GITHUB_TOKEN}B", "owner0")
    ]
    rows += [
        (20, "db://app:Zq81mvw3x@host", "owner0"),
        (21, "db://app:Zq81mvw3x@host", None),
    ]
    rows += [
        (
            30,
            f"password=changeme123 {FAKE_GITHUB_TOKEN}example {'lowercaseonly' * 3}",
            "owner0",
        )
    ]
    secrets_df = (
        find_secrets(documents(make, rows))
        .selectExpr("doc_id", "inline(secrets)")
        .distinct()
    )
    assert collect_sorted_rows(
        secrets_df.filter("doc_id % 10 = 0"),
        "doc_id",
        "kind",
        "owners",
        "repositories",
        "verdict",
    ) == [
        (0, "access", 3, 5, "example"),
        (10, "vendor", 1, 6, "live"),
        (20, "url_password", 2, 2, "shared"),
        (30, "assign", 1, 1, "placeholder"),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(
    make, no_broadcasts
):
    expected_redactions = {
        f'😀 token = "{FAKE_HEX_SECRET}" é {FAKE_AWS_ACCESS_KEY}': '😀 <s>" é <s>',
        f"{FAKE_GITHUB_TOKEN}\n{FAKE_HEX_SECRET}!": "<s>\n<s>!",
        f"{FAKE_AWS_ACCESS_KEY}{FAKE_HEX_SECRET}": "<s>",
    }
    docs = documents(
        make,
        [
            *make_edge_case_rows(),
            *((9008, text) for text in expected_redactions),
            *((None, text) for text in expected_redactions),
        ],
    )
    redacted_df = redact_secrets(docs, marker="<s>", length="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df) == sort_rows(
        (
            (
                row[0],
                expected_redactions[row[1]],
                *row[2:4],
                len(expected_redactions[row[1]]),
                *row[5:],
            )
            if row[1] in expected_redactions
            else row
        )
        for row in collect_sorted_rows(docs)
    )


def test_redaction_skips_example_credentials_unless_requested(make):
    example_text = f"commit {FAKE_HEX_SECRET}, key {FAKE_AWS_ACCESS_KEY}, token = tokenizer.encode(x)"
    docs = documents(
        make,
        [(n, example_text, f"owner{n}") for n in range(6)]
        + [(9, f"{FAKE_HEX_SECRET} {FAKE_GITHUB_TOKEN}", "one")],
    )
    assert set(collect_sorted_rows(redact_secrets(docs, marker="#"), "text")) == {
        (example_text,),
        (f"{FAKE_HEX_SECRET} #",),
    }
    fully_redacted_df = redact_secrets(docs, verdicts=["example", "live"], marker="#")
    assert set(collect_sorted_rows(fully_redacted_df, "text")) == {
        ("commit #, key #, #(x)",),
        ("# #",),
    }


def test_ownership_counts_and_additional_spans_match_reference(make):
    rng = random.Random(4)
    credentials = [
        f"{prefix}{letter}"
        for prefix in (FAKE_AWS_ACCESS_KEY, FAKE_GITHUB_TOKEN)
        for letter in "ABCDEFGHIJKLMNOPQRST"
    ]
    rows = [
        (
            n,
            " ".join(rng.choices(credentials, k=2)),
            rng.choice(["a", "a", "b", "c", None]),
        )
        for n in range(70)
    ]
    occurrences, expected = defaultdict(set), []
    for doc_id, text, owner in rows:
        for credential in text.split():
            occurrences[credential].add((owner, doc_id))
    for doc_id, text, _ in rows:
        for match in re.finditer(r"\S+", text):
            owner_count = len({owner for owner, _ in occurrences[match[0]]})
            repo_count = len(occurrences[match[0]])
            verdict = (
                "example"
                if owner_count >= 3 and repo_count >= 5
                else "live" if owner_count == 1 else "shared"
            )
            if match[0].startswith(FAKE_AWS_ACCESS_KEY) or verdict != "example":
                expected.append(
                    (doc_id, *match.span(), owner_count, repo_count, verdict)
                )
    secrets_df = find_secrets(documents(make, rows)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert (
        collect_sorted_rows(
            secrets_df, "doc_id", "start", "end", "owners", "repositories", "verdict"
        )
        == expected
    )
    assert {row[-1] for row in expected} == {"example", "live", "shared"} and len(
        expected
    ) < 140


def test_empty_input_returns_no_rows(make):
    assert collect_sorted_rows(find_secrets(documents(make, []))) == []


def test_secret_scan_matches_reference_on_stored_documents(spark, data_dir):
    span_rows = [
        (doc_id, reference_secret_spans(text))
        for doc_id, text in read_table_rows(data_dir)
    ]
    expected = [
        (
            doc_id,
            *(spans.count(kind) for kind, *_ in SECRET_RULES),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in span_rows
    ]
    actual = collect_sorted_rows(queries.secret_scan(spark, data_dir))
    assert [row[:5] for row in actual] == sort_rows(expected)
    assert any(spans for _, spans in span_rows)
    for (_, spans), row in zip(sort_rows(span_rows), actual, strict=True):
        assert set(spans.split(",")) - {""} <= set(row[5].split(","))
