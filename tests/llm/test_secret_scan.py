"""Test secret detection. All credentials in this module are fake."""

import re
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq

from anteroom.llm import queries
from anteroom.llm.secret_scan import find_secrets
from tests.llm.support import DOCUMENTS_SCHEMA, documents
from tests.support import make_arrow_table, to_multiset, rows_in

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def test_base_spans_match_reference_regex_search(spark, tmp_path):
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        " = ",
        ":",
        "='",
        '"',
        " ",
        "\n",
        "🙂é",
        "AKIA",
        "Q7W8E9R0",
        "x",
    ]
    fragments += ["0f1e2d3c4b5a", "token=", "secret: ab"]
    rng = Random(4)
    texts = [None, "", *("".join(rng.choices(fragments, k=150)) for _ in range(300))]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
            )
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))

    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    spans_df = queries.secret_spans(spark, str(tmp_path))
    assert rows_in(
        spans_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == to_multiset(expected)
    for row in spans_df.collect():
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        )
        assert sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_ownership_distinguishes_live_credentials_from_examples(spark, either_path):
    example_token = "ghp_" + "Made1Up2For3Tests4Only"
    live_token = "ghp_" + "Only5For6Tests7Made8Up"
    rows = [
        *(
            (n, f"token=t3stV4lue9q {example_token}", None, f"owner {n}")
            for n in range(100, 140)
        ),
        *((n, "secret: n0tRe4lAtAll", None, "one") for n in range(200, 230)),
        (1, "password='tw0Own3rsOnly'", None, "one"),
        (2, "passwd = tw0Own3rsOnly", None, None),
        (3, "api_key=your-key-here-1", None, "one"),
        (4, f"{live_token} db://admin:m4deUp9x!@host", None, "one"),
        (5, f"token={live_token}", None, "one"),
    ]
    secrets_df = find_secrets(documents(spark, rows))
    assert rows_in(
        secrets_df, "doc_id", "kind", "n_owners", "n_repositories", "verdict"
    ) == to_multiset(
        [
            *((n, "assign", 40, 40, "example") for n in range(100, 140)),
            *((n, "assign", 1, 30, "live") for n in range(200, 230)),
            (1, "assign", 2, 2, "shared"),
            (2, "assign", 2, 2, "shared"),
            (3, "assign", 1, 1, "placeholder"),
            (4, "vendor", 1, 2, "live"),
            (4, "url", 1, 1, "live"),
            (5, "assign", 1, 2, "live"),
        ]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(None, "token=a token=bbbbbb")] * 2,
        (1, None),
        (1, "z " * 300_000 + "a" * 300_000),
        (2, "eyJ-" * 50_000),
    ]
    docs = documents(spark, rows)
    assert rows_in(find_secrets(docs), "doc_id", "kind", "start", "end") == to_multiset(
        [(None, "assign", 8, 20), (1, "hex", 600_000, 900_000)]
    )
    assert find_secrets(docs.limit(0)).isEmpty()


def test_ownership_and_additional_spans_match_reference_implementation(spark):
    rng = Random(6)
    tokens = [f"ghp_Made1Up2For3Tests{n}x" for n in range(60)]
    occurrences = [
        (n, rng.choices(tokens, range(60))[0], f"owner {rng.randrange(3) * (n % 2)}")
        for n in range(400)
    ]
    rows, expected = [], []
    for n, token, owner in occurrences:
        rows.append((n, f"see {'token=' * (n % 3 == 0)}{token}", None, owner))
        repo_owners = [
            repo_owner
            for _, other_token, repo_owner in occurrences
            if other_token == token
        ]
        n_owners = len(set(repo_owners))
        verdict = (
            "live"
            if n_owners == 1
            else "example" if n_owners > 2 or len(repo_owners) > 10 else "shared"
        )
        if n % 3 == 0 or verdict == "live":
            expected.append(
                (
                    n,
                    "vendor" if n % 3 else "assign",
                    4,
                    len(rows[-1][1]),
                    n_owners,
                    len(repo_owners),
                    verdict,
                )
            )
    secrets_df = find_secrets(documents(spark, rows))
    assert rows_in(
        secrets_df,
        "doc_id",
        "kind",
        "start",
        "end",
        "n_owners",
        "n_repositories",
        "verdict",
    ) == to_multiset(expected)
