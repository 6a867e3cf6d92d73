"""Tests for secret detection and masking. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest

from spikesieve.llm.queries import secret_findings
from spikesieve.llm.secret_scan import (
    CREDENTIAL_PATTERNS,
    MAX_PAIR_DISTANCE,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef"
FAKE_OPAQUE_TOKEN = "MadeUp0" * 6


def reference_strong_matches(text: str) -> list[str]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = (
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    )
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def brute_force_linked_matches(text: str, max_distance: int) -> list[tuple]:
    scope_boundaries = [
        m.start() for m in re.finditer(r"\n(?= *(\[[^\]\n]*\] *)?\n)", text)
    ]
    candidates = [
        (
            *match.span(1),
            sum(offset < match.start(1) for offset in scope_boundaries),
            kind,
        )
        for kind in CREDENTIAL_PATTERNS
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if len(match[1]) >= kind.shortest
    ]
    return sorted(
        (kind.name, start, end)
        for start, end, scope, kind in candidates
        if not kind.needs
        or any(
            other_scope == scope
            and other.role in kind.needs
            and max(other_start - end, start - other_end) <= max_distance
            for other_start, other_end, other_scope, other in candidates
        )
    )


def test_weak_matches_are_reported_only_when_paired(spark):
    max_gap = " " * (MAX_PAIR_DISTANCE - len("pwd="))
    excess_gap = " " * (MAX_PAIR_DISTANCE - len("pwd=") + 1)
    cases = {
        "password: hunter2": [],
        "user: ada at https://db.example.com and 10.0.0.1": [],
        f"see https://example.com/?v={FAKE_OPAQUE_TOKEN}": [],
        "user: ada\npassword: hunter2": [("account", "ada"), ("password", "hunter2")],
        "user: ada\n \npassword: hunter2": [],
        "user = ada\n[other]\npassword = hunter2": [],
        "user: ada password: <yours>": [],
        f"user=ada{max_gap}pwd=abcd": [("account", "ada"), ("password", "abcd")],
        f"user=ada{excess_gap}pwd=abcd": [],
        f"😀 {FAKE_ACCESS_KEY} é {FAKE_OPAQUE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_TOKEN),
        ],
        "db://ada:p4ss@db.example.com:5432/x": [
            ("account", "ada"),
            ("url_password", "p4ss"),
            ("endpoint", "db.example.com:5432"),
        ],
        f'10.0.0.1 TOKEN = "{HEX}"': [
            ("endpoint", "10.0.0.1"),
            ("assign", HEX),
            ("hex", HEX),
        ],
        f"{HEX[1:]} {FAKE_ACCESS_KEY[:17]} token=elevenchars": [],
        "token=secret = swallowed_by_the_first": [],
    }
    results = find_secrets(make_texts_df(spark, list(cases))).collect()
    assert {
        r.text: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in results
    } == cases


@pytest.mark.parametrize("reach", [7, 40])
def test_spans_and_masks_match_brute_force(spark, reach):
    fragments = [
        "user=ada",
        "pwd=abcd",
        "host: db.io",
        "secret=",
        "10.1.2.3",
        "x://u:p@h.io",
        "[a]",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        HEX,
        FAKE_OPAQUE_TOKEN,
        "\n",
        "\n",
        "\n\n",
        " ",
        " ",
        " ",
        " " * 9,
        "😀é",
        "\ufeff",
    ]
    rng = random.Random(reach)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(300)]
    for row in mask_secrets(
        make_texts_df(spark, texts), reach=reach, mask="#"
    ).collect():
        text = texts[row.doc_id]
        spans = brute_force_linked_matches(text, reach)
        assert sorted(map(tuple, row.spans)) == spans
        masked_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        masked = "".join(
            "#" if offset in masked_offsets else char
            for offset, char in enumerate(text)
        )
        assert row.text == re.sub("#+", "#", masked)


def test_preserves_edge_case_rows_and_fully_scans_long_text(spark):
    clean_texts = [
        text for text in EDGE_CASE_TEXTS if not reference_strong_matches(text or "")
    ]
    texts = [*clean_texts, HEX, HEX, f"é {HEX} " * 20_000]
    df = make_texts_df(spark, texts, [None] * len(texts))
    df = with_conflicting_columns(df, "spans", "row", "_row", "_cut", "kind", "start")
    results = mask_secrets(df, mask="#").collect()
    expected = [*clean_texts, "#", "#", "é # " * 20_000]
    assert sorted((row.text for row in results), key=repr) == sorted(expected, key=repr)
    assert {(row["row"], row["_row"], row["_cut"], row.kind) for row in results} == {
        ("extra",) * 4
    }
    assert mask_secrets(df.limit(0)).collect() == []


def test_query_hashes_strong_spans_without_python_udfs(spark, floor_dir, documents):
    findings_df = secret_findings(spark, floor_dir)
    results = sorted(findings_df.collect())
    assert any(row.spans for row in results)
    for row, doc in zip(results, documents, strict=True):
        spans = reference_strong_matches(doc["text"] or "")
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert "Python" not in findings_df._jdf.queryExecution().executedPlan().toString()


def test_query_reports_full_assignments_and_masking_preserves_key_names(
    spark, tmp_path
):
    docs_df = make_texts_df(
        spark, [f'😀 my_API_KEY" : "{HEX}"', f"{HEX}apikey={'x' * 12}", None]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = ["assign:5:33,hex:17:33", "hex:0:17,assign:16:35", ""]
    results = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert [row.spans for row in results] == expected
    assert [row.base_sha256 for row in results] == [
        sha256(s.encode()).hexdigest() for s in expected
    ]
    assert min(mask_secrets(docs_df, mask="#").collect()).text == '😀 my_API_KEY" : "#"'
