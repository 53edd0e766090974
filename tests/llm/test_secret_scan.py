import hashlib
import random
import re

from pyspark.sql.functions import lit, size

from panelcast.llm import jobs
from panelcast.llm.secret_scan import SECRET_RULES, find_secrets, redact_secrets
from tests.llm.corpus import DOCS_SCHEMA, collect_sorted_tuples

# All credentials in this file are fake test values.
KEY_ID = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUp/ForTests+" + "x0Y1" * 6
HEX = "0123456789abcdef" * 2

LINKED_CASES = {
    f"{KEY_ID} {BARE_KEY}": [("access", KEY_ID), ("bare_key", BARE_KEY)],
    "host: db.example.org\nuser: ann\npwd: t0p!": [
        ("host", "db.example.org"),
        ("user", "ann"),
        ("password", "t0p!"),
    ],
    "é postgres://ann:pw@db.example.org:5432/x": [
        ("url_user", "ann"),
        ("url_password", "pw"),
        ("url_host", "db.example.org:5432"),
    ],
    "DB_USER=ann\nDB_PASSWORD=long-enough": [
        ("user", "ann"),
        ("assign", "long-enough"),
    ],
    "user=ann" + " " * 196 + "pwd=abc": [("user", "ann"), ("password", "abc")],
}
UNLINKED_CASES = {
    BARE_KEY: [],
    "pwd: t0p!": [],
    "user: ann\nhost: db.example.org": [],
    "user=ann" + " " * 197 + "pwd=abc": [],
    "user: ann\n \npwd: t0p!": [],
    "[one]\nuser=ann\n[two]\npwd=t0p!": [],
    "user=ann password=${PASSWORD}": [],
    f"{KEY_ID}\n\n{BARE_KEY}": [("access", KEY_ID)],
    f"user: ann made commit {HEX}": [("hex", HEX)],
    "see https://example.org for token=long-enough": [("assign", "long-enough")],
}


def get_strong_findings(text: str | None, group: int = 1) -> list[tuple]:
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    findings = [
        (kind, *match.span(group))
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_weak_findings_require_nearby_supporting_match_in_same_scope(table):
    cases = LINKED_CASES | UNLINKED_CASES
    results = collect_sorted_tuples(
        find_secrets(table(DOCS_SCHEMA, list(enumerate(cases))))
    )
    for text, (_, findings) in zip(cases, results, strict=True):
        assert [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ] == cases[text]
    assert [finding.linked_to for finding in results[0][1]] == [None, 0]


def test_strong_findings_match_regex_reference_on_edge_cases(cluttered):
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "Secret",
        *'=: "é𝄞\n',
        "abcd",
        "AKIA",
        KEY_ID,
        HEX,
        "G",
    ]
    rows = [
        (seed, "".join(random.Random(seed).choices(fragments, k=seed % 40)))
        for seed in range(1500)
    ]
    rows += [
        (2000, None),
        (2001, "a" * 2_000_000),
        (2002, "word " * 400_000 + f"token={HEX}"),
        *[(2003, HEX)] * 2,
    ]
    rows += [(None, KEY_ID)]
    for (doc_id, text), (actual_id, findings) in zip(
        rows, collect_sorted_tuples(find_secrets(cluttered(rows))), strict=True
    ):
        assert (
            actual_id,
            [finding[:3] for finding in findings if finding.linked_to is None],
        ) == (doc_id, get_strong_findings(text))


def test_secret_report_matches_reference_on_sample_documents(spark, chain, given):
    expected = []
    for doc_id, text in sorted(given("documents", "doc_id", "text")):
        findings = get_strong_findings(text, group=0)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest()))
    assert (
        collect_sorted_tuples(jobs.secret_report(spark, chain).drop("spans"))
        == expected
    )


def test_reported_assignment_span_starts_at_key(spark, table, tmp_path):
    cases = [
        ('é𝄞 DB_Password = "long-enough"', (1, 0, 0), "assign:6:29"),
        (f"token={HEX} {KEY_ID}", (1, 1, 1), "assign:0:38,hex:6:38,access:39:59"),
        ("password=short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    table(DOCS_SCHEMA, [(i, case[0]) for i, case in enumerate(cases)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(jobs.secret_report(spark, str(tmp_path))) == [
        (i, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for i, (_, counts, spans) in enumerate(cases)
    ]


def test_redaction_changes_only_texts_with_findings(cluttered):
    rows = [(1, f'é token="{HEX}" and user=ann'), (2, None), (3, "clean"), (4, KEY_ID)]
    docs = cluttered(rows).withColumn("n_chars", lit(-1).cast("bigint"))
    redacted_df = redact_secrets(docs, length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(redacted_df.select("doc_id", "text", "n_chars")) == [
        (1, 'é token="[REDACTED]" and user=[REDACTED]', 40),
        (2, None, -1),
        (3, "clean", -1),
        (4, "[REDACTED]", 10),
    ]
    assert find_secrets(redacted_df).filter(size("findings") > 0).isEmpty()


def test_empty_input_returns_no_rows(cluttered):
    assert (
        find_secrets(cluttered([])).collect()
        == redact_secrets(cluttered([])).collect()
        == []
    )


def test_linked_findings_match_brute_force(table):
    fields = [
        ("user", "user=", "ann"),
        ("password", "pwd=", "t0p"),
        ("host", "host=", "db"),
        ("access", "", KEY_ID),
    ]
    supporting_kinds = {rule.name: rule.needs for rule in SECRET_RULES}
    rng = random.Random(3)
    texts = []
    expected = []
    for _ in range(300):
        text, candidates = "notes", []
        for kind, key, value in rng.choices(
            [*fields, ("bare_key", "", BARE_KEY)], k=rng.randrange(8)
        ):
            text += rng.choice(["\n\n", "\n", " ", " "]) + " " * rng.randrange(50) + key
            candidates.append(
                (kind, len(text), len(text := text + value), text.count("\n\n"))
            )
        findings = []
        for kind, start, end, scope in candidates:
            supporting = [
                other
                for other in candidates
                if other[0] in supporting_kinds[kind] and other[3] == scope
            ]
            gap, nearest_start = min(
                [
                    (max(other_start - end, start - other_end), other_start)
                    for _, other_start, other_end, _ in supporting
                ],
                default=(99, None),
            )
            if gap <= 40 or not supporting_kinds[kind]:
                findings.append((kind, start, end, nearest_start))
        texts.append(text)
        expected.append(findings)
    assert collect_sorted_tuples(
        find_secrets(table(DOCS_SCHEMA, list(enumerate(texts))), reach=40)
    ) == list(enumerate(expected))
