"""Detect and redact credentials in text, including those only recognisable from nearby related components.

A credential has up to three components: an *identifier*, a *secret* and an *endpoint*. High-confidence matches are
reported on their own. Low-confidence matches, such as a user name, a short password or a host, are reported only when
an interval join finds a complementary component nearby and in the same scope. Blank lines, section headers, horizontal
rules and code fences end a scope. Scopes never span documents, so the join needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from panelcast.llm.text import map_texts

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class SecretRule(NamedTuple):
    """A detection rule that captures the ``value`` group. If ``needs`` is set, one of those rules must match nearby."""

    name: str
    pattern: re.Pattern
    min_length: int = 1
    needs: tuple[str, ...] = ()


class Span(NamedTuple):
    start: int
    end: int


def _compile_assignment_pattern(key_pattern: str, value_pattern: str) -> re.Pattern:
    return re.compile(
        rf"""(?:{key_pattern})["']? *[:=] *["']?(?P<value>{value_pattern})""",
        re.ASCII | re.IGNORECASE,
    )


_IDENTIFIER_KINDS = ("access", "user", "url_user")
_ENDPOINT_KINDS = ("host", "url_host")
_SECRET_KINDS = ("assign", "password", "url_password", "bare_key")
_KEY_START = "(?<![A-Za-z])"
# A value that is neither a template variable nor a placeholder.
_LITERAL = r"""[^\s"'`,;&<>{}()\[\]$*][^\s"'`,;&<>{}()\[\]]*"""
_URL_FIELD = r"[^\s/:@\[\]]"

SECRET_RULES = (
    SecretRule(
        "assign",
        _compile_assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        min_length=8,
    ),
    SecretRule("access", re.compile("(?P<value>AKIA[A-Z0-9]+)"), min_length=16),
    SecretRule("hex", re.compile("(?P<value>[0-9a-f]{32,})")),
    SecretRule(
        "user",
        _compile_assignment_pattern(
            f"{_KEY_START}(?:user(?:_?name|_?id)?|uid|login|(?:client|app|key)_?id|account_?name)",
            _LITERAL,
        ),
        needs=_SECRET_KINDS,
    ),
    SecretRule(
        "url_user",
        re.compile(rf"://(?P<value>{_URL_FIELD}+)(?::{_URL_FIELD}*)?@"),
        needs=_SECRET_KINDS,
    ),
    SecretRule(
        "password",
        _compile_assignment_pattern(
            f"{_KEY_START}(?:pass(?:word|wd|phrase)?|pwd|secret|(?:access|account|secret)_?key)",
            _LITERAL,
        ),
        min_length=3,
        needs=_IDENTIFIER_KINDS + _ENDPOINT_KINDS,
    ),
    SecretRule(
        "url_password",
        re.compile(rf"://{_URL_FIELD}*:(?P<value>{_URL_FIELD}+)@"),
        needs=_IDENTIFIER_KINDS + _ENDPOINT_KINDS,
    ),
    # Forty mixed-case base64 characters: the secret part of a cloud access key.
    SecretRule(
        "bare_key",
        re.compile(
            r"(?<![\w+/])(?=\S{0,39}[a-z])(?=\S{0,39}[A-Z])(?P<value>[A-Za-z0-9+/]{40})(?![\w+/=])"
        ),
        needs=_IDENTIFIER_KINDS,
    ),
    SecretRule(
        "host",
        _compile_assignment_pattern(
            f"{_KEY_START}(?:host(?:_?name)?|server|endpoint(?:_?url)?|(?:base|api)_?url)",
            _LITERAL,
        ),
        needs=_SECRET_KINDS,
    ),
    # The host of a URL that includes user info or has a service scheme rather than a web one.
    SecretRule(
        "url_host",
        re.compile(
            r"(?:://[^\s/@]*@|(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh)://(?![^\s/@]*@))"
            r"(?P<value>[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)"
        ),
        needs=_SECRET_KINDS,
    ),
)
# Every finding is high-confidence or involves a secret, so texts that do not match this pattern can be skipped.
_PREFILTER_PATTERN = r"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key)["']? *[:=]|AKIA|://[^/@ ]*@|[A-Za-z0-9+/]{32}"""
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n|---|```)")


def find_secrets(
    docs: DataFrame, *, reach: int = MAX_LINK_DISTANCE, with_keys: bool = False
) -> DataFrame:
    """Find the credentials in each document, linking components that are at most ``reach`` characters apart.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id`` and ``findings`` for each row. A finding
    has a ``kind``, a half-open code point range from ``start`` to ``end`` and, if it is low-confidence, ``linked_to``:
    the start of the nearest supporting match. Findings are sorted by start, with ties in ``SECRET_RULES`` order. An
    ``assign`` finding covers the assigned value or, if ``with_keys`` is set, the whole assignment including its key.

    Findings of the same kind never overlap. Different kinds may, but a low-confidence finding contained in a
    high-confidence one is omitted. Null and empty texts have no findings, and long texts are not truncated. Duplicate
    rows and rows with a null id are preserved. Empty input produces empty output.
    """
    findings_type = (
        "array<struct<kind: string, start: bigint, end: bigint, linked_to: bigint>>"
    )
    scan = partial(_scan_texts, reach, with_keys=with_keys)
    return docs.select(
        "doc_id", map_texts("text", scan, findings_type).alias("findings")
    )


def redact_secrets(
    docs: DataFrame, *, reach: int = MAX_LINK_DISTANCE, length_column: str | None = None
) -> DataFrame:
    """Replace everything that ``find_secrets`` detects in ``text`` with a placeholder.

    Texts without findings, including nulls, are unchanged. If ``length_column`` is given, it is updated with the length
    of each redacted text. All other columns are unchanged.
    """
    redacted = map_texts("text", partial(_redact_texts, reach), "string")
    updates: dict[str, Column] = {"text": coalesce(redacted, "text")}
    if length_column:
        updates[length_column] = coalesce(length(redacted), length_column)
    return docs.withColumns(updates)


def _scan_texts(
    reach: int, texts: list[bytes], with_keys: bool = False
) -> list[list[tuple]]:
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        _detect_secrets(text.decode(), reach, with_keys) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _redact_texts(reach: int, texts: list[bytes]) -> list[str | None]:
    """Redact each text, returning None for unchanged texts to avoid serializing them back to Spark."""
    scanned = zip(texts, _scan_texts(reach, texts))
    return [
        (
            PLACEHOLDER.join(_split_around_findings(text.decode(), findings))
            if findings
            else None
        )
        for text, findings in scanned
    ]


def _split_around_findings(text: str, findings: list[tuple]) -> Iterator[str]:
    prev_end = None
    for _, start, end, _ in findings:
        if prev_end is None or start > prev_end:
            yield text[prev_end:start]
        prev_end = max(prev_end or 0, end)
    yield text[prev_end:]


def _detect_secrets(text: str, reach: int, with_keys: bool) -> list[tuple]:
    matches, spans = {}, {}
    for rule in SECRET_RULES:
        matches[rule.name] = [
            match
            for match in rule.pattern.finditer(text)
            if len(match["value"]) >= rule.min_length
        ]
        spans[rule.name] = [Span(*match.span("value")) for match in matches[rule.name]]
    scope_bounds = [
        0,
        *(match.start() for match in _SCOPE_END.finditer(text)),
        len(text),
    ]
    high_confidence_spans = [
        spans[rule.name] for rule in SECRET_RULES if not rule.needs
    ]
    findings = []
    for rule in SECRET_RULES:
        for match, span in zip(matches[rule.name], spans[rule.name], strict=True):
            if not rule.needs:
                findings.append(
                    (rule.name, *(match.span() if with_keys else span), None)
                )
            elif not any(
                _any_span_contains(rule_spans, span)
                for rule_spans in high_confidence_spans
            ):
                scope_idx = bisect_right(scope_bounds, span.start)
                scope_start = scope_bounds[scope_idx - 1] + 1
                scope_end = scope_bounds[scope_idx]
                window = Span(
                    max(span.start - reach, scope_start),
                    min(span.end + reach, scope_end),
                )
                if neighbours := [
                    neighbour
                    for name in rule.needs
                    for neighbour in _find_nearest_spans(spans[name], span, window)
                ]:
                    findings.append((rule.name, *span, min(neighbours)[1]))
    return sorted(findings, key=lambda finding: finding[1])


def _any_span_contains(spans: list[Span], target: Span) -> bool:
    idx = bisect_right(spans, target.start, key=lambda span: span.start)
    return idx > 0 and spans[idx - 1].end >= target.end


def _find_nearest_spans(
    spans: list[Span], target: Span, window: Span
) -> Iterator[tuple[int, int]]:
    """Yield the distance and start of the nearest span on each side of ``target``, if it overlaps or abuts ``window``.

    The spans are sorted and disjoint, so two binary searches replace an all-pairs comparison.
    """
    left_idx = bisect_right(spans, target.start, key=lambda span: span.end)
    if left_idx and spans[left_idx - 1].end >= window.start:
        yield target.start - spans[left_idx - 1].end, spans[left_idx - 1].start
    right_idx = bisect_left(spans, target.end, key=lambda span: span.start)
    if right_idx < len(spans) and spans[right_idx].start <= window.end:
        yield spans[right_idx].start - target.end, spans[right_idx].start
