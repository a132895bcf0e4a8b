"""Detect credentials in text: known formats by regex, and unknown ones by entropy.

Three patterns produce the *base* findings, which are never suppressed: ``assign`` (an assignment to a name
such as ``password``, including the name), ``access`` (a cloud access key id) and ``hex``.

In addition, every maximal run of a character class is a candidate. A sliding window over it updates its
character counts and Shannon entropy in constant time per step. A candidate is reported if any window
reaches its class's threshold, unless it matches the allow-list or an earlier finding covers it.

Offsets are zero-based code points, with an exclusive end. Findings are sorted by start, then by kind in
the order listed here. Each row is scanned independently and in full; a null or empty text has no findings.
Only ``text`` is read, so ids may be null or duplicated. Empty input produces empty output.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from quayside.llm.arrays import decode_strings
from quayside.llm.rows import unique_column_name
from quayside.llm.workers import ship_package

BASE_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"

# Base kind -> (prefix pattern, character class of the secret, minimum secret length).
_BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    "access": ("AKIA", "[A-Z0-9]", 14),
    "hex": ("", "[0-9a-f]", 16),
}
_FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of ``characters``.

    A run is suspect if any ``window`` consecutive characters have at least ``least_bits`` of entropy per character.
    """

    kind: str
    characters: str
    window: int
    least_bits: float

    @property
    def candidate(self) -> str:
        return f"{self.characters}{{{self.window},}}"


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex and entropy rules.

    The default thresholds are about two standard deviations below the entropy of a random window.
    """

    classes: tuple[CharacterClass, ...] = (
        CharacterClass("entropy_base64", "[A-Za-z0-9+/_-]", 24, 3.95),
        CharacterClass("entropy_base32", "[A-Z2-7]", 20, 3.4),
        CharacterClass("entropy_hex", "[0-9A-Fa-f]", 24, 3.1),
    )
    # Allow-list of high-entropy false positives. A pattern must match the whole candidate.
    allowed: tuple[str, ...] = (
        r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # a UUID
        r"(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z])[0-9]++(?![A-Za-z])|[/_+-])++",  # words, names and paths
        r"[A-Z]+",  # an uppercase word
        r"sha(?:256|384|512)-.*",  # a subresource integrity hash
        r"(?i:.*(?:example|placeholder|abcdefghij|0123456789).*)",  # a sample value or an alphabet
    )

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset.

        Arrow's linear-time regex matcher prefilters the texts for each rule, so Python scans only a few.
        """
        results: list[list[Finding]] = [[] for _ in range(len(texts))]
        for kind, (prefix, characters, min_length) in _BASE_PATTERNS.items():
            # A match that is too short still consumes its text, in which another prefix could start.
            pattern = re.compile(
                f"{prefix}({characters}{{{1 if prefix else min_length},}})", re.ASCII
            )
            for row, text in _iter_matching_texts(
                texts, f"{prefix}{characters}{{{min_length}}}"
            ):
                results[row] += [
                    Finding(kind, *match.span())
                    for match in pattern.finditer(text)
                    if len(match[1]) >= min_length
                ]
        for char_class in self.classes:
            for row, text in _iter_matching_texts(texts, char_class.candidate):
                is_covered = _build_coverage_predicate(results[row])
                spans = [
                    match.span()
                    for match in re.finditer(char_class.candidate, text)
                    if self._is_suspect(match[0], char_class)
                ]
                results[row] += [
                    Finding(char_class.kind, *span)
                    for span in spans
                    if not is_covered(*span)
                ]
        return [
            sorted(findings, key=lambda finding: finding.start) for findings in results
        ]

    def _is_suspect(self, candidate: str, char_class: CharacterClass) -> bool:
        is_high_entropy = any(
            bits >= char_class.least_bits
            for bits in window_entropies(candidate, char_class.window)
        )
        return is_high_entropy and not any(
            re.fullmatch(pattern, candidate) for pattern in self.allowed
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``(kind, start, end)`` structs. Requires no shuffle."""
    ship_package(docs.sparkSession)

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), _FINDINGS_TYPE)

    return docs.withColumn("secrets", scan_texts("text"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each run of adjacent or overlapping findings in ``text`` with ``placeholder``.

    Rows without findings are returned unchanged. If ``n_chars`` exists, it is recomputed for redacted rows.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [
            (
                _redact(decode_strings(texts.take([row]))[0], findings, placeholder)
                if findings
                else None
            )
            for row, findings in enumerate(scanner.scan(texts))
        ]
        return pa.array(redacted, pa.string())

    redacted_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(redacted_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        docs.withColumn(redacted_col, redact_texts("text"))
        .withColumns(updates)
        .drop(redacted_col)
    )


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    This is log2(window_size) minus the mean of log2(count) over the window's characters.
    """
    entropy_terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for i, incoming in enumerate(candidate):
        if i >= window_size:
            outgoing = candidate[i - window_size]
            total += (
                entropy_terms[counts[outgoing] - 1] - entropy_terms[counts[outgoing]]
            )
            counts[outgoing] -= 1
        total += entropy_terms[counts[incoming] + 1] - entropy_terms[counts[incoming]]
        counts[incoming] += 1
        if i >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterable[tuple[int, str]]:
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.large_binary()), pattern)
    )
    return zip(indices.to_pylist(), decode_strings(texts.take(indices)))


def _build_coverage_predicate(findings: list[Finding]) -> Callable[[int, int], bool]:
    spans = sorted((finding.start, finding.end) for finding in findings)
    max_ends = list(accumulate((end for _, end in spans), max, initial=0))
    return lambda start, end: max_ends[bisect_right(spans, (start, math.inf))] >= end


def _redact(text: str, findings: list[Finding], placeholder: str) -> str:
    segments, cursor = [], 0
    for finding in findings:
        if finding.start > cursor or not segments:
            segments.append(text[cursor : finding.start])
        cursor = max(cursor, finding.end)
    return placeholder.join([*segments, text[cursor:]])
