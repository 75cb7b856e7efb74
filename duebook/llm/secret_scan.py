"""Detect and mask credentials.

Three regexes match secrets with known formats. The token-efficiency test detects others by their randomness: a BPE
vocabulary encodes natural language with long tokens, but needs a token for every one or two characters of a random
string. Digests and identifiers can look random without being secret, so they are excluded before the test.

A null text is treated as empty, and texts are never truncated. Rows are processed independently, so ids, duplicate
rows and empty tables need no special handling.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.vocabularies import Vocabulary
from duebook.llm.workers import with_text_columns

REGEX_SECRET_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*REGEX_SECRET_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Maps each kind to its regex, whose capture group is the secret value, and the minimum length of that value.
_SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Hexadecimal checksums (MD5 to SHA-512), subresource integrity digests and content addresses.
_DIGEST_PATTERN = r"(?i:[0-9a-f]{32}(?:[0-9a-f]{8})*)|sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*|Qm[1-9A-HJ-NP-Za-km-z]{44}"
# UUIDs, ULIDs, object ids, numbers and dates.
_IDENTIFIER_PATTERN = r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-7][0-9A-HJKMNP-TV-Z]{25}|[0-9a-f]{24}|[0-9][0-9TZ_/-]*"
# Names and paths made of words, in snake, kebab or camel case, with short numbers between them.
_WORD_PATTERN = r"[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*[0-9]{0,4}|[A-Z]+[0-9]{0,4}"
_ALLOWLIST_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{_DIGEST_PATTERN}|{_IDENTIFIER_PATTERN}|{_WORD_PATTERN})(?![A-Za-z0-9])[/_-]*"
)


class SecretMatch(NamedTuple):
    """A match over the code point range ``[start, end)``. ``value_start`` differs from ``start`` only for assignments."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class EfficiencyTest:
    """Settings for the token-efficiency test, which classifies a string of key characters as random.

    Attributes:
        vocabulary: A tiktoken rank file.
        min_length: Minimum number of characters remaining after known digests and identifiers are removed.
        max_ratio: Characters per token below which a string is random. Base64 has about 1.4 and prose 3 or more.
    """

    vocabulary: str | os.PathLike = "byte_bpe_50k.tiktoken"
    min_length: int = 20
    max_ratio: float = 2.0


def find_secrets(
    docs: DataFrame, config: EfficiencyTest = EfficiencyTest()
) -> DataFrame:
    """Add or replace ``secrets``, an array of :class:`SecretMatch` sorted by start, then by :data:`SECRET_KINDS` order.

    Within a kind, matches are leftmost and non-overlapping. A random string is omitted if regex matches fully cover it.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.read(config.vocabulary)
    )
    schema = (
        "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return with_text_columns(
        docs, lambda texts: {"secrets": scan(texts, vocabulary.value, config)}, schema
    )


def mask_secrets(
    docs: DataFrame, config: EfficiencyTest = EfficiencyTest(), mask: str = "[SECRET]"
) -> DataFrame:
    """Mask every secret value in ``text`` and update ``n_chars`` if present, preserving all rows and columns.

    Rows with no secrets or a null text are unchanged.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.read(config.vocabulary)
    )

    def mask_batch(texts):
        matches = scan(texts, vocabulary.value, config)
        return {
            "masked": [
                _mask_secrets(text, secrets, mask) if secrets else None
                for text, secrets in zip(texts, matches)
            ]
        }

    masked_df = with_text_columns(
        docs.select("text", F.struct("*").alias("whole_row")),
        mask_batch,
        "masked string",
    )
    masked_text = F.col("masked")
    row = F.col("whole_row")
    updated_row = row.withField("text", F.coalesce(masked_text, "text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(F.length(masked_text), row.n_chars)
        )
    return masked_df.select(updated_row.alias("whole_row")).select("whole_row.*")


def scan(
    texts: list[str], vocabulary: Vocabulary, config: EfficiencyTest
) -> list[list[SecretMatch]]:
    """Return the secrets in each text. A fast single-pass regex prefilter skips texts that cannot contain a match."""
    prefilter_pattern = rf"{_ASSIGNMENT_PATTERN}|AKIA|{_KEY_CHAR_PATTERN}{{{min(config.min_length, 32)}}}"
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), prefilter_pattern
    ).tolist()
    encoding = _get_encoding(vocabulary)
    return [
        _scan_text(text, encoding, config) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


@lru_cache(maxsize=2)
def _get_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return vocabulary.as_tiktoken()


def _scan_text(
    text: str, encoding: tiktoken.Encoding, config: EfficiencyTest
) -> list[SecretMatch]:
    secrets = [
        SecretMatch(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end, _ in secrets:
        covered[start:end] = b"\1" * (end - start)
    secrets += [
        secret
        for secret in _find_random_strings(text, encoding, config)
        if 0 in covered[secret.start : secret.end]
    ]
    return sorted(
        secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
    )


def _find_random_strings(
    text: str, encoding: tiktoken.Encoding, config: EfficiencyTest
) -> Iterator[SecretMatch]:
    for match in re.finditer(
        rf"{_KEY_CHAR_PATTERN}{{{config.min_length},}}={{0,6}}", text
    ):
        candidate = _ALLOWLIST_REGEX.sub("", match[0])
        if len(candidate) >= config.min_length and len(
            candidate
        ) < config.max_ratio * _count_tokens(candidate, encoding):
            yield SecretMatch("random", *match.span(), match.start())


def _count_tokens(
    text: str, encoding: tiktoken.Encoding, chunk_size: int = 1024
) -> int:
    """Count tokens in chunks, because BPE merging takes superlinear time on a single very long word."""
    return sum(
        len(encoding.encode_ordinary(text[start : start + chunk_size]))
        for start in range(0, len(text), chunk_size)
    )


def _mask_secrets(text: str, secrets: list[SecretMatch], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
