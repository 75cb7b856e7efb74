"""Tests for secret detection by regex and token efficiency. All keys, passwords and digests are synthetic."""

import base64
import hashlib
import re
import uuid
from random import Random

import pytest
from pyspark.sql import functions as F

from duebook.llm import EfficiencyTest, find_secrets, mask_secrets
from duebook.llm.queries import secret_spans
from duebook.llm.secret_scan import scan
from duebook.llm.vocabularies import Vocabulary
from tests.llm.corpora import make_corpus, edge_case_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_sorted_rows

RANDOM_KEY = "q7Zk2Vx9LpW4mT8rB3nY6cHd"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def plain_spans(text: str) -> list[tuple]:
    matches = (
        (kind, m, group, min_len)
        for kind, regex, group, min_len in REFERENCE_RULES
        for m in re.finditer(regex, text)
    )
    spans = (
        (kind, *match.span())
        for kind, match, group, min_len in matches
        if len(match[group]) >= min_len
    )
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(*texts: str) -> list[list[tuple]]:
    config = EfficiencyTest()
    return [
        [secret[:3] for secret in secrets]
        for secrets in scan(list(texts), Vocabulary.read(config.vocabulary), config)
    ]


def test_patterns_match_reference_regexes():
    rng = Random(1)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "to\u212aen",
        "\u017fecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\t",
        "😀",
    ]
    parts += [
        "AKIA",
        "ABCDEF",
        "abc",
        "0123456789abcdef",
        "0123456789abcde",
        ".",
        "secret=",
        "password: ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(*texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "encode", [base64.b64encode, base64.urlsafe_b64encode, base64.b32encode]
)
def test_detects_random_keys_without_keyword(encode):
    rng = Random(2)
    keys = [encode(rng.randbytes(rng.randint(20, 48))).decode() for _ in range(500)]
    actual = scan_secret_spans(*(f"é {key}." for key in keys))
    assert (
        sum(spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual))
        >= 490
    )


@pytest.mark.parametrize(
    "harmless",
    [
        hashlib.sha256(b"made up").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"made up").digest()).decode(),
        str(uuid.UUID(int=Random(3).getrandbits(128))),
        f"orders/{uuid.UUID(int=Random(4).getrandbits(128))}/lines",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "XMLHttpRequestEventTargetFactory",
        "MAX_RECORDS_PER_BATCH_V2",
        "usr/lib/x86_64-linux-gnu/libxkbcommon",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433",
    ],
)
def test_digests_and_identifiers_are_not_flagged(harmless):
    assert scan_secret_spans(f"see {harmless} here") == [[]]


def test_pattern_match_is_not_also_reported_as_random():
    assert scan_secret_spans(f"token={RANDOM_KEY} {RANDOM_KEY}") == [
        [("assign", 0, 30), ("random", 31, 55)]
    ]


def test_masking_redacts_only_values_and_leaves_no_secrets(spark):
    texts = [f'😀 token = "{"ab12" * 10}" and {RANDOM_KEY}!', "password: short", None]
    docs = make_corpus(spark, enumerate(texts)).withColumn(
        "n_chars", F.lit(7).cast("long")
    )
    masked_df = mask_secrets(docs)
    expected = [
        (0, '😀 token = "[SECRET]" and [SECRET]!', 34),
        (1, texts[1], 7),
        (2, None, 7),
    ]
    assert (
        to_sorted_rows(masked_df, "doc_id", "text", "n_chars") == expected
        and masked_df.dtypes == docs.dtypes
    )
    assert to_sorted_rows(find_secrets(masked_df), "secrets") == [([],)] * 3


def test_edge_case_rows_and_conflicting_columns(spark):
    clean_df = with_conflicting_columns(make_corpus(spark, edge_case_rows()))
    assert_same_rows(mask_secrets(clean_df), clean_df)
    rows = find_secrets(
        clean_df.withColumn("text", F.concat("text", F.lit(f" {RANDOM_KEY}")))
    ).collect()
    assert all(
        [secret.end for secret in row.secrets] == ([len(row.text)] if row.text else [])
        for row in rows
    )


def test_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert find_secrets(docs).collect() == mask_secrets(docs).collect() == []


def test_query_matches_reference_spans_and_does_not_flag_prose(spark, sample_corpus):
    expected = []
    for doc_id, text in to_sorted_rows(
        spark.read.parquet(f"{sample_corpus}/documents.parquet"), "doc_id", "text"
    ):
        serialized = ",".join(":".join(map(str, span)) for span in plain_spans(text))
        counts = [serialized.count(kind) for kind, *_ in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert to_sorted_rows(secret_spans(spark, sample_corpus)) == expected
