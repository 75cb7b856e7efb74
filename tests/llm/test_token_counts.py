"""Tests that compare token counts with the reference tokenizer libraries."""

from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from duebook.llm import with_token_counts
from duebook.llm.queries import token_lengths
from duebook.llm.token_counts import LengthTable, TokenCounter
from duebook.llm.vocabularies import Vocabulary
from tests.llm.corpora import make_corpus, edge_case_rows, with_conflicting_columns
from tests.support.compare import to_sorted_rows

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
BLANKS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\u180e",
    "\0",
]
FRAGMENTS = [*BLANKS, *"' 's 'll re the É 字 😀 7 ² . !? <| |> <|endoftext|>".split()]


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    vocabulary = Vocabulary.read(name)
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_proto=vocabulary.content
                ).encode(texts),
            )
        )
    if name.endswith(".tiktoken"):
        return list(map(len, map(vocabulary.as_tiktoken().encode_ordinary, texts)))
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def make_length_table(
    counter: TokenCounter, pieces: list[bytes], bits: int
) -> LengthTable:
    lengths = list(map(counter.length, pieces))
    return LengthTable.of(
        pa.table({"piece": pieces, "chunks": [1] * len(pieces), "tokens": lengths}),
        bits,
    )


@pytest.mark.parametrize(
    "name",
    [
        BYTE_LEVEL_TOKENIZER,
        "byte_bpe_50k.tiktoken",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_counts_match_reference_tokenizer_on_edge_case_texts(name):
    rng = Random(1)
    counter = TokenCounter(Vocabulary.read(name))
    texts = [
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(8000)),
    ]
    cached_pieces = [
        piece
        for piece in counter.split(texts[:300])[0].unique().tolist()
        if len(piece) < 16
    ]
    assert counter.count(
        texts, make_length_table(counter, cached_pieces, 8)
    ).tolist() == reference_token_counts(name, texts)


def test_splits_prose_into_pre_tokens():
    pieces = (
        TokenCounter(Vocabulary.read(BYTE_LEVEL_TOKENIZER))
        .split(["Two  words, été.\nМир и мы"])[0]
        .tolist()
    )
    assert b"|".join(pieces).decode() == "Two| | words|,| été.|\n|Мир| и| мы"


def test_length_table_lookup_requires_exact_match():
    counter = TokenCounter(Vocabulary.read(BYTE_LEVEL_TOKENIZER))
    table = make_length_table(counter, [b" the", b"abcdefghijklmno"], 10)
    lookup_keys = pa.array(
        [b" the", b" the\0", b"abcdefghijklmno", b"abcdefghijklmnop", b" th"],
        pa.large_binary(),
    )
    assert table.get(lookup_keys).tolist() == [
        1,
        0,
        counter.length(b"abcdefghijklmno"),
        0,
        0,
    ]


@pytest.mark.parametrize("warm_up_documents", [0, 100])
def test_edge_case_rows_and_conflicting_columns(spark, warm_up_documents):
    docs = with_conflicting_columns(make_corpus(spark, edge_case_rows()))
    counts_df = with_token_counts(docs, warm_up_documents=warm_up_documents)
    texts, counts = zip(*to_sorted_rows(counts_df, "text", "n_tokens"))
    assert list(counts) == reference_token_counts(
        BYTE_LEVEL_TOKENIZER, [text or "" for text in texts]
    )
    assert (counts_df.columns, len(counts)) == (docs.columns, len(edge_case_rows()))
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_corpus(spark):
    assert with_token_counts(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_corpus):
    ids, texts = zip(
        *to_sorted_rows(
            spark.read.parquet(f"{sample_corpus}/documents.parquet"), "doc_id", "text"
        )
    )
    counts = reference_token_counts(BYTE_LEVEL_TOKENIZER, texts)
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(ids, texts, counts)
    ]
    assert to_sorted_rows(token_lengths(spark, sample_corpus)) == expected
