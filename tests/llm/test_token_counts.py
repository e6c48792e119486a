"""Tests for token counting and token attribution to sections."""

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spokehouse.llm.token_counts import (
    allocate_tokens,
    concat_fields,
    tokenizer_path,
    with_token_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "Hello world.\n\n\nIt's  größer 日本語\n <|endoftext|>\n",
    "one",
]


@pytest.mark.parametrize(
    "rule, counts",
    [
        ("first", [2, 0, 0, 1, 0]),
        ("last", [1, 0, 0, 1, 1]),
        ("largest", [1, 1, 0, 1, 0]),
        ("proportional", [1.25, 0.5, 0, 0.75, 0.5]),
    ],
)
def test_allocation_rules_for_tokens_crossing_section_boundaries(rule, counts):
    token_offsets = np.array([0, 2, 6, 8]), np.array([2, 6, 8, 9])
    starts = np.array([0, 3, 5, 5, 7])
    ends = np.array([3, 5, 5, 7, 8])
    actual_counts, num_crossing, num_outside = allocate_tokens(
        token_offsets, starts, ends, rule
    )
    assert (actual_counts.tolist(), num_crossing, num_outside) == (counts, 2, 1)


def test_tiktoken_counts_per_line_match_huggingface_tokenizer(spark):
    texts = [
        *TEXTS,
        "\n".join(generate_text(random.Random(n), 300) for n in range(100)),
    ]
    documents_df = frame(spark, [(None, text) for text in texts])
    ranks_path = tokenizer_path("byte_bpe_50k.tiktoken")
    rows = with_token_counts(documents_df, ranks_path, rule="first").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    assert len(rows) == len(texts)
    assert_extra_columns_preserved(rows)
    for row in rows:
        text, lines = row.text or "", row.tokens.sections
        starts = np.array(
            [a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets]
        )
        assert (row.tokens.n_tokens, row.tokens.n_outside) == (len(starts), 0)
        assert "".join(text[line.start : line.end] for line in lines) == text
        assert all(
            s.tokens == np.sum((s.start <= starts) & (starts < s.end)) for s in lines
        )


def test_counts_tokens_in_long_single_character_runs(spark):
    rows = [(1, "\n" * 8 + " " * 1_200_000 + "x"), (2, "a" * 200_000)]
    counts_df = with_token_counts(
        frame(spark, rows), tokenizer_path("byte_bpe_50k.tiktoken")
    )
    assert dict(counts_df.select("doc_id", "tokens.n_tokens").collect()) == {
        1: 1_200_004,
        2: 50_000,
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_huggingface_and_sentencepiece_counts_match_reference(spark, name):
    path = tokenizer_path(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        expected = [
            len(tokenizer.encode(text or "", add_special_tokens=False))
            for text in TEXTS
        ]
    else:
        tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(tokenizer.encode(text or "")) for text in TEXTS]
    rows = (
        with_token_counts(frame(spark, enumerate(TEXTS)), path)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.tokens.n_tokens for row in rows] == expected
    assert [
        sum(line.tokens for line in row.tokens.sections) for row in rows
    ] == expected


def test_token_spanning_fields_is_allocated_proportionally(spark):
    records_df = spark.createDataFrame(
        [("Hello wo", None, "rld")], "title string, note string, body string"
    )
    fields = concat_fields(records_df.columns, separator="")
    counts_df = with_token_counts(
        records_df,
        tokenizer_path("byte_bpe_50k.tiktoken"),
        rule="proportional",
        **fields,
    )
    sections = [("title", 0, 8, 1.5), ("note", 8, 8, 0.0), ("body", 8, 11, 0.5)]
    assert counts_df.first().tokens == (2, 1, 0, sections)


def test_handles_malformed_sections_and_empty_input(spark):
    schema = "text string, parts array<struct<name: string, start: int, end: int>>"
    parts = [
        ("late", 4, 99),
        ("none", None, 3),
        None,
        ("early", 3, 7),
        ("backwards", 2, -1),
    ]
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    df = frame(spark, [("one two three", parts), ("one", None)], schema)
    actual = (
        with_token_counts(df, path, sections=col("parts")).orderBy("text").collect()
    )
    sections = [("backwards", 2, 2, 0.0), ("early", 3, 7, 1.0), ("late", 7, 13, 1.0)]
    assert [row.tokens for row in actual] == [(1, 0, 1, []), (3, 0, 1, sections)]
    assert with_token_counts(frame(spark, []), path).collect() == []
