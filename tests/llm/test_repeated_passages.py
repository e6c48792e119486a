"""Brute-force checks of suffix arrays, longest previous factors and repeated passage removal."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.arrays import flatten_texts
from spokehouse.llm.minimizers import minimizer_runs
from spokehouse.llm.repeated_passages import remove_repeats
from spokehouse.llm.suffix_arrays import longest_previous_factors, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    frame,
    generate_text,
)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=120).map(bytes))
def test_suffix_array_and_previous_factors_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    size = len(text)
    assert suffix_array(data, size)[0].tolist() == sorted(
        range(size), key=lambda pos: text[pos:]
    )
    lengths, sources = longest_previous_factors(data, np.ones(size, bool), 1, size)
    for pos, (length, source) in enumerate(zip(lengths, sources)):
        match_lengths = (
            len(os.path.commonprefix([text[pos:], text[prev_pos:]]))
            for prev_pos in range(pos)
        )
        assert length == max(match_lengths, default=0)
        assert (
            source < pos and text[source : source + length] == text[pos : pos + length]
        )


def test_previous_factors_handle_text_too_long_for_packed_sort():
    data = np.random.default_rng(0).integers(256, size=2_200_000, dtype=np.uint8)
    data[-300:] = data[:300]
    lengths, _ = longest_previous_factors(data, np.ones(len(data), bool), 200, 200)
    assert np.flatnonzero(lengths).tolist() == list(
        range(len(data) - 300, len(data) - 199)
    )


@pytest.mark.parametrize("width", [1, 5, 8, 13, 20])
def test_minimizer_keys_are_consistent_and_cover_every_window(width):
    rng = random.Random(width)
    texts = [
        generate_text(rng, num_words, 2).encode() for num_words in (8, 9000, 7, 3000)
    ]
    key_by_window, covered = {}, []
    for text_idx, start, num_windows, key in zip(
        *minimizer_runs(*flatten_texts(pa.array(texts)), 20, width)
    ):
        for pos in range(start, start + num_windows):
            assert key_by_window.setdefault(texts[text_idx][pos : pos + 20], key) == key
            covered.append((text_idx, pos))
    assert covered == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 19)
    ]


def remove_repeats_brute_force(texts, min_length, keep_first):
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[pos : pos + min_length] for pos in range(len(text) - min_length + 1)]
        for text in texts
    ]
    window_counts = Counter(
        window for text_windows in windows for window in text_windows
    )
    seen = set()
    for text, text_windows in zip(texts, windows):
        removed_mask = np.zeros(len(text), bool)
        for pos, window in enumerate(text_windows):
            removed_mask[pos : pos + min_length] |= (
                window in seen if keep_first else window_counts[window] > 1
            )
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


@pytest.mark.parametrize(
    "length, keep_first, array_bytes",
    [(200, False, 60_000), (24, True, 1), (24, False, 1)],
)
def test_removal_matches_brute_force_even_when_common_passages_are_split(
    spark, length, keep_first, array_bytes
):
    rng = random.Random(length)
    passage = generate_text(rng, 50)
    base = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {passage} é{generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, base, rng.randrange(5)) for _ in range(8)
    ] + EDGE_CASE_TEXTS * 2
    texts += ["q" * length, "r" * (length + 1), "ab" * 3000, f"é{base}é", f"ũ{base}è"]
    texts += [
        passage[: length // 2],
        passage[length // 2 : length],
        generate_text(rng, 20_000) + passage,
    ]
    rng.shuffle(texts)
    documents_df = frame(spark, enumerate(texts)).repartition(3)
    cleaned_df = remove_repeats(
        documents_df, min_length=length, keep_first=keep_first, array_bytes=array_bytes
    )
    rows = sorted(cleaned_df.collect(), key=lambda row: row.doc_id)
    expected = list(remove_repeats_brute_force(texts, length, keep_first))
    assert [(row.removed, bytes(row.kept_bytes)) for row in rows] == expected
    assert all(row.kept_text == row.kept_bytes.decode(errors="replace") for row in rows)
    assert_extra_columns_preserved(rows)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, as_if_large):
    rows = [
        (None, "first text"),
        (1, "first text!"),
        (2, "other words"),
        (2, "other words"),
    ]
    rows += [(2, "some first text")]
    cleaned_df = remove_repeats(frame(spark, rows), min_length=10).select(
        "doc_id", "kept_text"
    )
    expected = [
        (None, "first text"),
        (1, "!"),
        (2, "other words"),
        (2, "other words"),
        (2, "some "),
    ]
    assert Counter(cleaned_df.collect()) == Counter(expected)
    assert remove_repeats(frame(spark, [])).collect() == []
