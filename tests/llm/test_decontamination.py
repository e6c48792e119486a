"""Tests for the positional index, phrase and proximity search, and the contamination threshold."""

import random
from collections import Counter

import pytest

from spokehouse.llm.decontamination import drop_contaminated, measure_contamination
from spokehouse.llm.phrase_index import build_index, find_phrases
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_text,
    tokenize_words,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def holds(words, phrase):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def compute_expected_contamination(text, items, window, slop):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item, WORD_PATTERN)
        n = min(window, len(item))
        for phrase in {
            tuple(item[pos : pos + n]) for pos in range(len(item) - n + 1) if n
        }:
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                for end in range(start + n, min(start + n + slop, len(words)) + 1):
                    span = words[start:end]
                    has_shorter_match = holds(span[1:], phrase) or holds(
                        span[:-1], phrase
                    )
                    if holds(span, phrase) and not has_shorter_match:
                        hit_positions |= {*range(start, end)}
                        matched_ids |= {item_id} - {None}
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_index_stores_term_positions(spark):
    (segment,) = build_index(
        frame(spark, [(7, "To be, or"), (8, "not to_BE")]).coalesce(1)
    ).collect()
    assert [(d.doc_id, d.n_words) for d in segment.documents] == [(7, 3), (8, 3)]
    postings = dict(zip(map(bytes, segment.terms), segment.postings))
    assert postings == {b"to": [0, 4], b"be": [1, 5], b"or": [2], b"not": [3]}


def test_phrase_search_respects_slop_and_document_boundaries(spark):
    texts = ["x a b c a b c", "a x b c", "a x x b c", "c b a", "a b", "c"]
    index = build_index(frame(spark, enumerate(texts)).coalesce(1))
    items_df = frame(spark, [("q", "A, b; c!")], "item_id string, text string")
    for slop, expected_spans in [(0, [(0, 1, 7)]), (1, [(0, 1, 7), (1, 0, 4)])]:
        matches_df = find_phrases(index, items_df, slop=slop).select(
            "doc_id", "start", "end"
        )
        assert sorted(matches_df.collect()) == expected_spans


@pytest.mark.parametrize(
    "window, slop, block_bytes", [(13, 0, 10**6), (4, 0, 400), (4, 2, 10**6)]
)
def test_contamination_report_matches_brute_force(spark, window, slop, block_bytes):
    rng = random.Random(window + slop)
    items = [(n, generate_text(rng, rng.randrange(2, 20), 9)) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ÄÖ"),
        (23, "w1 " * 30),
        (None, "one"),
        items[0],
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(60), 9)}-{rng.choice(items[:12])[1].upper()}"
        f" {generate_text(rng, 5, 9)}"
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "w1 " * 200,
        f"{generate_text(rng, 20_000)} {items[3][1]}",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (None, texts[4]),
    ]
    index = build_index(frame(spark, rows), segment_bytes=1000)
    report_df = measure_contamination(
        index,
        frame(spark, items, ITEM_SCHEMA),
        window=window,
        slop=slop,
        block_bytes=block_bytes,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in report_df.collect()
    ]
    assert Counter(actual) == Counter(
        (n, *compute_expected_contamination(text, items, window, slop))
        for n, text in rows
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark, as_if_large):
    rows = [
        (1, "secret " + "pad " * 19),
        (2, "secret " + "pad " * 20),
        (3, None),
        (None, "secret"),
    ]
    clean_rows = drop_contaminated(
        frame(spark, rows), frame(spark, [(1, "Secret")], ITEM_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 3]
    assert_extra_columns_preserved(clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            frame(spark, []), frame(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            frame(spark, [(1, "a")]), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
