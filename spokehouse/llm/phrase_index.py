"""Positional inverted index and phrase search over a corpus.

The index is partitioned by document, as in a search engine. Each row is a segment holding the
postings for a few megabytes of text. Neither indexing nor searching requires a shuffle, and the
segment size bounds every posting list, even for very frequent terms.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, xxhash64

from spokehouse.llm import arrays
from spokehouse.llm.columns import identity_columns, utf8
from spokehouse.llm.prefix_sums import HashOrderedPrefixSum
from spokehouse.operators.frames import union_all
from spokehouse.sources.scratch import materialize, new_scratch_location

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
SEGMENT_BYTES = 2 << 20
QUERY_BLOCK_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 1 << 20
_BYTES_PER_ITEM = 32

_INDEX_SCHEMA = (
    "documents array<struct<doc_id: long, text_hash: int, n_words: long>>,"
    " terms array<binary>, postings array<array<int>>"
)
# Rows are large, so the writer must check its buffer size after every row. The v2 writer
# delta-encodes the ascending positions.
_INDEX_FILE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = arrays.split_words(*arrays.flatten_texts(batch["text"]), SEPARATORS)
    packed_postings = np.sort(
        (words.ids.astype(np.int64) << 32) | np.arange(len(words.ids))
    )
    term_offsets = arrays.counts_to_offsets(
        np.bincount(words.ids, minlength=len(words.terms))
    )
    columns = {
        "documents": pa.StructArray.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(np.diff(words.bounds))],
            ["doc_id", "text_hash", "n_words"],
        ),
        "terms": words.terms.cast(pa.binary()),
        "postings": arrays.list_array(term_offsets, packed_postings.astype(np.int32)),
    }
    return pa.record_batch(
        {
            name: arrays.list_array([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def build_index(
    documents: DataFrame,
    location: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Index the ``text`` column into a new Parquet directory, in scratch storage by default.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. Null text has
    no words. Each index row holds a segment's ``documents`` in order, their ``terms``, and the
    ``postings`` for each term: its ascending word positions within the segment.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment, arrays.split_batches(batches, "text", segment_bytes))

    spark = documents.sparkSession
    location = location or new_scratch_location(spark)
    segments = documents.select(*identity_columns(), "text").mapInArrow(
        build_segments, _INDEX_SCHEMA
    )
    segments.write.options(**_INDEX_FILE_OPTIONS).parquet(location)
    return spark.read.schema(_INDEX_SCHEMA).parquet(location)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``n_words`` for each indexed row."""
    return index.select(inline("documents"))


class _Phrases(NamedTuple):
    """Distinct query phrases (word n-grams) of the same length."""

    terms: np.ndarray  # one row of term IDs per phrase
    probes: np.ndarray  # each phrase's rarest term, by frequency in the query items
    items: np.ndarray  # indices of the items containing each phrase, grouped by phrase
    item_bounds: np.ndarray


def _iter_phrases(words: arrays.Words, window: int) -> Iterator[_Phrases]:
    word_counts = np.diff(words.bounds)
    phrase_lengths = np.minimum(word_counts, window)
    term_frequencies = np.bincount(words.ids).astype(np.int32)
    for length in np.unique(phrase_lengths[phrase_lengths > 0]):
        item_indices = np.flatnonzero(phrase_lengths == length)
        window_counts = word_counts[item_indices] - length + 1
        starts = arrays.ranges(words.bounds[item_indices], window_counts)
        terms = np.lib.stride_tricks.sliding_window_view(words.ids, length)[starts]
        sort_order = np.lexsort(terms.T)
        group_starts = np.flatnonzero(
            arrays.differs_from_previous(*terms[sort_order].T)
        )
        terms = terms[sort_order[group_starts]]
        probes = terms[np.arange(len(terms)), term_frequencies[terms].argmin(axis=1)]
        phrase_items = np.repeat(item_indices, window_counts)[sort_order]
        yield _Phrases(
            terms, probes, phrase_items, np.append(group_starts, len(sort_order))
        )


class _Postings:
    """Posting lists for one segment, indexed by query term ID."""

    def __init__(self, terms: pa.Array, postings: pa.Array, query_terms: pa.Array):
        term_indices = pc.index_in(query_terms, value_set=terms.cast(query_terms.type))
        posting_lists = postings.take(term_indices)
        self.counts = pc.list_value_length(posting_lists).fill_null(0).to_numpy()
        self._starts = arrays.counts_to_offsets(self.counts)
        self._positions = posting_lists.flatten().to_numpy().astype(np.int64)
        # Pack all lists into one sorted array. Sentinels at both ends handle lookup misses.
        entries = (arrays.counts_to_group_ids(self.counts) << 36) + self._positions
        self._entries = np.concatenate(([-(1 << 62)], entries, [1 << 62]))

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists for ``terms``."""
        return self._positions[arrays.ranges(self._starts[terms], self.counts[terms])]

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or 2**32 if none."""
        base = terms.astype(np.int64) << 36
        next_entries = self._entries[np.searchsorted(self._entries, base + positions)]
        return np.minimum(next_entries - base, 1 << 32)

    def last_until(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one, or -2**32 if none."""
        base = terms.astype(np.int64) << 36
        prev_entries = self._entries[
            np.searchsorted(self._entries, base + positions, "right") - 1
        ]
        return np.maximum(prev_entries - base, -(1 << 32))


def _find_occurrences(
    postings: _Postings, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index in ``terms``, start and end of every phrase occurrence.

    Candidate starts are the rarest term's positions minus its offset in the phrase. The other
    posting lists are intersected in order of frequency, so few candidates reach the long lists.
    """
    length = terms.shape[1]
    by_frequency = np.argsort(postings.counts[terms], axis=1)
    rarest_terms = terms[np.arange(len(terms)), by_frequency[:, 0]]
    phrase = arrays.counts_to_group_ids(postings.counts[rarest_terms])
    start = postings.positions(rarest_terms) - by_frequency[phrase, 0]
    for rank in range(1, length):
        offset = by_frequency[phrase, rank]
        expected = start + offset
        within_slop = (
            postings.first_from(terms[phrase, offset], expected - slop)
            <= expected + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]
    if slop == 0:
        return phrase, start, start + length

    # Scan forward from the rarest term to the last, backward to the first, then forward again.
    # This gives a minimal span with the terms in order, regardless of which term is the rarest.
    anchor = by_frequency[phrase, 0]
    pos = start + anchor
    for offset in range(1, length):
        pos = np.where(
            offset > anchor, postings.first_from(terms[phrase, offset], pos + 1), pos
        )
    is_complete = pos < 1 << 32
    for offset in reversed(range(length - 1)):
        pos = postings.last_until(terms[phrase, offset], pos - 1)
    start = pos
    for offset in range(1, length):
        pos = postings.first_from(terms[phrase, offset], pos + 1)
    is_match = is_complete & (start >= 0) & (pos - start < length + slop)
    return phrase[is_match], start[is_match], pos[is_match] + 1


def _item_spans(
    postings: _Postings, doc_offsets: np.ndarray, phrases: _Phrases, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the spans matched by the phrases, keyed by ``item * num_docs + doc``."""
    num_docs = len(doc_offsets) - 1
    candidates = np.flatnonzero(postings.counts[phrases.probes])
    min_counts = postings.counts[phrases.terms[candidates]].min(axis=1)
    candidates = candidates[min_counts > 0]
    min_counts = min_counts[min_counts > 0]
    for batch_slice in arrays.slice_by_weight(min_counts, _CANDIDATE_BATCH_SIZE):
        matched, start, end = _find_occurrences(
            postings, phrases.terms[candidates[batch_slice]], slop
        )
        doc = np.searchsorted(doc_offsets, start, "right") - 1
        within_doc = end <= doc_offsets[doc + 1]
        keys = candidates[batch_slice][matched] * num_docs + doc
        keys, start, end = arrays.merge_spans(
            keys[within_doc], start[within_doc], end[within_doc]
        )
        phrase, doc = np.divmod(keys, num_docs)
        item_counts = phrases.item_bounds[phrase + 1] - phrases.item_bounds[phrase]
        item = phrases.items[arrays.ranges(phrases.item_bounds[phrase], item_counts)]
        span = arrays.counts_to_group_ids(item_counts)
        yield arrays.merge_spans(item * num_docs + doc[span], start[span], end[span])


def _search(
    segments: Iterator[pa.RecordBatch], items: pa.Table, window: int, slop: int
) -> Iterator[pa.RecordBatch]:
    words = arrays.split_words(*arrays.flatten_texts(items["text"]), SEPARATORS)
    all_phrases = list(_iter_phrases(words, window))
    item_ids = items["item_id"].combine_chunks()
    for batch in segments:
        for row in zip(batch["documents"], batch["terms"], batch["postings"]):
            documents, terms, posting_lists = (column.values for column in row)
            postings = _Postings(terms, posting_lists, words.terms)
            offsets = arrays.counts_to_offsets(documents.field("n_words").to_numpy())
            spans = [
                s
                for phrases in all_phrases
                for s in _item_spans(postings, offsets, phrases, slop)
            ]
            if not spans:
                continue
            keys, start, end = arrays.merge_spans(*map(np.concatenate, zip(*spans)))
            item, doc = np.divmod(keys, len(documents))
            yield pa.record_batch(
                {
                    "doc_id": documents.field("doc_id").take(doc),
                    "text_hash": documents.field("text_hash").take(doc),
                    "item_id": item_ids.take(item),
                    "start": start - offsets[doc],
                    "end": end - offsets[doc],
                }
            )


def _iter_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items as Arrow tables, each exceeding ``block_bytes`` by at most one item."""
    item_bytes = octet_length(utf8("text")) + _BYTES_PER_ITEM
    weighted_df = items.select("item_id", "text").withColumns(
        {"group": lit(0), "key": xxhash64("item_id", "text"), "weight": item_bytes}
    )
    total_bytes = weighted_df.agg(F.sum("weight")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield weighted_df.select("item_id", "text").toArrow()
        return
    offsets_df = materialize(
        HashOrderedPrefixSum(weighted_df).with_offsets(weighted_df)
    )
    for start in range(0, total_bytes, block_bytes):
        block = offsets_df.filter(col("offset").between(start, start + block_bytes - 1))
        yield block.select("item_id", "text").toArrow()


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words of an item in the indexed documents.

    ``items`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` is treated
    as a single phrase, and an item with no words matches nothing. ``slop`` allows up to that many
    extra words within a phrase, whose own words must stay in order. In that case only minimal
    spans, which contain no shorter match, count as occurrences.

    Returns ``doc_id``, ``text_hash``, ``item_id`` and the word positions ``start`` and ``end``
    (exclusive) of each maximal span covered by an item's occurrences. Items are broadcast in blocks
    of about ``block_bytes``, based on their measured size, and the index is scanned once per block.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and the slop cannot be negative"
        )
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, text_hash int, item_id {id_type}, start long, end long"

    def search_block(block: pa.Table) -> DataFrame:
        broadcast = index.sparkSession.sparkContext.broadcast(block)
        matches = index.mapInArrow(
            lambda batches: _search(batches, broadcast.value, window, slop), schema
        )
        try:
            return materialize(matches)
        finally:
            broadcast.destroy()

    return union_all(map(search_block, _iter_query_blocks(items, block_bytes)))
