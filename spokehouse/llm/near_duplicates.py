"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering.

A single signature tree over the whole corpus would saturate its bitmaps and not fit in one task.
Spark therefore first selects candidates: documents that share one of their rarer blocking keys (see
:func:`~spokehouse.llm.shingles.part_keys`). Candidates are partitioned into tiles of bounded size,
and matches are found by traversing the signature trees of one tile, or of two that share a key.

All functions identify documents by ``doc_id``. Rows with a null id or no words never match. Rows
with the same id are treated as one document, which matches if any of its texts does.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    every,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from spokehouse import settings
from spokehouse.llm import arrays
from spokehouse.llm.columns import WORD, fingerprint, pack_rows, unpack_rows, utf8
from spokehouse.llm.components import connected_components
from spokehouse.llm.joins import join_aggregate
from spokehouse.llm.repeated_rows import DuplicateRows
from spokehouse.llm.shared_keys import classify_key_occurrences, keep_duplicate_keys
from spokehouse.llm.shingles import ShingleSets, part_keys, shingle_sets
from spokehouse.llm.signature_tree import TreeJoin
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize, materialize_and_clean_up

# Approximate maximum shingles per tile. Tiles shrink if needed to give every task work.
TILE_SHINGLES = 500_000
_SMALLEST_TILE_SHARE = 25
# Per-document overhead added to its shingle count, which also bounds the rows per tile.
_DOCUMENT_WEIGHT = 100


def shingle_count(text: Column | str, words_per_shingle: int = 5) -> Column:
    """Count the distinct shingles in a text, returning 0 if it is null or has no words."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches([pa.record_batch({"text": texts})], "text")
        sizes = [
            shingle_sets(batch["text"], words_per_shingle).sizes() for batch in batches
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))

    return count(text)


def _tile_join(
    tile: pa.Table, ngram_size: int, threshold: Fraction
) -> tuple[ShingleSets, TreeJoin]:
    sets = shingle_sets(tile["text"], ngram_size)
    on_right = tile["on_right"].to_numpy()
    return sets, TreeJoin(
        sets, np.flatnonzero(~on_right), np.flatnonzero(on_right), threshold
    )


class JaccardJoin:
    """Self-join of documents whose shingle sets have Jaccard similarity of at least ``threshold``.

    Exact duplicates are compared only once: ``copies`` maps each duplicate's ``doc_id`` to its
    canonical ``original_id``, the smallest id with the same text.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        words_per_shingle: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if not 0 < threshold <= 1 or words_per_shingle < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )
        self._words = words_per_shingle
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        valid_docs = documents.select(col("doc_id").cast("long"), "text").filter(
            col("doc_id").isNotNull() & col("text").rlike(WORD)
        )
        exact_duplicates = _find_exact_duplicates(valid_docs)
        duplicate_rows = DuplicateRows(exact_duplicates)
        self._texts = duplicate_rows.once_each(valid_docs)
        copies = exact_duplicates.filter(col("doc_id") > col("original_id"))
        self.copies = copies.select("doc_id", "original_id")
        canonical_docs = Lookup(
            copies.select("doc_id", "text_hash"), ["doc_id", "text_hash"]
        ).join(valid_docs, "left_anti", on=[col("doc_id"), F.hash("text")])
        self._members = self._rare_shared_keys(duplicate_rows.once_each(canonical_docs))

        # A key's anchor is its smallest doc_id; a family groups the documents with the same anchor.
        self._families = materialize(
            self._members.groupBy("doc_id").agg(
                (F.max("size") + _DOCUMENT_WEIGHT).alias("weight"),
                F.min("anchor").alias("family"),
                F.max("anchor").alias("second_family"),
            )
        )
        total_weight = self._families.agg(F.sum("weight")).first()[0] or 0
        weight_per_task = total_weight // settings.get_shuffle_partitions(
            documents.sparkSession
        )
        min_tile_weight = max(tile_shingles // _SMALLEST_TILE_SHARE, 1)
        self._tile_weight = max(min(weight_per_task, tile_shingles), min_tile_weight)

    def pairs(self) -> DataFrame:
        """Return all matches between distinct texts: ``doc_id`` < ``other_id`` and ``similarity``.

        Each id pair appears once, with the highest similarity among its rows. A cluster of n near
        duplicates has up to n² pairs; :meth:`components` avoids enumerating them.
        """
        ngram_size = self._words
        threshold = self._threshold

        def find_pairs(tile: pa.Table) -> pa.Table:
            sets, join = _tile_join(tile, ngram_size, threshold)
            left_idx, right_idx, overlap = np.fromiter(
                join.pairs(), np.dtype((np.int64, 3))
            ).T
            ids = tile["doc_id"].to_numpy()
            sizes = sets.sizes()
            matches = pa.table(
                {
                    "doc_id": np.minimum(ids[left_idx], ids[right_idx]),
                    "other_id": np.maximum(ids[left_idx], ids[right_idx]),
                    "similarity": overlap
                    / (sizes[left_idx] + sizes[right_idx] - overlap),
                }
            )
            grouped = matches.group_by(["doc_id", "other_id"], use_threads=False)
            return grouped.aggregate([("similarity", "max")]).rename_columns(
                matches.column_names
            )

        tiled = self._members.join(self._homes(self._families), "doc_id")
        tiled = materialize(
            tiled.select("key", "doc_id", "home", col("doc_id").alias("label"))
        )
        left = col("left_home")
        right = col("right_home")
        assignments = _facing_seats(tiled, tiled).filter(
            (left < right) | ((left == right) & ~col("on_right"))
        )
        schema = "doc_id long, other_id long, similarity double"
        similar_pairs = self._tiles(assignments).applyInArrow(find_pairs, schema)
        return similar_pairs.filter(col("doc_id") < col("other_id"))

    def link_counts(self) -> DataFrame:
        """Return the ``doc_id`` and match count (``n_links``) of each document with a match.

        Exact duplicates are counted individually without being expanded into pairs, so the cost is
        that of :meth:`pairs`. An id with several texts gets the maximum count of their originals.
        """
        copies = self.copies.distinct()
        copy_counts = materialize(
            copies.groupBy("original_id").agg(F.count("*").alias("n_links"))
        )
        directed_edges = self.pairs().selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, original_id)"
        )
        match_counts = directed_edges.join(copy_counts, "original_id", "left").select(
            col("doc_id").alias("original_id"),
            (zeroifnull("n_links") + 1).alias("n_links"),
        )
        grouped = match_counts.unionByName(copy_counts).groupBy("original_id")
        canonical_counts = materialize(grouped.agg(F.sum("n_links").alias("n_links")))
        return (
            copies.join(canonical_counts, "original_id")
            .select("doc_id", "n_links")
            .union(canonical_counts)
            .groupBy("doc_id")
            .agg(F.max("n_links").alias("n_links"))
        )

    def components(self) -> DataFrame:
        """Return the ``doc_id`` and ``component_id`` of each document connected to a smaller id.

        The first pass self-joins each tile. Documents are assigned to up to two tiles, so this
        connects even a very large cluster of near duplicates in linear work. The second pass
        handles keys whose documents still span several components: for each such key, the documents
        outside its largest component are joined with all the others.
        """
        families = self._families
        tiles = materialize(self._homes(families))
        secondary_tiles = self._homes(families, family="second_family")
        assignments = tiles.unionByName(secondary_tiles).distinct()
        initial_components = connected_components(
            self._spanning_links(
                assignments.select(
                    "doc_id",
                    col("doc_id").alias("label"),
                    col("home").alias("left_home"),
                    col("home").alias("right_home"),
                    lit(False).alias("on_right"),
                )
            )
        )

        labels = tiles.join(
            initial_components, col("doc_id") == col("node"), "left"
        ).select("doc_id", "home", coalesce("parent", "doc_id").alias("label"))
        members = self._members.select("key", "doc_id").join(labels, "doc_id")
        pending = materialize(_find_unresolved_members(members))
        if not pending.isEmpty():
            pruned = Lookup(materialize(self._too_individual(pending)), ["doc_id"])
            pending = materialize(
                _find_unresolved_members(
                    pruned.join(pending.drop("is_stray"), "left_anti")
                )
            )
        edges = initial_components.union(self.copies)
        if not pending.isEmpty():
            probes = pending.filter("is_stray").drop("home")
            probe_tiles = self._homes(families.join(probes, "doc_id", "left_semi"))
            assignments = _facing_seats(
                materialize(probes.join(probe_tiles, "doc_id")), pending
            )
            edges = edges.union(self._spanning_links(assignments))
        return connected_components(edges).toDF("doc_id", "component_id")

    def _rare_shared_keys(self, texts: DataFrame) -> DataFrame:
        """Return ``key``, ``doc_id``, ``size`` and ``anchor``; matching documents share a key."""
        ngram_size = self._words
        threshold = self._threshold

        def generate_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, "text"):
                sets = shingle_sets(batch["text"], ngram_size)
                parts = part_keys(sets, threshold)
                yield pa.record_batch(
                    {
                        "key": parts.key,
                        "doc_id": batch["doc_id"].take(parts.owner),
                        "size": sets.sizes()[parts.owner].astype(np.int32),
                        "spare": parts.spare.astype(np.int32),
                        "standing": classify_key_occurrences(parts.key),
                    }
                )

        schema = "key long, doc_id long, size int, spare int, standing byte"
        shared = materialize(
            keep_duplicate_keys(texts.mapInArrow(generate_keys, schema), col("doc_id"))
        )
        key_counts = shared.groupBy("key").agg(F.count("*").alias("holders"))
        window = Window.partitionBy("doc_id", col("key").bitwiseAND(1), "spare")
        frequency_rank = dense_rank().over(window.orderBy(desc("holders"), "key"))
        rare_keys = materialize(
            join_aggregate(shared, key_counts, "key")
            .withColumn("place", frequency_rank)
            .filter(col("place") > col("spare"))
            .select("key", "doc_id", "size")
        )
        anchors = (
            rare_keys.groupBy("key")
            .agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last"))
            .filter(col("anchor") < col("last"))
        )
        return materialize(join_aggregate(rare_keys, anchors.drop("last"), "key"))

    def _too_individual(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with too many unshared shingles to match any other candidate.

        Part keys are too coarse to distinguish short texts that share a lot of boilerplate. Pruning
        by shingle counts avoids comparing large groups of such texts tile by tile.
        """
        ngram_size = self._words
        threshold = self._threshold

        def emit_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, "text"):
                sets = shingle_sets(batch["text"], ngram_size)
                tokens, idx, counts = np.unique(
                    sets.tokens, return_index=True, return_counts=True
                )
                # Add a unique sentinel token per text so that every text gets a count.
                rows = np.arange(len(batch))
                source_rows = pa.array(
                    np.append(arrays.counts_to_group_ids(sets.sizes())[idx], rows),
                    mask=np.append(counts > 1, rows < 0),
                )
                yield pa.record_batch(
                    {
                        "token": np.append(
                            tokens.view(np.int64), batch["mark"].to_numpy()
                        ),
                        "mark": batch["mark"].take(source_rows).fill_null(0),
                        "doc_id": batch["doc_id"].take(source_rows),
                        "size": pa.array(sets.sizes()).take(source_rows),
                    }
                )

        candidates = Lookup(
            materialize(documents.select("doc_id").distinct()), ["doc_id"]
        )
        doc_columns = ("mark", "doc_id", "size")
        size = F.max("size")
        max_overlap = size - (F.count("*") - 1)
        is_below_threshold = (
            max_overlap * threshold.denominator < size * threshold.numerator
        )
        return (
            candidates.join(self._texts, "left_semi")
            .withColumn("mark", xxhash64("doc_id", "text"))
            .mapInArrow(emit_tokens, "token long, mark long, doc_id long, size long")
            .groupBy("token")
            .agg(
                F.min("mark").alias("least"),
                *(F.max(name).alias(name) for name in doc_columns),
            )
            .filter((col("least") == col("mark")) & col("doc_id").isNotNull())
            .groupBy("doc_id", "mark")
            .agg(is_below_threshold.alias("falls_short"))
            .groupBy("doc_id")
            .agg(every("falls_short").alias("falls_short"))
            .filter("falls_short")
            .select("doc_id")
        )

    def _homes(self, documents: DataFrame, family: str = "family") -> DataFrame:
        """Assign each ``doc_id`` a tile id (``home``) by family, salting oversized families."""
        bucket_counts = documents.groupBy(family).agg(
            ceil(F.sum("weight") / self._tile_weight).alias("parts")
        )
        salt = pmod(xxhash64(lit(family), "doc_id"), col("parts"))
        tile_id = xxhash64(family, salt).alias("home")
        return join_aggregate(documents, bucket_counts, family).select(
            "doc_id", tile_id
        )

    def _tiles(self, assignments: DataFrame) -> GroupedData:
        assigned_texts = Lookup(materialize(assignments), ["doc_id"]).join(
            self._texts, "inner"
        )
        num_partitions = settings.get_shuffle_partitions(assignments.sparkSession)
        tile_columns = "left_home", "right_home"
        return assigned_texts.repartition(num_partitions, *tile_columns).groupBy(
            *tile_columns
        )

    def _spanning_links(self, assignments: DataFrame) -> DataFrame:
        """Return edges between labels that span the connected components within each tile."""
        ngram_size = self._words
        threshold = self._threshold

        def merge_labels(tile: pa.Table) -> pa.Table:
            labels, before = np.unique(tile["label"].to_numpy(), return_inverse=True)
            after = _tile_join(tile, ngram_size, threshold)[1].merge(before)
            changed = after < before
            return pa.table(
                {"node": labels[before[changed]], "parent": labels[after[changed]]}
            )

        return self._tiles(assignments).applyInArrow(
            merge_labels, "node long, parent long"
        )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``original_id`` for all rows with a duplicated text."""
    fingerprints = materialize(
        texts.select(
            "doc_id",
            F.hash("text").alias("text_hash"),
            fingerprint(utf8("text")).alias("print"),
        )
    )
    canonical_ids = (
        fingerprints.groupBy("print")
        .agg(F.min("doc_id").alias("original_id"), F.count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    duplicates = join_aggregate(fingerprints, canonical_ids, "print")
    return materialize(duplicates.select("doc_id", "text_hash", "original_id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the rows whose key spans multiple labels and tiles.

    ``is_stray`` flags rows that do not have their key's most frequent label.
    """
    keys = (
        members.groupBy("key", "label")
        .agg(
            F.count("*").alias("members"),
            F.min("home").alias("low"),
            F.max("home").alias("high"),
        )
        .groupBy("key")
        .agg(
            F.max(struct("members", "label"))["label"].alias("commonest"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        )
    )
    is_minority = (col("label") != col("commonest")).alias("is_stray")
    return join_aggregate(members, keys.filter("is_open"), "key").select(
        *members.columns, is_minority
    )


def _facing_seats(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each document with every tile on the other side of the join that shares a key."""

    def assign_side(
        df: DataFrame, tile_col: str, other: DataFrame, other_col: str
    ) -> DataFrame:
        other_tiles = other.select("key", col("home").alias(other_col)).distinct()
        return (
            df.withColumnRenamed("home", tile_col)
            .join(other_tiles, "key")
            .select("doc_id", "label", "left_home", "right_home")
            .withColumn("on_right", lit(tile_col == "right_home"))
        )

    left_rows = assign_side(left, "left_home", right, "right_home")
    return left_rows.unionByName(
        assign_side(right, "right_home", left, "left_home")
    ).distinct()


def _components(documents: DataFrame, ngram_size: int, threshold: float) -> Lookup:
    def compute() -> DataFrame:
        return JaccardJoin(
            documents, words_per_shingle=ngram_size, threshold=threshold
        ).components()

    return Lookup(materialize_and_clean_up(compute), ["doc_id"])


def with_components(
    documents: DataFrame, *, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``component_id``: the smallest id in each row's cluster, including the row's own id."""
    rows = pack_rows(documents, col("doc_id").cast("long"))
    joined = _components(documents, words_per_shingle, threshold).join(rows)
    return unpack_rows(joined, component_id=coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, *, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster, preserving all columns."""
    rows = pack_rows(documents, col("doc_id"))
    return unpack_rows(
        _components(documents, words_per_shingle, threshold).join(rows, "left_anti")
    )
