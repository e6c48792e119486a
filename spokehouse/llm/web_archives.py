"""Web archives as seekable Zstandard bundles of WARC records, with an index for random access.

An archive is a directory. Tasks stream their pages into files under ``bundles``, and Spark commits
an ``index`` that maps each record id to its bundle, frame and offset in that frame. Only bundles
referenced by the index belong to the archive, so orphaned files from failed or retried tasks are
never read. The directory may be on any file system that both Spark and pyarrow can access.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse import settings
from spokehouse.llm.columns import fingerprint, utf8
from spokehouse.llm.joins import join_aggregate
from spokehouse.llm.seekable import SeekableReader, SeekableWriter
from spokehouse.llm.warc_records import WarcRecord, parse, parse_all, serialize
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.files import Folder
from spokehouse.sources.scratch import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int32(),
        "length": pa.int32(),
    }
)
_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            columns = batch.slice(start, _BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches. Assumes only a row's last value can be large."""
    buffer, buffer_bytes = [], 0
    for row in chain(rows, [None]):
        if buffer and (row is None or buffer_bytes > _BATCH_BYTES):
            yield pa.record_batch(
                [list(column) for column in zip(*buffer)], schema=schema
            )
            buffer, buffer_bytes = [], 0
        if row:
            buffer.append(row)
            buffer_bytes += 1024 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _open_bundle(bundle_dir: str, bundle_name: str) -> BinaryIO:
    fs, path = _resolve_file_system(bundle_dir)
    return fs.open_input_file(f"{path}/{bundle_name}")


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference a record written by another task."""
    md5_hex = md5(concat_ws(" ", page_id, digest))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's WARC record fields. Only digests are shuffled to deduplicate payloads."""
    payloads = pages.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    size = octet_length("payload").cast("long")
    page_id = col("page_id")
    content_hash = fingerprint(col("payload"))
    responses = materialize(
        payloads.where(size >= min_revisit_bytes)
        .groupBy(content_hash.alias("content"))
        .agg(F.max(page_id).alias("response_id"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    response_id = col("response_id")
    digest = col("payload_digest")
    is_revisit = response_id.isNotNull() & ~response_id.eqNullSafe(page_id)
    return (
        Lookup(responses, ["content"])
        .join(payloads, on=[content_hash])
        .withColumn("payload_digest", sha1("payload"))
        .select(
            _record_id(page_id, digest).alias("record_id"),
            page_id,
            "url",
            when(is_revisit, _record_id(response_id, digest)).alias("refers_to_record"),
            size.alias("payload_bytes"),
            digest,
            when(~is_revisit, col("payload")).alias("payload"),
        )
    )


class WebArchive:
    """Reads and writes the web archive in the directory ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = Folder(spark, location).uri()

    def write(
        self,
        pages: DataFrame,
        *,
        captured: datetime = settings.DEFAULT_RUN_TIME,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 256 << 20,
    ) -> None:
        """Create the archive with one record for each row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest id becomes a response record and the others become revisit records referencing it.
        Null html is written as an empty payload, and a null id sorts lowest. Rows with the same id
        and html share a record id. ``captured`` is the record date; naive values are read as UTC.
        """
        bundle_dir = f"{self._location}/bundles"
        date = f"{captured.astimezone(UTC) if captured.tzinfo else captured:%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(records: Iterator[WarcRecord]) -> Iterator[tuple]:
            fs, path = _resolve_file_system(bundle_dir)
            for first_record in records:
                bundle_name = f"{uuid4().hex}.warc.zst"
                fs.create_dir(path)
                with fs.open_output_stream(
                    f"{path}/{bundle_name}", compression=None
                ) as sink:
                    writer = SeekableWriter(sink, frame_bytes)
                    for record in chain([first_record], records):
                        data = serialize(record, date)
                        position = bundle_name, *writer.add(data), len(data)
                        yield record.record_id, record.page_id, record.refers_to_record, *position
                        if writer.written >= bundle_bytes:
                            break
                    writer.finish()

        index = _plan_records(pages, min_revisit_bytes).mapInArrow(
            lambda batches: _iter_record_batches(
                write_bundles(map(WarcRecord._make, _rows(batches))), _INDEX_SCHEMA
            ),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index.write.parquet(f"{self._location}/index")

    def index(self) -> DataFrame:
        """Read the index: each record's ids, ``bundle``, ``frame``, ``offset`` and ``length``."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self._location}/index"
        )

    def records(self, *, with_payloads: bool = True) -> DataFrame:
        """Parse all records from the bundles, verifying each payload against its digest."""
        bundle_dir = f"{self._location}/bundles"

        def scan_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
            for (bundle_name,) in _rows(batches):
                with _open_bundle(bundle_dir, bundle_name) as source:
                    frames = SeekableReader(source).frames()
                    for record in chain.from_iterable(map(parse_all, frames)):
                        yield record if with_payloads else record._replace(payload=None)

        bundles = self.index().select("bundle").distinct()
        return bundles.repartition(
            settings.get_shuffle_partitions(self._spark)
        ).mapInArrow(
            lambda batches: _iter_record_batches(scan_bundles(batches), _RECORD_SCHEMA),
            from_arrow_schema(_RECORD_SCHEMA),
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch records by ``record_id``, reading only the frames that contain them, once each."""
        bundle_dir = f"{self._location}/bundles"

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
            for bundle_name, bundle_entries in groupby(
                _rows(batches), lambda entry: entry[0]
            ):
                with _open_bundle(bundle_dir, bundle_name) as source:
                    reader = SeekableReader(source)
                    for frame_num, frame_entries in groupby(
                        bundle_entries, lambda entry: entry[1]
                    ):
                        frame = reader.frame(frame_num)
                        yield from (
                            parse(frame, offset)[0] for _, _, offset in frame_entries
                        )

        return (
            self.index()
            .join(record_ids.select("record_id"), "record_id", "left_semi")
            .select("bundle", "frame", "offset")
            .repartition(settings.get_shuffle_partitions(self._spark), "bundle")
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                lambda batches: _iter_record_batches(
                    read_records(batches), _RECORD_SCHEMA
                ),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )

    def catalogue(self) -> DataFrame:
        """Read each page's metadata from the bundles, resolving revisits to their responses.

        The columns are ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``
        (SHA-1 in hex), ``record_type``, ``refers_to`` (the response's page id), ``record_id``,
        ``url``.
        """
        records = materialize(self.records(with_payloads=False).drop("payload"))
        is_revisit = col("refers_to_record").isNotNull()
        responses = records.where(~is_revisit)
        targets = responses.select(
            col("record_id").alias("refers_to_record"),
            col("page_id").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        ).distinct()
        revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
        resolved = join_aggregate(revisits, targets, "refers_to_record", "left")
        record_type = (
            when(is_revisit, "revisit").otherwise("response").alias("record_type")
        )
        return responses.unionByName(resolved, allowMissingColumns=True).select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            record_type,
            "refers_to",
            "record_id",
            "url",
        )

    def pages(self) -> DataFrame:
        """Read back each page's ``page_id``, ``url`` and ``html``. Null html is returned empty."""
        revisited_ids = (
            self.index().select(col("refers_to_record").alias("record_id")).distinct()
        )
        originals = self.fetch(revisited_ids).select("record_id", "payload").distinct()
        resolved = Lookup(materialize(originals), ["record_id"]).join(
            self.records(),
            on=[col("refers_to_record")],
            prefix="original_",
            skew_from=self.index(),
        )
        html = coalesce("payload", "original_payload").cast("string")
        return resolved.select("page_id", "url", html.alias("html"))
