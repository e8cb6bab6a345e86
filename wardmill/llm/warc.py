"""Web archives: write pages as WARC files with a capture index, and look up records by URL or domain.

An archive is a folder with the ``.warc.gz`` files under ``records`` and the index under ``index``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.llm import capture_index
from wardmill.llm.shared_files import AtomicFileWriter, open_random_access
from wardmill.llm.texts import map_batches, iter_rows
from wardmill.llm.warc_format import (
    RECORD_SCHEMA,
    Record,
    decode_record,
    encode_warcinfo,
    encode_record,
)
from wardmill.operators.joins import lookup_join
from wardmill.operators.sizing import shuffle_partitions, repartition_small_scan
from wardmill.sources.storage import exists, qualify_uri
from wardmill.sources.workspace import materialize, work_scope

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 28

_CAPTURE_SCHEMA = "filename string, url string, record_type string, digest string, offset long, length long"

# Nearby records are coalesced into a single read, subject to these limits on read size and gap size.
_READ_BYTES = 1 << 20
_MAX_READ_GAP_BYTES = 1 << 16


@dataclass(frozen=True)
class Archive:
    """Reader for an existing archive. Methods return one row per record, with the ``warc_format.Record`` fields."""

    folder: str

    def fetch(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Fetch the records that match any of ``urls`` on ``capture_index.url_key``, returning each record once."""
        return self._records(urls.select(capture_index.url_prefix(url_col)))

    def fetch_domains(
        self, domains: DataFrame, domain_col: str = "domain"
    ) -> DataFrame:
        """Fetch the records for each distinct domain, including its subdomains."""
        return self._records(
            domains.select(F.explode(capture_index.domain_prefixes(domain_col)))
        )

    def with_payloads(self, records: DataFrame) -> DataFrame:
        """Fill in the payload of each fetched revisit record from the response it refers to."""
        records = materialize(records)
        revisits = records.filter(F.col("record_type") == "revisit").drop("payload")
        originals = self.fetch(revisits, "refers_to_url").filter(
            F.col("record_type") == "response"
        )
        payloads = originals.select("payload_digest", "payload").dropDuplicates(
            ["payload_digest"]
        )
        resolved_revisits = lookup_join(revisits, payloads, ["payload_digest"], "left")
        return records.filter(F.col("record_type") == "response").unionByName(
            resolved_revisits
        )

    def _records(self, prefixes: DataFrame) -> DataFrame:
        spark = prefixes.sparkSession
        captures = capture_index.find_captures(prefixes, f"{self.folder}/index")
        partitioned = captures.repartition(
            shuffle_partitions(spark), "filename", F.expr(f"offset div {_READ_BYTES}")
        )
        read = partial(
            _read_records, folder=qualify_uri(spark, f"{self.folder}/records")
        )
        return map_batches(
            partitioned.sortWithinPartitions("filename", "offset"), RECORD_SCHEMA, read
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    block_lines: int = capture_index.BLOCK_LINES,
) -> Archive:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` into a new or empty folder.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the highest id is written as a response and the rest as revisit records. Rows
    tied for that id are all responses, and null ids sort lowest. Null ids and URLs round-trip as null. Other
    columns are ignored. All records are timestamped with ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    capture_time = (captured_at or datetime.now()).astimezone(UTC)
    write = partial(
        _write_files,
        folder=qualify_uri(spark, f"{folder}/records"),
        date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    with work_scope(spark):
        captures = materialize(
            map_batches(
                _build_records(pages, min_revisit_bytes), _CAPTURE_SCHEMA, write
            )
        )
        timestamped_captures = captures.withColumn(
            "timestamp", F.lit(f"{capture_time:%Y%m%d%H%M%S}")
        )
        capture_index.write_index(timestamped_captures, f"{folder}/index", block_lines)
    return Archive(folder)


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    def hash_payloads(df: DataFrame) -> DataFrame:
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        return df.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            F.length(payload).cast("long").alias("payload_bytes"),
            F.sha1(payload).alias("payload_digest"),
        )

    # Find duplicates by digest to avoid shuffling the payloads.
    by_digest = (
        hash_payloads(pages)
        .filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
    )
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_pages"),
    )
    joined = lookup_join(
        hash_payloads(repartition_small_scan(pages)),
        originals.filter("n_pages > 1"),
        ["payload_digest"],
        "left",
    )
    is_revisit = F.col("original.page_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    fields = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "payload": F.when(~is_revisit, F.col("payload")),
        "refers_to": F.when(is_revisit, F.col("original.page_id")),
        "refers_to_url": F.when(is_revisit, F.col("original.url")),
    }
    return joined.withColumns(fields).select(*Record._fields)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    records = map(Record._make, iter_rows(batches))
    for first_record in records:
        writer, captures = AtomicFileWriter(folder), []
        writer.append(
            encode_warcinfo(date, f"{first_record.page_id} {first_record.url}")
        )
        for record in chain([first_record], records):
            offset_and_length = writer.append(encode_record(record, date))
            captures.append(
                (
                    record.url,
                    record.record_type,
                    record.payload_digest,
                    *offset_and_length,
                )
            )
            if writer.size >= file_bytes:
                break
        yield [writer.finish("warc.gz")] * len(captures), *zip(*captures)


def _read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Iterable]:
    for filename, captures in groupby(iter_rows(batches), key=itemgetter(0)):
        with open_random_access(folder, filename) as file:
            for ranges in _group_byte_ranges(
                (offset, offset + length) for _, offset, length in captures
            ):
                base_offset = ranges[0][0]
                content = file.read_at(ranges[-1][1] - base_offset, base_offset)
                yield zip(
                    *(
                        decode_record(content[start - base_offset : end - base_offset])
                        for start, end in ranges
                    )
                )


def _group_byte_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > _MAX_READ_GAP_BYTES
            or end - group[0][0] > _READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group
