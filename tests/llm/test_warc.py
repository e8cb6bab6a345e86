import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardmill.llm import queries, warc
from wardmill.llm.archive_sql import ARCHIVED_PAGE_RECORDS_SQL
from wardmill.llm.capture_index import url_key
from wardmill.llm.warc_format import Record, decode_record, encode_record

SCHEMA = "page_id long, url string, html string"
LARGE_PAYLOAD = "é" * 500

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *(
        (n, f"https://site{n % 7}.example.org/{n}", f"<p>page {n}</p>")
        for n in range(60)
    ),
    *((100 + n, "http://hot.example.com/", LARGE_PAYLOAD) for n in range(40)),
    (200, "http://example.com/small", "x" * 999),
    (201, "http://example.company/small", "x" * 999),
    (202, None, None),
    (203, "", ""),
    (
        204,
        "http://example.net/a b\r\nWARC-Type: revisit/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (205, "http://example.net/long", "long " * 500_000),
    *[(206, "http://example.net/twice", "y" * 1000)] * 2,
    (None, "about:blank", LARGE_PAYLOAD),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = (
        spark.createDataFrame(PAGES, SCHEMA).coalesce(3).withColumn("payload", F.lit(1))
    )
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with space")
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    return warc.write_archive(
        pages, archive_dir, captured_at=captured_at, file_bytes=5000, block_lines=3
    )


def fetched_ids(records):
    return sorted(row.page_id for row in records.collect())


def test_round_trip_preserves_every_page(spark, archive, as_if_large):
    records = archive.with_payloads(
        archive.fetch(spark.createDataFrame(PAGES, SCHEMA))
    ).collect()
    assert Counter(
        (row.page_id, row.url, bytes(row.payload), row.payload_bytes) for row in records
    ) == Counter(
        (page_id, url, (html or "").encode(), len((html or "").encode()))
        for page_id, url, html in PAGES
    )
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([None, *range(100, 139)], 139)


def test_lookups_by_url_and_domain(spark, archive):
    urls = [
        "HTTP://Site3.example.org/3#top",
        "https://site3.example.org/",
        "http://no.zz/",
        "http://hot.example.com",
    ]
    assert fetched_ids(
        archive.fetch(spark.createDataFrame(urls, "string"), "value")
    ) == [3, *range(100, 140)]
    domains = spark.createDataFrame(["example.com"], "string")
    assert fetched_ids(archive.fetch_domains(domains, "value")) == [
        *range(100, 140),
        200,
    ]


def test_files_use_standard_warc_format(archive):
    records = []
    for path in Path(archive.folder, "records").iterdir():
        content = gzip.decompress(path.read_bytes())
        assert path.name.endswith(".warc.gz") and content.startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            content = rest[int(records[-1]["Content-Length"]) + 4 :]
    responses = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert sum(record["WARC-Type"] != "warcinfo" for record in records) == len(PAGES)
    assert {record["WARC-Date"] for record in records} == {"2024-05-06T00:00:00Z"}
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        assert (
            responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_index_is_sorted_with_sparse_block_indexes(archive):
    index_dir = Path(archive.folder, "index")
    shards = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in sorted(index_dir.glob("*.cdxj.gz"))
    ]
    lines = [line for shard in shards for line in shard]
    assert lines == sorted(lines) and len(lines) == len(PAGES)
    assert (
        sum(
            any(line.startswith(b"com,example,hot)/ ") for line in shard)
            for shard in shards
        )
        > 1
    )
    for shard, block_index_path in zip(
        shards, sorted(index_dir.glob("*.idx")), strict=True
    ):
        entries = block_index_path.read_bytes().splitlines()
        assert [entry.split()[0] for entry in entries] == [
            line.split()[0] for line in shard[::3]
        ]


def test_url_keys(spark):
    expected = {
        "https://me@www.Example.com:8080/A?b#c": "com,example,www):8080/A?b",
        "example.org": "org,example)/",
        None: ")/",
    }
    assert (
        dict(
            spark.createDataFrame(list(expected), "string")
            .select("value", url_key("value"))
            .collect()
        )
        == expected
    )


def test_rejects_corrupt_records():
    bad_digest_record = encode_record(
        Record(1, "http://a/", "response", b"abc", 3, "00" * 20, None, None), "2024"
    )
    for member in (bad_digest_record, bad_digest_record[:-9]):
        with pytest.raises(ValueError, match="Damaged"):
            decode_record(member)


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(spark.createDataFrame([], SCHEMA), archive.folder)


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    base_pages = pq.read_table(f"{small_dir}/pages.parquet")
    extra_rows = [
        dict(zip(base_pages.column_names, (1000 + page[0], *page[1:])))
        for page in PAGES[:-1]
    ]
    pages = pa.concat_tables(
        [base_pages, pa.Table.from_pylist(extra_rows, base_pages.schema)]
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = (
        duckdb.connect()
        .register("pages", pages)
        .sql(ARCHIVED_PAGE_RECORDS_SQL)
        .fetchall()
    )
    assert Counter(
        map(tuple, queries.archive_round_trip(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_empty_table(spark, empty_dir):
    assert queries.archive_round_trip(spark, empty_dir).collect() == []
