"""A two-level index for looking up web archive records by URL, host or domain.

Each capture is one CDXJ line: a URL key with the host reversed, a timestamp, and the record's location as
JSON. Spark sorts the lines into shards. Each shard is a file of gzip blocks with a sidecar block index that
holds the first key, offset and length of each block. A lookup binary-searches the block index and reads only
the byte ranges of the blocks that it needs.
"""

import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.llm.shared_files import AtomicFileWriter, open_random_access
from wardmill.llm.texts import clean_text, rebatch, map_batches, iter_rows
from wardmill.operators.sizing import MAX_TASKS, shuffle_partitions
from wardmill.sources.storage import qualify_uri

BLOCK_LINES = 1000

_LOCATION_SCHEMA = "filename string, offset long, length long"
_SHARDS_SCHEMA = "first_key binary, blocks string, directory string"


def url_key(url: ColumnOrName) -> Column:
    """Build a SURT-style key with the host reversed, so that a domain's URLs sort together.

    For example, ``https://www.Example.com:8080/a?b#c`` becomes ``com,example,www):8080/a?b``. The scheme, user
    info and fragment are dropped, and spaces and control characters become ``%20``. A null URL maps to ``)/``.
    """
    url_pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^#]*)"
    escaped_url = F.regexp_replace(clean_text(url), r"[\x00-\x20]", "%20")
    suffix = F.regexp_extract(escaped_url, url_pattern, 2)
    host = _reversed_host(F.regexp_extract(escaped_url, url_pattern, 1))
    return F.concat(
        host, F.lit(")"), F.coalesce(F.nullif(suffix, F.lit("")), F.lit("/"))
    )


def _reversed_host(host: Column) -> Column:
    lowercase_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.array_join(F.reverse(F.split(lowercase_host, r"\.")), ",")


def url_prefix(url: ColumnOrName) -> Column:
    """Return the index line prefix that matches exactly this URL."""
    return F.concat(url_key(url), F.lit(" "))


def domain_prefixes(domain: ColumnOrName) -> Column:
    """Return the index line prefixes that match a host and its subdomains."""
    return F.array(
        *(
            F.concat(_reversed_host(as_column(domain)), F.lit(delimiter))
            for delimiter in "),"
        )
    )


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index a stored table of ``url``, ``timestamp``, ``filename``, ``offset``, ``length`` and any other fields.

    The whole line is the sort key, so even a single URL's captures can span many shards. Spark writes the shard
    manifest last; the index is not visible until then.
    """
    fields = F.to_json(
        F.struct(*(name for name in captures.columns if name != "timestamp"))
    )
    lines = captures.select(
        F.concat_ws(" ", url_key("url"), "timestamp", fields)
        .cast("binary")
        .alias("line")
    )
    uri = qualify_uri(captures.sparkSession, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        block_writer, entries = None, []
        for batch in rebatch(batches, block_lines):
            block_writer = block_writer or AtomicFileWriter(uri)
            block = batch["line"].to_pylist()
            byte_range = block_writer.append(
                zlib.compress(b"\n".join([*block, b""]), wbits=31)
            )
            entries.append(b"%s %d %d\n" % (block[0].partition(b" ")[0], *byte_range))
        if block_writer:
            index_writer = AtomicFileWriter(uri)
            index_writer.append(b"".join(entries))
            yield [entries[0].partition(b" ")[0] + b" "], [
                block_writer.finish("cdxj.gz")
            ], [index_writer.finish("idx")]

    n_shards = min(shuffle_partitions(captures.sparkSession), MAX_TASKS)
    sorted_lines = lines.repartitionByRange(n_shards, "line").sortWithinPartitions(
        "line"
    )
    map_batches(sorted_lines, _SHARDS_SCHEMA, write_shard).repartition(1).write.parquet(
        f"{folder}/shards"
    )


def find_captures(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return the ``filename``, ``offset`` and ``length`` of the captures matching each distinct key prefix.

    ``prefixes`` must have exactly one column.
    """
    manifest = prefixes.sparkSession.read.schema(_SHARDS_SCHEMA).parquet(
        f"{folder}/shards"
    )
    # Safe to collect: there are at most MAX_TASKS shards. File names start with the shard id, so they sort in order.
    shards = sorted(manifest.collect(), key=itemgetter("blocks"))
    first_keys = [bytes(shard.first_key) for shard in shards]
    uri = qualify_uri(prefixes.sparkSession, folder)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            routes = [
                (shard, prefix)
                for prefix in batch[0].to_pylist()
                for shard in _find_prefix_range(first_keys, prefix)
            ]
            if routes:
                yield zip(*routes)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard_id, routes in groupby(iter_rows(batches), key=itemgetter(0)):
            shard, matches = shards[shard_id], []
            for lines in _search_shard(
                uri, shard.blocks, shard.directory, map(itemgetter(1), routes)
            ):
                matches += [line.split(b" ", 2)[2] for line in lines]
                if len(matches) >= BLOCK_LINES:
                    yield [matches]
                    matches = []
            yield [matches]

    deduped = (
        prefixes.toDF("prefix")
        .select(F.col("prefix").cast("binary"))
        .dropna()
        .distinct()
    )
    routed = map_batches(
        deduped, "shard int, prefix binary", route_to_shards
    ).repartitionById(max(len(shards), 1), "shard")
    matches = map_batches(
        routed.sortWithinPartitions("shard", "prefix"), "fields string", search_shards
    )
    return matches.select(F.inline(F.array(F.from_json("fields", _LOCATION_SCHEMA))))


def _find_prefix_range(first_keys: Sequence[bytes], prefix: bytes) -> range:
    """Return the range of shards or blocks that may have lines starting with ``prefix``, given sorted first keys."""
    return range(
        max(bisect_left(first_keys, prefix) - 1, 0),
        bisect_left(first_keys, prefix + b"\xff"),
    )


def _search_shard(
    folder: str, blocks_file: str, index_file: str, prefixes: Iterator[bytes]
) -> Iterator[list[bytes]]:
    """Yield the matching lines one block at a time. The prefixes are sorted, so blocks are rarely read twice."""
    with open_random_access(folder, index_file) as file:
        entries = [line.split(b" ") for line in file.read().splitlines()]
    first_keys = [key + b" " for key, _, _ in entries]
    with open_random_access(folder, blocks_file) as file:

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[bytes]:
            _, offset, length = entries[block_id]
            return zlib.decompress(
                file.read_at(int(length), int(offset)), wbits=31
            ).splitlines()

        for prefix in prefixes:
            for lines in map(read_block, _find_prefix_range(first_keys, prefix)):
                yield lines[
                    bisect_left(lines, prefix) : bisect_left(lines, prefix + b"\xff")
                ]
