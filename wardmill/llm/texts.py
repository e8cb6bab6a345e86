"""Utilities for passing text columns to NumPy code on the executors via Arrow.

Spark's Arrow batches are kept small and split into slices of about ``SLICE_BYTES``. A longer text gets its own slice,
which operators read in chunks of that size via ``Texts.parts`` to avoid per-character arrays for the whole text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.llm.arrays import lengths_to_offsets
from wardmill.sources.workspace import ship_package

SLICE_BYTES = 400_000

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

DOCUMENT_KEY = ["id_hash", "text_hash"]

BLANKS = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Tokens:
    """Token spans ``[start, end)`` in a ``Texts``. Text ``i`` has tokens ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as one contiguous array of UTF-8 bytes or code points, plus offsets."""

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | Sequence[str | bytes]) -> "Texts":
        """Build a ``Texts`` from the bytes of ``strings``, which must not contain nulls."""
        array = pa.array(strings, pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, chunks: Iterable["Texts"]) -> "Texts":
        """Reassemble the results computed from each chunk yielded by ``parts``."""
        units, offsets = zip(*((chunk.units, chunk.offsets) for chunk in chunks))
        return cls(np.concatenate(units), sum(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def parts(
        self, before: bytes = BLANKS, never_after: bytes = b""
    ) -> Iterator["Texts"]:
        """Split a single text into chunks of about ``SLICE_BYTES``. Multiple texts are yielded as one chunk.

        Splits occur only before a byte in ``before`` that is not preceded by a byte in ``never_after``. A span
        with no valid split point is kept intact, regardless of its length.
        """
        split_points = []
        if len(self) == 1:
            for start in range(SLICE_BYTES, len(self.units), SLICE_BYTES):
                window = self.units[start - 1 : start + SLICE_BYTES]
                can_split = np.isin(window[1:], list(before)) & ~np.isin(
                    window[:-1], list(never_after)
                )
                split_points.extend(start + np.flatnonzero(can_split)[:1])
        for start, end in pairwise([0, *split_points, len(self.units)]):
            yield Texts(self.units[start:end], self.offsets.clip(start, end) - start)

    def to_arrow(self, data_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return the bytes as a zero-copy Arrow array."""
        return pa.Array.from_buffers(
            data_type,
            len(self),
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.units)],
        )

    def strings(self) -> list[str]:
        return self.to_arrow(pa.large_string()).to_pylist()

    def code_points(self) -> "Texts":
        lengths = pc.utf8_length(self.to_arrow(pa.large_string())).to_numpy()
        return Texts(
            np.frombuffer(str(self.units.data, "utf-8").encode("utf-32-le"), "<u4"),
            lengths_to_offsets(lengths),
        )

    def translate(self, table: np.ndarray) -> "Texts":
        """Map each byte or code point through the lookup ``table``."""
        return Texts(table.take(self.units), self.offsets)

    def runs(self, categories: np.ndarray) -> Tokens:
        """Return the maximal runs of same-category units within each text, skipping category 0 or False."""
        is_boundary = np.ones(len(categories) + 1, bool)
        np.not_equal(categories[1:], categories[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        in_token = categories.astype(bool, copy=False)
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        return Tokens(
            starts,
            np.flatnonzero(is_boundary[1:] & in_token) + 1,
            np.searchsorted(starts, self.offsets),
        )


def clean_text(text: ColumnOrName) -> Column:
    """Normalise text as all operators expect it: null becomes empty and malformed UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text)), F.lit(""))


def document_key(doc_id: ColumnOrName, text: ColumnOrName) -> dict[str, Column]:
    """Build the ``DOCUMENT_KEY`` columns for joining results back to rows, even those with null or duplicate ids."""
    return dict(zip(DOCUMENT_KEY, (F.xxhash64(doc_id), F.xxhash64(text))))


def pack_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Append ``columns``, giving the original columns positional names so they cannot collide with new ones."""
    return docs.select("*", *columns.values()).toDF(
        *(f"_own_{index}" for index in range(len(docs.columns))), *columns
    )


def get_packed_column(docs: DataFrame, name: str) -> Column:
    """Look up a column renamed by ``pack_columns`` using its original name in ``docs``."""
    return F.col(
        f"_own_{[col_name.lower() for col_name in docs.columns].index(name.lower())}"
    )


def unpack_columns(df: DataFrame, docs: DataFrame, /, **columns: Column) -> DataFrame:
    """Select the packed columns of ``docs`` under their original names, adding or replacing ``columns``."""
    new_columns = {name.lower(): column.alias(name) for name, column in columns.items()}
    projection = []
    for index, name in enumerate(docs.columns):
        projection.append(
            new_columns.pop(name.lower(), F.col(f"_own_{index}").alias(name))
        )
    return df.select(*projection, *new_columns.values())


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of data in ``text_col``."""
    for batch in batches:
        for rows in slices_by_size(pc.binary_length(batch[text_col]).to_numpy()):
            yield batch[rows]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size unless it is already configured.

    Spark's default is 64 MB, and the JVM and Python each hold several off-heap copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)


def with_text_columns(
    docs: DataFrame,
    text_cols: Sequence[ColumnOrName],
    schema: str,
    compute: Callable[..., Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute the columns in ``schema`` with an Arrow UDF, replacing existing columns with the same names.

    ``compute`` receives one ``Texts`` per entry in ``text_cols`` and returns one array or list per output column.
    Only the text columns are serialised to Python; the other columns stay in the JVM.
    """
    prepare_workers(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in slices_by_size(
                sum(pc.binary_length(column).to_numpy() for column in columns),
                slice_bytes,
            ):
                results = compute(*(Texts.of(column[rows]) for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result = process_texts(
        F.struct(
            *(clean_text(text).alias(f"text{i}") for i, text in enumerate(text_cols))
        )
    )
    return docs.withColumns({name: result[name] for name in result_type.names})


def map_batches(
    df: DataFrame, schema: str, compute: Callable[[Iterator[pa.RecordBatch]], Iterator]
) -> DataFrame:
    """Apply ``compute`` with ``mapInArrow``. Each result must hold one array or list per column of ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in compute(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples, converting ``chunk_size`` rows at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None and buffer.num_rows:
        yield buffer
