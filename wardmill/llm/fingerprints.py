"""Document fingerprints that support paragraph-level diffs.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher 2011) of paragraph digests.
Subtracting the sketches of two versions cancels all shared paragraphs, regardless of their number, and peeling
decodes the rest (Eppstein et al. 2011). If the diff exceeds the sketch capacity, it is retried with wider sketches.

A paragraph is a non-blank line with leading and trailing ASCII whitespace stripped. Its digest matches Spark's
``xxhash64``; the n-th duplicate within a text adds n to the seed. Paragraph order is ignored.
"""

import base64
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from wardmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wardmill.llm.texts import Texts, list_array, with_text_columns

# Default number of cells in each of a sketch's three rows, enough to decode about a dozen differences.
SKETCH_WIDTH = 8

CHANGE_TYPE = "struct<fingerprint: string, likeness: double, removed: array<bigint>, added: array<bigint>, width: int>"

_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_SKETCH_DEPTH = 3
_SEED = 42

# Use large slices: sketches are much smaller than their texts, and peeling takes the same number of
# vectorized steps regardless of batch size.
_SLICE_BYTES = 8_000_000


@dataclass(frozen=True)
class _Differences:
    """Decoded digests, each with its version pair index and side: +1 if only in the first version, otherwise -1."""

    pairs: np.ndarray
    digests: np.ndarray
    sides: np.ndarray

    def listed(self, side: int, n_pairs: int) -> pa.Array:
        pair_idx = self.pairs[self.sides == side]
        digests = self.digests[self.sides == side].view(np.int64)
        return list_array(
            lengths_to_offsets(np.bincount(pair_idx, minlength=n_pairs)),
            digests[np.lexsort((digests, pair_idx))],
        )

    def likeness(self, n_paragraphs: np.ndarray) -> np.ndarray:
        """Return each pair's Jaccard similarity given its combined paragraph count, or 1 if both versions are empty."""
        n_differing = np.bincount(self.pairs, minlength=len(n_paragraphs))
        return 1 - 2 * n_differing / np.maximum(n_paragraphs + n_differing, 1)


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    versions: Sequence[str] = (),
    width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Add a Base64 ``fingerprint`` column and a ``<column>_change`` struct for each column in ``versions``.

    The struct holds that version's ``fingerprint``, the digests of the paragraphs ``removed`` from and ``added``
    to the text, the sketch ``width`` that decoded them, and ``likeness``: the Jaccard similarity of the
    paragraphs, from 0 to 1. A null text is treated as empty, and two texts without paragraphs have similarity 1.
    Rows are processed independently. Existing columns with the same names are replaced.
    """

    def compare(texts: Texts, *version_texts: Texts) -> list:
        base_digests = _paragraph_digests(texts)
        return [
            _serialise(_build_sketches(base_digests, width)),
            *(
                _build_change_struct(base_digests, _paragraph_digests(other), width)
                for other in version_texts
            ),
        ]

    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{version}_change` {CHANGE_TYPE}" for version in versions),
        ]
    )
    return with_text_columns(docs, [text, *versions], schema, compare, _SLICE_BYTES)


def compare_fingerprints(
    pairs: DataFrame, old: str, new: str, width: int = SKETCH_WIDTH
) -> DataFrame:
    """Add ``likeness``, ``removed`` and ``added`` using only two stored fingerprints of the given width.

    If the diff is too large to decode, ``likeness`` is null and the arrays are empty; use ``with_fingerprints`` to
    compare those pairs from their texts. A null fingerprint is treated as an empty text.
    """

    def parse(fingerprints: Texts) -> np.ndarray:
        empty_sketch = bytes(_SKETCH_DEPTH * width * _CELL_DTYPE.itemsize)
        sketches = [
            base64.b64decode(fingerprint) or empty_sketch
            for fingerprint in fingerprints.strings()
        ]
        if any(len(sketch) != len(empty_sketch) for sketch in sketches):
            raise ValueError(f"Not a fingerprint of width {width}.")
        return np.frombuffer(b"".join(sketches), _CELL_DTYPE).reshape(
            -1, _SKETCH_DEPTH, width
        )

    def compare(*columns: Texts) -> list:
        old_sketches, new_sketches = map(parse, columns)
        diffs, is_decoded = _decode_differences(old_sketches, new_sketches)
        similarity = diffs.likeness(
            (old_sketches["count"] + new_sketches["count"])[:, 0].sum(axis=1)
        )
        return [
            pa.array(similarity, mask=~is_decoded),
            diffs.listed(1, len(old_sketches)),
            diffs.listed(-1, len(old_sketches)),
        ]

    return with_text_columns(
        pairs,
        [old, new],
        "likeness double, removed array<bigint>, added array<bigint>",
        compare,
    )


def _paragraph_digests(texts: Texts) -> Texts:
    digests, counts = [], []
    for text in texts.to_arrow().to_pylist():
        paragraphs = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
        digests += [
            xxh64_intdigest(line, _SEED + n)
            for line, count in paragraphs.items()
            for n in range(count)
        ]
        counts.append(paragraphs.total())
    return Texts(np.array(digests, np.uint64), lengths_to_offsets(counts))


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


def _insert(
    sketches: np.ndarray,
    sketch_idx: np.ndarray,
    digests: np.ndarray,
    counts: np.ndarray | int,
) -> None:
    for row in range(_SKETCH_DEPTH):
        cells = (
            sketch_idx,
            row,
            (mix64(digests + np.uint64(row)) % np.uint64(sketches.shape[2])).view(
                np.int64
            ),
        )
        np.add.at(sketches["count"], cells, counts)
        np.bitwise_xor.at(sketches["digests"], cells, digests)
        np.bitwise_xor.at(sketches["checks"], cells, _checksum(digests))


def _build_sketches(
    paragraphs: Texts, width: int, text_idx: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Build one sketch for each text selected by ``text_idx``."""
    sizes = np.diff(paragraphs.offsets)[text_idx]
    sketches = np.zeros((len(sizes), _SKETCH_DEPTH, width), _CELL_DTYPE)
    _insert(
        sketches,
        offsets_to_segment_ids(lengths_to_offsets(sizes)),
        paragraphs.units[concat_ranges(paragraphs.offsets[:-1][text_idx], sizes)],
        1,
    )
    return sketches


def _serialise(sketches: np.ndarray) -> list[bytes]:
    return [base64.b64encode(sketch.tobytes()) for sketch in sketches]


def _decode_differences(
    old_sketches: np.ndarray, new_sketches: np.ndarray
) -> tuple[_Differences, np.ndarray]:
    """Subtract and peel each sketch pair. Return the differences of the fully decoded pairs and a mask of those pairs."""
    residual = old_sketches.copy()
    residual["count"] -= new_sketches["count"]
    residual["digests"] ^= new_sketches["digests"]
    residual["checks"] ^= new_sketches["checks"]
    peeled = []
    # A digest maps to one cell per row, so peeling one row at a time avoids decoding it twice.
    while len(peeled) < _SKETCH_DEPTH or any(
        len(pair_idx) for pair_idx, _, _ in peeled[-_SKETCH_DEPTH:]
    ):
        row = residual[:, len(peeled) % _SKETCH_DEPTH]
        is_pure = (abs(row["count"]) == 1) & (
            _checksum(row["digests"]) == row["checks"]
        )
        pair_idx, pure_cells = is_pure.nonzero()[0], row[is_pure]
        peeled.append((pair_idx, pure_cells["digests"], pure_cells["count"]))
        _insert(residual, pair_idx, pure_cells["digests"], -pure_cells["count"])
        if len(peeled) > _SKETCH_DEPTH**2 * residual.shape[2]:
            break  # More steps than cells: a purity check gave a false positive, so that pair stays undecoded.
    is_decoded = ~residual.view(np.uint8).any(axis=(1, 2))
    pair_idx, digests, sides = map(np.concatenate, zip(*peeled))
    return (
        _Differences(
            *(column[is_decoded[pair_idx]] for column in (pair_idx, digests, sides))
        ),
        is_decoded,
    )


def _build_change_struct(old: Texts, new: Texts, width: int) -> pa.Array:
    fingerprints = _serialise(_build_sketches(new, width))
    widths = np.zeros(len(old), np.int32)
    attempts = []
    while len(pending := np.flatnonzero(widths == 0)):
        diffs, is_decoded = _decode_differences(
            _build_sketches(old, width, pending), _build_sketches(new, width, pending)
        )
        attempts.append((pending[diffs.pairs], diffs.digests, diffs.sides))
        widths[pending[is_decoded]] = width
        width = 2 * width + 1
    diffs = _Differences(*map(np.concatenate, zip(*attempts)))
    fields = {
        "fingerprint": pa.array(fingerprints, pa.string()),
        "likeness": diffs.likeness(np.diff(old.offsets) + np.diff(new.offsets)),
        "removed": diffs.listed(1, len(old)),
        "added": diffs.listed(-1, len(old)),
        "width": widths,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
