"""Unicode property lookup tables, indexed by code point. They follow PyArrow's Unicode version."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmill.llm.arrays import lengths_to_offsets

CODE_POINTS = 0x110000

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


@cache
def _all_characters() -> pa.Array:
    """Return one string per code point, with surrogates replaced by NUL."""
    code_points = np.arange(CODE_POINTS, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    offsets = lengths_to_offsets(
        np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
    ).astype(np.int32)
    encoded = code_points.tobytes().decode("utf-32-le").encode()
    return pa.StringArray.from_buffers(
        CODE_POINTS, pa.py_buffer(offsets), pa.py_buffer(encoded)
    )


def _table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    return predicate(_all_characters()).to_numpy(zero_copy_only=False)


@cache
def letters() -> np.ndarray:
    """Return a mask of letters (general category L)."""
    return _table(pc.utf8_is_alpha)


@cache
def numbers() -> np.ndarray:
    """Return a mask of numeric characters (general category N)."""
    return _table(pc.utf8_is_numeric)


@cache
def marks() -> np.ndarray:
    """Return a mask of combining marks (general category M), such as accents and vowel signs."""
    return _table(lambda characters: pc.match_substring_regex(characters, r"\p{M}"))


@cache
def capitals() -> np.ndarray:
    """Return a mask of uppercase letters."""
    return _table(pc.utf8_is_upper) & letters()


@cache
def folded() -> np.ndarray:
    """Return a table that maps each code point to a single case-folded code point."""
    characters = pc.utf8_lower(pc.utf8_upper(_all_characters()))
    encoded = characters.buffers()[2].to_pybytes()[
        : pc.sum(pc.binary_length(characters)).as_py()
    ]
    return np.frombuffer(encoded.decode().encode("utf-32-le"), "<u4")
