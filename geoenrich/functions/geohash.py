"""Geohash cells as native Spark column expressions.

A geohash halves the longitude and latitude ranges in turn, longitude first, and
writes the resulting bits five at a time in a base-32 alphabet. A value exactly on
a midpoint goes to the upper half, so ``(0, 0)`` is ``s000`` at precision 4.

Everything here is built from ``floor``, shifts, masks and ``substr``, so it
stays inside whole-stage code generation; no Python runs per row, and each
index appears once per character, which keeps the generated code small. The
cell index is computed as ``floor(lng / width)`` plus an offset, never as
``floor((lng + 180) / 360 * 2^n)``: the addition rounds and moves points that
lie near a border into the wrong cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet: digits, then lower-case letters without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MIN_PRECISION = 1
MAX_PRECISION = 12
DEFAULT_PRECISION = 4


def _check_precision(precision: int) -> int:
    if not isinstance(precision, int) or not MIN_PRECISION <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be an int from 1 to 12, got {precision!r}")
    return precision


def bit_counts(precision: int) -> tuple[int, int]:
    """Bits given to longitude and to latitude; longitude gets the odd one."""
    n = 5 * _check_precision(precision)
    return (n + 1) // 2, n // 2


def valid_position(lat: Column, lng: Column) -> Column:
    """True for a position inside [-90, 90] x [-180, 180]; false for NULL or NaN.

    ``between`` is false for NaN, and the ``coalesce`` turns a NULL result into
    false so that the predicate can be used both as a filter and as a flag.
    """
    return F.coalesce(lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0), F.lit(False))


def lng_index(lng: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Index of the longitude interval, 0 .. 2^nx - 1, for a valid longitude."""
    nx, _ = bit_counts(precision)
    width = 360.0 / (1 << nx)
    return F.least(F.floor(lng / F.lit(width)) + F.lit(1 << (nx - 1)), F.lit((1 << nx) - 1))


def lat_index(lat: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Index of the latitude interval, 0 .. 2^ny - 1, for a valid latitude."""
    _, ny = bit_counts(precision)
    height = 180.0 / (1 << ny)
    return F.least(F.floor(lat / F.lit(height)) + F.lit(1 << (ny - 1)), F.lit((1 << ny) - 1))


def _char_layout(precision: int, c: int) -> tuple[int, int, int, int, str]:
    """Where character ``c`` takes its bits: (x shift, x bits, y shift, y bits, lookup alphabet).

    Bit ``k`` of the code, counted from the most significant, comes from
    longitude when ``k`` is even and latitude when odd, so the five bits of one
    character are a contiguous run of x bits interleaved with a contiguous run of
    y bits. The run of x bits followed by the run of y bits, read as a number,
    indexes ``alphabet``: the geohash alphabet reordered for that interleaving.
    """
    nx, ny = bit_counts(precision)
    ks = range(5 * c, 5 * c + 5)
    xj = [k // 2 for k in ks if k % 2 == 0]
    yj = [k // 2 for k in ks if k % 2 == 1]
    cx, cy = len(xj), len(yj)
    alphabet = []
    for v in range(32):
        xbits, ybits = v >> cy, v & ((1 << cy) - 1)
        value = 0
        xi, yi = cx - 1, cy - 1
        for k in ks:
            if k % 2 == 0:
                bit, xi = (xbits >> xi) & 1, xi - 1
            else:
                bit, yi = (ybits >> yi) & 1, yi - 1
            value = (value << 1) | bit
        alphabet.append(GEOHASH_ALPHABET[value])
    return nx - (xj[-1] + 1), cx, ny - (yj[-1] + 1), cy, "".join(alphabet)


def geohash_from_indexes(x: Column, y: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash text of the cell with longitude index ``x`` and latitude index ``y``.

    Each character is one lookup: a few bits of ``x`` and a few of ``y`` form an
    index into an alphabet reordered for that character. The expression refers
    to ``x`` and ``y`` once per character, so it grows linearly with precision.
    """
    chars = []
    for c in range(_check_precision(precision)):
        sx, cx, sy, cy, alphabet = _char_layout(precision, c)
        xs = F.shiftright(x.cast("bigint"), sx).bitwiseAND(F.lit((1 << cx) - 1))
        ys = F.shiftright(y.cast("bigint"), sy).bitwiseAND(F.lit((1 << cy) - 1))
        index = F.shiftleft(xs, cy).bitwiseOR(ys)
        chars.append(F.substr(F.lit(alphabet), (index + F.lit(1)).cast("int"), F.lit(1)))
    return F.concat(*chars)


def cell_index(lat: Column, lng: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """The cell of a valid position as one integer: longitude index above latitude index.

    Grouping or joining on this integer is cheaper than on geohash text, and the
    text is then written once per group with ``geohash_of_index``.
    """
    _, ny = bit_counts(precision)
    return F.shiftleft(lng_index(lng, precision).cast("bigint"), ny).bitwiseOR(lat_index(lat, precision).cast("bigint"))


def index_x(index: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Longitude index of a ``cell_index`` value."""
    _, ny = bit_counts(precision)
    return F.shiftright(index, ny)


def index_y(index: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Latitude index of a ``cell_index`` value."""
    _, ny = bit_counts(precision)
    return index.bitwiseAND(F.lit((1 << ny) - 1))


def geohash_of_index(index: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash text of a ``cell_index`` value."""
    return geohash_from_indexes(index_x(index, precision), index_y(index, precision), precision)


def geohash(lat: Column, lng: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash of a numeric position; NULL when the position is NULL, NaN or out of range."""
    return F.when(
        valid_position(lat, lng),
        geohash_from_indexes(lng_index(lng, precision), lat_index(lat, precision), precision),
    )


def lng_index_sql(lng: str, precision: int = DEFAULT_PRECISION) -> str:
    nx, _ = bit_counts(precision)
    return f"least(cast(floor(({lng}) / {360.0 / (1 << nx)!r}) as bigint) + {1 << (nx - 1)}, {(1 << nx) - 1})"


def lat_index_sql(lat: str, precision: int = DEFAULT_PRECISION) -> str:
    _, ny = bit_counts(precision)
    return f"least(cast(floor(({lat}) / {180.0 / (1 << ny)!r}) as bigint) + {1 << (ny - 1)}, {(1 << ny) - 1})"


def geohash_from_indexes_sql(x: str, y: str, precision: int = DEFAULT_PRECISION) -> str:
    """Geohash text of the cell with indexes ``x`` and ``y`` as a plain SQL expression.

    It interleaves the bits one at a time and looks characters up one by one, an
    implementation independent of the expression above.
    """
    nx, ny = bit_counts(precision)
    n = nx + ny
    terms = []
    for k in range(n):
        src, width, j = (x, nx, k // 2) if k % 2 == 0 else (y, ny, k // 2)
        terms.append(f"(((({src}) >> {width - 1 - j}) & 1) << {n - 1 - k})")
    code = " + ".join(terms)
    chars = [
        f"substr('{GEOHASH_ALPHABET}', cast(((({code}) >> {5 * (precision - 1 - c)}) & 31) + 1 as integer), 1)"
        for c in range(precision)
    ]
    return " || ".join(chars)


def geohash_sql(lat: str, lng: str, precision: int = DEFAULT_PRECISION) -> str:
    """The geohash of a position as a plain SQL expression; NULL when invalid."""
    text = geohash_from_indexes_sql(lng_index_sql(lng, precision), lat_index_sql(lat, precision), precision)
    return (
        f"(case when ({lat}) between -90 and 90 and ({lng}) between -180 and 180 "
        f"then {text} end)"
    )
