"""Image format and pixel size from the first bytes of a body.

The profile is a native expression over the hex text of the bytes, so it
runs inside the JVM with no Python worker and no image codec.  Only
``jpeg_size``, for whole bodies, walks the bytes in Python.  This
reads the header only: a truncated file still reports the size its header
states, and orientation tags are not applied.

Rules:

- jpeg: starts ``FF D8``; marker segments are walked from byte 2 to the first
  start-of-frame marker ``FF C0`` .. ``FF C3``, whose height and width are
  big-endian 16-bit at offsets 5 and 7 of the segment.
- png: the 8-byte signature; width and height big-endian 32-bit at 16 and 20.
- webp: ``RIFF`` at 0 and ``WEBP`` at 8; with ``VP8X`` at 12, one plus the
  little-endian 24-bit values at 24 and 27.
- gif: ``GIF87a`` or ``GIF89a``; little-endian 16-bit at 6 and 8.

Width and height are null when a needed byte is missing, a side is 0 or the
format is not one of these.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading bytes (hex) that identify each format.
JPEG_MAGIC = "FFD8"
PNG_MAGIC = "89504E470D0A1A0A"
RIFF_MAGIC = "52494646"
WEBP_MAGIC = "57454250"
VP8X_MAGIC = "56503858"
GIF_MAGICS = ["474946383761", "474946383961"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(v: int | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _have(hx: Column, offset: int | Column, n: int) -> Column:
    """True when the bytes offset .. offset+n-1 exist."""
    return F.length(hx) >= (_int(offset) + n) * 2


def _be(hx: Column, offset: int | Column, n: int) -> Column:
    """Unsigned big-endian integer of n bytes at a 0-based byte offset, null if cut off."""
    digits = F.substring(hx, _int(offset) * 2 + 1, F.lit(2 * n))
    return F.when(_have(hx, offset, n), F.conv(digits, 16, 10).cast("long"))


def _le(hx: Column, offset: int, n: int) -> Column:
    """Unsigned little-endian integer of n bytes at a 0-based byte offset, null if cut off."""
    total = F.lit(0).cast("long")
    for i in range(n):
        total = total + F.shiftleft(_be(hx, offset + i, 1), 8 * i)
    return F.when(_have(hx, offset, n), total)


def _starts(hx: Column, magic: str, offset: int = 0) -> Column:
    return F.substring(hx, offset * 2 + 1, len(magic)) == F.lit(magic)


def image_format_from_hex(hx: Column) -> Column:
    """'jpeg', 'png', 'webp', 'gif' or null, from the hex text of the leading bytes."""
    return (
        F.when(_starts(hx, JPEG_MAGIC), F.lit("jpeg"))
        .when(_starts(hx, PNG_MAGIC), F.lit("png"))
        .when(_starts(hx, RIFF_MAGIC) & _starts(hx, WEBP_MAGIC, 8), F.lit("webp"))
        .when(_starts(hx, GIF_MAGICS[0]) | _starts(hx, GIF_MAGICS[1]), F.lit("gif"))
    )


def image_format(body: Column | str) -> Column:
    """'jpeg', 'png', 'webp', 'gif' or null, from the leading bytes."""
    return image_format_from_hex(F.hex(_col(body)))


# Start-of-frame markers whose segment holds the frame size.
SOF_MARKERS = ["C0", "C1", "C2", "C3"]


def _hex_at(hx: Column, offset: int | Column) -> Column:
    """Hex text of the byte at a 0-based offset ('' when cut off)."""
    return F.substring(hx, _int(offset) * 2 + 1, F.lit(2))


def _is_sof(hx: Column, p: Column) -> Column:
    return (_hex_at(hx, p) == "FF") & _hex_at(hx, p + 1).isin(*SOF_MARKERS)


def jpeg_hop(hx: Column, p: Column) -> Column:
    """One step of the JPEG marker walk: the next marker offset, p itself when p
    is a start-of-frame marker or -1 (failed), and -1 on anything else."""
    seg_len = _be(hx, p + 2, 2)
    skip = (_hex_at(hx, p) == "FF") & (_hex_at(hx, p + 1) != "") & F.coalesce(seg_len >= 2, F.lit(False))
    return F.when((p < 0) | _is_sof(hx, p), p).when(skip, (p + 2 + seg_len).cast("int")).otherwise(F.lit(-1))


def jpeg_walk_from(hx: Column, start: Column) -> Column:
    """Offset of the start-of-frame marker reached from marker offset ``start`` (or -1).

    A higher-order ``aggregate``; bounded by the number of "FF" pairs.
    """
    steps = F.array_repeat(F.lit(0), F.size(F.split(hx, "FF")) - 1)
    return F.aggregate(steps, start.cast("int"), lambda p, _i: jpeg_hop(hx, p))


def raw_width(hx: Column, fmt: Column, sof: Column) -> Column:
    """Width as stored in the header (bigint, unchecked); ``sof`` is the JPEG frame offset."""
    return (
        F.when(fmt == "jpeg", F.when((sof >= 0) & _is_sof(hx, sof), _be(hx, sof + 7, 2)))
        .when(fmt == "png", _be(hx, 16, 4))
        .when(fmt == "gif", _le(hx, 6, 2))
        .when((fmt == "webp") & _starts(hx, VP8X_MAGIC, 12), _le(hx, 24, 3) + 1)
    )


def raw_height(hx: Column, fmt: Column, sof: Column) -> Column:
    """Height as stored in the header (bigint, unchecked); ``sof`` is the JPEG frame offset."""
    return (
        F.when(fmt == "jpeg", F.when((sof >= 0) & _is_sof(hx, sof), _be(hx, sof + 5, 2)))
        .when(fmt == "png", _be(hx, 20, 4))
        .when(fmt == "gif", _le(hx, 8, 2))
        .when((fmt == "webp") & _starts(hx, VP8X_MAGIC, 12), _le(hx, 27, 3) + 1)
    )


def checked_side(side: Column, other: Column) -> Column:
    """The side as int when both sides are positive and fit an int, else null."""
    return F.when((side > 0) & (other > 0) & other.try_cast("int").isNotNull(), side).try_cast("int")


def _frame_size(body: bytes) -> dict[str, int] | None:
    """Width and height from the first start-of-frame marker, by the rules above."""
    p = 2
    while p + 4 <= len(body) and body[p] == 0xFF:
        if 0xC0 <= body[p + 1] <= 0xC3:
            height, width = (int.from_bytes(body[p + k : p + k + 2], "big") for k in (5, 7))
            return {"width": width, "height": height} if p + 9 <= len(body) and width and height else None
        length = int.from_bytes(body[p + 2 : p + 4], "big")
        if length < 2:
            return None
        p += 2 + length
    return None


@F.arrow_udf(T.StructType().add("width", T.IntegerType()).add("height", T.IntegerType()))
def jpeg_size(bodies: pa.Array) -> pa.Array:
    """Width and height of whole JPEG bodies, however far behind the start their frame header is."""
    sizes = [_frame_size(body.as_py()) if body.is_valid else None for body in bodies]
    return pa.array(sizes, pa.struct([("width", pa.int32()), ("height", pa.int32())]))
