"""Check whole image files: is every byte there, and can every pixel be read?

Header profiling reads an image's size from its first bytes and never notices
a download that stopped half-way. Here the file is followed to its end. PNG
files are decoded completely, checksums and scan lines included. For the other
formats no decoder is at hand on the workers: their structure is followed, so
a cut-off file is found, but not a changed pixel.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Samples per pixel of each PNG colour type.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# First column and row, and steps between columns and rows, of the seven passes of an interlaced PNG.
PNG_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _png_line_lengths(width: int, height: int, bits: int, interlaced: bool) -> list[tuple[int, int]]:
    """Number of scan lines and their length in bytes, filter byte included, pass by pass."""
    passes = PNG_PASSES if interlaced else [(0, 0, 1, 1)]
    sizes = [(-(-(width - x) // dx), -(-(height - y) // dy)) for x, y, dx, dy in passes]
    return [(rows, 1 + (columns * bits + 7) // 8) for columns, rows in sizes if columns > 0 and rows > 0]


def _png_state(body: bytes) -> str:
    at, data, palette, header, damaged = 8, [], False, b"", False
    while True:
        if at + 12 > len(body):
            return "cut_off"
        length, kind = int.from_bytes(body[at : at + 4]), body[at + 4 : at + 8]
        end = at + 12 + length
        if end > len(body):
            return "cut_off"
        damaged |= zlib.crc32(body[at + 4 : end - 4]) != int.from_bytes(body[end - 4 : end])
        if kind == b"IHDR":
            header = body[at + 8 : end - 4]
        elif kind == b"IDAT":
            data.append(body[at + 8 : end - 4])
        palette |= kind == b"PLTE"
        at = end
        if kind == b"IEND":
            break
    if damaged or len(header) != 13:
        return "damaged"
    width, height = int.from_bytes(header[:4]), int.from_bytes(header[4:8])
    depth, colour, interlaced = header[8], header[9], header[12]
    if colour not in PNG_SAMPLES or depth not in (1, 2, 4, 8, 16) or interlaced > 1 or (colour == 3 and not palette):
        return "damaged"
    # Line by line, so that a small file which claims to be huge takes no memory.
    unpack, packed, held = zlib.decompressobj(), b"".join(data), b""
    try:
        for rows, size in _png_line_lengths(width, height, depth * PNG_SAMPLES[colour], bool(interlaced)):
            at_once = max(1, (1 << 20) // size)
            while rows:
                lines = min(rows, at_once)
                while len(held) < lines * size:
                    more = unpack.decompress(packed, lines * size - len(held))
                    packed = unpack.unconsumed_tail
                    if not more:
                        return "damaged"
                    held += more
                if max(held[: lines * size : size]) > 4:
                    return "damaged"
                held, rows = held[lines * size :], rows - lines
        while packed and not unpack.eof:
            unpack.decompress(packed, 1 << 20)
            packed = unpack.unconsumed_tail
    except zlib.error:
        return "damaged"
    return "whole"


def _jpeg_state(body: bytes) -> str:
    at = 2
    while at + 4 <= len(body):
        if body[at] != 0xFF:
            return "damaged"
        marker = body[at + 1]
        if marker == 0xD9:
            return "whole"
        if marker == 0xFF or marker == 0x01 or 0xD0 <= marker <= 0xD7:
            at += 1 if marker == 0xFF else 2
            continue
        at += 2 + int.from_bytes(body[at + 2 : at + 4])
        if marker == 0xDA:  # the scan's data: up to the next marker that is neither a restart nor an escaped byte
            while (at := body.find(b"\xff", at)) >= 0 and body[at + 1 : at + 2] in _IN_SCAN:
                at += 2
            if at < 0:
                return "cut_off"
    return "whole" if body[at : at + 2] == b"\xff\xd9" else "cut_off"


_IN_SCAN = {b"\x00", *(bytes([marker]) for marker in range(0xD0, 0xD8))}


def _gif_state(body: bytes) -> str:
    def colours(flags: int) -> int:
        return 3 << (flags & 7) + 1 if flags & 0x80 else 0

    if len(body) < 13:
        return "cut_off"
    at = 13 + colours(body[10])
    while at < len(body):
        kind = body[at]
        if kind == 0x3B:
            return "whole"
        if kind == 0x2C and at + 10 <= len(body):
            at += 11 + colours(body[at + 9])
        elif kind == 0x21:
            at += 2
        else:
            return "damaged" if kind != 0x2C else "cut_off"
        while at < len(body) and body[at]:
            at += 1 + body[at]
        at += 1
    return "cut_off"


def _webp_state(body: bytes) -> str:
    return "whole" if 8 + int.from_bytes(body[4:8], "little") <= len(body) else "cut_off"


_STATES = {"png": _png_state, "jpeg": _jpeg_state, "gif": _gif_state, "webp": _webp_state}


@F.arrow_udf(T.StringType())
def body_state(contents: pa.Array, formats: pa.Array) -> pa.Array:
    """'whole', 'cut_off' or 'damaged' for a body of the given format; null without either."""
    states = []
    for content, kind in zip(contents, formats):
        content, kind = content.as_py(), kind.as_py()
        states.append(None if content is None or kind is None else _STATES[kind](content))
    return pa.array(states, pa.string())
