"""Small hand-built inputs for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime
import struct

from pyspark.sql import DataFrame, SparkSession

from picsift.schemas import FETCH_LOG, MANIFEST

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0, tzinfo=datetime.timezone.utc)


def png_head(width: int, height: int) -> bytes:
    """First bytes of a PNG: signature and IHDR with the given size."""
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 13) + b"IHDR" + ihdr + b"\x00\x00\x00\x00"


def gif_head(width: int, height: int) -> bytes:
    return b"GIF89a" + struct.pack("<HH", width, height) + b"\xf7\x00\x00"


def webp_vp8x_head(width: int, height: int) -> bytes:
    body = b"VP8X" + struct.pack("<I", 10) + b"\x00\x00\x00\x00"
    body += (width - 1).to_bytes(3, "little") + (height - 1).to_bytes(3, "little")
    return b"RIFF" + struct.pack("<I", 1000) + b"WEBP" + body


def jpeg_head(width: int, height: int, sof: int = 0xC0, app_segments: int = 1) -> bytes:
    """SOI, some APPn segments of varying length, then a start-of-frame segment."""
    out = b"\xff\xd8"
    for i in range(app_segments):
        payload = bytes(range(2 + i * 3))
        out += b"\xff" + bytes([0xE0 + i]) + struct.pack(">H", len(payload) + 2) + payload
    out += b"\xff" + bytes([sof]) + struct.pack(">HBHHB", 17, 8, height, width, 3)
    return out


def log_row(attempt_id: int, **values) -> dict:
    """One download-log row with neutral defaults (a fetched 1000 x 800 PNG)."""
    row = {
        "attempt_id": attempt_id,
        "run_id": 1,
        "source": "photo_api",
        "source_url": f"https://img.example/{attempt_id}.jpg",
        "seq": (3, 0, 1, attempt_id),
        "search_term": None,
        "item_id": None,
        "caption": None,
        "property_url": None,
        "status": 200,
        "error": None,
        "content_type": "image/png",
        "n_bytes": 60_000,
        "body_head": png_head(1000, 800),
        "fetched_at": T0 + datetime.timedelta(seconds=attempt_id),
        "logged_at": T0 + datetime.timedelta(seconds=attempt_id + 5),
        "elapsed_ms": 100,
    }
    row.update(values)
    return row


def log_frame(spark: SparkSession, rows: list[dict], partitions: int | None = None) -> DataFrame:
    names = [f.name for f in FETCH_LOG.fields]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], FETCH_LOG)
    return df.repartition(partitions) if partitions else df


def manifest_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in MANIFEST.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MANIFEST)
