"""Quotas, recoveries and damage checks on made-up images and answers."""

from __future__ import annotations

import datetime
import hashlib
import struct
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from picsift.functions.image_body import body_state
from picsift.plans import download_jobs
from picsift.schemas import TABLES
from picsift.session import OUTPUT_CONF
from picsift.sources.files import STORE_ROOT
from tests.builders import jpeg_head, png_head

T0 = datetime.datetime(2026, 3, 1)


def chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def png(width: int, height: int, colour: int = 2, depth: int = 8, interlaced: int = 0, lines: bytes | None = None) -> bytes:
    samples = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour]
    lines = (b"\x00" + bytes(-(-width * depth * samples // 8))) * height if lines is None else lines
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced)
    palette = chunk(b"PLTE", bytes(6)) if colour == 3 else b""
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + palette + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")


def states(*bodies: tuple[bytes | None, str | None]) -> list[str | None]:
    contents, formats = (pa.array(column, kind) for column, kind in zip(zip(*bodies), (pa.binary(), pa.string())))
    return body_state.func(contents, formats).to_pylist()


def changed(body: bytes, at: int) -> bytes:
    return body[:at] + bytes([255 - body[at]]) + body[at + 1 :]


def test_png_bodies_are_decoded_to_their_end():
    whole = png(40, 30)
    assert states(*((whole[:end], "png") for end in range(24, len(whole)))) == ["cut_off"] * (len(whole) - 24)
    data = whole.index(b"IDAT") + 4
    assert states(*((changed(whole, at), "png") for at in range(data, data + 20))) == ["damaged"] * 20
    good = [whole, whole + b"more", png(5, 3, 3, 1), png(9, 2, 6, 16), png(8, 8, 0, 8, 1, (b"\0\0" * 2 + b"\0\0\0" * 3 + b"\0" * 5 * 2 + b"\0" * 5 * 4 + b"\0" * 9 * 4))]
    assert states(*((body, "png") for body in good)) == ["whole"] * len(good)
    bad = [png(40, 30, lines=b"\x05" + bytes(120)), png(40, 31, lines=(b"\0" + bytes(120)) * 30), png(1 << 30, 1 << 30, lines=b"\0")]
    assert states(*((body, "png") for body in bad)) == ["damaged"] * len(bad)


def test_other_formats_are_followed_to_their_end():
    scan = b"\xff\xda\x00\x04\x01\x02" + b"\x11\xff\x00\x22\xff\xd3\x33"
    jpeg = jpeg_head(400, 300) + bytes(9) + scan + b"\xff\xd9"
    gif = b"GIF89a" + struct.pack("<HH", 4, 4) + b"\x80\0\0" + bytes(6) + b"\x21\xf9\x04" + bytes(5) + b"," + bytes(9) + b"\x02\x02ab\0;"
    webp = b"RIFF" + struct.pack("<I", 12) + b"WEBPVP8X" + bytes(4)
    for body, kind in ((jpeg, "jpeg"), (gif, "gif"), (webp, "webp")):
        assert states((body, kind), (body + b"x", kind), (body[:-1], kind), (None, kind), (body, None)) == ["whole", "whole", "cut_off", None, None]


@pytest.fixture()
def write(spark, tmp_path):
    before = spark.conf.get(OUTPUT_CONF, None)
    spark.conf.set(OUTPUT_CONF, f"{tmp_path}/out")

    def write_tables(**rows) -> str:
        for name, schema in TABLES.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    yield write_tables
    spark.conf.set(OUTPUT_CONF, before)


def test_no_image_is_requested_once_the_quota_is_reached(spark, write):
    root = write(coco_images=[(i, f"{i}.jpg", None, 640, 480, 1, "2020-01-01 00:00:00") for i in range(40)])
    body = png_head(640, 480) + bytes(6000)
    asked: list[str] = []

    def fetch(wanted):
        asked.extend(r.source_url for r in wanted.collect())
        number = F.regexp_extract("source_url", r"(\d+)\.jpg", 1).cast("int")
        good = number % 3 > 0
        return wanted.select("source_url", F.when(good, 200).otherwise(404).alias("status"), F.lit(None).cast("string").alias("error"), F.lit(body).alias("content"))

    ranked = [i for _, i in sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i in range(40))]
    accepted = [(i, rank) for rank, i in enumerate(ranked, 1) if i % 3]
    for quota in (10, 0, 100):
        asked.clear()
        got = download_jobs.live_coco_collection(spark, root, fetch, quota=quota).collect()
        assert sorted((r.sample_rank, r.coco_id) for r in got) == [(rank, i) for i, rank in accepted[:quota]]
        last = accepted[quota - 1][1] if 0 < quota <= len(accepted) else 40 * (quota > 0)
        assert len(asked) == len(set(asked)) == last
        out = f"{root}/out/live_coco_collection"
        stored = spark.read.parquet(f"{out}/images").collect()
        assert {r.filename for r in stored} == {r.filename for r in got} and all(bytes(r.content) == body for r in stored)
        rejected = spark.read.parquet(f"{out}/rejected").collect()
        assert len(rejected) == last - len(got) and {r.reason for r in rejected} <= {"http_error"}


def test_missing_files_are_recovered_from_the_first_url_that_works(spark, write):
    record = lambda name, url, source="listing": (name, url, source, *[None] * 13)
    good = png_head(400, 400) + bytes(2000)
    answer = lambda i, url, status=200, content=good, source="listing": (i, source, url, status, None, "image/png", content, T0)
    root = write(
        prior_manifest=[
            record("here.png", "u1"), record("empty.png", "u2"), record("empty.png", "u2"), record("two.png", "u4"),
            record("two.png", "u3"), record("strict.png", "u5", "gallery"), record("lost.png", "u6"), record("thumb.png", "u7"),
        ],
        stored_files=[
            (f"{STORE_ROOT}shard=01/here.png", 9, T0), (f"{STORE_ROOT}shard=02/here.png", 0, T0),
            (f"{STORE_ROOT}shard=01/empty.png", 0, T0), (f"{STORE_ROOT}shard=01/thumbs/thumb.png", 5, T0),
        ],
        image_bodies=[
            answer(1, "u2"), answer(2, "u2", 500), answer(3, "u3", 404), answer(4, "u4"), answer(5, "u5", source="gallery"), answer(6, "u7"),
        ],
    )
    got = {r.filename: (r.recovered, r.source, r.source_url, r.n_bytes) for r in download_jobs.missing_file_recovery(spark, root).collect()}
    lost = (False, None, None, None)
    found = lambda url: (True, "listing", url, len(good))
    assert got == {"empty.png": found("u2"), "two.png": found("u4"), "thumb.png": found("u7"), "strict.png": lost, "lost.png": lost}
    again = download_jobs.missing_file_recovery(spark, root).collect()
    assert {r.filename for r in again} == {"strict.png", "lost.png"} and not any(r.recovered for r in again)


def test_damaged_images_are_quarantined(spark, write):
    root = write()
    whole = png(400, 300)
    cut = changed(whole, whole.index(b"IDAT") + 9)
    bodies = spark.createDataFrame([(1, whole), (2, whole[:60]), (3, cut), (4, b"<html>"), (5, b"")], "body_id long, content binary")
    got = {r.body_id: r.state for r in download_jobs.damaged_image_quarantine(spark, root, bodies).collect()}
    assert got == {1: "whole", 2: "cut_off", 3: "damaged", 4: "no_image", 5: "no_image"}
    stored = spark.read.parquet(f"{root}/out/damaged_image_quarantine/images").where("state = 'whole'").collect()
    assert [bytes(r.content) for r in stored] == [whole]
