"""Header profiling against hand-built headers, including cut-off ones."""

from __future__ import annotations

from picsift.operators.attempts import with_profile
from tests.builders import gif_head, jpeg_head, png_head, webp_vp8x_head

CASES = [
    (png_head(640, 480), "png", 640, 480),
    (png_head(640, 480)[:20], "png", None, None),
    (png_head(0, 480), "png", None, None),
    (png_head(0xFFFFFFFF, 480), "png", None, None),
    (png_head(640, 0x80000000), "png", None, None),
    (gif_head(300, 200), "gif", 300, 200),
    (webp_vp8x_head(1920, 1080), "webp", 1920, 1080),
    (b"RIFF\x10\x00\x00\x00WEBPVP8 \x00\x00", "webp", None, None),
    (jpeg_head(1200, 900), "jpeg", 1200, 900),
    (jpeg_head(1200, 900, sof=0xC2), "jpeg", 1200, 900),
    (jpeg_head(800, 600, app_segments=4), "jpeg", 800, 600),
    (jpeg_head(800, 600)[:-4], "jpeg", None, None),
    (b"\xff\xd8\xff\xe0\x00\x01", "jpeg", None, None),
    (b"\xff\xd8\x00\x00\x00\x00\x00\x00", "jpeg", None, None),
    (b"<!DOCTYPE html><html>", None, None, None),
    (b"", None, None, None),
    (None, None, None, None),
]


def test_profile(spark):
    rows = [(i, head) for i, (head, _f, _w, _h) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "attempt_id int, body_head binary")
    got = {r.attempt_id: (r.format, r.width, r.height) for r in with_profile(df).collect()}
    assert got == {i: (f, w, h) for i, (_b, f, w, h) in enumerate(CASES)}
