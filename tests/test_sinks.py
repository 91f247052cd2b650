"""Manifest exports round-trip every record; sheets and the image store keep their shape."""

from __future__ import annotations

import datetime
import os

import pytest
from picsift.sinks.images import export_files, write_image_store
from picsift.sources.files import read_manifest_csv, read_manifest_json, write_manifest_csv, write_manifest_json
from tests.builders import manifest_frame

T = datetime.datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=datetime.timezone.utc)

# Made-up captions with quotes, commas, newlines, Unicode and trailing spaces.
RECORDS = [
    {"filename": "photo_api_1.jpg", "source_url": "https://a.example/1.jpg", "source": "photo_api",
     "description": 'He said "cozy", then\nleft ', "photo_id": "p1", "downloaded_at": T, "width": 640,
     "height": 480, "n_bytes": 1234},
    {"filename": "tag_api_2.jpg", "source_url": "https://a.example/2.jpg?x=1,2", "source": "tag_api",
     "title": "salón con chimenea, ünïcode", "has_tv": True, "coco_id": 9},
    {"filename": "sample_000_3.jpg", "source_url": "https://a.example/3.jpg", "source": "sample_dataset",
     "category": "living_room", "has_tv": False},
]


def _key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_json_round_trip_keeps_every_value(spark, out_dir):
    df = manifest_frame(spark, RECORDS + RECORDS[:1])
    path = os.path.join(out_dir, "manifest_json")
    write_manifest_json(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert "null" not in text
    assert _key(read_manifest_json(spark, path).collect()) == _key(df.collect())


def test_csv_round_trip_keeps_every_record(spark, out_dir):
    df = manifest_frame(spark, RECORDS + [{**RECORDS[2], "description": ""}])
    path = os.path.join(out_dir, "manifest_csv")
    write_manifest_csv(df, path)
    back = read_manifest_csv(spark, path).collect()
    expected = [{k: (None if v == "" else v) for k, v in r.asDict().items()} for r in df.collect()]
    assert _key([tuple(e.values()) for e in expected]) == _key(back)
    assert back[0].downloaded_at is None or back[0].downloaded_at.microsecond in (0, 456789)


def test_csv_scan_of_missing_path_is_empty(spark, out_dir):
    assert read_manifest_csv(spark, os.path.join(out_dir, "absent")).count() == 0


def test_image_store_and_export(spark, out_dir):
    images = spark.createDataFrame(
        [("photo_api", "a.jpg", "u1", b"\x89PNGaaaa"), ("tag_api", "b.png", "u2", b"\xff\xd8bbb")],
        "source string, filename string, source_url string, content binary",
    )
    store = os.path.join(out_dir, "store")
    write_image_store(images, store)
    write_image_store(images.limit(1), store)
    assert spark.read.parquet(store).count() == 1
    export_files(images, "file://" + os.path.join(out_dir, "files"))
    with open(os.path.join(out_dir, "files", "tag_api", "b.png"), "rb") as fh:
        assert fh.read() == b"\xff\xd8bbb"
    clash = images.union(spark.createDataFrame([("photo_api", "a.jpg", "u3", b"x")], images.schema))
    with pytest.raises(ValueError):
        export_files(clash, "file://" + os.path.join(out_dir, "files2"))
