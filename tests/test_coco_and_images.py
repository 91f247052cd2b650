"""COCO instances files and the full-decode image check, on files the tests write."""

from __future__ import annotations

import json
import os
import struct
import zlib

from picsift.operators.coco import images_by_category
from picsift.sources.coco import convert_instances, read_instances
from picsift.sources.files import decoded_image_sizes

# A made-up instances file: segmentation mixes polygons and run-length objects.
INSTANCES = {
    "info": {"description": "test"},
    "images": [
        {"id": 9, "file_name": "000000000009.jpg", "coco_url": "http://img.example/9.jpg", "width": 640,
         "height": 480, "license": 1, "date_captured": "2013-11-14 16:28:13"},
        {"id": 25, "file_name": "000000000025.jpg", "coco_url": None, "width": 500, "height": 375,
         "license": 2, "date_captured": "2013-11-14 16:28:14"},
    ],
    "annotations": [
        {"id": 1, "image_id": 9, "category_id": 7, "bbox": [1.0, 2.0, 3.0, 4.0], "area": 12.0, "iscrowd": 0,
         "segmentation": [[1, 2, 3, 4]]},
        {"id": 2, "image_id": 25, "category_id": 88, "bbox": [0, 0, 1, 1], "area": 1.0, "iscrowd": 1,
         "segmentation": {"counts": [1, 2], "size": [2, 2]}},
    ],
    "categories": [{"id": 7, "name": "tv", "supercategory": "electronic"},
                   {"id": 88, "name": "tv ", "supercategory": "electronic"}],
}


def test_instances_file(spark, out_dir):
    path = os.path.join(out_dir, "instances.json")
    with open(path, "w") as fh:
        json.dump(INSTANCES, fh, indent=2)
    images, annotations, categories = read_instances(spark, path)
    assert sorted(r.image_id for r in images.collect()) == [9, 25]
    assert {(r.ann_id, r.category_id) for r in annotations.collect()} == {(1, 7), (2, 88)}
    selected = images_by_category(images, annotations, categories, ["tv"]).collect()
    assert [(r.image_id, r.coco_url) for r in selected] == [(9, "http://img.example/9.jpg")]
    convert_instances(spark, path, out_dir)
    assert spark.read.parquet(os.path.join(out_dir, "coco_categories.parquet")).count() == 2


def _png(width: int, height: int) -> bytes:
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    raw = b"".join(b"\x00" + b"\x00" * ((width + 7) // 8) for _ in range(height))
    header = struct.pack(">IIBBBBB", width, height, 1, 0, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_full_decode_check(spark, out_dir):
    folder = os.path.join(out_dir, "images")
    os.makedirs(folder)
    with open(os.path.join(folder, "good.png"), "wb") as fh:
        fh.write(_png(40, 30))
    with open(os.path.join(folder, "broken.png"), "wb") as fh:
        fh.write(_png(40, 30)[:30])
    got = {os.path.basename(r.path): (r.width, r.height) for r in decoded_image_sizes(spark, folder).collect()}
    assert got == {"good.png": (40, 30), "broken.png": (None, None)}
