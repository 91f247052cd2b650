"""Dataset jobs against expected rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import json

from picsift.operators import labels as lb
from picsift.operators.attempts import judged_attempts
from picsift.operators.reports import refetch_queue
from picsift.schemas import ANNOTATION_LABELS
from picsift.sources.files import read_manifest_array
from tests.builders import T0, log_frame, log_row, manifest_frame


def test_refetch_queue(spark):
    rows = [
        log_row(1, source_url="a", status=404), log_row(2, source_url="a", error="reset", status=None),
        log_row(3, source_url="b", status=500), log_row(4, source_url="b"),
        log_row(5, source_url="c", status=500), log_row(6, source_url="c", status=500, source="tag_api"),
        log_row(7, source_url="d", n_bytes=10),
    ]
    manifest = manifest_frame(spark, [{"filename": "c", "source": "photo_api", "source_url": "c"}])
    got = refetch_queue(judged_attempts(log_frame(spark, [*rows, rows[0]])), manifest).collect()
    times = {r.source_url: r.last_fetched_at.replace(tzinfo=datetime.timezone.utc) - T0 for r in got}
    assert {(r.source, r.source_url, r.n_attempts) for r in got} == {("photo_api", "a", 2), ("tag_api", "c", 1), ("photo_api", "d", 1)}
    reasons = {r.source_url: r.last_reason for r in got}
    assert reasons["a"] == "transport_error" and reasons["c"] == "http_error" and reasons["d"] != "ok"
    assert times["a"] == datetime.timedelta(seconds=2)


def test_labelled_images(spark):
    def label(i, filename, tv, box, room="Living Room", score=3):
        return (i, filename, tv, False, box, " 1,2", room, score, "ann", T0)

    labels = [
        label(1, "a.jpg", True, " 1, 2,3,4 "), label(2, "a.jpg", False, "x", room=""), label(3, "a.jpg", True, "1,2,3,4\n"),
        label(4, "two.jpg", False, None), label(5, "none.jpg", False, None),
    ]
    manifest = [("a.jpg", "u", "gallery"), ("a.jpg", "u", "gallery"), ("a.jpg", "u", "api"), ("two.jpg", "u", "x"), ("two.jpg", "v", "x")]
    manifest = manifest_frame(spark, [dict(zip(("filename", "source_url", "source"), row)) for row in manifest])
    files = spark.createDataFrame([("s2/a.jpg", "a.jpg", 5), ("s1/a.jpg", "a.jpg", 5), ("s3/a.jpg", "a.jpg", 0)], "path string, name string, length bigint")
    checked = lb.annotation_problems(spark.createDataFrame(labels, ANNOTATION_LABELS), manifest)
    got = {r.label_id: r for r in lb.labelled_images(checked, manifest, files).collect()}
    assert {i: r.problem for i, r in got.items()} == {1: None, 2: None, 3: "bad_tv_bbox", 4: "ambiguous_file", 5: "unknown_file"}
    first = got[1]
    assert (first.source_url, first.sources, first.paths) == ("u", ["api", "gallery"], ["s1/a.jpg", "s2/a.jpg"])
    assert (first.tv_bbox, first.fireplace_bbox, first.room_type) == ("1,2,3,4", None, "living_room")
    assert (got[2].tv_bbox, got[2].room_type) == (None, None)


def test_manifest_array(spark, tmp_path):
    path = tmp_path / "manifest.json"
    path.write_text('[\n {"source_url": "ü\\n\\"", "filename": "a",\n  "title": "", "downloaded_at": 1772366400.123456},\n {"filename": "a"}\n]\n')
    first, second = sorted(read_manifest_array(spark, str(path)).collect(), key=lambda r: r.source_url is None)
    assert (first.source_url, first.title, first.source) == ('ü\n"', "", None)
    assert first.downloaded_at.replace(tzinfo=datetime.timezone.utc) == T0 + datetime.timedelta(microseconds=123456)
    assert second.filename == "a" and second.downloaded_at is None
    path.write_text('[{}, {"filename": null}]')
    assert len(read_manifest_array(spark, str(path)).collect()) == 2
    path.write_text("[]")
    assert read_manifest_array(spark, str(path)).collect() == []
    assert read_manifest_array(spark, str(path)).count() == 0


def test_manifest_array_is_read_in_parts(spark, tmp_path):
    """Titles and an unknown inner object are made up to hold what could be taken for a record's end."""
    titles = ['}', '{', '"}', '\\', '\\"},\n{"', "} , {" * 9, "", "é}"]
    rows = [{"filename": str(i), "more": [{"a": {}}, {"b": "}"}], "title": titles[i % 8]} for i in range(400)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for indent, part in ((2, 1997), (None, 997)):
            path = tmp_path / f"{indent}-{part}.json"
            path.write_text(json.dumps(rows, indent=indent, ensure_ascii=False), encoding="utf-8")
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(part))
            spark.conf.set("spark.sql.files.openCostInBytes", str(part))
            read = read_manifest_array(spark, str(path))
            assert read.rdd.getNumPartitions() > 20
            assert sorted((int(r.filename), r.title) for r in read.collect()) == [(i, titles[i % 8]) for i in range(400)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset("spark.sql.files.openCostInBytes")
