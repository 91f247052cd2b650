"""Manifest operators on small made-up manifests."""

from __future__ import annotations
from picsift.operators import labels as lb
from picsift.session import output_dir, stage_dir, state_dir

ROWS = [
    {"filename": "a.jpg", "source": "photo_api", "source_url": "u1", "description": "Big TV wall", "title": None},
    {"filename": "b.jpg", "source": "tag_api", "source_url": "u2", "description": None, "title": "HDTV wall"},
    {"filename": "c.jpg", "source": None, "source_url": "u3"},
    {"filename": "c.jpg", "source": None, "source_url": "u4"},
    {"filename": "c.jpg", "source": None, "source_url": "u4"},
]


def _names(df):
    return sorted(r.filename for r in df.collect())


def test_room_normalisation(spark):
    df = spark.createDataFrame(
        [("Living Room",), (" living_room",), ("",), (None,), ("  ",), ("Bed\\tRoom",)], "room_type string"
    )
    got = [r[0] for r in df.select(lb.normalized_room()).collect()]
    assert got == ["living_room", "living_room", None, None, None, "bed\\troom"]


def test_job_folders(spark):
    assert output_dir(spark, "x").endswith("/x")
    assert state_dir(spark, "x", "/a") != state_dir(spark, "x", "/b")
    assert state_dir(spark, "x", "/a") == state_dir(spark, "x", "/a")
    assert stage_dir(spark, "x", "/a").startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
