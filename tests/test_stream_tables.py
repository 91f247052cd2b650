"""Changes per micro-batch, replays included. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import time

from picsift.streaming.manifest_stream import host_error_windows_stream
from picsift.streaming.tables import read_latest, write_changes
from tests.builders import T0, log_frame, log_row

SCHEMA = "key string, value bigint"


def test_latest_batch_wins_and_replays_change_nothing(spark, out_dir):
    base = out_dir + "/result"

    def rows():
        return sorted(tuple(r) for r in read_latest(spark, base, ["key"], SCHEMA).collect())

    assert rows() == []
    write_changes(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), base, 0, ["key"])
    write_changes(spark.createDataFrame([("a", 2), ("c", 2)], SCHEMA), base, 1, ["key"])
    expected = [("a", 2), ("b", 1), ("c", 2)]
    assert rows() == expected
    write_changes(spark.createDataFrame([("a", 2), ("c", 2)], SCHEMA), base, 1, ["key"])
    write_changes(spark.createDataFrame([], SCHEMA), base, 2, ["key"])
    assert rows() == expected


def test_merged_batches_are_not_read_again(spark, out_dir):
    base = out_dir + "/result"
    expected = {}
    for batch in range(7):
        rows = [(f"k{batch % 3}", batch), (f"k{batch}", -batch)][: 1 + (batch > 2)]
        rows = list(dict(rows).items())
        expected |= dict(rows)
        write_changes(spark.createDataFrame(rows, SCHEMA), base, batch, ["key"], merge_every=3)
        assert dict(map(tuple, read_latest(spark, base, ["key"], SCHEMA).collect())) == expected
    files = read_latest(spark, base, ["key"], SCHEMA).inputFiles()
    assert {f.rsplit("/", 3)[1] + "/" + f.rsplit("/", 3)[2] for f in files} == {"result_merged/batch=5", "result/batch=6"}
    # A merge that was stopped before its end is ignored.
    os.remove(f"{base}_merged/batch=5/_SUCCESS")
    assert dict(map(tuple, read_latest(spark, base, ["key"], SCHEMA).collect())) == expected


def test_rows_in_a_late_file_still_count(spark, out_dir):
    arriving = os.path.join(out_dir, "log")
    hours = datetime.timedelta(hours=1)
    # The last row is logged a minute before its window closes for good, but its file comes after a later one.
    rows = [
        log_row(1, fetched_at=T0 + 3.1 * hours, logged_at=T0 + 3.1 * hours),
        log_row(2, fetched_at=T0 + 3.1 * hours, logged_at=T0 + 3.1 * hours),
        log_row(3, fetched_at=T0 + hours / 60, logged_at=T0 + 2.98 * hours),
    ]
    for row in rows:
        log_frame(spark, [row]).coalesce(1).write.mode("append").parquet(arriving)
        time.sleep(1.1)
    got = host_error_windows_stream(spark, arriving, os.path.join(out_dir, "state"), max_files_per_trigger=1).collect()
    assert sorted(r.n_attempts for r in got) == [1, 2]
