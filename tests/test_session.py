"""The session builder leaves the choice of the master to whoever submits the job."""

from __future__ import annotations

import os
import subprocess
import sys


def test_submitted_master_is_kept():
    code = "from picsift.session import build_session; print('master', build_session().sparkContext.master)"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "master local[2]" in done.stdout
