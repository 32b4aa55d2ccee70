"""The command line runs a job and writes its result; the registry lists every job."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "vip")
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    cmd = [sys.executable, "-m", "plaza", "vip_customers", sf0001, out, "min_orders=3", "over=1000000"]
    subprocess.run(cmd, check=True, env=env, cwd=str(tmp_path), timeout=600, capture_output=True)
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.order_count >= 3 for r in rows)
