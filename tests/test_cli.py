"""The command-line entry point runs a job end to end and resumes."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

from tests.conftest import tables_dir

REPO = Path(__file__).resolve().parents[1]


def run_cli(*args):
    env = dict(os.environ, PYTHONPATH=str(REPO))
    return subprocess.run([sys.executable, "-m", "rillet.cli", *args], cwd=REPO, env=env,
                          capture_output=True, text=True, timeout=600)


def test_land_topic_once_then_resume(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    shutil.copy(f"{tables_dir('sf0.001')}/topic_records.parquet", src)
    out, ck = f"{scratch}/landed", f"{scratch}/ck"
    first = run_cli("land-topic", "--source", src, "--output", out, "--checkpoint", ck, "--once")
    assert first.returncode == 0, first.stderr[-2000:]
    again = run_cli("land-topic", "--source", src, "--output", out, "--checkpoint", ck, "--once")
    assert again.returncode == 0, again.stderr[-2000:]
    landed = spark.read.parquet(out)
    source = spark.read.parquet(src)
    assert landed.count() == source.select("topic", "partition", "offset").distinct().count()
