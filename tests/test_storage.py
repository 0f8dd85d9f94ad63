"""Versioned tables and the checkpoint folder."""

import os
import subprocess
import sys
import tempfile

from marquee.plans.storage import TableStore


def test_only_committed_versions_are_read(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(3), "t")
    # A half-written newer version (no _SUCCESS marker) must never be read.
    os.makedirs(os.path.join(scratch_dir, "t", "v99999999999999999999-broken"))
    assert store.read("t").count() == 3
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert len(store.versions("t")) == 2


def test_batches_are_appended_once(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append_batch(spark.range(2), "log", 0)
    store.append_batch(spark.range(2), "log", 0)
    store.append_batch(spark.range(3), "log", 1)
    assert store.read_batches("log").count() == 5
    assert store.has_batch("log", 1) and not store.has_batch("log", 2)


def test_local_session_without_checkpoint_setting_gets_a_folder():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from marquee.plans.storage import checkpoint_root\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "root = checkpoint_root(s)\n"
        "assert root and s.sparkContext.getCheckpointDir() is not None, root\n"
        "print('ok')\n"
    )
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="marquee-noconf-"))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = repo + os.pathsep + env.get("PYTHONPATH", "")
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]
