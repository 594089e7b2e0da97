"""The command line loads a warehouse version and writes a report."""

import os
import subprocess
import sys
import tempfile

from tests.helpers import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-m", "loomhouse", *args], cwd=REPO, env=env,
                          capture_output=True, text=True, timeout=600)


def test_load_then_report(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = data_dir("sf0.001")
    loaded = _run("load", "--sources", base, "--initial", base, "--warehouse", os.path.join(work, "wh"),
                  "--run-ts", "2025-01-01T00:00:00+00:00")
    assert loaded.returncode == 0, loaded.stderr[-2000:]
    paths = dict(line.split("\t") for line in loaded.stdout.strip().splitlines() if "\t" in line)
    assert set(paths) >= {"d_craftsmans", "d_customers", "d_products", "f_orders",
                          "craftsman_report_datamart", "load_dates_craftsman_report_datamart"}
    out = os.path.join(work, "report")
    reported = _run("report", "--tables", base, "--as-of", "2025-01-01", "--out", out)
    assert reported.returncode == 0, reported.stderr[-2000:]
    assert spark.read.parquet(out).count() > 0
    assert spark.read.parquet(paths["load_dates_craftsman_report_datamart"]).count() == \
        spark.read.parquet(os.path.join(base, "load_dates_craftsman_report_datamart.parquet")).count() + 1
