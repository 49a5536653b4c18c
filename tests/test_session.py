"""Sessions outside the package's folder, whose Python workers get the package from Spark."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from ledgerlens.session import unsorted_writes

SCRIPT = """
import sys
sys.path.append(sys.argv[1])  # for this process alone
from ledgerlens.plans.documents import read_documents, write_documents
from ledgerlens.session import build_session
spark = build_session("local[1]")
cells = spark.createDataFrame([("1", 14, 0, 1, "ip", "ip")],
                              "request_trade_no string, section_no int, row_no int, col_no int, label string, value string")
write_documents(cells, sys.argv[2])
assert read_documents(cells, sys.argv[2]).count() == 1
"""


def test_workers_import_the_shipped_package(tmp_dir):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    root = str(Path(__file__).parent.parent)
    run = subprocess.run([sys.executable, "-c", SCRIPT, root, tmp_dir], cwd=tmp_dir, env=env, capture_output=True, text=True,
                         timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]


def test_partitioned_writes_need_no_sort(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "0")  # Spark's default, as in sessions made otherwise
    try:
        with unsorted_writes(spark, 14):
            assert spark.conf.get(name) == "14"
        assert spark.conf.get(name) == "0"
    finally:
        spark.conf.set(name, before)
