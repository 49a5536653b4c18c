"""The one-order command line: the order number is a trimmed text parameter, cells and the
document are written."""

from __future__ import annotations

import os
import subprocess
import sys

import pandas as pd


def test_order_command_writes_cells_and_document(sf_tiny, tmp_dir):
    orders = pd.read_parquet(os.path.join(sf_tiny, "rental_orders.parquet"))
    trade_no = sorted(orders.trade_no.dropna())[0]
    out = os.path.join(tmp_dir, "out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    result = subprocess.run([sys.executable, "-m", "ledgerlens.cli", "order", "--tables", sf_tiny, "--order",
                             f"  {trade_no} ", "--out", out, "--master", "local[2]"],
                            capture_output=True, text=True, env=env, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    assert os.listdir(os.path.join(out, "documents")) == [f"{trade_no}.docx"]
    cells = pd.read_parquet(os.path.join(out, "cells"))
    assert set(cells.request_trade_no) == {trade_no}
