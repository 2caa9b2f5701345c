"""The command line, run in-process against the test session."""

from __future__ import annotations

import os

from sparkferry.__main__ import main
from sparkferry.session import new_work_dir


def test_clean_and_index_then_route_logs(spark, sf001, capsys):
    work = new_work_dir(spark, "t-cli")
    assert main(["clean-and-index", "--table", "products", "--tables", sf001,
                 "--index-root", os.path.join(work, "idx"), "--run-date", "2026-04-06"]) == 0
    assert "documents written to es_index_2026_04_06" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(work, "idx", "documents", "index_name=es_index_2026_04_06"))
    out = os.path.join(work, "routes")
    assert main(["route-logs", "--tables", sf001, "--output", out, "--level", "INFO"]) == 0
    routes = sorted(d for d in os.listdir(out) if d.startswith("route="))
    assert routes == ["route=console", "route=file"]
