"""The command line lists the reports and runs one of them."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def _run(*args: str) -> str:
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([str(REPO), os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run(
        [sys.executable, "-m", "courierlens", *args], capture_output=True, text=True, timeout=600, check=True, cwd=REPO, env=env
    )
    return done.stdout


def test_list_names_every_report():
    from courierlens.catalog import REPORTS

    names = {line.split()[0] for line in _run("--list").splitlines() if line.strip()}
    assert names == set(REPORTS)
