"""The daily job as a submitted program: shipped as an archive, run on the submission's own master."""

from __future__ import annotations

import os
import shutil
import subprocess
from pathlib import Path

import pyspark
import pytest

import geoenrich
from geoenrich.__main__ import main

PACKAGE = Path(geoenrich.__file__).parent


def _submit(scratch: str, **inputs: str) -> subprocess.CompletedProcess:
    archive = shutil.make_archive(f"{scratch}/package/geoenrich", "zip", PACKAGE.parent, PACKAGE.name)
    program = shutil.copy(PACKAGE / "__main__.py", f"{scratch}/package/program.py")
    settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": f"{scratch}/shared"}
    command = [f"{Path(pyspark.__file__).parent}/bin/spark-submit", "--master", "local[4]", "--py-files", archive]
    command += [part for name, value in settings.items() for part in ("--conf", f"{name}={value}")]
    command += [program, *[part for name, value in inputs.items() for part in (f"--{name}", value)]]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    return subprocess.run(command, cwd=scratch, env=env, capture_output=True, text=True, timeout=600)


def test_a_missing_argument_ends_the_program(capsys):
    with pytest.raises(SystemExit) as stopped:
        main(["--hotels", "h", "--weather", "w", "--output", "o"])
    assert stopped.value.code == 2 and "--gazetteer" in capsys.readouterr().err
