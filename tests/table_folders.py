"""Folders of test tables below the one that ``TEST_DATA_DIR`` names."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


def _odd_dir() -> str | None:
    root = os.environ.get("TEST_DATA_DIR", "").rstrip("/")
    candidates = [f"{root}/odd", f"{os.path.dirname(root)}/odd"]
    for c in candidates:
        if root and os.path.exists(f"{c}/hotels.parquet"):
            return c
    return None


def table_dirs() -> list[str]:
    """Table folders every query is checked on: the smallest scale and, if present, the odd copy."""
    dirs = [f"{data_root()}/sf0.001"]
    odd = _odd_dir()
    if odd:
        dirs.append(odd)
    return dirs
