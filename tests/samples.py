"""Folders of sample tables."""

from __future__ import annotations

import os


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
