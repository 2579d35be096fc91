"""Library code writes files only into folders it creates in the same run."""

from __future__ import annotations

import pathlib

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "tiffin"


def test_no_file_writer_uses_overwrite_mode():
    offenders = []
    for path in LIBRARY.rglob("*.py"):
        for lineno, line in enumerate(path.read_text().splitlines(), 1):
            if 'mode("overwrite")' in line and ".jdbc(" not in line and "jdbc" not in path.name:
                offenders.append(f"{path.name}:{lineno}")
    assert offenders == []

