"""Raw files in the folder that all machines share, written and read inside tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create_file(folder: str, suffix: str):
    """``(path, stream)`` of a new file in ``folder``.

    Every call makes a name of its own, so a repeated or speculative task never
    touches another's file. Readers take the names from the table that the job
    commits, and so never see what a failed task left.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, local = _resolve(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local, compression=None)


def open_file(path: str):
    """The file as a seekable stream."""
    system, local = _resolve(path)
    return system.open_input_file(local)
