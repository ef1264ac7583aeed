"""Files that tasks write and read themselves in storage that the whole cluster shares."""

from __future__ import annotations

import re

from pyarrow import fs


def shared_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system for a folder as Spark names it, and the folder's name there.

    Spark writes ``s3a://`` or ``file:/`` where Arrow knows ``s3://`` and ``file:///``.
    """
    path = re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
