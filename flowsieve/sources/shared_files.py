"""Direct file I/O from Spark tasks, on storage shared by all executors.

A task gives each file a unique name and reports it in its output rows. Only rows from the committed task
attempt are read, so files left by failed or duplicate attempts are harmless.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)
