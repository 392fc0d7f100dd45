"""Flat arrays in a shared folder, written by tasks and memory-mapped by the workers that read them."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

#: Rows that carry sorted keys and their counts to the part they belong to.
COUNTS = "part int, keys binary, counts binary"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under a passing name and rename it, so that a repeated task leaves one whole file."""
    files, root = open_folder(folder)
    passing = f"{root}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(passing) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    files.move(passing, f"{root}/{name}")


def map_array(folder: str, name: str, dtype) -> np.ndarray:
    """Map an array from the shared folder; from a remote store, through a local copy that has no name left."""
    files, root = open_folder(folder)
    path = f"{root}/{name}"
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with tempfile.TemporaryFile() as copy:
        with files.open_input_stream(path) as source:
            shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.empty(0, dtype)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts[order], starts)


def dealt(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Sorted counts cut at the parts' bounds, one row per part."""
    cuts = np.searchsorted(keys, bounds)
    parts = [i for i in range(len(bounds) - 1) if cuts[i] < cuts[i + 1]]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), *(pa.array([x[cuts[i]:cuts[i + 1]].tobytes() for i in parts], pa.binary())
                                       for x in (keys.astype("<u8"), counts.astype("<i8")))], ["part", "keys", "counts"])


def gathered(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """The part of a group of such rows, with its keys and counts merged."""
    keys, counts = (b"".join(table[c].to_pylist()) for c in ("keys", "counts"))
    return table["part"][0].as_py(), *summed(np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8"))
