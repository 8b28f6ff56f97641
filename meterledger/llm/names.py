"""Find names that occur more than once, and keep sorted arrays that all workers can read.

A name is a 64-bit hash of something large, such as a passage.  Tasks sort their
names and send each once, with the number of times it occurred, so a name that
a third of all rows share costs one entry a task.  What is repeated is stored as
sorted arrays in the shared checkpoint folder, one file for each range of
hashes.  Workers map the files into memory and read the pages they need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meterledger.sources.sinks import scratch_path

# Names that a task gathers before it sorts them.
PENDING = 2_000_000


def array_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder for arrays, as a URL."""
    folder = scratch_path(spark, name)
    return folder if "://" in folder else "file://" + folder.removeprefix("file:")


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def store_array(folder: str, values: np.ndarray) -> str:
    """Write an array under a new name, so that a repeated task disturbs nothing."""
    name = uuid.uuid4().hex
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    return name


def load_array(folder: str, name: str, kind: type) -> np.ndarray:
    """Map a stored array into memory; one in a remote store is copied first, and its copy ends with the process."""
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
    with tempfile.NamedTemporaryFile() as copy:
        with system.open_input_stream(f"{path}/{name}") as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        return np.memmap(copy.name, dtype=kind, mode="r")


def by_part(rows: DataFrame, parts: int) -> DataFrame:
    return rows.repartition(parts, "part").sortWithinPartitions("part")


@dataclass
class Names:
    """Names that occur more than once, each with the mark of its first holder."""

    folder: str
    parts: int
    files: dict[int, tuple[str, int]]
    opened: dict[int, np.ndarray] = field(default_factory=dict)

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each name is repeated, and the mark stored with it."""
        order = np.argsort(names)
        keys = names[order]
        known, marks = np.zeros(len(names), dtype=bool), np.zeros(len(names), dtype=np.uint64)
        edges = np.searchsorted(part_of(keys, self.parts), np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(edges)):
            file, size = self.files.get(int(p), ("", 0))
            if size:
                if p not in self.opened:
                    self.opened[p] = load_array(self.folder, file, np.uint64)
                stored, own = self.opened[p], slice(edges[p], edges[p + 1])
                at = np.minimum(np.searchsorted(stored[:size], keys[own]), size - 1)
                known[order[own]] = stored[at] == keys[own]
                marks[order[own]] = stored[size + at]
        return known, marks


def _group(names: np.ndarray, marks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in order, with the least mark and the number of occurrences of each."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    return names[first], np.minimum.reduceat(marks[order], first), np.add.reduceat(counts[order], first)


def _gather(parts: int, name_rows: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, marks, size = [], [], 0

        def flush() -> pa.RecordBatch:
            keys, least, counts = _group(np.concatenate(names), np.concatenate(marks), np.ones(size, dtype=np.int64))
            edges = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
            own = [slice(edges[p], edges[p + 1]) for p in range(parts)]
            marked = least.any()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts, dtype=np.int32)), pa.array([keys[o].tobytes() for o in own], pa.binary()),
                 pa.array([least[o].tobytes() if marked else b"" for o in own], pa.binary()),
                 pa.array([np.minimum(counts[o], 2).astype(np.uint8).tobytes() for o in own], pa.binary())],
                names=["part", "names", "marks", "counts"])

        for batch in batches:
            for own, own_marks in name_rows(batch):
                names.append(own)
                marks.append(np.zeros(len(own), dtype=np.uint64) if own_marks is None else own_marks)
                size += len(own)
                if size > PENDING:
                    yield flush()
                    names, marks, size = [], [], 0
        if size:
            yield flush()
    return run


def _keep_repeated(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b["part"].to_pylist(), b["names"], b["marks"], b["counts"]))
        for part, own in groupby(rows, key=lambda r: r[0]):
            names, marks, counts = [], [], []
            for _, n, m, c in own:
                names.append(np.frombuffer(n.as_buffer(), dtype=np.uint64))
                stored = np.frombuffer(m.as_buffer(), dtype=np.uint64)
                marks.append(stored if len(stored) else np.zeros(len(names[-1]), dtype=np.uint64))
                counts.append(np.frombuffer(c.as_buffer(), dtype=np.uint8).astype(np.int64))
            keys, least, total = _group(np.concatenate(names), np.concatenate(marks), np.concatenate(counts))
            keys, least = keys[total > 1], least[total > 1]
            if len(keys):
                file = store_array(folder, np.concatenate((keys, least)))
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([file]), pa.array([len(keys)])],
                                                 names=["part", "file", "size"])
    return run


def repeated_names(rows: DataFrame, folder: str, name_rows: Callable) -> Names:
    """Sort the names that ``name_rows`` gives to parts of the rows, and keep those that occur twice or more.

    ``name_rows`` takes an Arrow batch and yields arrays of names with their marks (or None).
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = rows.mapInArrow(_gather(parts, name_rows), "part int, names binary, marks binary, counts binary")
    stored = (by_part(named.where("octet_length(names) > 0"), parts)
              .mapInArrow(_keep_repeated(folder), "part int, file string, size long").collect())  # a row for each part
    return Names(folder, parts, {r.part: (r.file, r.size) for r in stored})
