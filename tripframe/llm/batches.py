"""Shared steps of functions that work on Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa

#: Characters worked on together, so that a batch of very long texts stays small.
RUN_CHARS = 4_000_000


#: Gives memory that was freed back to the system; only the GNU C library has it.
trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)


def runs(values: pa.Array, most: int = RUN_CHARS) -> Iterator[list[str]]:
    """The texts of a batch in runs of about ``most`` characters; NULL reads as empty.

    Memory that earlier batches no longer use goes back to the system at the end, as
    worker processes outlive a stage."""
    run: list[str] = []
    size = 0
    for value in values:
        run.append(value.as_py() or "")
        size += len(run[-1])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run
    pa.default_memory_pool().release_unused()
    trim(0)


def structs(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.StructArray:
    """Rows as one Arrow array of structs with these fields."""
    values = list(zip(*rows, strict=True)) if rows else [()] * len(columns)
    return pa.StructArray.from_arrays(
        [pa.array(v, k) for v, k in zip(values, columns.values(), strict=True)],
        list(columns),
    )


def read_bytes(path: str) -> bytes:
    """A small file that the driver can read, to send along with the tasks."""
    with open(path, "rb") as file:
        return file.read()
