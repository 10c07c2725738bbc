"""Stopping a job at the worst moments, and seeing which files it has touched."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from meterlake.sources.store import Table


@contextmanager
def stopped_at_write(number: int = 1, when: str = "midway", table: Table | None = None):
    """Expect the block to fail at its ``number``-th write to ``table``, or to any table.

    It fails ``before``, ``after`` or ``midway``: with some of the rows appended, or with the old
    partitions gone and only some of the new rows in their place.
    """
    writes = []

    def unreliable(write):
        def write_or_stop(self, rows, *arguments, **options):
            if table is None or self.path == table.path:
                writes.append(self.path)
            if len(writes) < number or when == "after":
                write(self, rows, *arguments, **options)
            elif when == "midway":
                lost = (
                    {"clear": self.parts_of(rows)}
                    if write.__name__ == "overwrite"
                    else {}
                )
                write(self, rows.limit(1), **lost)
            if len(writes) >= number:
                raise RuntimeError("stopped by the test")

        return write_or_stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(Table, "append", unreliable(Table.append))
        patch.setattr(Table, "overwrite", unreliable(Table.overwrite))
        yield


def list_data_files(folder: Path | str, pattern: str = "**") -> set[Path]:
    """Every write makes new names, so equal sets mean that nothing was rewritten."""
    return set(Path(folder).glob(f"{pattern}/*.parquet"))


def corrupt_files(files: set[Path]) -> None:
    """Spoil files without changing their times, so that a job fails if it opens one."""
    assert files
    for file in files:
        before = file.stat()
        file.write_bytes(bytes(before.st_size))
        os.utime(file, ns=(before.st_atime_ns, before.st_mtime_ns))
