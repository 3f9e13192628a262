"""Table compaction and retention helpers. Jobs never delete table data, so concurrent readers are safe."""

import posixpath
from collections import Counter

from linegauge.sources.tables import Table, partition_of


def compact(table: Table) -> None:
    """Compact each partition fragmented by streaming appends into a single folder."""
    if not table.partition_by:
        if len(table.folders) > 1:
            table.overwrite(table.read(), table.notes)
    elif fragmented := [
        value
        for value, count in Counter(map(partition_of, table.folders)).items()
        if count > 1
    ]:
        table.replace_partitions(fragmented, table.read(fragmented))


def list_unreferenced_folders(table: Table) -> list[str]:
    """List the data folders that the table does not reference, for use by a retention job.

    The result includes both replaced folders and writes still in progress.
    """
    referenced = set(table.folders)
    referenced_writes, unreferenced = {
        folder.partition("/")[0] for folder in referenced
    }, []
    for write_dir in table.data.subfolders():
        partition_dirs = [
            f"{write_dir}/{partition}" for partition in table.data.subfolders(write_dir)
        ]
        unreferenced += (
            [path for path in partition_dirs if path not in referenced]
            if write_dir in referenced_writes
            else [write_dir]
        )
    return [posixpath.join(table.data.path, folder) for folder in unreferenced]
