"""Warehouse maintenance: compact small files and find data left by old versions."""

import math

from pyspark.sql import DataFrame

from starflow.runtime.parallel import map_parallel
from starflow.sinks.warehouse import Snapshot, Warehouse

TARGET_FILE_BYTES = 2**27


def compact(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
    """Compact files smaller than half of ``target_bytes``, per table and month, in one commit.

    Row contents and larger files are unchanged. No commit is made if there is nothing to compact.
    """
    latest = warehouse.snapshot()
    candidates = {
        name: _small_files(latest, name, target_bytes) for name in latest.folders
    }
    if not any(candidates.values()):
        return latest

    def merge_files(name: str, sizes: dict[str, int]) -> DataFrame:
        df = txn.read_paths(name, sizes)
        num_files = math.ceil(sum(sizes.values()) / target_bytes)
        return df.repartition(num_files) if num_files > 1 else df.coalesce(1)

    def compact_table(name: str) -> None:
        # Compacted files compress better than their inputs, so they may need another pass.
        while groups := _small_files(txn, name, target_bytes):
            old_files = [path for sizes in groups.values() for path in sizes]
            # Keep months separate: Spark runs a union of single-partition DataFrames in one task.
            dfs_by_month = {
                month: merge_files(name, sizes) for month, sizes in groups.items()
            }
            txn.exchange(name, old_files, dfs_by_month)

    with warehouse.begin("compaction") as txn:
        map_parallel(warehouse.spark, candidates, compact_table)
        return txn.commit()


def _small_files(
    snapshot: Snapshot, name: str, target_bytes: int
) -> dict[str, dict[str, int]]:
    def find_small_files(folders: list[str]) -> dict[str, int]:
        sizes = snapshot.file_sizes(name, folders)
        return {path: size for path, size in sizes.items() if 2 * size < target_bytes}

    by_month = {
        month: find_small_files(folders)
        for month, folders in snapshot.folders_by_month(name).items()
    }
    return {month: sizes for month, sizes in by_month.items() if len(sizes) > 1}


def find_unused_paths(warehouse: Warehouse, keep_versions: int = 1) -> list[str]:
    """Return replaced or uncommitted folders and files that no retained version references.

    Folders belonging to a load that may still be running are excluded.
    """
    latest = warehouse.snapshot()
    versions = range(max(latest.version - keep_versions + 1, 0), latest.version)
    retained, unused = [latest, *map(warehouse.snapshot, versions)], []
    for name in warehouse.tables_on_disk():
        for folder, version in warehouse.folders_on_disk(name).items():
            replaced = [
                s.folders[name][folder]
                for s in retained
                if folder in s.folders.get(name, {})
            ]
            if not replaced and version <= latest.version:
                unused.append(folder)
            elif replaced and all(replaced):
                unreferenced_files = set(warehouse.files_in(folder)).intersection(
                    *replaced
                )
                unused += (f"{folder}/{file}" for file in unreferenced_files)
    return sorted(f"{warehouse.root}/{path}" for path in unused)


def vacuum(warehouse: Warehouse, keep_versions: int = 1) -> list[str]:
    """Delete unused paths this run wrote through ``warehouse`` and return the other unused paths.

    Data written by earlier runs is never deleted. That is left to the warehouse owner, who knows
    when older versions no longer have readers.
    """
    skipped_paths = []
    for path in find_unused_paths(warehouse, keep_versions):
        owned_folders = [
            folder for folder in warehouse.own_folders if path.startswith(folder.path)
        ]
        if owned_folders:
            owned_folders[0].remove_entry(path.removeprefix(owned_folders[0].path))
        else:
            skipped_paths.append(path)
    return skipped_paths


def count_files(warehouse: Warehouse, name: str) -> int:
    """Count a table's data files on disk across all versions."""
    return sum(
        len(warehouse.files_in(folder)) for folder in warehouse.folders_on_disk(name)
    )
