"""A Parquet warehouse with atomic multi-table commits.

A load writes new folders, then commits a small JSON manifest that lists each table's folders and
the files in them that later loads have replaced. Readers use the latest manifest, so they never
see uncommitted data. Folders are immutable: each write attempt gets its own.

    <root>/_versions/00000002.json
    <root>/dim_produto/00000002-<load>-<attempt>/                 new dimension members
    <root>/fsellout/00000002-<load>-<attempt>/key_month=202504/   facts for one month partition
    <root>/quarantine/<load>/                                     quarantined rows

Facts are partitioned by the month in their business key. An upsert reads only the months in its
batch and rewrites only the files that contain a changed fact. Concurrency is optimistic: if two
loads start from the same version, only the first to commit succeeds.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, fields
from functools import reduce
from operator import and_
from posixpath import split

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession, Window
from pyspark.sql import functions as F

from starflow.functions.keys import key_month
from starflow.model import FACTS, TABLES, Star, Table
from starflow.operators.frames import empty_frame, sum_where, union_all
from starflow.operators.joins import split_by_key_bitmap
from starflow.runtime import files
from starflow.runtime.parallel import map_parallel

# Column holding the path of the data file that contains a stored fact.
FILE_COLUMN = "stored_in"

# Partition column holding the month in a fact's business key.
MONTH_COLUMN = "key_month"

# Once a table or month partition spans this many folders, the next load compacts its small files.
MAX_APPENDS = 32
SMALL_FILE_BYTES = 2**24

# Minimum rows, or stored bytes, of one month for a task to write them directly. Smaller amounts
# are shuffled first to avoid small files.
_MIN_FILE_ROWS = 2**14
_MIN_FILE_BYTES = 2**18

_PARALLEL_WRITES = 32


def collect_key_months(df: DataFrame) -> list[str]:
    """Collect the distinct business key months. The calendar bounds the size of the result."""
    months_df = df.select(key_month(F.col(FACTS.natural_key))).distinct()
    return sorted(month for (month,) in months_df.collect())


def _with_month(facts: DataFrame) -> DataFrame:
    if MONTH_COLUMN in facts.columns:
        return facts
    return facts.withColumn(MONTH_COLUMN, key_month(F.col(FACTS.natural_key)))


def _partition_stats(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count and ``extra_aggs`` per month, data file and Spark partition."""
    tagged_df = _with_month(facts).withColumn("task", F.spark_partition_id())
    return tagged_df.groupBy(MONTH_COLUMN, FILE_COLUMN, "task").agg(
        F.count("*").alias("rows"), *extra_aggs
    )


def _collect_month_stats(stats_df: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect each month's data files, whether it can skip the shuffle, and ``extra_aggs``."""
    has_enough_rows = F.sum("rows") / F.size(F.collect_set("task")) >= _MIN_FILE_ROWS
    file_paths = F.collect_set(FILE_COLUMN).alias("files")
    return (
        stats_df.groupBy(MONTH_COLUMN)
        .agg(file_paths, has_enough_rows.alias("is_thick"), *extra_aggs)
        .collect()
    )


def _repartition_by_month(
    facts: DataFrame, months: list[Row], *extra_dfs: DataFrame
) -> DataFrame:
    """Repartition facts for writing. Only sparse ``months`` and ``extra_dfs`` are shuffled."""
    facts = _with_month(facts)
    sparse_months = [month[MONTH_COLUMN] for month in months if not month.is_thick]
    # If all months are sparse, or none is, a literal lets Spark prune one of the two scans.
    skip_shuffle = (
        ~F.col(MONTH_COLUMN).isin(sparse_months)
        if 0 < len(sparse_months) < len(months)
        else F.lit(not sparse_months)
    )
    # Rebalancing coalesces a month into few files but still splits a large one across tasks.
    rebalanced_df = union_all(
        [facts.filter(~skip_shuffle), *map(_with_month, extra_dfs)]
    ).hint("rebalance", MONTH_COLUMN)
    return rebalanced_df.unionByName(facts.filter(skip_shuffle))


def _parse_folder_month(folder: str) -> str:
    """Return a fact folder's month, or '' for the folder of an unpartitioned table."""
    return folder.partition(f"/{MONTH_COLUMN}=")[2]


def _write_table(
    name: str, data: DataFrame | Mapping[str, DataFrame], folder: str
) -> None:
    def make_writer(df: DataFrame) -> DataFrameWriter:
        return df.write.mode("append").option("compression", "zstd")

    def write_month(month: str) -> None:
        make_writer(data[month]).parquet(
            f"{folder}/{MONTH_COLUMN}={month}" if month else folder
        )

    if isinstance(data, Mapping):
        months = list(data)
        for start in range(0, len(months), _PARALLEL_WRITES):
            month_batch = months[start : start + _PARALLEL_WRITES]
            map_parallel(data[month_batch[0]].sparkSession, month_batch, write_month)
    elif name == FACTS.name:
        make_writer(_with_month(data)).partitionBy(MONTH_COLUMN).parquet(folder)
    else:
        make_writer(data).parquet(folder)


def _folder_name(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", load_id, re.ASCII):
        raise ValueError(
            f"A load id is made of letters, digits, '_' and '-', unlike {load_id!r}"
        )
    return load_id


def _declared_columns() -> dict[str, dict[str, str]]:
    return {table.name: {f.name: f.type for f in table.fields} for table in TABLES}


@dataclass
class Snapshot:
    """One version of the warehouse. Version 0 contains the six star schema tables, all empty.

    ``columns`` maps each table to its column types. ``folders`` maps each table to its folders,
    each with the names of its replaced files.
    """

    warehouse: "Warehouse"
    version: int = 0
    load_id: str | None = None
    last_fact_id: int | None = None
    columns: dict[str, dict[str, str]] = field(default_factory=_declared_columns)
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)

    def read(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given ``months`` of the fact table."""
        return self.read_paths(name, self._paths(name, months))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a job's auxiliary table, or return an empty DataFrame if it does not exist yet."""
        if name in self.columns:
            return self.read(name)
        return empty_frame(self.warehouse.spark, schema)

    def read_paths(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given files or folders of a table."""
        spark = self.warehouse.spark
        full_paths = [f"{self.warehouse.root}/{path}" for path in paths]
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in self.columns[name].items()
        )
        if not full_paths:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(*full_paths)

    def located_facts(self, months: Collection[str] | None = None) -> DataFrame:
        """Read facts with their data file paths, which ``Draft.upsert`` needs to update them."""
        paths = self._paths(FACTS.name, months)
        file_expr = (
            "substring_index(_metadata.file_path, '/', -4)" if paths else "STRING(NULL)"
        )
        return self.read_paths(FACTS.name, paths).selectExpr(
            "*", f"{file_expr} AS {FILE_COLUMN}"
        )

    def star(self, months: Collection[str] | None = None) -> Star:
        """Read the six star schema tables, optionally limiting the facts to ``months``."""
        return {t: self.read(t.name, months if t is FACTS else None) for t in TABLES}

    def folders_by_month(self, name: str) -> dict[str, list[str]]:
        grouped = defaultdict(list)
        for folder in self.folders.get(name, {}):
            grouped[_parse_folder_month(folder)].append(folder)
        return grouped

    def file_sizes(self, name: str, folders: Iterable[str]) -> dict[str, int]:
        """Return the size in bytes of each live file in the given folders of a table."""
        return {
            f"{folder}/{file}": size
            for folder in folders
            for file, size in self.warehouse.files_in(folder).items()
            if file not in self.folders[name][folder]
        }

    def facts_apart_from(self, other: "Snapshot") -> DataFrame:
        """Read the fact files that are in this snapshot but not in ``other``."""
        own_folders, other_folders = (
            snapshot.folders.get(FACTS.name, {}) for snapshot in (self, other)
        )
        changed_folders = {
            folder
            for folder in own_folders
            if own_folders[folder] != other_folders.get(folder)
        }
        shared_files = other.file_sizes(
            FACTS.name, changed_folders & other_folders.keys()
        )
        return self.read_paths(
            FACTS.name,
            self.file_sizes(FACTS.name, changed_folders).keys() - shared_files,
        )

    def _paths(self, name: str, months: Collection[str] | None) -> list[str]:
        return [
            path
            for folder, replaced_files in self.folders.get(name, {}).items()
            if months is None or _parse_folder_month(folder) in months
            for path in (
                self.file_sizes(name, [folder]) if replaced_files else [folder]
            )
        ]


@dataclass
class Draft(Snapshot):
    """An open transaction that builds the next version.

    Use it as a context manager: exiting without a commit deletes everything the draft wrote.
    """

    _written: list[files.TemporaryFolder] = field(default_factory=list)

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_) -> None:
        while self._written:
            self._written.pop().remove()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a non-fact table, creating it if needed."""
        df = self._conform(name, df)
        files_to_compact = self._crowded_files(name)
        if files_to_compact:
            df = df.unionByName(self.read_paths(name, files_to_compact)).hint(
                "rebalance"
            )
        self.exchange(name, files_to_compact, df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.folders[name] = {}
        self.append(name, df)

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert facts from materialized rows, one per business key, that include ``FILE_COLUMN``.

        That column is null for inserts and comes from ``located_facts`` for updates. Only those
        files are rewritten, and most unchanged facts in large files bypass the anti join. A single
        pass collects the file paths and all statistics needed for the write.
        """
        month_stats = _collect_month_stats(
            _partition_stats(changes_df, F.max(FACTS.key).alias("last_id")),
            F.max("last_id").alias("last_id"),
            sum_where(F.isnotnull(FILE_COLUMN), F.col("rows")).alias("updates"),
        )
        if not month_stats:
            return
        files_to_compact = set(self._crowded_files(FACTS.name))
        files_to_rewrite = files_to_compact.union(
            *(month.files for month in month_stats)
        )
        sizes = self._live_files(FACTS.name, files_to_rewrite)
        large_files = {
            path
            for path in files_to_rewrite - files_to_compact
            if sizes[path] >= _MIN_FILE_BYTES
        }

        updates_df = changes_df.filter(F.isnotnull(FILE_COLUMN))
        candidates_df = unmatched_df = self.read_paths(FACTS.name, ())
        if large_files:
            existing_df = self.read_paths(FACTS.name, large_files)
            update_count = sum(m.updates for m in month_stats)
            candidates_df, unmatched_df = split_by_key_bitmap(
                existing_df, updates_df, FACTS.key, update_count
            )
        candidates_df = candidates_df.unionByName(
            self.read_paths(FACTS.name, files_to_rewrite - large_files)
        )
        retained_df = candidates_df.join(updates_df, FACTS.key, "left_anti")
        output_df = _repartition_by_month(
            self._conform(FACTS.name, changes_df), month_stats, retained_df
        )
        self.exchange(
            FACTS.name,
            files_to_rewrite,
            output_df.unionByName(_with_month(unmatched_df)),
        )
        self.last_fact_id = max(
            {self.last_fact_id, *(month.last_id for month in month_stats)} - {None}
        )

    def update(self, facts: DataFrame, assignments: Mapping[str, Column]) -> None:
        """Update non-key columns without a join, rewriting only files in which a value changes.

        ``facts`` must be materialized and contain every row of each file in its ``FILE_COLUMN``.
        If it is stored with ``MONTH_COLUMN`` and sorted by it, the write skips unaffected months.
        """
        is_unchanged = reduce(
            and_, (value.eqNullSafe(F.col(name)) for name, value in assignments.items())
        )
        stats_df = _partition_stats(
            facts, F.bool_and(is_unchanged).alias("is_same")
        ).withColumn(
            "is_file_same", F.bool_and("is_same").over(Window.partitionBy(FILE_COLUMN))
        )
        if month_stats := _collect_month_stats(stats_df.filter("NOT is_file_same")):
            paths = {path for month in month_stats for path in month.files}
            output_df = (
                _with_month(facts)
                .filter(F.col(FILE_COLUMN).isin(paths))
                .withColumns(dict(assignments))
            )
            output_df = _repartition_by_month(
                self._conform(FACTS.name, output_df, MONTH_COLUMN), month_stats
            )
            self.exchange(FACTS.name, paths, output_df)

    def exchange(
        self,
        name: str,
        old_files: Collection[str],
        data: DataFrame | Mapping[str, DataFrame],
    ) -> None:
        """Replace a table's ``old_files`` with ``data``, without repartitioning it.

        Data keyed by month, as in ``folders_by_month``, is written without a sort.
        """
        warehouse = self.warehouse
        folders = self.folders.setdefault(name, {})
        live_files = self._live_files(name, old_files)
        warehouse.before_write(name)
        label = f"{self.version:08d}-{self.load_id}"
        output_folder = files.TemporaryFolder(
            warehouse.spark, f"{warehouse.root}/{name}", label
        )
        self._written.append(output_folder)
        written_folders = [output_folder.path.removeprefix(f"{warehouse.root}/")]
        _write_table(name, data, output_folder.path)
        if name == FACTS.name:
            written_folders = warehouse.subfolders(
                written_folders[0], f"{MONTH_COLUMN}=.+"
            )

        for folder, file in map(split, sorted(old_files)):
            folders[folder] = [*folders[folder], file]
        live_folders = {split(path)[0] for path in live_files.keys() - old_files}
        for folder in {split(path)[0] for path in old_files} - live_folders:
            del folders[folder]
        folders.update({folder: [] for folder in written_folders})

    def widen(self, name: str, *columns: str) -> None:
        """Widen int columns to bigint. No files are rewritten, since Spark upcasts on read."""
        self.columns[name].update(dict.fromkeys(columns, "bigint"))

    def commit(self) -> Snapshot:
        """Commit all writes atomically. Raises ``FileExistsError`` if another load commits first."""
        warehouse = self.warehouse
        written_folders = self._written
        manifest = {
            f.name: getattr(self, f.name)
            for f in fields(Snapshot)
            if f.name != "warehouse"
        }
        # After any error other than a conflict the commit may have succeeded, so keep its folders.
        self._written = []
        for folder in written_folders:
            folder.keep()
        try:
            path = warehouse.version_path(self.version)
            files.write_text_atomically(
                warehouse.spark, path, json.dumps(manifest, indent=1)
            )
        except FileExistsError:
            self._written = written_folders
            raise
        warehouse.own_folders.extend(written_folders)
        return Snapshot(warehouse, **manifest)

    def _live_files(self, name: str, paths: Collection[str]) -> dict[str, int]:
        """Return live file sizes for the folders containing ``paths``, which must all be live."""
        folders = {split(path)[0] for path in paths} & self.folders.get(name, {}).keys()
        live_files = self.file_sizes(name, folders)
        if stale_paths := set(paths) - live_files.keys():
            raise ValueError(
                f"These files are not part of {name} now: {sorted(stale_paths)}"
            )
        return live_files

    def _crowded_files(self, name: str) -> list[str]:
        partitions = self.folders_by_month(name).values()
        fragmented_folders = (
            folder
            for folders in partitions
            if len(folders) >= MAX_APPENDS
            for folder in folders
        )
        sizes = self.file_sizes(name, fragmented_folders)
        return [path for path, size in sizes.items() if size < SMALL_FILE_BYTES]

    def _conform(self, name: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        columns = self.columns.setdefault(name, dict(df.dtypes))
        cast_exprs = (f"CAST({c} AS {dtype}) AS {c}" for c, dtype in columns.items())
        return df.selectExpr(*cast_exprs, *extra_columns)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored under ``root``, which need not exist yet.

    The ``before_write`` hook receives the table name on each write and may raise to abort the load.
    """

    spark: SparkSession
    root: str
    before_write: Callable[[str], None] = lambda name: None
    own_folders: list[files.TemporaryFolder] = field(
        default_factory=list, init=False, repr=False
    )

    def version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def quarantine_path(self, load_id: str) -> str:
        return f"{self.root}/quarantine/{_folder_name(load_id)}"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        if version is None:
            names = files.list_names(self.spark, f"{self.root}/_versions")
            version = max(
                (int(n[:8]) for n in names if re.fullmatch(r"\d{8}\.json", n)),
                default=0,
            )
        if version == 0:
            return Snapshot(self)
        return Snapshot(
            self, **json.loads(files.read_text(self.spark, self.version_path(version)))
        )

    def begin(self, load_id: str = "load") -> Draft:
        """Begin a transaction for the next version."""
        load_id = _folder_name(load_id)
        base = self.snapshot()
        return Draft(
            self,
            base.version + 1,
            load_id,
            base.last_fact_id,
            base.columns,
            base.folders,
        )

    def roll_back(self, version: int) -> Snapshot:
        """Roll back to ``version`` by committing its tables as a new version. No data is moved.

        Logs and ledgers are restored too, so the keys of reverted loads can be reused and their
        deliveries reloaded. Idempotent. Raises ``FileNotFoundError`` if the version has expired.
        """
        load_id = f"back-to-{version}"
        target = self.snapshot(version)
        if (latest := self.snapshot()).load_id == load_id:
            return latest
        for name, folders in target.folders.items():
            for folder, replaced_files in folders.items():
                files_to_restore = set(
                    latest.folders.get(name, {}).get(folder, ())
                ) - set(replaced_files)
                for path in (
                    folder,
                    *(f"{folder}/{file}" for file in files_to_restore),
                ):
                    if not files.exists(self.spark, f"{self.root}/{path}"):
                        raise FileNotFoundError(
                            f"Version {version} needs {self.root}/{path}"
                        )
        state = target.last_fact_id, target.columns, target.folders
        return Draft(self, latest.version + 1, load_id, *state).commit()

    def import_tables(self, star: Star) -> Snapshot:
        """Initialize a new warehouse from existing star schema tables, preserving their keys."""

        def copy_table(table: Table) -> None:
            if table is FACTS:
                draft.upsert(
                    star[table].withColumn(FILE_COLUMN, F.lit(None).cast("string"))
                )
            else:
                draft.append(table.name, star[table])

        with self.begin("import") as draft:
            if draft.version > 1:
                raise FileExistsError(f"{self.root} already holds a warehouse")
            map_parallel(self.spark, star, copy_table)
            return draft.commit()

    def files_in(self, folder: str) -> dict[str, int]:
        return files.file_sizes(self.spark, f"{self.root}/{folder}")

    def subfolders(self, folder: str, pattern: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.root}/{folder}")
        return [f"{folder}/{name}" for name in names if re.fullmatch(pattern, name)]

    def tables_on_disk(self) -> list[str]:
        return sorted(
            set(files.list_names(self.spark, self.root)) - {"_versions", "quarantine"}
        )

    def folders_on_disk(self, name: str) -> dict[str, int]:
        """Map each of a table's data folders, committed or not, to the version it was written for."""
        return {
            folder: int(split(attempt)[1][:8])
            for attempt in self.subfolders(name, r"\d{8}-.+")
            for folder in self.subfolders(attempt, f"{MONTH_COLUMN}=.+") or [attempt]
        }
