"""The star-schema warehouse: five Parquet tables, each in a folder of its own.

    <root>/<database>.db/<table>/<creation>/<write>/slice=<name>/*.parquet

Each write makes a new numbered folder and fills one or more slices of the table
in it: a load's facts, or the users of one hash bucket. The newest finished write
of a slice counts, so writing a slice again replaces it, and a write that stopped
half-way changes nothing. Creating a table again starts a new folder. The tables
are also external tables in Spark's catalog.

Folders out of use are removed if this process made them. Those of earlier
processes stay on disk, and ``superseded`` lists them for the owner to delete.
One process at a time may write to a warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators import quality
from playmart.schemas import PRIMARY_KEYS, STAR_TABLES, ddl_type

#: Files sorted by time let Parquet statistics skip what lies outside a queried span.
SORTED_BY = {"time": "start_time", "songplays": "start_time"}
#: The empty file that ends a write; its name has the greatest fact id of the write.
FINISHED = "_finished-"

# What this process made, and so may remove again.
_made_folders: set[str] = set()
_made_namespaces: set[tuple[str, str]] = set()


class Warehouse:
    """Five star tables in the namespace ``database``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "playmart"):
        self.spark = spark
        self.database = database
        self.location = f"{root.rstrip('/')}/{database}.db"

    # ------------------------------------------------------------------- files
    def _path(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _found(self, pattern: str) -> list[str]:
        """The part of each path matching the pattern that follows the warehouse's location."""
        files, path = self._path(f"{self.location}/{pattern}")
        depth = pattern.count("/") + 1
        return ["/".join(str(s.getPath()).split("/")[-depth:]) for s in files.globStatus(path) or []]

    def _touch(self, name: str) -> None:
        files, path = self._path(f"{self.location}/{name}")
        files.create(path).close()

    def remove(self, path: str) -> None:
        """Delete a folder if this process made it or the write it is part of; others are left alone."""
        if path in _made_folders or path.rsplit("/", 1)[0] in _made_folders:
            files, folder = self._path(path)
            files.delete(folder, True)
            _made_folders.discard(path)

    def _creation(self, table: str) -> int:
        """The number of the table's newest folder, 0 if there is none."""
        return max((int(name.split("/")[1]) for name in self._found(f"{table}/[0-9]*")), default=0)

    def home(self, table: str) -> str | None:
        """The folder of a table, relative to the warehouse; None if it was never created or is dropped."""
        newest = f"{table}/{self._creation(table)}"
        return None if newest.endswith("/0") or self._found(f"{newest}/_dropped") else newest

    def slices(self, table: str) -> dict[str, str]:
        """The folder that counts for each slice of a table."""
        home = self.home(table)
        finished = {name.split("/")[2] for name in self._found(f"{home}/*/{FINISHED}*")}
        written = [name.split("/") for name in self._found(f"{home}/*/slice=*")]
        written = sorted((int(write), part) for *_, write, part in written if write in finished)
        return {part.removeprefix("slice="): f"{self.location}/{home}/{write}/{part}" for write, part in written}

    def superseded(self) -> list[str]:
        """Stored folders that no table uses any more, for the warehouse's owner to delete."""
        written = self._found("*/[0-9]*/*/slice=*")
        used = {path for table in {name.split("/")[0] for name in written} for path in self.slices(table).values()}
        return sorted({f"{self.location}/{name}" for name in written} - used)

    # ----------------------------------------------------------------- catalog
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def has_table(self, table: str) -> bool:
        return self.home(table) is not None and self.spark.catalog.tableExists(f"{self.database}.{table}")

    def register(self, table: str) -> None:
        """Point the catalog's table at the slices that count."""
        if not self.spark.catalog.databaseExists(self.database):
            home = f"{self.location}/namespaces/{uuid.uuid4().hex}"
            self.spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{home}'")
            _made_namespaces.add((self.spark.sparkContext.applicationId, self.database))
        home, used = f"{self.location}/{self.home(table)}", set(self.slices(table).values())
        if used != {f"{self.location}/{name}" for name in self._found(f"{self.home(table)}/*/slice=*")}:
            # Earlier processes left other slices beside these.
            home += "/{" + ",".join(sorted(path.removeprefix(home + "/") for path in used) or ["none"]) + "}"
        columns = ", ".join(f"`{f.name}` {ddl_type(f.dataType)}" for f in STAR_TABLES[table].fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns}) USING parquet"
            f" OPTIONS ('recursiveFileLookup' 'true') LOCATION '{home}'"
        )

    def open(self) -> Warehouse:
        """Register the stored tables in the session's catalog."""
        for table in STAR_TABLES:
            if self.home(table):
                self.register(table)
        return self

    def checkpoint_location(self, name: str) -> str:
        """Where a stream into this warehouse keeps its progress; a reset starts a new one."""
        return f"{self.location}/checkpoints/{self._creation('songplays')}/{name}"

    def _create(self, table: str) -> None:
        folder = f"{self.location}/{table}/{self._creation(table) + 1}"
        files, path = self._path(folder)
        files.mkdirs(path)
        _made_folders.add(folder)

    def _drop(self, table: str) -> None:
        home = self.home(table)
        used = self.slices(table).values()
        self._touch(f"{home}/_dropped")
        for path in used:
            self.remove(path)

    def prepare(self) -> None:
        """Open the warehouse and create each star table that is missing."""
        for table in STAR_TABLES:
            if not self.home(table):
                self._create(table)
        self.open()

    def create_tables(self) -> DataFrame:
        """Create each star table that is missing.

        Returns one row per column: table_name, column_name, ordinal, data_type.
        """
        self.prepare()
        return self.describe()

    def describe(self) -> DataFrame:
        """The star tables' columns as the catalog has them, one row per column."""
        rows = [
            (table, column.name, number, ddl_type(column.dataType))
            for table in STAR_TABLES
            for number, column in enumerate(self.spark.table(self.qualified(table)).schema.fields, 1)
        ]
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, ordinal int, data_type string"
        )

    def drop_tables(self, names: list[str] | None = None) -> DataFrame:
        """Drop the star tables (or those named), if present, with their rows.

        Returns table_name and whether it existed. Other tables stay.
        """
        names = list(STAR_TABLES) if names is None else names
        existed = [(name, self.home(name) is not None) for name in names]
        for name, had in existed:
            if had:
                self._drop(name)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return self.spark.createDataFrame(existed, "table_name string, existed boolean")

    def reset(self) -> DataFrame:
        """Start afresh with five empty tables: no stored row or stream progress is left in use.

        The namespace goes with all its tables if this process made it; of an
        older one, only the star tables are replaced. Returns one row per star
        table with its row count.
        """
        made = (self.spark.sparkContext.applicationId, self.database)
        if made in _made_namespaces:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
            _made_namespaces.remove(made)
        for table in {name.split("/")[0] for name in self._found("*/[0-9]*/*/slice=*")} | set(STAR_TABLES):
            if self.home(table):
                self._drop(table)
        self.prepare()
        return self.contents().select("table_name", "row_count")

    def contents(self) -> DataFrame:
        """Per star table: table_name, row_count and distinct_keys (distinct values of its first column)."""
        out = None
        for name, schema in STAR_TABLES.items():
            row = self.table(name).agg(
                F.count(F.lit(1)).alias("row_count"), F.count_distinct(schema.fields[0].name).alias("distinct_keys")
            )
            row = row.select(F.lit(name).alias("table_name"), "row_count", "distinct_keys")
            out = row if out is None else out.unionByName(row)
        return out

    # -------------------------------------------------------------- table data
    def table(self, name: str, slices: Sequence[str] | None = None) -> DataFrame:
        """A stored table or some of its slices: a star table with its columns, or rows kept aside by a load."""
        held = self.slices(name)
        paths = [path for part, path in held.items() if slices is None or part in slices]
        schema = STAR_TABLES.get(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def facts_by_slice(self) -> DataFrame:
        """All facts with the log file and the slice they came from."""
        paths = self.slices("songplays").values()
        schema = T.StructType([*STAR_TABLES["songplays"].fields, T.StructField("source_file", T.StringType())])
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("slice", F.lit(""))
        rows = self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
        return rows.withColumn("slice", F.regexp_extract("_metadata.file_path", "/slice=([^/]+)/", 1))

    def last_fact_id(self, but_slice: str | None = None) -> int:
        """The greatest fact id stored, 0 when there is none; facts of one slice may be left out."""
        writes = {path.split("/")[-2] for part, path in self.slices("songplays").items() if part != but_slice}
        ends = [name.split("/")[2:] for name in self._found(f"{self.home('songplays')}/*/{FINISHED}*")]
        return max((int(end.removeprefix(FINISHED)) for write, end in ends if write in writes), default=0)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Writes that are finished together at the end, once all are checked.

        A load that stops while they are being finished is completed by running it again.
        """
        change = Change(self)
        try:
            yield change
            before = {table: set(self.slices(table).values()) for table, *_ in change.writes}
            for _, folder, last_id in change.writes:
                self._touch(f"{folder}/{FINISHED}{last_id}")
        except BaseException:
            for _, folder, _ in change.writes:
                self.remove(f"{self.location}/{folder}")
            raise
        finally:
            for path in change.scratch:
                self.remove(path)
        for table, paths in before.items():
            for path in paths - set(self.slices(table).values()):
                self.remove(path)
            if table in STAR_TABLES:
                self.register(table)


class Change:
    """The writes of one load."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.writes: list[tuple[str, str, int]] = []
        self.scratch: list[str] = []

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write rows that are read more than once to a folder that lasts as long as the change."""
        self.scratch.append(f"{self.warehouse.location}/staging/{uuid.uuid4().hex}")
        _made_folders.add(self.scratch[-1])
        rows.write.parquet(self.scratch[-1])
        return self.warehouse.spark.read.schema(rows.schema).parquet(self.scratch[-1])

    def _new_folder(self, table: str) -> str:
        wh = self.warehouse
        if not wh.home(table):
            wh._create(table)
        home = wh.home(table)
        numbers = [int(name.split("/")[2]) for name in wh._found(f"{home}/[0-9]*")]
        folder = f"{home}/{max(numbers, default=0) + 1}"
        _made_folders.add(f"{wh.location}/{folder}")
        return folder

    def write(
        self, table: str, rows: DataFrame, part: str | None = None, stored: DataFrame | None = None, after: int | None = None
    ) -> None:
        """Write a slice of a table, in place of what it held before; without a name, a new slice.

        Rows of a star table are checked as they were written: required columns
        are set and keys occur once, also among the ``stored`` rows that stay.
        Facts numbered from ``after`` on are checked by their range, which moves
        none of them. A fault raises ``ConstraintViolation`` and undoes the change.
        """
        folder = self._new_folder(table)
        if table in SORTED_BY:
            rows = rows.sortWithinPartitions(SORTED_BY[table])
        rows.write.parquet(f"{self.warehouse.location}/{folder}/slice={part or uuid.uuid4().hex}")
        self._check(table, folder, rows, stored, after)

    def write_slices(self, table: str, rows: DataFrame, parts: Sequence[str]) -> None:
        """Write several slices at once, each row to the one that its column ``slice`` names; others are emptied."""
        folder = self._new_folder(table)
        order = ["slice", *([SORTED_BY[table]] if table in SORTED_BY else [])]
        # A slice may hold most of a table, so one that is sorted is spread over tasks by its order.
        dealt = rows.repartitionByRange(*order) if table in SORTED_BY else rows.repartition("slice")
        dealt.sortWithinPartitions(*order).write.partitionBy("slice").parquet(
            f"{self.warehouse.location}/{folder}/"
        )
        for part in parts:
            files, path = self.warehouse._path(f"{self.warehouse.location}/{folder}/slice={part}")
            files.mkdirs(path)
        self._check(table, folder, rows.drop("slice"), None, None)

    def _check(self, table: str, folder: str, rows: DataFrame, stored: DataFrame | None, after: int | None) -> None:
        self.writes.append((table, folder, 0))
        if table not in STAR_TABLES:
            return
        reader = self.warehouse.spark.read.schema(rows.schema).option("recursiveFileLookup", True)
        written, key = reader.parquet(f"{self.warehouse.location}/{folder}"), PRIMARY_KEYS[table]
        checks = quality.not_null_checks(table, written)
        if after is None:
            keys = written.select(key) if stored is None else written.select(key).unionByName(stored.select(key))
            checks = checks.unionByName(quality.unique_check(table, keys, key))
        else:
            checks = checks.unionByName(quality.dense_check(table, written, key, after))
        quality.enforce(checks)
        if table == "songplays":
            self.writes[-1] = (table, folder, written.agg(F.max("songplay_id")).first()[0] or 0)
