"""The guide's tables and published files as one store that changes all at once.

A run writes every table it changes into new folders and then one commit
record. The record lists the folders that make up each table, so a reader sees
all tables as one run left them: a run that stops between two writes has
changed nothing, and is simply repeated.

A table is made of pieces, one folder for each day or published file. A run
that changes nine days writes nine pieces, and the record takes the other days
from earlier runs. Published files that a record no longer lists are withdrawn.
Days that no run has changed yet stay in the tables the store started with, or
as the first rows were added, so no run shuffles a whole table to part its days.

    <root>/commits/00000012.json
    <root>/tables/epg_record/run=00000012-5f0c/start_day=2025-06-01/...

One run writes at a time; a second one that commits meanwhile is refused.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtime.functions.feedtime import feed_date
from airtime.sources import folders
from airtime.sources.tables import DAY_PARTITIONS, TableSet

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value
KEPT_VERSIONS = 2  # readers may still be busy with the versions before the newest
MOST_PIECES = 64  # appended pieces that are then written together as one


def _day_key(column: str, day: dt.date | None) -> str:
    return f"{column}={day.isoformat() if day else NO_DAY}"


def _dated(name: str, rows: DataFrame) -> DataFrame:
    """The rows with the day they are kept by."""
    column, source = DAY_PARTITIONS[name]
    return rows.withColumn(column, feed_date(F.col(source)))


def _key(piece: str) -> str:
    """What a piece holds: its path without the run that wrote it."""
    return piece.partition("/")[2]


class StoredTables(TableSet):
    """Tables as a commit record lists them; all others come from the tables the store started with."""

    def __init__(self, store: "GuideStore", entries: dict):
        super().__init__(store.spark, store.root, fallback=store.base)
        self.store, self.entries = store, entries

    def read(self, name: str) -> DataFrame:
        if name not in self.entries:
            return super().read(name)
        if name not in self._frames:
            self._frames[name] = self.store.frame(name, self.entries[name])
        return self._frames[name]


class Run:
    """One run's changes. ``tables`` shows them to later steps of the run; nobody else sees them before the commit."""

    def __init__(self, store: "GuideStore", record: dict):
        self.store, self.spark = store, store.spark
        self.version = record["version"] + 1
        self.name = f"{self.version:08d}-{uuid.uuid4().hex[:8]}"
        self.entries = dict(record["tables"])
        self.made: list[str] = []
        self.scratch: list[str] = []

    @property
    def tables(self) -> StoredTables:
        return StoredTables(self.store, self.entries)

    def work(self, rows: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
        """Write an intermediate result once and read it back; it goes when the run ends."""
        path = f"{self.store.root}/work/{self.name}/{name}"
        rows.write.partitionBy(*by).parquet(path)
        self.scratch.append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _save(self, name: str, rows: DataFrame, by: tuple[str, ...], files: str, clustered: bool) -> list[str]:
        """Write rows into a folder of their own and return the pieces in it."""
        if by and not clustered:
            rows = rows.hint("rebalance", *[F.col(column) for column in by])
        folder = f"run={self.name}-{len(self.made)}"
        path = f"{self.store.root}/tables/{name}/{folder}"
        self.made.append(path)
        rows.write.partitionBy(*by).format(files).save(path)
        pieces = [folder]
        for _ in by:
            pieces = [f"{piece}/{inner}" for piece in pieces
                      for inner in folders.names(self.spark, f"{self.store.root}/tables/{name}/{piece}") if "=" in inner]
        return pieces

    def write(self, name: str, rows: DataFrame, replaces: set[str] | None = None, by: tuple[str, ...] = (),
              files: str = "parquet", clustered: bool = False) -> None:
        """Make ``rows`` the whole table or, given the keys that it ``replaces``, only those pieces and the written ones.

        ``by`` names columns that split the table into pieces; tables of dated rows are always split by their day.
        Rows are first gathered by piece, large pieces over several tasks, unless they are ``clustered`` already.
        """
        if name in DAY_PARTITIONS:
            rows, by = _dated(name, rows), (DAY_PARTITIONS[name][0],)
        written = self._save(name, rows, by, files, clustered)
        old = self.entries[name]["pieces"] if replaces is not None and name in self.entries else []
        gone = (replaces or set()) | {_key(piece) for piece in written}
        self.entries[name] = {"pieces": [piece for piece in old if _key(piece) not in gone] + written, "schema": rows.schema.json()}

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table. Only they are written, but for the first time or when many pieces have come together.

        The first time, a table of dated rows is written as it comes; its days are parted when they change.
        """
        table, entry = self.tables.read(name), self.entries.get(name)
        by = (DAY_PARTITIONS[name][0],) if name in DAY_PARTITIONS else ()
        columns = [column for column in table.columns if column not in by]
        if entry is None and by:
            whole = table.select(columns).unionByName(rows.select(columns))
            rest = self._save(name, whole, (), "parquet", True)[0]
            self.entries[name] = {"pieces": [], "schema": _dated(name, whole).schema.json(), "rest": rest, "taken": []}
            return
        if entry is None or (len(entry["pieces"]) >= MOST_PIECES and not by):
            self.write(name, table.select(columns).unionByName(rows.select(columns)))
            return
        new = rows.select(columns)
        added = self._save(name, _dated(name, new) if by else new, by, "parquet", False)
        self.entries[name] = {**entry, "pieces": entry["pieces"] + added}

    def rewrite_days(self, name: str, touching: DataFrame | Column, rebuild: Callable[[DataFrame], DataFrame],
                     new: DataFrame | None = None) -> None:
        """Write anew the days that hold a row of ``new`` or one that is ``touching``: has one of these ids, or meets the condition.

        ``rebuild`` makes the new rows of these days from the old. Of the other days only what finds them is read.
        Rows without a day are written with the first change.
        """
        column, source = DAY_PARTITIONS[name]
        entry = self.entries.get(name, {"taken": []})
        table = self.tables.read(name)
        table = table if name in self.entries else _dated(name, table)
        hit = table.where(touching) if isinstance(touching, Column) else table.join(touching, touching.columns, "left_semi")
        touched = hit.select(column)
        if new is not None:
            touched = touched.union(new.select(feed_date(F.col(source))))
        days = {row[0] for row in touched.distinct().collect()} | ({None} if NO_DAY not in entry.get("taken", [NO_DAY]) else set())
        here = F.col(column).isin([day for day in days if day]) | (F.col(column).isNull() if None in days else F.lit(False))
        self.write(name, rebuild(table.where(here)), {_day_key(column, day) for day in days})
        if "taken" in entry:
            taken = {*entry["taken"], *(day.isoformat() if day else NO_DAY for day in days)}
            self.entries[name] = {**entry, **self.entries[name], "taken": sorted(taken)}


class GuideStore:
    """A folder of versions. ``base`` gives the tables and days that no run has written yet, so it must stay as it is."""

    def __init__(self, spark: SparkSession, root: str, base: TableSet):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base
        self._own: set[str] = set()
        self._retired: list[list[str]] = []

    def record(self) -> dict:
        """The newest commit: its version, the pieces of each table and the last imported epoch of a stream."""
        found = [name for name in folders.names(self.spark, f"{self.root}/commits") if name.endswith(".json")]
        if not found:
            return {"version": 0, "epoch": -1, "tables": {}}
        return json.loads(folders.read_text(self.spark, f"{self.root}/commits/{found[-1]}"))

    def frame(self, name: str, entry: dict) -> DataFrame:
        """The rows of the listed pieces and, if only some days were ``taken`` over, those of the other days."""
        schema = StructType.fromJson(json.loads(entry["schema"]))
        root = f"{self.root}/tables/{name}"
        rows = self.spark.createDataFrame([], schema) if not entry["pieces"] else (
            self.spark.read.schema(schema).option("basePath", root)
            .parquet(*[f"{root}/{piece}" for piece in entry["pieces"]]).select(*schema.names))
        if "taken" not in entry:
            return rows
        day = DAY_PARTITIONS[name][0]
        plain = StructType([field for field in schema if field.name != day])
        rest = self.spark.read.schema(plain).parquet(f"{root}/{entry['rest']}") if "rest" in entry else self.base.read(name)
        taken = F.coalesce(F.col(day).cast("string"), F.lit(NO_DAY)).isin(entry["taken"])
        return rows.unionByName(_dated(name, rest).where(~taken).select([F.col(field.name).cast(field.dataType) for field in schema]))

    def tables(self) -> StoredTables:
        return StoredTables(self, self.record()["tables"])

    def files(self, name: str) -> dict[str, str]:
        """The folders of the files published under ``name`` now, by what they hold."""
        pieces = self.record()["tables"].get(name, {"pieces": []})["pieces"]
        return {_key(piece): f"{self.root}/tables/{name}/{piece}" for piece in pieces}

    @contextmanager
    def run(self, epoch: int | None = None) -> Iterator[Run]:
        """Everything written inside takes effect at the end, or not at all if the run fails."""
        before = self.record()
        run = Run(self, before)
        try:
            yield run
            self._commit(run, before, before["epoch"] if epoch is None else epoch)
        finally:
            for path in run.scratch:
                folders.delete(self.spark, path)

    def _commit(self, run: Run, before: dict, epoch: int) -> None:
        path = f"{self.root}/commits/{run.version:08d}.json"
        record = {"version": run.version, "epoch": epoch, "tables": run.entries}
        if not folders.create_text(self.spark, path, json.dumps(record)):
            raise RuntimeError(f"another run has committed version {run.version} of {self.root} meanwhile")
        self._retire(run, before, path)

    def _retire(self, run: Run, before: dict, path: str) -> None:
        """Delete what this store object wrote and no recent version lists. What others wrote stays for them to delete."""
        now, old = (self._paths(tables) for tables in (run.entries, before["tables"]))
        self._own |= {path} | {piece for piece in now if piece.startswith(tuple(run.made))}
        last = f"{self.root}/commits/{before['version']:08d}.json"
        self._retired.append([gone for gone in [*(old - now), last] if gone in self._own])
        if len(self._retired) > KEPT_VERSIONS:
            for gone in self._retired.pop(0):
                folders.delete(self.spark, gone)
                self._own.discard(gone)

    def _paths(self, tables: dict) -> set[str]:
        return {f"{self.root}/tables/{name}/{piece}" for name, entry in tables.items()
                for piece in [*entry["pieces"], *([entry["rest"]] if "rest" in entry else [])]}


def changed(spark: SparkSession, tables: TableSet, root: str, *jobs: Callable[[Run], None]) -> StoredTables:
    """Run jobs one after another on what the earlier ones wrote, commit them together and return the new tables."""
    store = GuideStore(spark, root, tables)
    with store.run() as run:
        for job in jobs:
            job(run)
    return store.tables()
