"""Published tables that grow by loads, each writing only its own part.

A table is a folder of data and a log. Its rows lie in slices: a day, a bucket
of keys, one load's rows or the whole table. A load writes the slices that it
brings and then its row in the log, which is what makes them part of the table.
Loads are ordered by their place in the log, not by name, so a late load adds
to what earlier ones left. Nothing is overwritten: the table can be read as it
stood after any load, and a load that fails changes nothing.

Upserted tables hold each load's rows as they came. The newest row of a key
wins when the table is read; slices with more than ``MERGE_AT`` parts are merged
into one first, so reads never go through all past loads.

One call can bring many loads, such as a backfill of a year of days: it writes
them together and logs one row for each. One table takes one call at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .latest import latest_per_key

# Columns that a batch may bring beside the table's own: the load of each row (else all rows
# belong to the only load), and what makes a row newer than others of its key.
LOAD, ORDER = "_load", "_order"
VERSION, SLICE = "_version", "_slice"
PLACES = [StructField(VERSION, LongType()), StructField(SLICE, StringType())]
BUCKETS = 8
MERGE_AT = 8
WHOLE_TABLE = "all"
COMPACTION = "compaction"
REPORT = "load string, inserted long, replaced long, table_rows long"

LOG = ("version long, load string, inserted long, replaced long, table_rows long, schema string, keys array<string>, "
       "parts array<struct<slice string, folder string, whole boolean, n_rows long>>")


class State(NamedTuple):
    """A table after its last load: its columns, keys and size, the parts of each slice, and what its loads did."""

    version: int
    table_rows: int
    schema: StructType | None
    keys: list[str]
    slices: dict[str, list[Row]]
    loads: dict[str, tuple[int, int, int]]


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The table's loads: rows or keys each one added and replaced, and the table's size afterwards."""
    try:
        return spark.read.schema(LOG).parquet(os.path.join(root, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def table_state(spark: SparkSession, root: str, after: str | None = None) -> State:
    """The table's newest state, or that after the load named ``after``.

    The log is small: it has a row per load with the names of its slices.
    """
    state = State(0, 0, None, [], {}, {})
    for commit in load_log(spark, root).orderBy("version").collect():
        state = _next_state(state, commit)
        if commit.load == after:
            return state
    if after is not None:
        raise ValueError(f"no load named {after}")
    return state


def _next_state(state: State, commit: Row) -> State:
    slices = dict(state.slices)
    for part in commit.parts:
        slices[part.slice] = [part] if part.whole else [*slices.get(part.slice, []), part]
    done = state.loads | {commit.load: (commit.inserted, commit.replaced, commit.table_rows)}
    return State(commit.version, commit.table_rows, StructType.fromJson(json.loads(commit.schema)), commit["keys"], slices, done)


def _read(spark: SparkSession, root: str, state: State, slices: Sequence[str]) -> DataFrame:
    """The parts of some slices, with each row's slice and version; columns that came later are NULL in earlier rows."""
    data = os.path.join(root, "data")
    # Loads that came in one batch share a folder.
    paths = {os.path.join(data, part.folder, f"{SLICE}={name}") for name in slices for part in state.slices[name] if part.n_rows}
    schema = StructType([*state.schema.fields, *PLACES])
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", data).parquet(*paths)
                 .where(F.col(VERSION) <= state.version).select(schema.names))


def _rows(spark: SparkSession, root: str, state: State) -> DataFrame:
    """All rows of a state, one per key in upserted tables."""
    several = [name for name, parts in state.slices.items() if state.keys and len(parts) > 1]
    rows = _read(spark, root, state, [name for name in state.slices if name not in several])
    if several:
        rows = rows.unionByName(latest_per_key(_read(spark, root, state, several), state.keys, [ORDER, VERSION]))
    return rows


def published_table(spark: SparkSession, root: str, after: str | None = None) -> DataFrame | None:
    """The table after its last load, or as it stood after the load named ``after``; None before the first."""
    state = table_state(spark, root, after)
    return _rows(spark, root, state).drop(ORDER, *[f.name for f in PLACES]) if state.schema else None


def _merged(old: StructType | None, new: StructType) -> StructType:
    """The table's columns, followed by those that a batch adds."""
    if old is None:
        return new
    return StructType([*old.fields, *[f for f in new.fields if f.name not in old.names]])


class _Load:
    """A batch on its way into a table: those of its loads that aren't logged yet, each with its version."""

    def __init__(self, batch: DataFrame, root: str, loads: Sequence[str]):
        self.spark, self.root = batch.sparkSession, root
        self.state = table_state(self.spark, root)
        new = [name for name in loads if name not in self.state.loads]
        self.loads = {name: self.state.version + 1 + i for i, name in enumerate(new)}
        if LOAD not in batch.columns:
            if len(loads) > 1:
                raise ValueError(f"a batch of several loads needs the column {LOAD}")
            batch = batch.withColumn(LOAD, F.lit(loads[0]))
        held = self.state.schema.names if self.state.schema else []
        missing = [name for name in held if name not in batch.columns]
        if missing:
            raise ValueError(f"the batch lacks columns of the table: {missing}")
        self.schema = _merged(self.state.schema, batch.drop(LOAD, VERSION, SLICE).schema)
        versions = self.spark.createDataFrame(list(self.loads.items()), f"{LOAD} string, {VERSION} long")
        self.batch = batch.drop(VERSION).join(F.broadcast(versions), LOAD).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields], VERSION,
            *[c for c in batch.columns if c == SLICE])

    def write(self, slices: Column) -> DataFrame:
        """Write the batch once, a folder per slice, and return it as written."""
        self.folder = f"_batch={uuid.uuid4().hex}"
        path = os.path.join(self.root, "data", self.folder)
        self.batch.withColumn(SLICE, slices).hint("rebalance", SLICE).write.partitionBy(SLICE).parquet(path)
        return self.spark.read.schema(StructType([*self.schema.fields, *PLACES])).parquet(path)

    def parts(self, written: DataFrame, whole: bool) -> dict[int, list[tuple]]:
        """The parts that each version wrote: slice, folder, whether they replace the slice, and rows."""
        parts: dict[int, list[tuple]] = {version: [] for version in self.loads.values()}
        for r in written.groupBy(VERSION, SLICE).agg(F.count("*").alias("n")).collect():
            parts[r[0]].append(Row(slice=r[1], folder=self.folder, whole=whole, n_rows=r.n))
        return parts

    def log(self, rows: list[tuple], keys: Sequence[str] = ()) -> None:
        """Add (version, load, inserted, replaced, table_rows, parts) rows to the log, all at once."""
        names = [field.name for field in StructType.fromDDL(LOG)]
        entries = [Row(**dict(zip(names, (*row[:5], self.schema.json(), list(keys), row[5])))) for row in rows]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "log"))
        self.state = reduce(_next_state, entries, self.state)

    def report(self, loads: Sequence[str]) -> DataFrame:
        """What some loads of the table did, whether now or before."""
        return self.spark.createDataFrame([(name, *self.state.loads[name]) for name in loads], REPORT)


def replace_slice(batch: DataFrame, root: str, load: str, name: str | None = None, may_be_empty: bool = True) -> Row:
    """Put ``batch`` in place of one slice; without a name the load has a slice of its own, so its rows are appended.

    Returns what the load did. A load that is logged already isn't repeated.
    """
    work = _Load(batch, root, [load])
    if work.loads:
        version = work.loads[load]
        name = name or f"load-{version}"
        parts = work.parts(work.write(F.lit(name)), whole=True)[version]
        if not parts and not may_be_empty:
            raise ValueError(f"load {load} has no rows and would empty the table")
        parts = parts or [Row(slice=name, folder=work.folder, whole=True, n_rows=0)]
        before = sum(p.n_rows for p in work.state.slices.get(name, []))
        n = parts[0].n_rows
        work.log([(version, load, n, before, work.state.table_rows + n - before, parts)])
    return work.report([load]).first()


def add_new_slices(batch: DataFrame, root: str, loads: Sequence[str], slices: Column) -> DataFrame:
    """Append the rows whose slice the table lacks; rows without a slice are always appended.

    The slices that a table holds are known from its log, so its data isn't read.
    If several loads bring a new slice, ``batch`` must hold only one load's rows for it.
    """
    work = _Load(batch, root, loads)
    if not work.loads:
        return work.report(loads)
    name = slices.cast("string")
    known = work.spark.createDataFrame([(s,) for s in work.state.slices], "_known string")
    work.batch = work.batch.join(F.broadcast(known), name == F.col("_known"), "left_anti")
    parts = work.parts(work.write(F.coalesce(name, F.concat(F.lit("none-"), F.col(VERSION)))), whole=True)
    total, rows = work.state.table_rows, []
    for load, version in work.loads.items():
        n = sum(p.n_rows for p in parts[version])
        total += n
        rows.append((version, load, n, 0, total, parts[version]))
    work.log(rows)
    return work.report(loads)


def upsert_rows(batch: DataFrame, root: str, loads: Sequence[str], keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Upsert a batch whose column ``_order`` says which row of a key is newer, whatever load brings it.

    ``inserted`` counts keys that the table lacked and ``replaced`` the load's
    other keys. Returns what the loads did.
    """
    work = _Load(batch, root, loads)
    if not work.loads:
        return work.report(loads)
    work.batch = latest_per_key(work.batch, [*keys, VERSION], [ORDER])
    written = work.write(F.concat(F.lit("bucket-"), F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")))
    parts = work.parts(written, whole=False)
    first = written.groupBy(*keys).agg(F.min(VERSION).alias(VERSION))
    if work.state.slices:
        held = _read(work.spark, root, work.state, list(work.state.slices)).select(*[F.col(k).alias(f"_held_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys]
        first = first.join(held, same, "left_anti")
    inserted = dict(first.groupBy(VERSION).agg(F.count("*")).collect())
    total, rows = work.state.table_rows, []
    for load, version in work.loads.items():
        new = inserted.get(version, 0)
        total += new
        rows.append((version, load, new, sum(p.n_rows for p in parts[version]) - new, total, parts[version]))
    work.log(rows, keys)
    compact(work.spark, root, work.state)
    return work.report(loads)


def compact(spark: SparkSession, root: str, state: State | None = None, merge_at: int = MERGE_AT) -> bool:
    """Merge the slices of an upserted table that more than ``merge_at`` loads wrote; its rows stay the same."""
    state = state or table_state(spark, root)
    crowded = [name for name, parts in state.slices.items() if len(parts) > merge_at]
    if not state.keys or not crowded:
        return False
    merged = latest_per_key(_read(spark, root, state, crowded), [*state.keys, SLICE], [ORDER, VERSION])
    name = f"{COMPACTION}-{state.version + 1}"
    work = _Load(merged, root, [name])
    version = work.loads[name]
    parts = work.parts(work.write(F.col(SLICE)), whole=True)[version]
    work.log([(version, name, 0, 0, state.table_rows, parts)], state.keys)
    return True
