"""Tables whose replacement and appends are all-or-nothing, readable by name.

A table is a folder of immutable Parquet folders and one small record per version, which
lists the folders that make it up.  A write first stores its data, then its record; readers
use the newest record, so they see the whole old state or the whole new one.  After every
commit the table's catalog entry follows, so ``spark.table("silver.x")`` gives the newest
version.  Nothing is deleted: earlier versions stay readable.  One writer per table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from strata.sources import files

# Columns of a table stored once for many versions: the run that added a row and the run that
# closed it.  A version shows the rows added up to its run and not closed by then.
ADDED, CLOSED = "strata_added", "strata_closed"


class TableNotFound(LookupError):
    """The named table has no committed version (or was dropped)."""


@dataclass(frozen=True)
class Part:
    """One data folder of a version: its row count and the columns it holds."""

    rows: int
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Commit:
    """One committed version of a table.

    ``steps`` holds the last step of every stream applied so far; ``as_of`` the run that the
    version shows where its folders hold several."""

    version: int
    parts: dict[str, Part]
    schema: T.StructType
    rows: int
    meta: dict = field(default_factory=dict)
    steps: dict[str, list] = field(default_factory=dict)
    as_of: str | None = None
    dropped: bool = False

    @property
    def files(self) -> tuple[str, ...]:
        return tuple(self.parts)

    def to_json(self) -> str:
        return json.dumps(asdict(self) | {"schema": self.schema.jsonValue()}, default=str)

    @classmethod
    def from_json(cls, text: str) -> Commit:
        record = json.loads(text)
        parts = {f: Part(p["rows"], tuple(p["columns"])) for f, p in record["parts"].items()}
        return cls(**record | {"parts": parts, "schema": T.StructType.fromJson(record["schema"])})


@dataclass(frozen=True)
class Staged:
    """Data written for a table but not yet committed."""

    table: str
    kind: str
    base: Commit | None
    schema: T.StructType
    parts: dict[str, Part]
    metrics: dict
    keep: tuple[str, ...] = ()

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.parts.values())


def one_row(spark: SparkSession, values: tuple, schema: T.StructType) -> DataFrame:
    """A one-row DataFrame built from literals, planned in the JVM without Python workers."""
    return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields)])


class TableStore:
    """Tables addressed as ``namespace.table`` below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        parts = [p for p in name.split(".") if p]
        if not parts:
            raise ValueError("empty table name")
        return "/".join([self.root, *parts])

    # -- reading ----------------------------------------------------------------
    def _records(self, name: str) -> list[str]:
        return [n for n in files.names(self.spark, f"{self.path(name)}/_log") if n.endswith(".json")]

    def _record(self, name: str, record: str) -> Commit:
        return Commit.from_json(files.read_text(self.spark, f"{self.path(name)}/_log/{record}"))

    def _newest(self, name: str) -> Commit | None:
        records = self._records(name)
        return self._record(name, records[-1]) if records else None

    def history(self, name: str) -> list[Commit]:
        """All committed versions, oldest first."""
        return [self._record(name, r) for r in self._records(name)]

    def state(self, name: str) -> Commit | None:
        """The newest version, or None if there is none or the table was dropped."""
        newest = self._newest(name)
        return None if newest is None or newest.dropped else newest

    def exists(self, name: str) -> bool:
        return self.state(name) is not None

    def read(self, name: str, missing_ok: bool = False) -> DataFrame | None:
        """The table's newest version.  A missing table raises ``TableNotFound``, or gives
        None with ``missing_ok`` (a load then knows it is the first one)."""
        state = self.state(name)
        if state is None:
            if missing_ok:
                return None
            raise TableNotFound(f"table {name} does not exist")
        return self.read_commit(state)

    def read_commit(self, c: Commit, files: Sequence[str] | None = None, runs: bool = False) -> DataFrame:
        """Rows of a version, or of some of its folders; with ``runs``, the rows of all runs
        that its folders hold, with the columns ``ADDED`` and ``CLOSED``."""
        chosen = list(c.files if files is None else files)
        if not chosen:
            return self.spark.createDataFrame([], c.schema)
        if c.as_of is None:
            return self.spark.read.schema(c.schema).parquet(*chosen)
        rows = self.spark.read.schema(T.StructType(list(c.schema.fields)).add(ADDED, "date").add(CLOSED, "date")).parquet(*chosen)
        return rows if runs else rows.filter(_shown(c.as_of)).drop(ADDED, CLOSED)

    def is_done(self, name: str, stream: str, step: Sequence) -> bool:
        """Whether a commit already holds this step of a stream (steps only grow)."""
        newest = self._newest(name)
        return newest is not None and newest.steps.get(stream, []) >= list(step)

    def tables(self, namespace: str) -> list[str]:
        """Names (without namespace) of the live tables of a namespace."""
        return [n for n in files.names(self.spark, f"{self.root}/{namespace}") if self.exists(f"{namespace}.{n}")]

    def pending(self, name: str) -> list[str]:
        """Data folders of writes that stopped before their commit; the next one passes them by."""
        newest = self._newest(name)
        done = newest.version if newest else -1
        return [n for n in files.names(self.spark, self.path(name)) if n.startswith("data-") and int(n.split("-")[1]) > done]

    # -- writing ----------------------------------------------------------------
    def stage(
        self, name: str, df: DataFrame, kind: str = "replace", metrics: dict[str, Column] | None = None,
        drop: Sequence[str] = (), keep: Sequence[str] = (), split: str | None = None, split_values: Sequence[str] = (),
    ) -> Staged:
        """Write ``df`` as new data of the table that no version shows yet.

        ``metrics`` are aggregates observed while the data is written, so counts cost no extra
        pass.  ``drop`` names helper columns that the metrics read but the table does not keep.
        A replacement may ``keep`` folders of the current version that hold rows it leaves
        unchanged.  With ``split``, each value of that text column gets a folder of its own;
        the column itself is not stored.  Rows per value are counted during the write where
        ``split_values`` lists all values, else afterwards.
        """
        if kind not in ("replace", "append"):
            raise ValueError("kind must be 'replace' or 'append'")
        newest = self._newest(name)
        base = None if newest is None or newest.dropped else newest
        if keep and (base is None or not set(keep) <= set(base.files)):
            raise ValueError(f"kept folders of {name} must belong to its current version")
        seen = Observation(f"write_{uuid.uuid4().hex}")
        wanted = {"rows": F.count(F.lit(1))} | (metrics or {}) | {f"_in_{v}": F.count_if(F.col(split) == v) for v in split_values}
        df = df.observe(seen, *[e.alias(k) for k, e in wanted.items()]).drop(*drop)
        if kind == "append" and base is not None:
            if base.schema.fieldNames() != [c for c in df.columns if c != split]:
                raise ValueError(f"append to {name}: columns {df.columns} differ from {base.schema.fieldNames()}")
            df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in base.schema.fields], *([split] if split else []))
        data = f"{self.path(name)}/data-{newest.version + 1 if newest else 0:09d}-{uuid.uuid4().hex}"
        writer = df.write.partitionBy(split) if split else df.write
        # Change hashes are hex text, which takes half the space with this codec.
        writer.parquet(data, compression="zstd")
        columns, found = tuple(c for c in df.columns if c != split), dict(seen.get)
        if split:
            counts = {v: found.pop(f"_in_{v}") for v in split_values}
            if found["rows"] and not split_values:
                counts = dict(self.spark.read.parquet(data).groupBy(F.col(split).cast("string")).count().collect())
            if sum(counts.values()) != found["rows"]:
                raise ValueError(f"column {split} holds values other than {list(split_values)}")
            parts = {f"{data}/{split}={v}": Part(n, columns) for v, n in counts.items() if n}
        else:
            parts = {data: Part(found["rows"], columns)}
        schema = T.StructType([f for f in df.schema.fields if f.name not in (split, ADDED, CLOSED)])
        return Staged(name, kind, base, schema, parts, found, tuple(keep))

    def commit(self, staged: Staged, meta: dict | None = None, step: tuple[str, Sequence] | None = None) -> Commit:
        """Make staged data visible as the next version of its table.

        ``step`` names the stream and the step of it that the data applies (see ``is_done``)."""
        base = staged.base
        if staged.kind == "append" and base is not None:
            parts, schema = base.parts | staged.parts, base.schema
        else:
            parts, schema = {f: base.parts[f] for f in staged.keep} | staged.parts, staged.schema
        rows = sum(p.rows for p in parts.values())
        return self._add(staged, [Commit(0, parts, schema, rows, dict(meta or {}))], step)

    def commit_runs(self, staged: Staged, runs: Sequence[tuple[str, int, dict]], step: tuple[str, Sequence] | None = None) -> Commit:
        """Make one version for every run (ISO day, rows, meta) of data that holds them all."""
        parts = {f: staged.base.parts[f] for f in staged.keep} | staged.parts
        return self._add(staged, [Commit(0, parts, staged.schema, rows, meta, as_of=run) for run, rows, meta in runs], step)

    def _add(self, staged: Staged, commits: list[Commit], step: tuple[str, Sequence] | None = None) -> Commit:
        newest = self._newest(staged.table)
        live = None if newest is None or newest.dropped else newest
        if (live.version if live else None) != (staged.base.version if staged.base else None):
            raise RuntimeError(f"{staged.table} changed since the write was staged; stage it again")
        version, steps = newest.version if newest else -1, dict(newest.steps if newest else {})
        for k, commit in enumerate(commits, 1):
            if step and k == len(commits):
                steps[step[0]] = list(step[1])
            commit = Commit(**vars(commit) | {"version": version + k, "steps": dict(steps)})
            files.write_text(self.spark, f"{self.path(staged.table)}/_log/{commit.version:09d}.json", commit.to_json())
        self._publish(staged.table, commit)
        return commit

    def _entry(self, name: str) -> tuple[str, str]:
        """Database and quoted full name of the table's catalog entry."""
        *space, table = name.split(".")
        database = "_".join(space) or self.spark.catalog.currentDatabase()
        return database, f"`{database}`.`{table}`"

    def _publish(self, name: str, c: Commit) -> None:
        """Let the catalog entry of a table show a version."""
        database, entry = self._entry(name)
        groups: dict[tuple[str, ...], list[str]] = {}
        for folder, part in c.parts.items():
            groups.setdefault(part.columns, []).append(folder)
        wanted = ", ".join(f"`{f.name}`" for f in c.schema.fields)
        shown = f" WHERE {ADDED} <= DATE '{c.as_of}' AND {CLOSED} > DATE '{c.as_of}'" if c.as_of else ""
        selects = []
        for columns, folders in groups.items():
            held = ", ".join(f"`{f.name}`" if f.name in columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in c.schema.fields)
            where = folders[0] if len(folders) == 1 else f"{self.path(name)}/{{{','.join(f[len(self.path(name)) + 1:] for f in folders)}}}"
            selects.append(f"SELECT {held} FROM parquet.`{where}`" + (shown if ADDED in columns else ""))
        if not selects:
            selects = ["SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in c.schema.fields) + " WHERE false"]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {entry} ({wanted}) AS " + " UNION ALL ".join(selects))

    def publish(self, namespace: str) -> None:
        """Make the tables of a namespace readable by name in a new session."""
        for table in self.tables(namespace):
            self._publish(f"{namespace}.{table}", self.state(f"{namespace}.{table}"))

    def replace(self, name: str, df: DataFrame, metrics: dict[str, Column] | None = None, meta: dict | None = None,
                step: tuple[str, Sequence] | None = None) -> tuple[Commit, dict]:
        """Replace data and schema of a table with ``df`` (which may read the table)."""
        staged = self.stage(name, df, "replace", metrics)
        return self.commit(staged, meta, step), staged.metrics

    def append(self, name: str, df: DataFrame, metrics: dict[str, Column] | None = None, meta: dict | None = None,
               step: tuple[str, Sequence] | None = None) -> tuple[Commit, dict]:
        """Append ``df`` as one all-or-nothing step; creates the table on first use."""
        staged = self.stage(name, df, "append", metrics)
        return self.commit(staged, meta, step), staged.metrics

    def drop(self, name: str) -> None:
        """Drop a table: a version after which it reads as absent (data is kept)."""
        state = self.state(name)
        if state is not None:
            gone = Commit(state.version + 1, {}, state.schema, 0, steps=state.steps, dropped=True)
            files.write_text(self.spark, f"{self.path(name)}/_log/{gone.version:09d}.json", gone.to_json())
            self.spark.sql(f"DROP VIEW IF EXISTS {self._entry(name)[1]}")


def _shown(run: str) -> Column:
    """Whether a version shows a row; folders kept from before the runs are shown whole."""
    day = F.lit(run).cast("date")
    return F.col(ADDED).isNull() | ((F.col(ADDED) <= day) & (F.col(CLOSED) > day))
