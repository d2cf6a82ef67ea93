"""The stored tables the loader maintains, as Parquet folders with a commit log.

Parquet has no upsert, no multi-table transaction and no way to overwrite a
folder while reading it, so each stored table is a list of immutable
*segments* (Parquet folders written by one Spark job each):

* an ``overwrite`` commit starts a new version of the table (the upserted
  catalog, or an initial load);
* an ``append`` commit adds a segment (the headers or lines of one load);
* an ``upsert`` commit adds rows that replace those of the same key. One Spark
  job writes the rows of many runs, and each run is a version of its own;
  readers keep the latest row of each key.

A segment becomes visible only when its commit marker exists: a file in
``_log/<table>/`` whose name is ``<sequence>.<op>.<segment>``. It is empty,
but for upserts: there it lists the runs, which take one number each from
``<sequence>`` on.
A job that dies before writing the marker leaves an invisible segment that
a retry simply overwrites. Markers and listings go through Hadoop's
FileSystem API, so the same code works on HDFS or an object store.

Progress records (which landed files or API fetches a load has applied)
are ordinary append-only Parquet tables under ``_progress/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schemas import PRIMARY_KEYS, STORED_SCHEMAS

# After so many writes of upserts, a table is written anew as a whole.
COMPACT_AFTER = 20
RUN = "_run"


class TableStore:
    """Stored ``products``, ``order_headers`` and ``order_items`` under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas = dict(STORED_SCHEMAS)
        self._runs: dict[str, list[str]] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # ------------------------------------------------------------ file system helpers

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _list_names(self, folder: str) -> list[str]:
        p = self._Path(folder)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def _touch(self, folder: str, name: str) -> None:
        self._fs.mkdirs(self._Path(folder))
        self._fs.create(self._Path(f"{folder}/{name}"), True).close()

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(self._Path(path))
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _segment_path(self, table: str, segment: str) -> str:
        """Where a segment's files are: its own folder, or a linked existing table."""
        link = self._path("_links", table, segment)
        if self._fs.exists(self._Path(link)):
            return self._read_text(link)
        return self._path(table, segment)

    def exists(self, *parts: str) -> bool:
        return bool(self._fs.exists(self._Path(self._path(*parts))))

    # ------------------------------------------------------------ commit log

    def _commits(self, table: str) -> list[tuple[int, str, str]]:
        out = []
        for name in self._list_names(self._path("_log", table)):
            seq, op, segment = name.split(".", 2)
            if op == "upsert":
                out += [(int(seq) + i, op, f"{segment}@{run}") for i, run in enumerate(self._runs_of(table, name))]
            else:
                out.append((int(seq), op, segment))
        return sorted(out)

    def _runs_of(self, table: str, marker: str) -> list[str]:
        path = self._path("_log", table, marker)
        if path not in self._runs:
            self._runs[path] = self._read_text(path).split()
        return self._runs[path]

    def live_segments(self, table: str, version: int | None = None) -> list[str]:
        """Names of the committed segments of the current version (or an earlier one), oldest first."""
        live: list[str] = []
        for seq, op, segment in self._commits(table):
            if version is not None and seq > version:
                break
            if op == "overwrite":
                live = []
            live.append(segment)
        return live

    def versions(self, table: str) -> list[int]:
        """The number of every version a table has had, oldest first."""
        return [seq for seq, _, _ in self._commits(table)]

    def segments(self, table: str) -> list[str]:
        """Paths of the committed segments of the current version, oldest first."""
        return [self._segment_path(table, s) for s in self.live_segments(table)]

    def is_committed(self, table: str, segment: str) -> bool:
        return any(s == segment for _, _, s in self._commits(table))

    def _commit(self, table: str, op: str, segment: str) -> None:
        if self.is_committed(table, segment):
            return
        commits = self._commits(table)
        seq = commits[-1][0] + 1 if commits else 1
        self._touch(self._path("_log", table), f"{seq:010d}.{op}.{segment}")

    # ------------------------------------------------------------ tables

    def no_rows(self, schema: T.StructType) -> DataFrame:
        """An empty table that Spark drops from joins and unions when it plans them (one made
        of Python rows would start a Python worker for each task)."""
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).limit(0)

    def schema(self, table: str) -> T.StructType:
        return self._schemas[table]

    def register(self, table: str, schema: T.StructType) -> None:
        """Declare an extra table kept in the store (for example a running report)."""
        self._schemas[table] = schema

    def committed_segments(self, table: str) -> list[str]:
        """Names of every committed segment of a table, in commit order."""
        return [segment for _, _, segment in self._commits(table)]

    def read(self, table: str, version: int | None = None, also: str | None = None) -> DataFrame:
        """The committed contents of a stored table, now or at an earlier version.

        ``also`` names further columns, as a schema text, that some segments
        were written with; rows of others have NULL there.
        """
        schema = self._with(table, also)
        live = self.live_segments(table, version)
        paths = [self._segment_path(table, s) for s in live if "@" not in s]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.no_rows(schema)
        last = {s.split("@")[0]: int(s.split("@")[1]) for s in live if "@" in s}
        if not last:
            return rows
        key, with_run = PRIMARY_KEYS[table], T.StructType(schema.fields + [T.StructField(RUN, T.LongType())])
        changes = [self.spark.read.schema(with_run).parquet(self._path(table, written)).where(F.col(RUN) <= run)
                   .withColumn("_write", F.lit(k)) for k, (written, run) in enumerate(last.items())]
        changed = changes[0]
        for more in changes[1:]:
            changed = changed.unionByName(more)
        latest = Window.partitionBy(key).orderBy(F.desc("_write"), F.desc(RUN))
        changed = changed.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").select(*rows.columns)
        return rows.join(changed.select(key), key, "left_anti").select(*rows.columns).unionByName(changed)

    def read_segment(self, table: str, segment: str) -> DataFrame:
        """The rows of one segment of a stored table."""
        return self.read_segments(table, [segment])

    def read_segments(self, table: str, segments: list[str], also: str | None = None) -> DataFrame:
        """The rows of several segments of a stored table; ``also`` as in ``read``."""
        paths = [self._segment_path(table, s) for s in segments]
        return self.spark.read.schema(self._with(table, also)).parquet(*paths)

    def _with(self, table: str, also: str | None) -> T.StructType:
        more = T._parse_datatype_string(also).fields if also else []
        return T.StructType(self.schema(table).fields + more)

    def upsert_runs(self, table: str, df: DataFrame, run: str, name: str) -> None:
        """Write the rows of several runs at once, and commit each run as one version, in rising order.

        ``run`` is a column of whole numbers, and a run has each key once. All
        runs become visible together, with one marker. A repeated call with the
        same ``name`` does what the first has not done.
        """
        fields, path = [f.name for f in self.schema(table).fields], self._path(table, name)
        if not self.exists(table, name, "_SUCCESS"):
            df.select(*fields, F.col(run).cast("bigint").alias(RUN)).hint("rebalance").write.mode("overwrite").parquet(path)
        runs = sorted(r[0] for r in self.spark.read.schema(f"{RUN} bigint").parquet(path).distinct().collect())
        commits = self._commits(table)
        seq = commits[-1][0] if commits else 0
        if runs and not any(s.split("@")[0] == name for _, _, s in commits):
            marker = f"{seq + 1:010d}.upsert.{name}"
            # Written elsewhere first: a marker is there as a whole or not at all.
            self._write_text(self._path("_markers", table, marker), "\n".join(map(str, runs)))
            self._fs.mkdirs(self._Path(self._path("_log", table)))
            if not self._fs.rename(self._Path(self._path("_markers", table, marker)), self._Path(self._path("_log", table, marker))):
                raise OSError(f"could not commit {table}/{name}")
            seq += len(runs)
        if len({s.split("@")[0] for s in self.live_segments(table) if "@" in s}) > COMPACT_AFTER:
            self.write(table, self.read(table), "overwrite", f"whole-{seq:010d}")

    def write(self, table: str, df: DataFrame, op: str, segment: str, commit: bool = True, also: tuple[str, ...] = ()) -> str:
        """Write ``df`` as a segment and (by default) commit it.

        Rewriting an uncommitted segment of the same name replaces it; a
        committed segment is never rewritten. Columns named in ``also`` are kept
        besides those of the table. Returns the segment path.
        """
        if op not in ("overwrite", "append"):
            raise ValueError(op)
        path = self._path(table, segment)
        if not self.is_committed(table, segment):
            cols = [f.name for f in self.schema(table).fields]
            df.select(*cols, *also).write.mode("overwrite").parquet(path)
            if commit:
                self._commit(table, op, segment)
        return path

    def commit(self, table: str, op: str, segment: str) -> None:
        """Make a segment written with ``commit=False`` visible."""
        if not self.exists(table, segment, "_SUCCESS"):
            raise FileNotFoundError(f"segment {table}/{segment} was never completely written")
        self._commit(table, op, segment)

    def reset(self) -> None:
        """Make every stored table empty with its fixed schema (a new empty version)."""
        for table in STORED_SCHEMAS:
            n = len(self._commits(table))
            empty = self.spark.createDataFrame([], self.schema(table))
            self.write(table, empty, "overwrite", f"reset-{n + 1:010d}")

    def link_initial(self, paths: dict[str, str]) -> None:
        """Use existing Parquet tables, as they are, as the first version of
        each stored table. Nothing is copied; the store never writes there."""
        for table, path in paths.items():
            if self._commits(table):
                continue
            self._write_text(self._path("_links", table, "initial"), path)
            self._commit(table, "overwrite", "initial")

    def initialize(self, tables: dict[str, DataFrame]) -> None:
        """Load given contents as the first version of each stored table."""
        for table, df in tables.items():
            self.write(table, df, "overwrite", "initial")

    # ------------------------------------------------------------ progress records

    def progress(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed progress rows of one record (e.g. applied order files)."""
        folder = self._path("_progress", name)
        done = self.progress_batches(name)
        if not done:
            return self.no_rows(schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in done])

    def progress_batches(self, name: str) -> list[str]:
        """Names of the complete batches of one progress record."""
        folder = self._path("_progress", name)
        return [n for n in self._list_names(folder) if not n.startswith((".", "_"))
                and self._fs.exists(self._Path(f"{folder}/{n}/_SUCCESS"))]

    def progress_rows(self, name: str, batches: list[str], schema: T.StructType) -> DataFrame:
        """The rows of the given complete progress batches."""
        paths = [self._path("_progress", name, b) for b in batches]
        return self.spark.read.schema(schema).parquet(*paths)

    def progress_batch(self, name: str, batch: str, schema: T.StructType) -> DataFrame:
        """The rows of one complete progress batch."""
        return self.spark.read.schema(schema).parquet(self._path("_progress", name, batch))

    def record_progress(self, name: str, df: DataFrame, batch: str) -> None:
        """Append one batch of progress rows; a batch is visible once complete."""
        df.write.mode("overwrite").parquet(self._path("_progress", name, batch))
