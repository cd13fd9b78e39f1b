"""Sinks: staged CSV files, run-partitioned staging, period-partitioned facts and
versioned tables.

Parquet has no MERGE or UPDATE, so every table that changes is written as a new
version folder and published by a small pointer file only after the write has
succeeded; readers always resolve the pointer first. A failed job therefore
leaves the previous version in place, and no job overwrites a folder it reads.

Scratch and warehouse folders live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names storage every executor can
reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, which ``spark.checkpoint.dir`` has to name."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage (reliable checkpoint)."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/lendlake/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (works on any shared store)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file beside ``path`` and rename it, so that readers find the old text or the new one."""
    fresh = f"{path}-{uuid.uuid4().hex[:12]}"
    write_text(spark, fresh, text)
    _, old = _fs(spark, path)
    _, new = _fs(spark, fresh)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    how = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    how[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(old.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(new, old, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of a folder's files and folders."""
    fs, p = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def _part_of(folder: str) -> int | None:
    """Number of the part that a folder of a table holds, if it holds one."""
    name = folder.rsplit("/", 1)[-1]
    return int(name[5:]) if name.startswith("part=") and name[5:].lstrip("-").isdigit() else None


def _has_data_files(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module has just written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


# ---------------------------------------------------------------- versioned tables

class VersionedTable:
    """A table made of immutable data folders, published through manifests.

    A version is a manifest listing the data folders that make up the table; the
    ``_CURRENT`` pointer names the manifest readers use. Replacing the table
    writes one new folder; appending writes only the new rows as one more folder
    and a manifest that adds it, so history is never rewritten. Nothing is
    visible until the pointer moves.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> str | None:
        name = read_text(self.spark, f"{self.root}/_CURRENT")
        return name.strip() if name else None

    def folders(self, version: str | None = None) -> list[str]:
        """Data folders of ``version`` (default: the published one)."""
        version = version or self.current_version()
        if version is None:
            return []
        listing = read_text(self.spark, f"{self.root}/{version}") or ""
        return [f"{self.root}/{line}" for line in listing.splitlines() if line.strip()]

    def read_version(self, version: str, schema: StructType | None = None) -> DataFrame:
        folders = self.folders(version)
        parts = [f for f in folders if _part_of(f) is not None]
        frames = []
        for paths in [parts] * bool(parts) + [[f] for f in folders if _part_of(f) is None]:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            frames.append(reader.parquet(*paths))
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame, allowMissingColumns=False)
        return out

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        version = self.current_version()
        return None if version is None else self.read_version(version, schema)

    def write_version(self, df: DataFrame, partition_by: list[str] | None = None, append: bool = False) -> str:
        """Write ``df`` as a new, not yet visible version (added to the current rows when
        ``append``); returns the version name."""
        folder = f"d-{uuid.uuid4().hex[:16]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}")
        if partition_by and not _has_data_files(self.spark, f"{self.root}/{folder}"):
            # An empty partitioned write leaves no file to carry the schema; keep a schema-only folder instead.
            _delete(self.spark, f"{self.root}/{folder}")
            folder = f"d-{uuid.uuid4().hex[:16]}"
            df.limit(0).write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        kept = [f[len(self.root) + 1:] for f in self.folders()] if append else []
        version = f"m-{uuid.uuid4().hex[:16]}"
        write_text(self.spark, f"{self.root}/{version}", "\n".join(kept + [folder]))
        return version

    def read_parts(self, wanted: Callable[[int], bool], version: str | None = None) -> DataFrame | None:
        """Rows of those parts whose number is ``wanted``; no other file is opened."""
        folders = [f for f in self.folders(version) if (part := _part_of(f)) is not None and wanted(part)]
        return self.spark.read.parquet(*folders) if folders else None

    def write_parts(self, df: DataFrame, part: Column, replaced: Collection[int] = ()) -> str:
        """Write ``df`` by ``part``, an integer, as a new, not yet visible version; returns its name.

        Published parts that are ``replaced`` go; others stay as they are, with the new rows added to them. Rows of a
        part are written together, by more than one task only if they are many.
        """
        folder = f"d-{uuid.uuid4().hex[:16]}"
        path = f"{self.root}/{folder}"
        df.withColumn("part", part.cast("int")).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
        kept = [f[len(self.root) + 1:] for f in self.folders() if (p := _part_of(f)) is not None and p not in replaced]
        listing = kept + [f"{folder}/{name}" for name in _children(self.spark, path) if name.startswith("part=")]
        if not listing:  # no row at all: one folder keeps the columns
            listing = [f"d-{uuid.uuid4().hex[:16]}"]
            df.limit(0).write.parquet(f"{self.root}/{listing[0]}")
        version = f"m-{uuid.uuid4().hex[:16]}"
        write_text(self.spark, f"{self.root}/{version}", "\n".join(listing))
        return version

    def point_to(self, version: str) -> None:
        """Make ``version`` the one readers see."""
        replace_text(self.spark, f"{self.root}/_CURRENT", version)

    def compact(self, partition_by: list[str] | None = None) -> str | None:
        """Rewrite the published rows into one folder and publish that (readers keep working
        on the old folders until the pointer moves)."""
        current = self.read()
        if current is None or len(self.folders()) <= 1:
            return self.current_version()
        return self.publish(current, partition_by)

    def publish(self, df: DataFrame, partition_by: list[str] | None = None, append: bool = False) -> str:
        """Write ``df`` (replacing, or appended to, the current rows) and publish it once written."""
        version = self.write_version(df, partition_by, append)
        self.point_to(version)
        return version


class _Member(VersionedTable):
    """A table of a set, whose manifest tells the current version."""

    def __init__(self, group: TableSet, name: str):
        super().__init__(group.spark, f"{group.root}/{name}")
        self.group, self.name = group, name

    def current_version(self) -> str | None:
        return self.group.versions().get(self.name)

    def point_to(self, version: str) -> None:
        self.group.switch({self.name: version})


class TableSet:
    """Tables under one root folder that change together.

    One manifest names the current version of every table. A job writes new versions of several
    tables and then switches to all of them at once, so a job that stops midway changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {name: _Member(self, name) for name in names}

    def versions(self) -> dict[str, str]:
        return dict(map(str.split, (read_text(self.spark, f"{self.root}/_TABLES") or "").splitlines()))

    def switch(self, versions: dict[str, str]) -> None:
        """Make ``versions`` (by table) the current ones; other tables stay as they are."""
        replace_text(self.spark, f"{self.root}/_TABLES", "\n".join(map(" ".join, (self.versions() | versions).items())))

    def read(self, name: str) -> DataFrame | None:
        return self.tables[name].read()


# ---------------------------------------------------------------- CSV staging

# Stands for null. No text can look like it, as backslashes in text are doubled.
_NULL = r"\N"
_CSV = {"header": "false", "sep": ",", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": _NULL,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _one_line(text: Column) -> Column:
    """``text`` with backslashes doubled and line breaks written as ``\\n`` and ``\\r``."""
    for plain, written in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _plain(text: Column) -> Column:
    """The text that ``_one_line`` has written."""
    breaks = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")))
    return F.array_join(breaks, "\\")


def stage_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated file with double-quoted values and booleans as 1 and 0.

    Every row is one line, so several tasks can read one file: line breaks inside text are written as
    escapes. Null is a mark of its own and differs from an empty string; timestamps keep microseconds.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "boolean":
            c = F.when(c, F.lit(1)).when(~c, F.lit(0))
        elif f.dataType.typeName() == "string":
            c = _one_line(c)
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode("errorifexists").options(**_CSV, quoteAll="true", emptyValue="").csv(path)


def read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a staged CSV back with the declared ``schema`` (booleans from 1 and 0)."""
    raw_schema = StructType([
        StructField(f.name, IntegerType(), True) if f.dataType.typeName() == "boolean" else f
        for f in schema.fields
    ])
    raw = spark.read.schema(raw_schema).options(**_CSV, emptyValue="", mode="FAILFAST").csv(path)
    kinds = {"boolean": lambda c: c == 1, "string": _plain}
    return raw.select(*[kinds.get(f.dataType.typeName(), lambda c: c)(F.col(f.name)).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- run-partitioned staging

class StagingTable:
    """Staging rows, one folder for each run.

    A listing names the folder of every run. Staging a run writes a new folder and lists
    it in place of the run's earlier one; clearing a run takes it off the listing. So any
    process can restage or clear a run, also with no rows, without touching other runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self) -> dict[int, str]:
        listing = read_text(self.spark, f"{self.path}/_RUNS") or ""
        return {int(run): folder for run, folder in map(str.split, listing.splitlines())}

    def _list(self, folders: dict[int, str]) -> None:
        replace_text(self.spark, f"{self.path}/_RUNS", "\n".join(f"{run} {folder}" for run, folder in folders.items()))

    def stage(self, df: DataFrame, run_id: int) -> None:
        folder = f"run-{run_id}-{uuid.uuid4().hex[:12]}"
        df.withColumn("run_id", F.lit(run_id).cast("bigint")).write.parquet(f"{self.path}/{folder}")
        self._list(self._folders() | {run_id: folder})

    def clear(self, run_id: int) -> None:
        self._list({run: folder for run, folder in self._folders().items() if run != run_id})

    def read(self, run_id: int | None = None) -> DataFrame:
        """Rows of all staged runs, or of one."""
        folders = [folder for run, folder in self._folders().items() if run_id in (None, run)]
        if not folders:
            raise ValueError("no run is staged" if run_id is None else f"run {run_id} is not staged")
        return self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in folders])


# ---------------------------------------------------------------- facts by quarter

def quarter_part(date_key: Column) -> Column:
    """Part of a fact table that a ``yyyyMMdd`` key belongs to: its year and quarter as one number."""
    return F.floor(date_key / 10000) * 10 + F.floor((F.floor(date_key / 100) % 100 + 2) / 3)


def read_facts(table: VersionedTable, date_from: int = 0, date_to: int = 99991231) -> DataFrame:
    """Facts with a ``date_key`` from ``date_from`` to ``date_to``, reading only the quarters between them."""
    low, high = (key // 10000 * 10 + (key // 100 % 100 + 2) // 3 for key in (date_from, date_to))
    found = table.read_parts(lambda part: low <= part <= high)
    return (table.read().limit(0) if found is None else found).where(F.col("date_key").between(date_from, date_to))
