"""Reading the project's Parquet tables and managing table layers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from citydesk.schema import RAW_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_raw_requests(spark: SparkSession, folder: str, name: str = "request_extract") -> DataFrame:
    """The raw request table with its fixed 22-string schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMA).parquet(os.path.join(folder, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Jobs that persist state write below
    it, so every executor and a restarted driver see the same files.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running stateful jobs"
        )
    return found.removeprefix("file:")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared work root for one run."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


# Stored tables.
#
# A table is a folder. Each write puts its rows in a new data folder, and
# only then commits a small log entry naming the data folders of the new
# version, grouped by a part key (the whole table, a day, a key bucket).
# Readers take the newest committed entry, so a write that fails leaves the
# previous version as the table, and a truncate never deletes the rows it
# replaces before its own rows are safely written. A log entry is created
# under a temporary name and renamed into place, and a rename onto an
# existing entry fails, so two writers cannot both commit one version.

import json

from pyspark.sql import Observation
from pyspark.sql import functions as F

WRITE_MODES = ("truncate", "append", "empty")
WHOLE = ""


class TableNotEmptyError(RuntimeError):
    """Raised by mode ``empty`` when the table already holds rows."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _log_dir(table: str) -> str:
    return os.path.join(table, "_log")


def committed_version(spark: SparkSession, table: str) -> dict | None:
    """The newest committed log entry of a table, or None if it has none."""
    fs, log = _fs(spark, _log_dir(table))
    if not fs.exists(log):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(log)]
    names = sorted(n for n in names if n.endswith(".json"))
    if not names:
        return None
    latest = spark._jvm.org.apache.hadoop.fs.Path(log, names[-1])
    stream = fs.open(latest)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def commit_parts(spark: SparkSession, table: str, parts: dict[str, list[str]], base: dict | None) -> dict:
    """Commit a new version whose data folders are ``parts``; fails if another writer won."""
    version = (base["version"] + 1) if base else 1
    entry = {"version": version, "parts": parts}
    fs, log = _fs(spark, _log_dir(table))
    fs.mkdirs(log)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(log, f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(entry).encode("utf-8")))
    finally:
        out.close()
    final = jvm.org.apache.hadoop.fs.Path(log, f"{version:010d}.json")
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise RuntimeError(f"concurrent commit to {table} at version {version}")
    return entry


def table_exists(spark: SparkSession, table: str) -> bool:
    return committed_version(spark, table) is not None


def stored_folders(version: dict | None, keys=None) -> list[str]:
    if version is None:
        return []
    parts = version["parts"]
    chosen = parts.keys() if keys is None else [k for k in keys if k in parts]
    return [f for k in sorted(chosen) for f in parts[k]]


BATCH_COLUMN = "write_batch"


def read_stored(spark: SparkSession, table: str, schema=None, parts=None) -> DataFrame:
    """Rows of the newest committed version (optionally only some part keys)."""
    version = committed_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no committed table at {table}")
    folders = [os.path.join(table, f) for f in stored_folders(version, parts)]
    if not folders:
        if schema is None:
            raise ValueError(f"table {table} has no rows and no schema was given")
        return spark.createDataFrame([], schema)
    batched = any(f"/{BATCH_COLUMN}=" in f for f in folders)
    reader = spark.read.option("basePath", table)
    if schema is not None:
        if not isinstance(schema, str):
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        reader = reader.schema(schema + (f", {BATCH_COLUMN} string" if batched else ""))
    df = reader.parquet(*folders)
    return df.drop(BATCH_COLUMN) if batched else df


def write_rows(df: DataFrame, table: str, partition_by: list[str] | None = None) -> tuple[str, int]:
    """Write rows that are not yet visible; return where they went and how many.

    Unpartitioned rows go to a new ``data-<id>`` folder (the returned name).
    Partitioned rows go below ``<col>=<value>/write_batch=<id>/`` so every
    part of the table shares one root; the returned name is the batch
    folder suffix ``write_batch=<id>`` to append to a partition path.
    """
    batch = uuid.uuid4().hex
    obs = Observation(f"write_{batch[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        observed.withColumn(BATCH_COLUMN, F.lit(batch)).write.mode("append").partitionBy(
            *partition_by, BATCH_COLUMN
        ).parquet(table)
        return f"{BATCH_COLUMN}={batch}", int(obs.get["rows"])
    folder = f"data-{batch}"
    observed.write.mode("errorifexists").parquet(os.path.join(table, folder))
    return folder, int(obs.get["rows"])


def write_table(df: DataFrame, table: str, mode: str = "truncate", partition_by: list[str] | None = None) -> int:
    """Write rows to a stored table and return the number of rows written.

    ``truncate`` replaces the rows, ``append`` adds to them without
    deduplicating, ``empty`` fails when the table already holds rows (an
    absent or empty table is fine). The table is created when absent. With
    ``partition_by`` each write's folder is laid out by those columns, so
    readers filtering on them prune whole folders.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    spark = df.sparkSession
    current = committed_version(spark, table)
    if mode == "empty" and stored_folders(current):
        if not read_stored(spark, table).isEmpty():
            raise TableNotEmptyError(f"table {table} already holds rows")
    folder = f"data-{uuid.uuid4().hex}"
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(table, folder))
    rows = int(obs.get["rows"])
    parts = {} if (mode == "truncate" or current is None) else dict(current["parts"])
    parts[WHOLE] = parts.get(WHOLE, []) + [folder]
    commit_parts(spark, table, parts, current)
    return rows


def replace_parts(spark: SparkSession, table: str, new_parts: dict[str, list[str]]) -> dict:
    """Commit a version in which the given part keys point at new data folders."""
    current = committed_version(spark, table)
    parts = dict(current["parts"]) if current else {}
    parts.update(new_parts)
    return commit_parts(spark, table, parts, current)


def add_parts(spark: SparkSession, table: str, new_parts: dict[str, list[str]]) -> dict:
    """Commit a version in which the given part keys gain more data folders (append)."""
    current = committed_version(spark, table)
    parts = dict(current["parts"]) if current else {}
    for key, folders in new_parts.items():
        parts[key] = parts.get(key, []) + list(folders)
    return commit_parts(spark, table, parts, current)


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Compute ``df`` once into Parquet under the shared work root and continue from there.

    Cuts lineage (later jobs read the stored rows instead of recomputing
    them) and survives the loss of the executors that computed them. Unlike
    an unpersisted ``checkpoint()``, the plan runs once, and readers get
    columnar files with pruning.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
