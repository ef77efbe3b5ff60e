"""Writing built tables: one or several destinations, and resumable builds.

Nothing here deletes or replaces existing files: a table is written to a new folder (an
existing one is an error), further destinations copy the first written files instead of
recomputing the plan. :func:`materialize` keeps each build of a table in its own version
folder and a small marker naming the current version and its build parameters, so that a
rerun with the same parameters reads the stored table instead of building it again, and a
stopped build resumes at the first missing table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_build_params.json"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path`` (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file on any Hadoop file system, or None if absent."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write (replace) a small text file on any Hadoop file system."""
    p, fs = hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the files below ``paths`` (name, size, modification time), read from the
    file system's listing only; missing paths count as absent."""
    import hashlib
    digest = hashlib.sha256()
    for path in sorted(paths):
        p, fs = hadoop_path(spark, path)
        if not fs.exists(p):
            digest.update(f"{path}:absent;".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        digest.update(";".join(sorted(entries)).encode())
    return digest.hexdigest()[:16]


def write_table(df: DataFrame, paths: Sequence[str] | str) -> DataFrame:
    """Write the table to every path (none may exist yet) and return it read back from the first.

    The plan runs once; the other destinations are written from the stored files. Reading
    the written files back also cuts the lineage for whatever is computed next.
    """
    targets = [paths] if isinstance(paths, str) else list(paths)
    df.write.mode("errorifexists").parquet(targets[0])
    stored = df.sparkSession.read.parquet(targets[0])
    for extra in targets[1:]:
        stored.write.mode("errorifexists").parquet(extra)
    return stored


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder below the shared work folder and return it
    read back: the plan runs once, and every later use reads stored columnar rows instead of
    recomputing the lineage."""
    from reelframe.session import fresh_subdir
    return write_table(df, fresh_subdir(df.sparkSession, name))


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                params: dict, force: bool = False) -> tuple[DataFrame, bool]:
    """The table stored at ``path``, built first if absent, built with other parameters, or forced.

    Returns the stored table and whether it was built in this call. Each build goes to a new
    version folder below ``path`` and the marker, written after the table, names it: an
    interrupted write is rebuilt on the next run, a reader of an earlier version is never
    disturbed by a rebuild, and concurrent builders each finish a complete version (the last
    marker written wins).
    """
    marker = f"{path.rstrip('/')}/{MARKER}"
    wanted = json.dumps(params, sort_keys=True, default=str)
    current = read_text_file(spark, marker)
    if not force and current is not None:
        stored = json.loads(current)
        if stored.get("params") == wanted:
            return spark.read.parquet(stored_path(path, stored)), False
    folder = f"v-{uuid.uuid4().hex[:12]}"
    table = write_table(build(), f"{path.rstrip('/')}/{folder}")
    write_text_file(spark, marker, json.dumps({"params": wanted, "folder": folder}))
    return table, True


def stored_path(path: str, marker: dict) -> str:
    """The folder of the version a table's marker names."""
    return f"{path.rstrip('/')}/{marker['folder']}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder holding the current version of a materialized table, or None."""
    text = read_text_file(spark, f"{path.rstrip('/')}/{MARKER}")
    return stored_path(path, json.loads(text)) if text else None
