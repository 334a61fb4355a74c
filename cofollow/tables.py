"""Versioned Parquet tables.

Parquet has no in-place update, and overwriting a path that the same plan
reads fails and leaves the folder empty. Every job therefore writes its result
as a new version folder ``<table>/v=<version>`` and readers take the newest
version that finished (has ``_SUCCESS``), optionally strictly below a given
version so that a retried job never reads its own output.

Versions are strings compared in order. Jobs number them in the order they
run, each starting from the newest finished version, so one job at a time may
write a table; the stream names its versions by micro-batch id (zero-padded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def list_versions(
    spark: SparkSession, table_dir: str, prefix: str = "v=", after: str | None = None, below: str | None = None
) -> list[str]:
    """Finished versions of a table after one version and below another, oldest first.

    Only versions in that range are checked for completeness, each with a call to the file system.
    """
    fs, hpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        version = name[len(prefix):]
        wanted = (after is None or version > after) and (below is None or version < below)
        if status.isDirectory() and name.startswith(prefix) and wanted:
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                found.append(version)
    return sorted(found)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it does not exist."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def version_path(table_dir: str, version: str) -> str:
    return f"{table_dir}/v={version}"


def write_version(df: DataFrame, table_dir: str, version: str) -> str:
    """Write ``df`` as one version; rewriting the same version replaces it."""
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str, below: str | None = None) -> str | None:
    versions = list_versions(spark, table_dir, below=below)
    return versions[-1] if versions else None


def next_version(spark: SparkSession, table_dir: str) -> str:
    """A version name that sorts after every finished one: ``run-<number>``."""
    newest = latest_version(spark, table_dir) or ""
    return f"run-{int(newest[4:]) + 1 if newest.startswith('run-') else 1:08d}"


def read_version(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read one version; with the table's ``schema`` no footer is opened to infer it."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def read_latest(
    spark: SparkSession,
    table_dir: str,
    base: DataFrame | None = None,
    below: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """The newest finished version below ``below``, else ``base``."""
    version = latest_version(spark, table_dir, below)
    if version is None:
        if base is None:
            raise FileNotFoundError(f"no finished version in {table_dir}")
        return base
    return read_version(spark, version_path(table_dir, version), schema)


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Write ``df`` partitioned by ``column``, replacing the partitions of ``values`` and no others.

    A partition of ``values`` that gets no rows is emptied.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != column)
    empty_partitions(df.sparkSession, path, column, values, fields)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def empty_partitions(spark: SparkSession, path: str, column: str, values: list, schema: str, source: str = "parquet") -> None:
    """Replace existing partition folders of a table with empty ones.

    A dynamic overwrite only replaces partitions that get rows. Emptying those a job answers for
    beforehand keeps an earlier run's rows from staying when this run has none.
    """
    for value in values:
        folder = f"{path}/{column}={value}"
        if path_exists(spark, folder):
            spark.createDataFrame([], schema).write.format(source).mode("overwrite").save(folder)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job wrote itself and no longer needs."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def add_empty_files(spark: SparkSession, path: str, n_files: int) -> None:
    """Add empty part files to a text output, which lacks files for partitions without rows, up to ``n_files``."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    written = sum(status.getPath().getName().startswith("part-") for status in fs.listStatus(hpath))
    for i in range(written, n_files):
        fs.create(jvm.org.apache.hadoop.fs.Path(hpath, f"part-{i:05d}-empty.txt")).close()
