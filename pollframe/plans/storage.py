"""Where jobs write the tables they materialise.

Written tables go under the folder the session names in ``spark.checkpoint.dir``, which on a
cluster is shared storage that every executor can reach. Nothing here picks a local folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; pollframe writes its tables there"
        )
    return root


# Optional session setting that keeps the tables of separate runs apart (for example, timing runs).
RUN_SETTING = "pollframe.run"
# Version of the folder layout of written tables and stream state; a new layout never reads an
# older one.
LAYOUT = "layout=2"


def output_path(spark: SparkSession, *parts: str) -> str:
    run = spark.conf.get(RUN_SETTING, "") or ""
    prefix = ["pollframe", LAYOUT, run] if run else ["pollframe", LAYOUT]
    return os.path.join(checkpoint_root(spark), *prefix, *parts)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (name, size, modification time).

    Tables derived from inputs are stored under their inputs' fingerprint, so a changed input
    gets a new folder and never reads a stale result.
    """
    import hashlib

    digest = hashlib.sha1()
    conf = spark._jsc.hadoopConfiguration()
    for path in paths:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(conf)
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        digest.update(("\n".join(sorted(entries)) + "\n").encode("utf-8"))
    return digest.hexdigest()[:16]


def version_stamp() -> str:
    """A name for a new version folder; names sort in creation order."""
    import time
    import uuid

    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def _complete_versions(spark: SparkSession, path: str, prefix: str) -> list[str]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written ``run=<stamp>`` folder under ``path``, if any."""
    names = _complete_versions(spark, path, "run=")
    return f"{path}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table written at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table under {path}")
    return spark.read.parquet(version)


def materialized(df_factory, spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The newest complete table at ``path``, or ``df_factory()`` written there as a new version."""
    version = latest_version(spark, path)
    if version is not None:
        return spark.read.parquet(version)
    return write_table(df_factory(), path, partitions)


def replace_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write tables as folders of ``path``, so that a plain read there sees these alone.

    They are written in full before they take their place. What was there before moves to a ``_replaced``
    folder beside it, so nothing is lost.
    """
    def write(new: str) -> None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{new}/{name}")

    if not tables:
        raise ValueError("no tables to write")
    spark = next(iter(tables.values())).sparkSession
    _replace(spark, write, path)
    return {name: spark.read.parquet(f"{path}/{name}") for name in tables}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` so that a plain read of ``path`` sees it alone; see :func:`replace_tables`."""
    _replace(df.sparkSession, lambda new: df.write.mode("errorifexists").parquet(new), path)
    return df.sparkSession.read.parquet(path)


def _replace(spark: SparkSession, write: Callable[[str], None], path: str) -> None:
    parent, name = os.path.split(path)
    stamp = version_stamp()
    new = f"{parent}/_new/{stamp}/{name}"
    write(new)
    jpath = spark._jvm.org.apache.hadoop.fs.Path
    fs = jpath(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath(path)):
        fs.mkdirs(jpath(f"{parent}/_replaced/{stamp}"))
        if not fs.rename(jpath(path), jpath(f"{parent}/_replaced/{stamp}/{name}")):
            raise OSError(f"cannot move {path} aside")
    if not fs.rename(jpath(new), jpath(path)):
        raise OSError(f"cannot move the new table to {path}")


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as a new version folder under ``path`` and read that version back.

    Versions are never overwritten or deleted: a newer version replaces an older one for every
    reader of :func:`read_latest`. Reading back cuts the lineage, so later jobs start from the
    written files, and a lost executor costs a re-read, not a recomputation.
    """
    target = f"{path}/run={version_stamp()}"
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)
