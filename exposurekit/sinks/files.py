"""Replacing directories and files through Hadoop's FileSystem, so any cluster path works.

A replacement writes next to the target first and swaps only after the write
has succeeded, so a failed job leaves the previous contents readable.  The
swap is two renames: cheap and near-atomic on HDFS and local disks, a copy on
object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def sibling(path: str, tag: str) -> str:
    """A fresh path next to ``path``, unique to this call."""
    return f"{path.rstrip('/')}.{tag}-{uuid.uuid4().hex[:12]}"


def swap_into_place(spark: SparkSession, staged: str, target: str, previous: str | None = None) -> None:
    """Move ``staged`` to ``target``, replacing what is there.

    The previous target is first renamed aside, to ``previous`` or a fresh path next to it; if moving ``staged`` in
    fails, it is renamed back.  The aside copy is removed only after the new
    contents are in place.
    """
    fs, target_path, jvm = _jvm_path(spark, target)
    staged_path = jvm.org.apache.hadoop.fs.Path(staged)
    aside = None
    if fs.exists(target_path):
        aside = jvm.org.apache.hadoop.fs.Path(previous or sibling(target, "previous"))
        fs.mkdirs(aside.getParent())
        if not fs.rename(target_path, aside):
            raise OSError(f"could not move {target} aside")
    parent = target_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(staged_path, target_path):
        if aside is not None:
            fs.rename(aside, target_path)
        raise OSError(f"could not move {staged} to {target}")
    if aside is not None:
        fs.delete(aside, True)


def single_data_file(spark: SparkSession, directory: str, suffix: str = ".parquet") -> str:
    """The one data file Spark wrote into ``directory``; fails unless there is exactly one."""
    fs, dir_path, _ = _jvm_path(spark, directory)
    names = [
        st.getPath().toString()
        for st in fs.listStatus(dir_path)
        if st.isFile() and st.getPath().getName().endswith(suffix) and not st.getPath().getName().startswith((".", "_"))
    ]
    if len(names) != 1:
        raise OSError(f"expected one data file in {directory}, found {len(names)}")
    return names[0]


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if there is no such folder."""
    fs, hpath, _ = _jvm_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path, jvm = _jvm_path(spark, source)
    if not fs.rename(source_path, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging path that this library created earlier in the same call."""
    fs, hpath, _ = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
