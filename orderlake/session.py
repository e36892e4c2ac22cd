"""Session helpers: the shared work folder and Hadoop file-system access."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_APP_FOLDER = "orderlake"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep intermediate tables write there, so every
    executor can read them back. Only a local session that names no folder
    gets a fresh local folder; a cluster session without one is an error.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{_APP_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system (local, HDFS, S3A...)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Creates the file ``path`` with ``text``, whole and at once; False if it exists, also if another writer was faster.

    The storage must refuse to rename a file to an existing one, as HDFS and cloud storage with atomic renames do.
    """
    parent, name = path.rsplit("/", 1)
    p, fs = _fs(spark, f"{parent}/_{name}-{uuid.uuid4().hex[:12]}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target):
        return False
    stream = fs.create(p)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        if fs.getScheme() == "file":  # where a rename would replace the other file
            try:
                os.link(p.toUri().getPath(), target.toUri().getPath())
            except FileExistsError:
                return False
            return True
        return bool(fs.rename(p, target))
    finally:
        fs.delete(p, False)


def file_age(spark: SparkSession, path: str) -> float:
    """Seconds since a file was last changed."""
    p, fs = _fs(spark, path)
    return time.time() - fs.getFileStatus(p).getModificationTime() / 1000


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a file or folder that the caller made itself in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Names and sizes of the files in the folder ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getLen() for s in fs.listStatus(p) if s.isFile()}


def _rename(spark: SparkSession, source: str, target: str, if_exists: str) -> None:
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    p, fs = _fs(spark, source)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = getattr(rename, if_exists)
    to = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(to.toUri(), fs.getConf()).rename(fs.makeQualified(p), to, options)


def move_once(spark: SparkSession, source: str, target: str) -> bool:
    """Moves a file or folder, unless ``target`` exists."""
    try:
        _rename(spark, source, target, "NONE")
        return True
    except Exception:
        if path_exists(spark, target):
            return False
        raise


def write_as_file(spark: SparkSession, write, path: str) -> None:
    """Turns what ``write(folder)`` writes as a single part into the one file ``path``.

    An older file of that name is replaced only when the new one is complete.
    """
    parent, name = path.rsplit("/", 1)
    folder = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    write(folder)
    p, fs = _fs(spark, folder)
    (part,) = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    _rename(spark, part.toString(), path, "OVERWRITE")
    fs.delete(p, True)


def run_concurrently(fn, items, max_workers: int | None = None) -> list:
    """Runs ``fn(item)`` for every item from a thread pool and returns the results in order.

    Independent per-table jobs then share the cluster: a small table's job no
    longer waits for a large one, and slots left idle by one job serve another.
    The first exception is raised after all jobs have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max_workers or len(items)) as pool:
        futures = [pool.submit(fn, item) for item in items]
        return [f.result() for f in futures]
