"""Small file-system helpers over Hadoop's FileSystem, so paths may be local,
HDFS or object storage alike. Only metadata-sized files go through here."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in the fully qualified form Spark reports for files it reads."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Qualified paths of the data files a reader sees at ``path``: the file
    itself, or every file below the folder outside hidden (``_``/``.``) names."""
    fs, hpath = _fs(spark, path)
    root = fs.makeQualified(hpath)
    if fs.getFileStatus(root).isFile():
        return [str(root.toString())]
    prefix = str(root.toString()).rstrip("/") + "/"
    found = []
    listing = fs.listFiles(root, True)
    while listing.hasNext():
        name = str(listing.next().getPath().toString())
        if not any(part.startswith(("_", ".")) for part in name[len(prefix):].split("/")):
            found.append(name)
    return sorted(found)


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it already exists."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for this library's own tables and checkpoints.

    Uses the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
    Only a local session without one gets a fresh temporary folder, which is
    then also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder."""
    return f"{shared_work_dir(spark).rstrip('/')}/mailsift-{label}-{uuid.uuid4().hex[:12]}"
