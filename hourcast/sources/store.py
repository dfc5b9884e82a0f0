"""Stored tables and models of a forecast run.

Every stored result lives under one root folder.  By default that is a
sub-folder of ``spark.checkpoint.dir``, the shared folder a cluster names for
lineage cuts; on a local session without that setting a fresh folder is made
and registered as the checkpoint directory.  A write makes a new version and then
points to it, so rerunning a job never doubles a table, and later applications
with the same shared folder find what earlier ones stored.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``, or the checkpoint directory set on the context).

    Only a local session may run without it; it then gets a folder of its own
    for this application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId not in _LOCAL_ROOTS and sc.getCheckpointDir():
        # Spark adds a folder of its own for each application below the one that was set.
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="hourcast-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path: with its file system, and absolute."""
    p, fs = _jvm_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def file_status(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size in bytes, with all files below a folder, and modification time."""
    p, fs = _jvm_path(spark, path)
    return fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through the Hadoop file system, replacing it in one step.

    A reader, or a restart after a stop, sees the old or the new content whole.
    """
    p, fs = _jvm_path(spark, path)
    new, _ = _jvm_path(spark, f"{path}.{uuid.uuid4().hex}.new")
    out = fs.create(new, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    sc = spark.sparkContext
    rename = sc._jvm.org.apache.hadoop.fs.Options.Rename
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(p).toUri(), sc._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(p), options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests) through the Hadoop file system."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class Store:
    """A folder of named tables, models and JSON markers.

    Each version of a table or model has a folder of its own
    (``<name>/version=<id>``) and is current once the pointer
    (``<name>/_current.json``) names it, after it is complete.  A write never
    touches the files an earlier version's readers are scanning, so a DataFrame
    that was read before a rebuild still works; the next read sees the new
    version.  The pointer also holds the version's ``origin``: what it was made
    from, for readers that reuse a result only if that is unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str, origin: dict | None = None) -> bool:
        """Whether ``name`` is stored, and made from ``origin`` if that is given."""
        current = self.get_json(f"{name}/_current.json")
        return current is not None and (origin is None or current["origin"] == origin)

    def origin(self, name: str) -> dict | None:
        """What the current version of ``name`` was made from; None if there is none."""
        current = self.get_json(f"{name}/_current.json")
        return None if current is None else current["origin"]

    def current_path(self, name: str) -> str:
        """The folder of the current version of a table or model."""
        current = self.get_json(f"{name}/_current.json")
        if current is None:
            raise FileNotFoundError(f"nothing is stored as {name!r} in {self.root}")
        return f"{self.path(name)}/{current['folder']}"

    def replace(self, name: str, save: Callable[[str], None], origin: dict | None = None) -> None:
        """Make what ``save`` writes to the folder it is given the current version of ``name``."""
        folder = f"version={uuid.uuid4().hex}"
        save(f"{self.path(name)}/{folder}")
        self.put_json(f"{name}/_current.json", {"folder": folder, "origin": origin})

    def write(self, df: DataFrame, name: str, partition_by=(), origin: dict | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` (as a new version) and return it read back."""
        self.replace(name, df.write.partitionBy(*partition_by).parquet if partition_by else df.write.parquet, origin)
        return self.read(name)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: str, origin: dict | None = None) -> DataFrame:
        """Replace those partitions of table ``name`` that ``df`` has rows of, inside the current version.

        All other partitions keep their files.  Repeating a stopped write gives
        the same table.
        """
        path = self.current_path(name)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
        self.put_json(f"{name}/_current.json", {"folder": path.rsplit("/", 1)[1], "origin": origin})
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))

    def put_json(self, name: str, value) -> None:
        write_text(self.spark, self.path(name), json.dumps(value, sort_keys=True, default=str))

    def get_json(self, name: str):
        text = read_text(self.spark, self.path(name))
        return None if text is None else json.loads(text)

    def sub(self, name: str) -> "Store":
        return Store(self.spark, self.path(name))


def default_store(spark: SparkSession, data_dir: str) -> Store:
    """The store of a run over the tables in ``data_dir``, inside the shared folder.

    Later applications with the same shared folder find it again, whatever
    folder they are started in.
    """
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    return Store(spark, f"{shared_dir(spark)}/hourcast/{tag}")
