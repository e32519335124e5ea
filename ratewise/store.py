"""Where jobs write their tables.

Every job writes its outputs as Parquet tables under one shared root folder.  The root is
`spark.ratewise.store` when set, else a `ratewise` folder inside `spark.checkpoint.dir`, the
shared folder a cluster names for reliable checkpoints.  Tables of different input datasets
live in separate sub-folders, so jobs over two datasets never overwrite each other.

Writing a table and reading it back is also how the library cuts lineage: the read-back
DataFrame starts from Parquet files instead of the whole plan that produced them, which keeps
plans small and survives lost executors.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STORE_CONF = "spark.ratewise.store"
REUSE_CONF = "spark.ratewise.reuseTables"


def _code_version() -> str:
    """Digest of the library's own source, so a changed library never reuses old tables."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py") or name.endswith(".sql"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()


TABLE_VERSION = _code_version()
CURRENT = "_current"
CHECKPOINT_CONF = "spark.checkpoint.dir"
WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
FILES_AT_ONCE = 4


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (`spark.checkpoint.dir`, a shared folder).  A local
    session without one gets a fresh folder of its own, since its single machine is the
    whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder of the table store, read from the session."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/") + "/ratewise"
    checkpoint = ensure_checkpoint_dir(spark)
    root = checkpoint.rstrip("/") + "/ratewise"
    spark.conf.set(STORE_CONF, root)
    return root


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, used to separate its tables in the store."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    base = norm.rsplit("/", 1)[-1] or "data"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


class Store:
    """Named Parquet tables of one dataset under the store root."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.root = f"{(root or store_root(spark)).rstrip('/')}/{dataset_key(data_dir)}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, digest: str = "") -> DataFrame:
        """Write `df` as the new version of table `name` and return the version read back.

        Every version has a folder of its own, and a small file names the current one.  So a
        DataFrame read from an earlier version stays readable, and a write that breaks off
        changes nothing.  Tasks write up to `FILES_AT_ONCE` partitions side by side instead of sorting
        their rows by partition first.
        """
        version = uuid4().hex
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        before = self.spark.conf.get(WRITERS_CONF)
        self.spark.conf.set(WRITERS_CONF, FILES_AT_ONCE)
        try:
            writer.parquet(f"{self.root}/{name}/{version}")
        finally:
            self.spark.conf.set(WRITERS_CONF, before)
        self._write_lines(f"{self.root}/{name}/{CURRENT}", [version, digest, df.schema.json()])
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The current version of table `name`, which may have no rows."""
        version, _, schema = self._read_lines(f"{self.root}/{name}/{CURRENT}")
        schema = StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{version}").select(*schema.fieldNames())

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def fingerprint(self, paths: list[str], *parts: str) -> str:
        """Digest of the files under `paths` (name, size, modification time) and `parts`."""
        items = [TABLE_VERSION, *parts]
        for path in paths:
            fs, p = self._fs(path)
            files = fs.listFiles(p, True)
            entries = []
            while files.hasNext():
                st = files.next()
                entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
            items.extend(sorted(entries))
        return hashlib.sha1("\n".join(items).encode()).hexdigest()

    def _read_lines(self, path: str) -> list[str] | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        finally:
            stream.close()

    def _write_lines(self, path: str, lines: list[str]) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray("\n".join(lines).encode("utf-8")))
        finally:
            out.close()

    def digest_of(self, name: str) -> str | None:
        """Digest of the inputs of table `name`, or None if there is no such table."""
        current = self._read_lines(f"{self.root}/{name}/{CURRENT}")
        return current[1] if current else None

    def reuse_or_write(self, name: str, digest: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Table `name` built by `build()`, reused when it was built from the same inputs.

        The digest of the inputs is stored with the name of the current version, so a table whose
        write did not finish is never reused.  Set `spark.ratewise.reuseTables=false`
        to always rebuild.
        """
        reuse = str(self.spark.conf.get(REUSE_CONF, "true")).lower() != "false"
        if reuse and self.digest_of(name) == digest:
            return self.read(name)
        return self.write(build(), name, partition_by, digest)
