"""The Parquet table store shared by the jobs.

Jobs hand results to each other through this store: the ingest job writes
readings and quarantined lines, the build job writes features, rejected rows
and the training set, training writes the model and its metrics, scoring
reads them back. Writing a table also cuts the lineage, so a lost executor
recomputes from the stored table and never from the raw input.

The store lives in a shared folder: the session setting
``spark.fleetcast.store`` if given, else the cluster's ``spark.checkpoint.dir``.
Under it, each set of input tables gets its own folder, keyed by the input
location, every input file's path, size and modification time, and the library
build, so a changed input or library never reads stale results.

Every write of a table goes to a new version folder and counts once complete.
Results read earlier keep their version, and a failed write leaves the last one.
Results that belong together, such as a model and its metrics, form one run: a folder
of tables that becomes the latest only when all of it is written.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STORE_SETTING = "spark.fleetcast.store"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system; a missing one is an error."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    return fs.makeQualified(p).toString()


def _file_signature(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return f"{path}:absent"
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.md5("|".join(sorted(found)).encode()).hexdigest()


@functools.lru_cache(maxsize=1)
def library_build() -> str:
    """Digest of this library's source files, part of every store key."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.md5()
    for f in sorted(root.rglob("*")):
        if f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
            digest.update(str(f.relative_to(root)).encode())
            digest.update(f.read_bytes())
    return digest.hexdigest()[:12]


def shared_root(spark: SparkSession) -> str:
    """Folder for stored tables: the store setting, else the checkpoint dir.

    Only a local-mode session without either setting gets a fresh temporary
    folder, which also becomes its checkpoint directory; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    root = spark.conf.get(STORE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {STORE_SETTING} or spark.checkpoint.dir to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="fleetcast-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str) -> str | None:
        """Folder of the last complete version of ``name``, if there is one."""
        found = self.latest_of_each(name)
        return found[0] if found else None

    def latest_of_each(self, names: str) -> list[str]:
        """Folders of the last complete versions of all tables that match ``names``."""
        fs, pattern = _hadoop_fs(self.spark, f"{self.path(names)}/version=*/_SUCCESS")
        versions = sorted(f.getPath().getParent().toString() for f in fs.globStatus(pattern) or [])
        return list({v.rpartition("/")[0]: v for v in versions}.values())

    def has(self, name: str) -> bool:
        """True once a complete write of ``name`` has been committed."""
        return self.latest(name) is not None

    def new_version(self, name: str) -> str:
        """A folder for the next version of ``name``, later than all before it."""
        return f"{self.path(name)}/version={time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> str:
        """Make ``df`` the latest version of table ``name``; return its folder."""
        version = self.new_version(name)
        df.write.partitionBy(*partition_by).parquet(version)
        return version

    @contextmanager
    def run(self, name: str) -> Iterator[TableStore]:
        """A store for results that belong together. They become the latest run of
        ``name`` at the end of the block, or never if it fails."""
        results = TableStore(self.spark, self.new_version(name))
        yield results
        fs, done = _hadoop_fs(self.spark, f"{results.root}/_SUCCESS")
        fs.create(done).close()

    def latest_run(self, name: str) -> TableStore | None:
        """The results of the last complete run of ``name``, if there is one."""
        version = self.latest(name)
        return version and TableStore(self.spark, version)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``; a missing or unfinished table is an error."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"stored table {name!r} not found at {self.path(name)}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(version)


def store_for(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ()) -> TableStore:
    """The store of results computed from the input tables in ``data_dir``."""
    from fleetcast.sources.tables import table_path

    names = tables or (
        "sensor_lines",
        "sensor_files",
        "aircraft_utilization",
        "operation_interruption",
        "scoring_requests",
        "aircraft_register",
    )
    parts = [data_dir.rstrip("/"), library_build()]
    parts += [_file_signature(spark, table_path(data_dir, n)) for n in names]
    key = hashlib.md5("|".join(parts).encode()).hexdigest()[:16]
    label = Path(data_dir.rstrip("/")).name or "data"
    return TableStore(spark, f"{shared_root(spark)}/fleetcast/{label}-{key}")
