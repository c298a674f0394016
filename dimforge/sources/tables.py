"""Reading input tables and writing outputs.

Inputs are Parquet tables laid out as ``<folder>/<name>.parquet``. Outputs are
written to a work folder under the session's ``spark.checkpoint.dir`` (a shared
folder on a cluster) unless the caller names one. Writes never overwrite: each run
writes a new folder and publishes it with a commit marker, so a failed run leaves
the previous output in place. A :class:`LastingTable` is one name for the latest of
such folders.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.specs import DimensionSpec


def ensure_utc(spark: SparkSession) -> None:
    """All local-time arithmetic assumes a UTC session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_landing(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    return read_table(spark, data_dir, spec.landing_table)


def read_dimension(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    """The stored dimension, with columns in contract order."""
    return conform(read_table(spark, data_dir, spec.table), spec)


def conform(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Select contract columns in contract order, casting stored types that are
    equivalent (e.g. a timestamp written as NTZ); extra columns are kept at the end."""
    cols = []
    present = set(df.columns)
    for f in spec.contract.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
    extras = [c for c in df.columns if c not in set(spec.columns)]
    return df.select(*cols, *extras)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and output tables: ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job invocation."""
    return f"{checkpoint_root(spark)}/dimforge/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, unit_dir: str, payload: dict) -> None:
    """Commit a unit: write a small JSON marker under ``unit_dir`` with the Hadoop
    file system API (no Spark job), then rename it into place. Each attempt writes
    its own marker name, and only fully renamed markers count."""
    fs, _ = _fs(spark, unit_dir)
    jvm = spark.sparkContext._jvm
    name = f"_commit-{uuid.uuid4().hex[:12]}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{unit_dir}/.{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(payload, default=str).encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{unit_dir}/{name}")):
        raise OSError(f"could not publish commit marker under {unit_dir}")


def read_marker(spark: SparkSession, unit_dir: str) -> dict | None:
    """Payload of the first published commit marker of a unit, or None."""
    for name in list_children(spark, unit_dir):
        if name.startswith("_commit-"):
            return _read_json(spark, f"{unit_dir}/{name}")
    return None


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return json.loads(reader.readLine() or "")
    finally:
        stream.close()


def write_table(df: DataFrame, path: str, folders_by: tuple[str, ...] = ()) -> None:
    """Write a new table folder, with a folder for each value of the columns ``folders_by``; fails
    rather than replacing an existing one."""
    df.write.mode("errorifexists").partitionBy(*folders_by).parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, cutting lineage at a durable table."""
    write_table(df, path)
    return spark.read.parquet(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_once(spark: SparkSession, df: DataFrame, base: str, name: str, folders_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as unit ``name`` under ``base`` exactly once.

    The data goes to a fresh attempt folder and is published by a commit marker; a
    unit already committed is not written again (a replayed micro-batch), and a
    partly written attempt is simply ignored. Returns the committed data path.
    """
    unit = f"{base}/{name}"
    done = read_marker(spark, unit)
    if done is not None:
        return done["path"]
    path = f"{unit}/attempt={uuid.uuid4().hex[:12]}"
    write_table(df, path, folders_by)
    write_marker(spark, unit, {"path": path})
    return path


def committed_units(spark: SparkSession, base: str) -> list[str]:
    """Data paths of every committed unit under ``base``, in name order."""
    out = []
    for name in list_children(spark, base):
        m = read_marker(spark, f"{base}/{name}")
        if m is not None:
            out.append(m["path"])
    return out


def read_units(spark: SparkSession, base: str, schema) -> DataFrame:
    """All committed units under ``base`` as one table (empty with ``schema`` if none). Their names
    have the form ``kind=value``, so that units written with folders can be read together."""
    paths = committed_units(spark, base)
    empty = spark.createDataFrame([], schema)
    if not paths:
        return empty
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*empty.columns)


class LastingTable:
    """A table that keeps its name while runs replace its content.

    ``path`` holds a folder for each version and, under ``_versions``, a numbered pointer to
    each published one. The pointer with the highest number is the table. A new version is
    written and checked first; creating the next pointer then switches all readers at once.
    A pointer that was cut off while it was written counts for nothing, and of two runs that
    publish at the same time one fails. Earlier versions stay, for readers that still use them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def new_version(self) -> str:
        """A folder for the next version, not yet part of the table."""
        return f"{self.path}/version-{uuid.uuid4().hex[:12]}"

    def published(self) -> dict | None:
        """What the last run published: the ``path`` of the data and the facts given with it."""
        for name in reversed(list_children(self.spark, f"{self.path}/_versions")):
            try:
                return _read_json(self.spark, f"{self.path}/_versions/{name}")
            except json.JSONDecodeError:
                continue
        return None

    def read(self) -> DataFrame | None:
        """The table as last published, or None if it does not exist yet."""
        last = self.published()
        if last is None:
            return None
        return self.spark.read.schema(T.StructType.fromJson(last["schema"])).parquet(last["path"])

    def publish(self, path: str, schema: T.StructType, **facts) -> None:
        """Make the folder ``path`` the table."""
        names = list_children(self.spark, f"{self.path}/_versions")
        number = int(names[-1]) + 1 if names else 1
        fs, pointer = _fs(self.spark, f"{self.path}/_versions/{number:010d}")
        out = fs.create(pointer, False)
        out.write(bytearray(json.dumps({**facts, "path": path, "schema": schema.jsonValue()}, default=str).encode("utf-8")))
        out.close()

    def replace(self, df: DataFrame, helpers: tuple[str, ...] = (), **facts) -> DataFrame:
        """Write ``df`` as a new version, publish it and read it back. Columns among ``helpers`` are for
        the caller alone: the published table leaves them out."""
        path = self.new_version()
        write_table(df, path)
        self.publish(path, df.drop(*helpers).schema, **facts)
        return self.spark.read.schema(df.schema).parquet(path)
