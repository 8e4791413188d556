"""Small file-system helpers over the Hadoop FileSystem API.

Going through Hadoop (rather than ``os``) keeps every store path a URI that
works the same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import SparkSession


@cache
def _path_type(jvm):
    """Hadoop's class of paths, looked up once: finding it takes longer than renaming a file."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    p = _path_type(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath()) for s in fs.listStatus(p) if s.isFile()]


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of everything that a glob pattern matches."""
    fs, p = _fs(spark, pattern)
    return [str(s.getPath()) for s in fs.globStatus(p) or ()]


def list_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, modification time (ms) and size of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    files = [s for s in fs.listStatus(p) if s.isFile()]
    return [(s.getPath().getName(), int(s.getModificationTime()), int(s.getLen())) for s in files]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def create_empty(spark: SparkSession, path: str) -> None:
    """A new, empty file; it must not exist yet."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    found = fs.open(p)
    text = bytes(found.readAllBytes()).decode()
    found.close()
    return text


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` in one step, over a file that is there."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, new = _fs(spark, dst)
    # the plain way is many times faster, but not every file system replaces files by it
    if not fs.exists(new) and fs.rename(_path_type(jvm)(src), new):
        return
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (src, dst))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        source.toUri() if source.toUri().getScheme() else source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri(),
        spark.sparkContext._jsc.hadoopConfiguration(),
    )
    files.rename(source, target, options)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this package created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
