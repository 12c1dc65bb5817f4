"""File-system metadata through the session's Hadoop configuration (any scheme Spark reads)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_file: bool
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made, with all it holds."""
    jpath, fs = _fs(spark, path)
    fs.delete(jpath, True)


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Direct children of a folder (not recursive). Hidden names are not filtered here."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        p = st.getPath()
        out.append(Entry(p.toString(), p.getName(), bool(st.isFile()), int(st.getLen()),
                         int(st.getModificationTime())))
    return out


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as listings report it (e.g. ``file:/x`` for a local path)."""
    jpath, fs = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def arrow_filesystem(path: str):
    """(pyarrow file system, path within it) for a path as Spark reports it.

    Names may hold spaces and other characters a URI would escape, so only the
    scheme and authority go through URI parsing.
    """
    from pyarrow import fs as pafs

    if path.startswith("file:") or "://" not in path:
        inner = path[len("file:"):] if path.startswith("file:") else path
        while inner.startswith("//"):
            inner = inner[1:]
        return pafs.LocalFileSystem(), inner
    scheme, rest = path.split("://", 1)
    authority, _, key = rest.partition("/")
    filesystem, _ = pafs.FileSystem.from_uri(f"{scheme}://{authority}/")
    inner = f"{authority}/{key}" if scheme in ("s3", "s3a", "gs", "gcs") else "/" + key
    return filesystem, inner


def files_in(folder: str) -> list:
    """The files directly in a folder (none if it is missing), for use inside tasks."""
    from pyarrow import fs as pafs

    filesystem, inner = arrow_filesystem(folder)
    return [f for f in filesystem.get_file_info(pafs.FileSelector(inner, allow_not_found=True)) if f.type == pafs.FileType.File]


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file."""
    jpath, fs = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that is there whole or not at all; False if the path is taken.

    The file gets its name by a rename that never overwrites, which HDFS and the stores built like it do in one step.
    """
    import uuid

    from py4j.protocol import Py4JJavaError

    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    jpath, fs = _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(jpath), gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        fs.delete(draft, False)
        return False
