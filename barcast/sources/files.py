"""Helpers for directory listings, header lines and marker files on any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

HIDDEN_PREFIXES = ("_", ".")


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's direct children, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM so that a listing of any size is transferred in one Py4J call.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("/./")
    )
    names = (path.rpartition("/")[2] for path in listing.split("/./"))
    return sorted(
        name for name in names if name and not name.startswith(HIDDEN_PREFIXES)
    )


def check_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if `path` contains anything other than previous Spark output, to prevent accidental overwrites."""
    output_prefixes = ("part-", *(f"{column}=" for column in partition_by))
    unexpected = [
        name for name in list_names(spark, path) if not name.startswith(output_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced: it holds {unexpected[0]}"
        )


def top_level_entry_name(spark: SparkSession, folder: str) -> Column:
    """Return a column with the first component of each row's source file path, relative to `folder`."""
    fs, hadoop_path = _resolve(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri()
    prefix = f"{uri.getScheme()}:{'//' + uri.getRawAuthority() if uri.getRawAuthority() else ''}{uri.getRawPath()}/"
    return expr(
        f"substring_index(substring(_metadata.file_path, {len(prefix) + 1}), '/', 1)"
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a text file, or of a directory's first non-empty file, decompressing if needed."""
    fs, file = _get_sample_file(spark, path)
    jvm, stream = spark._jvm, fs.open(file)
    try:
        if not file.getName().endswith(".csv"):
            codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                fs.getConf()
            ).getCodec(file)
            stream = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
        return (line or "").removeprefix("\N{BYTE ORDER MARK}")
    finally:
        stream.close()


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file, or a directory's first non-empty file, has a `.parquet` extension."""
    return _get_sample_file(spark, path)[1].getName().endswith(".parquet")


def _get_sample_file(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve(spark, path)
    file = _find_first_file(fs, hadoop_path) if fs.exists(hadoop_path) else None
    if file is None:
        raise FileNotFoundError(f"no data at {path}")
    return fs, file


def _find_first_file(fs, hadoop_path):
    for status in fs.listStatus(hadoop_path):
        child = status.getPath()
        if child.getName().startswith(HIDDEN_PREFIXES):
            continue
        file = (
            _find_first_file(fs, child)
            if status.isDirectory()
            else child if status.getLen() else None
        )
        if file is not None:
            return file
    return None


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a marker file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
