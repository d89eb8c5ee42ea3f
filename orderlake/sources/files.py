"""File utilities that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import math
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Schema of Spark's binaryFile source, which can list files without opening them.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

SPLIT_BYTES = 16 << 20


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the name and size in bytes of each file that matches the glob ``pattern``."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    statuses = file_system.globStatus(jvm_path) or ()
    return {status.getPath().getName(): status.getLen() for status in statuses}


def split_count(spark: SparkSession, path: str) -> int:
    """Return the number of ``SPLIT_BYTES`` splits needed for the file or folder at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    statuses = file_system.globStatus(jvm_path) or ()
    total_bytes = sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )
    return math.ceil(total_bytes / SPLIT_BYTES)


def read_in_small_splits(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet table at ``path`` with at most about ``SPLIT_BYTES`` per task.

    Spark sizes splits by bytes on disk. Short, repetitive text is twenty times larger in memory,
    so a task that sorts or aggregates a default-sized split needs gigabytes and spills.
    A scan takes its split size from the session that created it, so a large table is read in a
    separate session that copies the caller's other settings. The caller's session is unchanged.
    """

    def read_parquet(session: SparkSession) -> DataFrame:
        return (session.read.schema(schema) if schema else session.read).parquet(path)

    file_system, jvm_path = hadoop_path(spark, path)
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= SPLIT_BYTES
        or (
            file_system.exists(jvm_path)
            and file_system.getContentSummary(jvm_path).getLength() <= SPLIT_BYTES
        )
    ):
        return read_parquet(spark)

    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Application-wide configs cannot be set on a session, and already apply to both sessions.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    df = read_parquet(scan_session)
    # Rebind to the caller's session: a union uses its left side's, and Spark prunes an empty side.
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return spark.range(0).select(*null_columns).limit(0).union(df)


def move_files(spark: SparkSession, pattern: str, folder: str) -> None:
    """Move each file that matches the glob ``pattern`` into ``folder``, keeping its name."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    target = hadoop_path(spark, folder)[1]
    for status in file_system.globStatus(jvm_path) or ():
        source = status.getPath()
        if not file_system.rename(source, target.suffix(f"/{source.getName()}")):
            raise OSError(f"Could not move {source.toString()} into {folder}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as a marker, to a single file, overwriting any existing one."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the text written by :func:`write_text_file`, or None if the file does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
