"""Path utilities built on the same Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URL."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def read_first_bytes(spark: SparkSession, file_uri: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` of an ``inputFiles`` URI, decompressing by file extension."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(file_uri)
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)
    stream = jvm_path.getFileSystem(hadoop_conf).open(jvm_path)
    try:
        if codec := codec_factory.getCodec(jvm_path):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything but Spark output.

    Spark output is a directory with only part files, partition directories and Spark's markers.
    """
    file_system, jvm_path = hadoop_path(df.sparkSession, path)
    if file_system.exists(jvm_path):
        spark_entries = (
            file_system.globStatus(jvm_path.suffix(f"/{_SPARK_OUTPUT_GLOB}")) or []
        )
        if len(spark_entries) < len(file_system.listStatus(jvm_path)):
            raise FileExistsError(
                f"{path} holds something other than an earlier result"
            )
    return df.write.mode("overwrite")


def list_completed_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the directories in ``parent_dir`` with a ``_SUCCESS`` marker."""
    file_system, pattern = hadoop_path(spark, f"{parent_dir}/*/_SUCCESS")
    success_markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in success_markers)
