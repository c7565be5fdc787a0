"""Hadoop FileSystem helpers that work on any storage Spark can access.

A marker is a file whose name records table metadata. Unlike file contents, a name cannot be
partially written.
"""

from contextlib import closing

from pyspark.sql import SparkSession


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def add_marker(
    spark: SparkSession, table_path: str, kind: str, name: str, content: str = ""
) -> None:
    """Create the marker ``_<kind>/<name>`` with optional ``content``. Spark's readers ignore it."""
    file_system, marker = _get_filesystem_and_path(
        spark, f"{table_path}/_{kind}/{name}"
    )
    with closing(file_system.create(marker)) as stream:
        stream.write(content.encode())


def read_marker(spark: SparkSession, table_path: str, kind: str, name: str) -> str:
    """Return the text content of a marker file."""
    file_system, marker = _get_filesystem_and_path(
        spark, f"{table_path}/_{kind}/{name}"
    )
    with closing(file_system.open(marker)) as stream:
        return stream.readAllBytes().decode()


def claim_number(
    spark: SparkSession, table_path: str, number: int, claimant: str
) -> str:
    """Permanently claim ``number`` and return its owner: ``claimant`` or an earlier claimant.

    A directory containing the claimant's marker is renamed to the number. Only one such rename can
    succeed; a later one either fails or moves its directory inside the first.
    """
    add_marker(spark, table_path, f"claims/_{claimant}", claimant)
    file_system, staging_dir = _get_filesystem_and_path(
        spark, f"{table_path}/_claims/_{claimant}"
    )
    file_system.rename(staging_dir, staging_dir.getParent().suffix(f"/{number}"))
    entries = list_markers(spark, table_path, f"claims/{number}")
    (owner,) = [name for name in entries if not name.startswith("_")]
    return owner


def list_markers(spark: SparkSession, table_path: str, kind: str) -> list[str]:
    """List a table's marker names of one kind. Empty if the table is missing or a single file."""
    file_system, marker_dir = _get_filesystem_and_path(spark, f"{table_path}/_{kind}")
    if not (
        file_system.isDirectory(marker_dir.getParent())
        and file_system.exists(marker_dir)
    ):
        return []
    return [marker.getPath().getName() for marker in file_system.listStatus(marker_dir)]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
