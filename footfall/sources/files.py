"""File system helpers for operations that Spark's readers and writers lack. None of them read or write table data."""

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

_MARKER_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|_(started|committed)_.*|\..*\.crc"
)

_own_paths: set[str] = set()


def join(location: str, *names: str) -> str:
    """Append the path segments ``names`` to ``location``."""
    return "/".join([location.rstrip("/"), *names])


def split(spark: SparkSession, location: str) -> tuple[str, str]:
    """Split ``location`` into its fully qualified parent URI and its base name."""
    fs, path = _resolve_hadoop_path(spark, location)
    qualified_path = fs.makeQualified(path)
    return qualified_path.getParent().toString(), qualified_path.getName()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters in ``name`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return _get_sorted_names(spark, fs.listStatus(path))


def list_data_names(spark: SparkSession, folder: str) -> list[str]:
    """Like ``list_names``, but exclude the hidden entries that Spark's readers skip, such as markers and checksums."""
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def list_hidden_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in ``folder`` that Spark's readers skip, excluding writer-generated markers and checksums."""
    fs, path = _resolve_hadoop_path(spark, join(escape_glob(folder), "[_.]*"))
    return [
        name
        for name in _get_sorted_names(spark, fs.globStatus(path))
        if not _MARKER_PATTERN.fullmatch(name)
    ]


def get_storage_usage(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``location``, or zeros if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return 0, 0
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def get_path_depth(spark: SparkSession, location: str) -> int:
    """Return the number of path segments from the file system root to ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).depth()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small metadata file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small metadata file. An existing file is never overwritten."""
    folder, name = split(spark, location)
    temp_location = make_unique_path(folder, f".{name}-")
    fs, path = _resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        rename(spark, temp_location, location)
    finally:
        remove_if_owned(spark, temp_location)
    _own_paths.add(location)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they are missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def make_unique_path(folder: str, prefix: str) -> str:
    """Generate a unique path in ``folder`` and mark it as owned by this run, so it can be deleted later."""
    location = join(folder, f"{prefix}{uuid.uuid4().hex}")
    _own_paths.add(location)
    return location


def mark_owned_if_new(spark: SparkSession, location: str) -> None:
    """Mark ``location`` as owned by this run if it does not exist yet."""
    if not exists(spark, location):
        _own_paths.add(location)


def digest(*parts: str) -> str:
    """Return a SHA-1 hex digest of ``parts``, safe to use as a file name on any file system."""
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()


def remove_if_owned(
    spark: SparkSession, location: str, *, on_exit: bool = False
) -> bool:
    """Delete ``location`` if this run owns it, and return whether it was owned.

    All deletes in the library go through this function, so a wrong argument or setting cannot cause data loss.
    With ``on_exit``, deletion is deferred until the Spark application ends.
    """
    if location not in _own_paths:
        return False
    fs, path = _resolve_hadoop_path(spark, location)
    if on_exit:
        fs.deleteOnExit(path)
    else:
        fs.delete(path, True)
    _own_paths.discard(location)
    return True


def _get_sorted_names(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted names in a Hadoop listing, fetched as one string to avoid a JVM round trip per entry."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    # Names cannot contain a slash, so a comma followed by the parent directory is an unambiguous delimiter.
    return sorted(
        f",{serialized_paths[1:-1]}".split(
            f",{paths[0].toString().rpartition('/')[0]}/"
        )[1:]
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
