"""Executor-side file access, so tasks can list, read, write and move files without going through the driver.

Tasks open paths with PyArrow, which natively supports local and mounted folders and the common object stores, and
uses ``libhdfs`` for all other Hadoop file systems. Paths must be fully qualified with ``storage.qualify_path``.
"""

from urllib.parse import quote

from pyarrow import fs

# Maps Hadoop object store URI schemes to their PyArrow equivalents.
_OBJECT_STORES = {"s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def is_mounted(path: str) -> bool:
    """Return whether a qualified path is on a local or OS-mounted file system."""
    return path.startswith("file:")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and the path within it."""
    scheme, _, remainder = path.partition(":")
    authority, _, relative_path = (
        remainder[2:].partition("/")
        if remainder.startswith("//")
        else ("", "", remainder[1:])
    )
    if is_mounted(path):
        return fs.LocalFileSystem(), f"/{relative_path}"
    if scheme in _OBJECT_STORES:
        return fs.FileSystem.from_uri(
            f"{_OBJECT_STORES[scheme]}://{authority}/{quote(relative_path)}"
        )
    return fs.HadoopFileSystem(f"{scheme}://{authority}", port=0), f"/{relative_path}"


def modified_millis(entry: fs.FileInfo) -> int:
    """Return a file's modification time in epoch milliseconds, matching Spark's built-in readers."""
    return (entry.mtime_ns or 0) // 10**6
