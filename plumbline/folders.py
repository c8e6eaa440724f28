"""Directory operations on any cluster file system, using the Hadoop FileSystem API."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        matches = (
            self._file_system().globStatus(self._hadoop_path(self.glob(pattern))) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(item.getPath().toString().split("/")[-depth:]) for item in matches
        )

    def glob(self, pattern: str) -> str:
        """Append a glob pattern to the folder path, escaping glob characters in that path."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return f"{escaped_path}/{pattern}"

    def absolute(self) -> str:
        return (
            self._file_system().makeQualified(self._hadoop_path(self.path)).toString()
        )

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path(self.path))

    def size_in_bytes(self) -> int:
        return (
            self._file_system()
            .getContentSummary(self._hadoop_path(self.path))
            .getLength()
        )

    def create(self) -> None:
        self._file_system().mkdirs(self._hadoop_path(self.path))

    def require_replaceable(self, extension: str) -> None:
        """Raise if overwriting would delete anything but a previous export with this extension."""
        export_pattern = re.compile(
            rf"_SUCCESS|\..*\.crc|_temporary|part-.*\.{extension}"
        )
        unexpected_files = [
            name for name in self.find("*") if not export_pattern.fullmatch(name)
        ]
        if unexpected_files or self._file_system().isFile(self._hadoop_path(self.path)):
            raise FileExistsError(
                f"{self.path} holds something other than an earlier export"
            )

    def move_to(self, target: str) -> None:
        if not self._file_system().rename(
            self._hadoop_path(self.path), self._hadoop_path(target)
        ):
            raise OSError(f"could not move {self.path} to {target}")

    def copy_file(self, name: str, target: str) -> None:
        """Copy a file from this folder to the exact target path, overwriting any existing file."""
        src_path = self._hadoop_path(f"{self.path}/{name}")
        dst_path = self._hadoop_path(target)
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        if (dst_fs := dst_path.getFileSystem(hadoop_conf)).isDirectory(dst_path):
            raise IsADirectoryError(target)
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        if dst_fs.getScheme() == "file":
            # Skip the checksum sidecar, which would make the copy unreadable after a manual edit.
            dst_fs = dst_fs.getRawFileSystem()
        file_util.copy(
            self._file_system(), src_path, dst_fs, dst_path, False, True, hadoop_conf
        )

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


@dataclass(frozen=True)
class TemporaryFolder(Folder):
    """A newly created folder that is safe to delete. It is deleted on exit if not removed first."""

    def __post_init__(self) -> None:
        file_system = self._file_system()
        path = self._hadoop_path(self.path)
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        file_system = self._file_system()
        path = self._hadoop_path(self.path)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
