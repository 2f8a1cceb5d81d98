"""File operations through the Hadoop FileSystem API, supporting any path that Spark can read."""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Each rename is a remote call on an object store, so run several concurrently.
_MAX_PARALLEL_MOVES = 8


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the depth of ``path`` from the file system root."""
        return self._system.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file, which limits its read parallelism."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path(path), self._system.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    @contextmanager
    def passing_folder(self, path: str) -> Iterator[None]:
        """Create a new folder that is deleted when the ``with`` block exits."""
        self.make_temporary_folder(path)
        try:
            yield
        finally:
            self._system.delete(self._path(path), True)
            self._system.cancelDeleteOnExit(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(text.encode()))

    def move(self, source: str, target: str) -> None:
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Run the given (source, target) moves in parallel."""
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(pool.map(lambda pair: self.move(*pair), moves))
