"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from wordloom.errors import OutputExistsError
from wordloom.naming import make_unique_name

# Subfolders created by this run, keyed by parent path. No others are ever deleted.
_own_subfolders: dict[str, set[str]] = defaultdict(set)


def to_client_uri(hadoop_uri: str) -> str:
    """Convert a URI for non-Hadoop clients: percent-encode it and map s3a/s3n to s3."""
    return re.sub("^s3[an]:", "s3:", quote(hadoop_uri, safe="%/:@"))


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        unqualified = self._java("hadoop.fs.Path")(path)
        self._system = unqualified.getFileSystem(self._settings)
        self._path = self._system.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the absolute URI, converted with :func:`to_client_uri`."""
        return to_client_uri(self._path.toUri().toString())

    def resolved(self) -> Location:
        """Resolve a ViewFS path to its backing file system. Other paths are returned unchanged."""
        if self._path.toUri().getScheme() != "viewfs":
            return self
        if self.exists():
            return Location(
                self._spark, self._system.resolvePath(self._path).toString()
            )
        return self.parent().resolved().child(self._path.getName())

    def mounted_path(self) -> str | None:
        """Return the OS path on a local or mounted file system, otherwise ``None``."""
        return (
            self._path.toUri().getPath() if self._system.getScheme() == "file" else None
        )

    def parent(self) -> Location:
        """Return the parent folder."""
        return Location(self._spark, self._path.getParent().toString())

    def child(self, name: str) -> Location:
        """Return the location of ``name`` inside this folder."""
        return Location(self._spark, f"{self}/{name}")

    def sibling(self, name: str) -> Location:
        """Return the location of ``name`` inside the parent folder."""
        return Location(self._spark, f"{self._path.getParent().toString()}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._system.isDirectory(self._path)

    def require_unused(self) -> None:
        """Raise if this path exists, so a job can fail fast before doing any work."""
        if self.exists():
            raise OutputExistsError(f"{self} already exists")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def sizes_of(self, paths: Iterable[str]) -> list[int]:
        """Return the :meth:`size` of each of ``paths``, which are relative to this folder."""
        return [
            self._system.getContentSummary(self._inside(path)).getLength()
            for path in paths
        ]

    def row_group_sizes(self) -> list[int]:
        """Return the row count of each row group, from this Parquet file's footer."""
        return [group.getRowCount() for group in self._row_groups()]

    def row_group_bytes(self) -> list[int]:
        """Return the compressed size of each row group, from this Parquet file's footer."""
        return [group.getCompressedSize() for group in self._row_groups()]

    def _row_groups(self) -> list[JavaObject]:
        file = self._java("parquet.hadoop.util.HadoopInputFile").fromPath(
            self._path, self._settings
        )
        with closing(
            self._java("parquet.hadoop.ParquetFileReader").open(file)
        ) as reader:
            return list(reader.getRowGroups().toArray())

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match ``pattern``, sorted by name."""
        matches = self._matches(pattern)
        if not matches:
            return []
        # Every Py4J call is a round trip to the JVM, so fetch all paths as a single string.
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(matches)
        sc = self._spark.sparkContext
        object_array = sc._gateway.new_array(sc._jvm.java.lang.Object, len(paths))
        sc._jvm.java.lang.System.arraycopy(paths, 0, object_array, 0, len(paths))
        return (
            self._java("commons.lang3.StringUtils")
            .joinWith("\0", object_array)
            .split("\0")
        )

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Map the name of each file in this folder matching ``pattern`` to its size in bytes."""
        files = [status for status in self._matches(pattern) if status.isFile()]
        return {status.getPath().getName(): status.getLen() for status in files}

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._system.mkdirs(self._path)

    def make_empty_file(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._system.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file at this path, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned, and deletable, by this run."""
        _own_subfolders[str(self)].add(name := make_unique_name(prefix))
        return name

    def own_subfolders(self) -> list[str]:
        """Return the names this run registered with :meth:`new_subfolder` and has not deleted."""
        return sorted(_own_subfolders[str(self)])

    def remove_own_subfolder(self, name: str) -> int:
        """Delete one of :meth:`own_subfolders` and return the number of bytes freed."""
        if name not in _own_subfolders[str(self)]:
            raise ValueError(f"{self}/{name} was not made by this run")
        n_bytes = sum(
            self.sizes_of([name] if self._system.exists(self._inside(name)) else [])
        )
        self._system.delete(self._inside(name), True)
        if self._system.exists(self._inside(name)):
            raise OSError(f"{self}/{name} could not be removed")
        _own_subfolders[str(self)].remove(name)
        return n_bytes

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete only that subfolder on exit."""
        folder = self._java("hadoop.fs.Path")(self._path, make_unique_name(prefix))
        self._system.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._system.delete(folder, True)

    def rolling_subfolders(self, n_retained: int) -> Iterator[str]:
        """Yield unique subfolder paths, each time deleting all but the previous ``n_retained``."""
        recent_paths = deque()
        while True:
            if len(recent_paths) > n_retained:
                self._system.delete(recent_paths.popleft(), True)
            recent_paths.append(
                self._java("hadoop.fs.Path")(self._path, make_unique_name("pass"))
            )
            yield recent_paths[-1].toString()

    def can_link(self) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS can."""
        return self._system.hasPathCapability(self._path, "fs.capability.paths.concat")

    def make_by_linking(self, parts: Sequence[Location]) -> None:
        """Concatenate the blocks of ``parts``, non-empty files in the same folder, to this file."""
        self.make_empty_file()
        if parts:
            paths = self._array(
                self._java("hadoop.fs.Path"), [part._path for part in parts]
            )
            self._system.concat(self._path, paths)

    def publish_as(self, target: Location) -> None:
        """Rename this file to ``target``, overwriting any existing file."""
        self._system.mkdirs(target._path.getParent())
        options = self._java("hadoop.fs.Options").Rename
        overwrite = self._array(options, [options.OVERWRITE])
        self._java("hadoop.fs.FileUtil").rename(
            self._system, self._path, target._path, overwrite
        )

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._system.globStatus(self._inside(pattern)) or []

    def _inside(self, path: str) -> JavaObject:
        return self._java("hadoop.fs.Path")(self._path, path)

    def _java(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.{name}")

    def _array(
        self, element_class: JavaClass, elements: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._spark.sparkContext._gateway.new_array(
            element_class, len(elements)
        )
        for index, element in enumerate(elements):
            array[index] = element
        return array
