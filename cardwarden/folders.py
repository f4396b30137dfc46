"""Directory listing and small control file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    @property
    def arrow_uri(self) -> str:
        """The PyArrow-compatible URI of this directory, for reading and writing on executors."""
        scheme, _, path = self.location.partition(":")
        return (
            path
            if scheme == "file"
            else f"{'s3' if scheme == 's3a' else scheme}:{path}"
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def file_names(self) -> list[str]:
        """List file names non-recursively, including the empty and hidden files that Spark skips."""
        return self._names_where("isFile")

    def folder_names(self) -> list[str]:
        return self._names_where("isDirectory")

    def paths_in_jvm(self, names: Iterable[str]):
        """Return the full paths of the given files as a Java array, avoiding a Py4J call per file."""
        prefix = f"{self.location}/"
        joined_paths = "\0".join(prefix + name for name in names)
        return self._class("java.util.regex.Pattern").compile("\0").split(joined_paths)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def _names_where(self, predicate_method: str) -> list[str]:
        """List once, then filter and join names in the JVM. Per-entry Py4J calls would take minutes per million."""
        collections, iterators, predicates, transformers = (
            self._class(f"org.apache.commons.collections4.{kind}Utils")
            for kind in ("Collection", "Iterator", "Predicate", "Transformer")
        )
        entries = iterators.toList(
            iterators.getIterator(self._system.listStatus(self._path))
        )
        entries = collections.select(
            entries, predicates.invokerPredicate(predicate_method)
        )
        for getter in ("getPath", "getName"):
            entries = collections.collect(
                entries, transformers.invokerTransformer(getter)
            )
        return [
            name
            for name in self._class("java.lang.String").join("/", entries).split("/")
            if name
        ]

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _child(self, name: str):
        return self._path_class(self._path, name)


class TempFolder(Folder):
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
