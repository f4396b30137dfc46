"""Landing folder utilities: list files, route them to feeds and identify those pending load."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    substring,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cardwarden.folders import Folder
from cardwarden.functions.columns import first_matching_label, union_all
from cardwarden.functions.parsing import parse_day_first_date
from cardwarden.operators.joins import with_exists_flag
from cardwarden.operators.sequences import with_running_sum

# File sources percent-encode file names but leave plus signs unescaped.
_SOURCE_FILE_NAME = "if(contains(_metadata.file_name, '%'), url_decode(replace(_metadata.file_name, '+', '%2B')), _metadata.file_name)"
# Feed files have no Hadoop checksums, and the checksum lookup fails on a mounted folder if the name has a colon.
_NO_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_GLOB_CHARACTERS = frozenset("{}[]*?\\")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark's default 4 MB open cost packs only a few dozen small files into a task, so task overhead dominates.
_OPEN_COST_BYTES = 256 * 1024


@dataclass(frozen=True)
class Feed:
    """A daily feed whose files are named ``<prefix>DDMMYYYY...<suffix>`` (case-sensitive)."""

    name: str
    prefix: str
    suffix: str

    def owns_file(self) -> Column:
        return col("file_name").startswith(self.prefix) & col("file_name").endswith(
            self.suffix
        )

    def file_date(self) -> Column:
        return parse_day_first_date(substring("file_name", len(self.prefix) + 1, 8))


TRANSACTION_FILES = Feed("transactions", "transactions_", ".txt")
TERMINAL_FILES = Feed("terminals", "terminals_", ".xlsx")
BLACKLIST_FILES = Feed("blacklist", "passport_blacklist_", ".xlsx")
FEEDS = (TRANSACTION_FILES, TERMINAL_FILES, BLACKLIST_FILES)


@dataclass(frozen=True)
class FeedFiles:
    """A feed's top-level files in a folder, optionally restricted to a non-empty list of ``names``."""

    spark: SparkSession
    folder: str
    feed: Feed
    names: Sequence[str] | None = None

    def load(self, source_format: str, **options: str) -> DataFrame:
        """Read the files, adding ``file_name`` and the ``split`` offset. Skips folder listing if ``names`` is set."""
        if self.names is None:
            return self._read_all(
                self.spark.read.format(source_format).options(**options)
            )
        reader = _small_file_reader(self.spark).format(source_format).options(**options)
        reader, folder = reader.options(**_NO_CHECKSUMS).option(
            "__globPaths__", False
        ), Folder(self.spark, self.folder)
        # Spark rereads all paths once per path that looks like a glob pattern, so load those files individually.
        batches = [
            [name] for name in self.names if not _GLOB_CHARACTERS.isdisjoint(name)
        ]
        batches.append(
            [name for name in self.names if _GLOB_CHARACTERS.isdisjoint(name)]
        )
        # Bypass the public ``load``, which makes one JVM call per path.
        scans = (
            DataFrame(reader._jreader.load(folder.paths_in_jvm(names)), self.spark)
            for names in batches
            if names
        )
        return union_all(map(_with_file_metadata, scans))

    def arrivals(self) -> DataFrame:
        """Stream the ``file_name`` of each new non-empty file without opening it."""
        # By default Spark ignores files moved in with a modification time more than a week old.
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("maxFileAge", "36500d")
        )
        return self._read_all(reader).select("file_name")

    def _read_all(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Only recursive lookup stops partition discovery from treating a subfolder like day=1 as the whole dataset.
        pattern = f"{self.feed.prefix}*{self.feed.suffix}"
        df = reader.load(
            self.folder,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            **_NO_CHECKSUMS,
        )
        path = col("_metadata.file_path")
        folder_parts = Folder(self.spark, self.folder).location.rstrip("/").split("/")
        return _with_file_metadata(
            df.filter(substring_index(path, "/", len(folder_parts) + 1) == path)
        )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``file_name`` row per top-level file in the folder."""
    landing = Folder(spark, folder)
    if not landing.exists():
        raise FileNotFoundError(f"No landing folder at {landing.location}")
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(landing.file_names(), pa.string())})
    )


def route_files(files: DataFrame) -> DataFrame:
    """Derive ``feed`` and ``feed_date`` from ``file_name``. Each is null if it cannot be determined."""
    return files.withColumns(
        {
            "feed": first_matching_label(
                {feed.name: feed.owns_file() for feed in FEEDS}
            ),
            "feed_date": coalesce(
                *(when(feed.owns_file(), feed.file_date()) for feed in FEEDS)
            ),
        }
    )


def classify_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Route the files and assign each a ``status``: ignored, undated, archived (in the ledger) or pending."""
    status = first_matching_label(
        {
            "ignored": isnull("feed"),
            "undated": isnull("feed_date"),
            "archived": col("in_ledger"),
        },
        otherwise="pending",
    )
    routed_files = with_exists_flag(
        route_files(files), ledger, "file_name", "in_ledger"
    )
    return routed_files.select("file_name", "feed", "feed_date", status.alias("status"))


def with_load_order(file_statuses: DataFrame) -> DataFrame:
    """Number each feed's pending files by date, then name. DDMMYYYY names alone do not sort chronologically."""
    is_pending = col("status") == "pending"
    ranked = with_running_sum(
        file_statuses,
        "feed",
        ["feed_date", "file_name"],
        is_pending.cast("int"),
        "load_order",
    )
    return ranked.withColumn("load_order", when(is_pending, col("load_order")))


def restore_files(archive: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``folder/file_name`` from the executors.

    Writes are idempotent, so tasks can be retried safely after an executor is lost.
    """
    target_uri = Folder(archive.sparkSession, folder).arrow_uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name:
                    raise ValueError(f"Not a plain file name: {name!r}")
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_py())
            yield batch.select(["file_name"])

    written_files = archive.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()


def _small_file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that lists and reads many files per task, using a cloned session for the session-only configs."""
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set("spark.sql.files.openCostInBytes", str(_OPEN_COST_BYTES))
    # By default Spark runs one listing task per explicit file path.
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    cloned_session.conf().set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(num_tasks)
    )
    reader = spark.read
    reader._jreader = cloned_session.read()
    return reader


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "file_name": expr(_SOURCE_FILE_NAME),
            "split": col("_metadata.file_block_start"),
        }
    )
