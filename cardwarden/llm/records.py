"""Store token ids in files of length-delimited, checksummed records, with an index for random access.

Record layout: payload length (8 bytes), checksum of the length (4), payload, and checksum of the payload (4), all
little-endian. Checksums are masked CRC-32 values, rotated and offset so they remain effective on data with embedded
CRCs. The payload is one document's token ids, 2 bytes each if the vocabulary allows and 4 otherwise.

A dataset is a folder with ``part-NNNNNN.rec`` files and ``index``, a Parquet table that is written last.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from cardwarden.folders import Folder
from cardwarden.functions.columns import total
from cardwarden.llm.batches import (
    to_record_batches,
    iter_chunks,
    rows_of,
    sanitize_text,
)
from cardwarden.llm.encoding import Encoder
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize, scope

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, id_bytes int"
FRAME_BYTES = 16
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)
_ENCODING_CHUNK_BYTES = 1 << 21


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + _masked_crc(length) + payload + _masked_crc(payload)


def unframe(record: bytes) -> bytes:
    """Return the payload of a complete record. Raises ``ValueError`` if the record is corrupt or truncated."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != _masked_crc(length) or length != struct.pack("<Q", len(payload)):
        raise ValueError("A record's length is damaged")
    if record[-4:] != _masked_crc(payload):
        raise ValueError("A record's payload is damaged")
    return payload


def write_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    text_bytes_per_file: int = 64 << 20,
    plain_specials: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the records in ``doc_id`` order and return the index.

    The index has ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``file``, ``offset`` (bytes)
    and ``id_bytes``. ``folder`` must be new or empty. ``tokenizer_file`` is read on the driver.

    A null or empty text produces a record containing only ``end_id``. Null ids sort first. Rows with duplicate ids are
    all written, ordered by text hash. Empty input produces no files and an empty index. Other columns are ignored.
    """
    spark = documents.sparkSession
    target = Folder(documents.sparkSession, folder)
    if target.exists() and (target.file_names() or target.folder_names()):
        raise FileExistsError(f"{target.location} is not empty")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    target.create()

    total_bytes = documents.agg(
        total(octet_length("text")) + FRAME_BYTES * count("*")
    ).first()[0]
    num_files = max(
        1,
        ceil(total_bytes / text_bytes_per_file),
        min(spark.sparkContext.defaultParallelism, total_bytes >> 20),
    )
    sort_keys = col("doc_id"), xxhash64("text")
    texts = documents.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        num_files, *sort_keys
    )
    texts = texts.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_text().alias("text")
    )
    encoder_factory = partial(Encoder, tokenizer_json, plain_specials)
    write_partition = partial(
        _write_file,
        uri=target.arrow_uri,
        new_encoder=encoder_factory,
        end_id=end_id,
        id_bytes=id_bytes,
    )
    with scope():
        entries = materialize(
            texts.mapInArrow(write_partition, from_arrow_schema(_INDEX_ARROW_SCHEMA))
        )
        file_totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
        file_token_offset = F.sum("tokens").over(
            Window.orderBy(F.length("file"), "file")
        ) - col("tokens")
        with_offsets = lookup_join(
            entries,
            file_totals.select("file", file_token_offset.alias("before")),
            "file",
        )
        index = with_offsets.withColumns(
            {"start": col("before") + col("start"), "id_bytes": lit(id_bytes)}
        )
        index.drop("before").write.parquet(f"{target.location}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def partition_index_by_file(index: DataFrame, tasks: int) -> DataFrame:
    """Range-partition an index into ``tasks`` partitions so that each task reads its files sequentially."""
    return index.repartitionByRange(tasks, "start").sortWithinPartitions("start")


def shuffle_index(index: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Shuffle an index into ``tasks`` partitions in a random order determined by ``seed``, such as the epoch."""
    shuffle_key = xxhash64(lit(seed), "start")
    return index.repartitionByRange(tasks, shuffle_key).sortWithinPartitions(
        shuffle_key
    )


def read_records(index: DataFrame, folder: str, packed: bool = False) -> DataFrame:
    """Read and verify the records referenced by any subset of index rows, preserving row order.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``ids`` is an array or, if ``packed``, a single binary
    value of little-endian unsigned 32-bit integers. A corrupt record fails the job.
    """
    fields = [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens")]
    schema = pa.schema(
        [*fields, ("ids", pa.binary() if packed else pa.list_(pa.int64()))]
    )
    uri = Folder(index.sparkSession, folder).arrow_uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (
                doc_id,
                start,
                len(ids),
                ids.astype("<u4").tobytes() if packed else ids.astype(np.int64),
            )
            for doc_id, start, ids in _fetch_records(rows_of(batches), uri)
        )
        return to_record_batches(records, schema, size_of=lambda record: 4 * record[2])

    entries = index.select("file", "offset", "n_tokens", "id_bytes", "doc_id", "start")
    return entries.mapInArrow(read_partition, from_arrow_schema(schema))


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    new_encoder: partial[Encoder],
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and then rename it, so task retries are idempotent."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    file_name = f"part-{TaskContext.get().partitionId():06d}.rec"
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    encoder = new_encoder()
    token_offset = 0
    byte_offset = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in chain([first_batch], batches):
            sequences = chain.from_iterable(
                map(encoder.encode, iter_chunks(batch["text"], _ENCODING_CHUNK_BYTES))
            )
            entries = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), sequences, strict=True):
                entries.append(
                    (doc_id, token_offset, len(ids) + 1, file_name, byte_offset)
                )
                byte_offset += stream.write(
                    frame(np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes())
                )
                token_offset += len(ids) + 1
            yield from to_record_batches(entries, _INDEX_ARROW_SCHEMA)
    fs.move(temp_path, f"{root}/{file_name}")


def _fetch_records(
    entries: Iterable[tuple], uri: str
) -> Iterator[tuple[int, int, np.ndarray]]:
    fs, root = FileSystem.from_uri(uri)
    for file_name, file_entries in groupby(entries, key=lambda entry: entry[0]):
        with fs.open_input_file(f"{root}/{file_name}") as file:
            for _, offset, n_tokens, id_bytes, doc_id, start in file_entries:
                payload = unframe(
                    file.read_at(FRAME_BYTES + n_tokens * id_bytes, offset)
                )
                yield doc_id, start, np.frombuffer(payload, f"<u{id_bytes}")
