import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwarden.llm import encoding, plans, records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support.results import assert_same_rows


def get_tokenizer_path(name=plans.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=plans.TOKENIZER_FILE, encode_special_tokens=False):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = encode_special_tokens
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    ("name", "plain_specials"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_chunked_encoding_matches_full_text_encoding(monkeypatch, name, plain_specials):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 100_000)
    rng = random.Random(1)
    parts = [*"   \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000..,,!'é中😀1\x00"]
    parts += ["the", "Word", "'s", "'ll", "<|endoftext|>"]
    encoder = encoding.Encoder(
        Path(get_tokenizer_path(name)).read_text(), plain_specials
    )
    for _ in range(6):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts))
        ] == reference_token_ids(texts, name, plain_specials)
    assert [ids.tolist() for ids in encoder.encode(pa.array(["", ""]))] == [[], []]


def test_frame_matches_documented_layout_and_detects_corruption():
    def compute_masked_crc(data):
        bits = f"{zlib.crc32(data):032b}"
        return (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32

    record = records.frame(b"payload")
    assert record == struct.pack(
        "<QI7sI",
        7,
        compute_masked_crc(struct.pack("<Q", 7)),
        b"payload",
        compute_masked_crc(b"payload"),
    )
    assert records.unframe(record) == b"payload"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                records.unframe(corrupted)


@pytest.mark.parametrize(("end_id", "id_format"), [(0, "H"), (70_000, "I")])
def test_records_are_written_in_id_order_and_readable_by_index(
    spark, tmp_path, end_id, id_format
):
    rows = [*EDGE_CASE_ROWS, *((n, f"text number {n}") for n in range(200, 0, -1))]
    output_dir = str(tmp_path / "tokens")
    index_df = records.write_records(
        documents(spark, rows, clashing=True),
        output_dir,
        get_tokenizer_path(),
        end_id,
        200_000,
    )
    expected = [
        (row[0], (*ids, end_id))
        for row, ids in zip(
            rows, reference_token_ids(row[1] for row in rows), strict=True
        )
    ]

    fetched_rows = records.read_records(
        records.shuffle_index(index_df, tasks=3, seed=1), output_dir
    ).collect()
    assert_same_rows(((row.doc_id, tuple(row.ids)) for row in fetched_rows), expected)
    sorted_rows = sorted(fetched_rows, key=lambda row: row.start)
    assert fetched_rows != sorted_rows
    assert [row.doc_id for row in sorted_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(row.n_tokens for row in sorted_rows[:-1]),
    ]

    files = sorted(path for path in Path(output_dir).iterdir() if path.is_file())
    payloads = (
        struct.pack(f"<{row.n_tokens}{id_format}", *row.ids) for row in sorted_rows
    )
    assert len(files) > 2 and b"".join(map(Path.read_bytes, files)) == b"".join(
        map(records.frame, payloads)
    )


def test_rejects_corrupted_file_and_non_empty_output_dir(spark, tmp_path):
    corpus_df = documents(spark, [(1, "some text")])
    index_df = records.write_records(corpus_df, str(tmp_path), get_tokenizer_path(), 0)
    (file,) = tmp_path.glob("*.rec")
    file.write_bytes(file.read_bytes()[:12] + b"\xff" + file.read_bytes()[13:])
    with pytest.raises(Exception, match="payload is damaged"):
        records.read_records(index_df, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        records.write_records(corpus_df, str(tmp_path), get_tokenizer_path(), 0)


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    index_df = records.write_records(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), 0
    )
    assert (
        records.read_records(
            records.partition_index_by_file(index_df, 2), str(tmp_path)
        ).collect()
        == []
    )


def test_sample_records_match_reference_tokenizer(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    sequences = [[*ids, 0] for ids in reference_token_ids(row["text"] for row in rows)]
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert_same_rows(plans.token_records(spark, sample_dir), expected)
