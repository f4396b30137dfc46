"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from cardwarden.llm import plans
from cardwarden.llm.secret_scan import find_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_digest(doc_id, text):
    text = text or ""
    spans_by_kind = {
        "assign": [
            match.span()
            for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 8
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        (start, n, kind, end)
        for n, kind in enumerate(spans_by_kind)
        for start, end in spans_by_kind[kind]
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        sha256(serialized.encode()).hexdigest(),
    )


def test_spans_match_reference_regexes(spark, sample_dir, tmp_path, capsys):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "to\u212aen",
        "secret:",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
    ]
    parts += ["AKIA", "Q7" * 3, "0f" * 8, "abcdefg", "😀", "é"]
    rows = [(n, "".join(rng.choices(parts, k=80)), "a") for n in range(10_000, 10_400)]
    rows += [
        (20_000, "token:secret:abcdefghi", "a"),
        (20_001, f"{'0a' * 16} " * 20_000, "a"),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (row["doc_id"] + 30_000, row["text"], row["source"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text", "source"]),
        tmp_path / "documents.parquet",
    )

    expected = [reference_digest(doc_id, text) for doc_id, text, _ in rows]
    assert all(sum(row[column] > 0 for row in expected) > 1 for column in (1, 2, 3))
    spans_df = plans.secret_spans(spark, str(tmp_path))
    assert_same_rows(spans_df.drop("spans"), expected)
    spans_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_assignment_span_includes_name_and_precedes_nested_access_key(spark, tmp_path):
    text = f"😀 Token = 'AKIA{'Q7' * 6}'"
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text], "source": ["a"]}),
        tmp_path / "documents.parquet",
    )
    spans = "assign:2:27,access:11:27"
    expected = [(1, 1, 1, 0, sha256(spans.encode()).hexdigest(), spans)]
    assert_same_rows(plans.secret_spans(spark, str(tmp_path)), expected)


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    live_secret = "Zq8Xw3Vn7Kp2Lm9Rt4Yh6Bs1"
    example_secret = "Hj5Gf2Dk8Sl3Aq7Pw1Oe9Iu4"
    rows = [
        (n, f"token=tutorial1 {example_secret}", f"repo {n % 50}", f"owner {n % 10}")
        for n in range(3_000)
    ]
    rows += [
        (-n, f"secret: 'h7Gk2pQx' {live_secret}", f"repo {n}", "single") for n in (1, 2)
    ]
    rows += [(-3, "password=between2", "r", "x"), (-4, "password=between2", "r", None)]
    rows += [(-5, "api_key = YOUR_KEY_HERE", None, None)] * 2
    corpus_df = create_df(
        spark, "doc_id bigint, text string, project string, author string", rows
    )
    secrets_df = find_secrets(corpus_df, repository="project", owner="author").where(
        "doc_id <= 0 and doc_id != -2"
    )
    expected = [
        (0, "assign", 6, 15, 50, 10, "example"),
        (-1, "assign", 9, 17, 2, 1, "live"),
        (-1, "opaque", 19, 43, 2, 1, "live"),
        (-3, "assign", 9, 17, 2, 2, "shared"),
        (-4, "assign", 9, 17, 2, 2, "shared"),
        (-5, "assign", 10, 23, 1, 1, "placeholder"),
    ]
    assert_same_rows(secrets_df.drop("value_sha256"), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    corpus_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, "😀 token=h7Gk2pQx", None)], clashing=True
    )
    digest = sha256(b"h7Gk2pQx").hexdigest()
    assert_same_rows(
        find_secrets(corpus_df), [(None, "assign", 8, 16, digest, 1, 1, "live")]
    )
    assert find_secrets(documents(spark, [])).collect() == []
