import struct
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from nightledger.llm import queries
from nightledger.llm.defaults import BYTE_TOKENIZER, get_tokenizer_path
from nightledger.llm.token_files import Layout, TokenFiles, write_token_files
from nightledger.operators.frames import create_literal_df
from tests.compare import to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    load_sample_rows,
    add_conflicting_columns,
)

END = 50_256

_random = Random(8)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(_random.choices("".join(EDGE_CASE_TEXTS[1:]), k=200))
        for _ in range(300)
    ),
    *("".join(_random.choices("st'.,!é1  \n\n\t\u00a0", k=200)) for _ in range(100)),
    generate_random_text(_random, 30_000),
    "x" * 20_000,
]


def encode_with_reference_tokenizer(
    texts: list, name: str = BYTE_TOKENIZER, end: int = END
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
        for text in texts
    ]


def parts(files: TokenFiles) -> list[pq.ParquetFile]:
    return [
        pq.ParquetFile(path)
        for path in sorted(Path(files.folder).glob("tokens/*.parquet"))
    ]


def get_id_column_chunks(files: TokenFiles) -> list[pq.ColumnChunkMetaData]:
    footers = (part.metadata for part in parts(files))
    return [
        footer.row_group(i).column(4)
        for footer in footers
        for i in range(footer.num_row_groups)
    ]


@pytest.fixture
def files(spark, tmp_path, as_if_huge) -> TokenFiles:
    docs_df = add_conflicting_columns(
        documents(spark, TEXTS).repartition(4), "shard", "ids", "offset"
    )
    layout = Layout(row_group_bytes=20_000, page_rows=16)
    return write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), END, layout
    )


def test_writes_reference_token_ids_in_order_with_page_indexes(files):
    rows = collect_sorted_by_id(files.documents())
    expected = encode_with_reference_tokenizer(TEXTS)
    assert [row["ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected[:-1]))]

    stored_doc_ids = [
        doc_id for part in parts(files) for doc_id in part.read()["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == list(range(len(TEXTS)))
    assert len(get_id_column_chunks(files)) > len(parts(files)) > 1
    for chunk in get_id_column_chunks(files):
        assert "RLE_DICTIONARY" in chunk.encodings
        assert chunk.has_offset_index and chunk.has_column_index


def test_supports_range_reads_predicate_pushdown_and_column_pruning(files, capsys):
    stream = [token for ids in encode_with_reference_tokenizer(TEXTS) for token in ids]
    for start, stop in [
        (0, 1),
        (1000, 60_000),
        (len(stream) - 3, len(stream) + 9),
        (7, 7),
    ]:
        actual = [
            token
            for row in collect_sorted_by_id(files.token_range(start, stop))
            for token in row["ids"]
        ]
        assert actual == stream[start:stop]
    files.documents().filter("doc_id = 7").drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids:" not in plan


def test_delta_encoding_with_tokenizer_requiring_unsplit_text(spark, tmp_path):
    tokenizer_name = "word_bpe_49k.json"
    texts = TEXTS[:40]
    docs_df = documents(spark, texts)
    layout = Layout(encoding="delta")
    files = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(tokenizer_name), END, layout
    )
    assert [
        row["ids"] for row in collect_sorted_by_id(files.documents())
    ] == encode_with_reference_tokenizer(texts, tokenizer_name)
    assert all(
        "DELTA_BINARY_PACKED" in chunk.encodings
        for chunk in get_id_column_chunks(files)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(5, "a"), (None, None), (5, "a")], [(None, 0, 1), (5, 1, 2), (5, 3, 2)]),
    ],
)
def test_handles_empty_input_null_ids_and_duplicate_rows(
    spark, tmp_path, rows, expected
):
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string")
    files = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), END
    )
    assert to_tuples(files.documents().drop("ids").orderBy("start")) == expected


def test_query_checksums_match_reference_tokenizer(spark, sample_dir):
    expected = encode_with_reference_tokenizer(
        [doc["text"] for doc in load_sample_rows(sample_dir)], end=0
    )
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in expected]
    rows = collect_sorted_by_id(queries.stored_token_ids(spark, sample_dir))
    assert [row["ids_crc32"] for row in rows] == checksums
    assert [row["start"] + row["n_tokens"] for row in rows] == list(
        accumulate(map(len, expected))
    )
