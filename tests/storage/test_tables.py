import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from nightledger.operators.frames import create_literal_df
from nightledger.storage.tables import (
    is_complete,
    is_split_incomplete,
    read_csv,
    read_parquet,
    write_csv,
    write_parquet,
    write_split,
)
from tests.compare import to_tuples
from tests.odd_tables import EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("write", "read"), [(write_parquet, read_parquet), (write_csv, read_csv)]
)
def test_write_creates_dir_and_overwrites_existing_rows(spark, tmp_path, write, read):
    output_dir = str(tmp_path / "not" / "yet" / "there")
    for count in (5, 2, 0):
        assert write(spark.range(count), output_dir) == count
        assert sorted(to_tuples(read(spark, output_dir, "id bigint"))) == list(
            zip(range(count))
        )


def test_read_parquet_converts_nan_to_null_for_any_column_name(spark, tmp_path):
    df = create_literal_df(
        spark, [(math.nan, math.nan), (1.5, math.inf)], "`a.b` float, c double"
    )
    write_parquet(df.coalesce(1), str(tmp_path))
    stored_df = read_parquet(spark, str(tmp_path))
    assert stored_df.dtypes == df.dtypes
    assert to_tuples(stored_df) == [(None, None), (1.5, math.inf)]


def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\\",
        "\t",
        "\0",
        "\N{BYTE ORDER MARK}",
        None,
    ]
    schema = "first string, id int, last string"
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    write_csv(create_literal_df(spark, rows, schema), str(tmp_path))
    expected = [(text or None, row_id, text or None) for text, row_id, _ in rows]
    assert to_tuples(read_csv(spark, str(tmp_path), schema).orderBy("id")) == expected


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    rows = [
        (-(2**63), 5e-324, datetime(1900, 1, 1, microsecond=1, tzinfo=UTC)),
        (0, -math.inf, None),
        (2**63 - 1, 0.1 + 0.2, datetime(2025, 4, 5, 13, 59, 59, 999_999, UTC)),
    ]
    schema = "n bigint, x double, at timestamp"
    write_csv(create_literal_df(spark, rows, schema), str(tmp_path))
    assert to_tuples(read_csv(spark, str(tmp_path), schema).orderBy("n")) == rows


def test_write_split_evaluates_input_once(spark, tmp_path):
    output_dir = str(tmp_path / "kept")
    flagged_rows = []

    def collect_flagged(flagged_df) -> int:
        flagged_rows[:] = flagged_df.collect()
        return len(flagged_rows)

    for fraction in (0.3, 1, 0):
        random_flag = expr("double(reflect('java.lang.Math', 'random'))") < fraction
        df = spark.range(200).withColumn("goes", random_flag)
        counts = write_split(df, "goes", output_dir, collect_flagged)
        unflagged_rows = spark.read.parquet(output_dir).collect()
        assert counts == (len(unflagged_rows), len(flagged_rows))
        assert sorted(unflagged_rows + flagged_rows) == list(zip(range(200)))
        assert is_complete(spark, output_dir) and not is_split_incomplete(
            spark, output_dir
        )

    with pytest.raises(ZeroDivisionError):
        write_split(df, "goes", output_dir, lambda _: 1 // 0)
    assert is_split_incomplete(spark, output_dir) and not is_complete(spark, output_dir)
