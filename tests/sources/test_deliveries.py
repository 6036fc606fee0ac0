"""Tests for CSV sources. All files are synthetic, and some are deliberately malformed."""

import csv
import gzip
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count, lit, spark_partition_id, when
from pyspark.sql.types import DateType, LongType, StringType, StructType

from nightledger.operators.frames import create_literal_df
from nightledger.sources.csv_lines import CsvLines
from nightledger.sources.deliveries import CsvArchive, CsvFolder, CsvManifest
from nightledger.sources.text_files import write_named_files
from tests.compare import to_tuples, assert_same_rows

SCHEMA = StructType().add("id", LongType()).add("note", StringType())
SPECIAL_CHAR_FILENAMES = ["a b+c.csv", "100%20.csv", "[x]{y}*.csv", "enquête.csv"]


def collect_ordered_rows(delivery) -> list[tuple]:
    return to_tuples(delivery.rows.orderBy("row_seq").drop("row_seq"))


def rejects(delivery) -> list[tuple]:
    return to_tuples(delivery.rejects.orderBy("line_id").drop("line_id"))


def test_files_are_read_in_name_order_using_their_own_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        '\N{BYTE ORDER MARK}id,note\r\n1,"a, ""b"""\r\n\r\n2.0,NA\r\n'
    )
    compressed = gzip.compress(b'note,extra,id\n x ,new,3\nshort\n"cut\n,,,\n')
    (tmp_path / "2.csv.gz").write_bytes(compressed)
    (tmp_path / "3.csv").write_text("id\rfour")

    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)

    assert collect_ordered_rows(delivery) == [
        ("1.csv", 1, 'a, "b"', None),
        ("1.csv", 2, None, None),
        ("2.csv.gz", 3, " x ", "new"),
        ("2.csv.gz", None, "short", None),
        ("3.csv", None, None, None),
    ]
    assert rejects(delivery) == [
        ("2.csv.gz", "broken quoting", '"cut'),
        ("2.csv.gz", "too many cells", ",,,"),
    ]


def test_row_order_is_preserved_across_input_splits(
    spark, tmp_path, settings, as_if_huge
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "long.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(3000)))
    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)
    assert collect_ordered_rows(delivery) == [
        ("long.csv", n, None) for n in range(3000)
    ]


def test_reads_only_listed_files_and_treats_names_literally(spark, tmp_path):
    for name in [*SPECIAL_CHAR_FILENAMES, "xy.csv"]:
        (tmp_path / name).write_text("id\n1\n")
    delivery = CsvFolder(spark, str(tmp_path), SPECIAL_CHAR_FILENAMES).read(SCHEMA)
    assert collect_ordered_rows(delivery) == [
        (name, 1, None) for name in sorted(SPECIAL_CHAR_FILENAMES)
    ]


def test_files_with_same_name_are_distinguished_by_relative_path(spark, tmp_path):
    input_dir = tmp_path / "in [é] 100%"
    for month, content in {"01": "id,note\n1,a\n", "02": "note,id\nb,2\n"}.items():
        (input_dir / month).mkdir(parents=True)
        (input_dir / month / "export.csv").write_text(content)
    source = CsvFolder(spark, f"{input_dir}/")
    assert collect_ordered_rows(source.read(SCHEMA)) == [
        ("01/export.csv", 1, "a"),
        ("02/export.csv", 2, "b"),
    ]
    assert_same_rows(
        source.availability(), [("01/export.csv", True), ("02/export.csv", True)]
    )


def test_read_fails_when_all_files_are_empty(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    with pytest.raises(FileNotFoundError, match="not a single line"):
        CsvFolder(spark, str(tmp_path)).read(SCHEMA)


def test_missing_file_is_reported_unavailable_and_fails_read(spark, tmp_path):
    (tmp_path / "here.csv").touch()
    source = CsvFolder(spark, str(tmp_path), ["here.csv", "HERE.csv"])
    assert_same_rows(source.availability(), [("here.csv", True), ("HERE.csv", False)])
    with pytest.raises(AnalysisException, match="HERE.csv"):
        source.read(SCHEMA)


def manifest(spark, folder, *names: str) -> CsvManifest:
    return CsvManifest(
        str(folder), create_literal_df(spark, zip(names), "source_file string")
    )


def test_manifest_reads_only_listed_files_and_fails_if_any_is_missing(spark, tmp_path):
    (tmp_path / "listed.csv").write_text('id,note\n1,"a\nb"\n')
    (tmp_path / "other.csv").write_text("id\n2\n3,4\n")
    delivery = manifest(spark, tmp_path, "listed.csv", "listed.csv").read(SCHEMA)
    assert (collect_ordered_rows(delivery), rejects(delivery)) == (
        [("listed.csv", 1, "a\nb")],
        [],
    )
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        manifest(spark, tmp_path, "listed.csv", "lost.csv").read(SCHEMA)


def test_empty_and_hidden_files_are_available_but_read_error_names_hidden_file(
    spark, tmp_path
):
    contents = {"_a.csv": "id\n1\n", "b.csv": "id\n2\n", "empty.csv": ""}
    for name, content in (contents | {"_SUCCESS": "", ".b.csv.tmp": "x"}).items():
        (tmp_path / name).write_text(content)
    input_dir, names = str(tmp_path), list(contents)
    folder_source = CsvFolder(spark, input_dir)
    named_source = CsvFolder(spark, input_dir, names)
    for source in (folder_source, named_source, manifest(spark, input_dir, *names)):
        assert_same_rows(source.availability(), [(name, True) for name in names])
        with pytest.raises(OSError, match="rename _a.csv in"):
            source.read(SCHEMA)


def test_multiline_fields_have_no_line_limit(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    notes = [
        "\n".join(f'{n},"x"' for n in range(line_count))
        for line_count in (5_000, 70_000)
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([SCHEMA.names, *enumerate(notes)])
    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)
    assert collect_ordered_rows(delivery) == [
        ("a.csv", *row) for row in enumerate(notes)
    ]
    assert rejects(delivery) == []


def test_unescaped_quote_rejects_only_its_own_line(spark, tmp_path):
    valid_csv = "".join(f"{n},plain\n" for n in range(500))
    (tmp_path / "a.csv").write_text(
        f'id,note\n1,5" tall\n{valid_csv}500,"two\nlines"\n501,last\n'
    )
    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)
    assert [row[1] for row in collect_ordered_rows(delivery)] == list(range(502))
    assert rejects(delivery) == [("a.csv", "broken quoting", '1,5" tall')]


def test_unterminated_quote_does_not_consume_following_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,note\n1,"cut\n2,\n3,"x\n\n""y"",\nz"\n4,"cut\n5,\n'
    )
    (tmp_path / "b.csv").write_text('id,note\n6,"cut\n7,\n8,"whole"\n9,6" tall\n')
    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)
    expected_notes = {2: None, 3: 'x\n\n"y",\nz', 5: None, 7: None, 8: "whole"}
    assert [row[1:] for row in collect_ordered_rows(delivery)] == list(
        expected_notes.items()
    )
    assert [line for *_, line in rejects(delivery)] == [
        '1,"cut',
        '4,"cut',
        '6,"cut',
        '9,6" tall',
    ]


def test_random_quotes_commas_and_line_breaks_round_trip(
    spark, tmp_path, settings, as_if_huge
):
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    rng = Random(1)
    notes = [
        "".join(rng.choices('a,"\n\n\r', k=rng.randint(1, 5))) for _ in range(3000)
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([SCHEMA.names, *enumerate(notes)])
    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)
    assert collect_ordered_rows(delivery) == [
        ("a.csv", *row) for row in enumerate(notes)
    ]


def test_extra_columns_are_preserved_without_name_collisions(spark, tmp_path):
    header = "id,Device,ID,band,a.b c,,row_seq,_batch_id"
    (tmp_path / "a.csv").write_text(f"{header}\n1,a,b,c,d,e,f,NA\n")
    df = CsvFolder(spark, str(tmp_path)).read(SCHEMA, taken=["band"]).rows
    extra_columns = df.drop("row_seq", "_source_file", *SCHEMA.names).first().asDict()
    assert extra_columns.pop("Device") == "a"
    assert set(extra_columns.values()) == {*"bcdef", None}
    assert all(name.startswith("x_") and name.isidentifier() for name in extra_columns)


def test_archived_lines_round_trip_through_files(spark, tmp_path, as_if_huge):
    files = {
        name: ["id", *map(str, range(40))]
        for name in sorted([*SPECIAL_CHAR_FILENAMES, "_a/b=c", ""])
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    rows = ((3 * index, *line) for index, line in enumerate(lines))
    archive_df = create_literal_df(
        spark, rows, "line_id bigint, source_file string, line string"
    )

    write_named_files(archive_df.repartition(5), str(tmp_path / "input"))

    delivery = CsvFolder(spark, str(tmp_path / "input")).read(SCHEMA)
    assert collect_ordered_rows(delivery) == collect_ordered_rows(
        CsvArchive(archive_df, "archive").read(SCHEMA)
    )


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    partition_dir = tmp_path / "source_file=huge.csv"
    partition_dir.mkdir()
    (partition_dir / "part-99999.txt").write_text("id\n1\n")
    (partition_dir / "part-100000.txt").write_text("2\n")
    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)
    assert collect_ordered_rows(delivery) == [
        ("huge.csv", 1, None),
        ("huge.csv", 2, None),
    ]


def test_single_partition_input_is_parsed_in_parallel(spark):
    line_col = when(col("id") == 0, "id").otherwise(col("id").cast("string"))
    lines_df = spark.range(30_001, numPartitions=1).select("id", lit("a.csv"), line_col)
    df = CsvLines(lines_df.toDF("line_id", "source_file", "line"), SCHEMA).rows()
    partition_counts = (
        df.groupBy(spark_partition_id()).agg(count("id").alias("rows")).collect()
    )
    assert len(partition_counts) == 6
    assert sum(partition.rows for partition in partition_counts) == 30_000


def test_unparseable_values_of_any_type_are_reported(spark):
    lines = ["day,id", "2025-03-01,1", "soon,1.5", "NA"]
    rows = ((line_id, "a.csv", line) for line_id, line in enumerate(lines))
    lines_df = create_literal_df(
        spark, rows, "line_id bigint, source_file string, line string"
    )
    errors_df = CsvLines(
        lines_df, StructType().add("id", LongType()).add("day", DateType())
    ).problems()
    expected = [
        (2, "a.csv", "bad value", "day", "soon"),
        (2, "a.csv", "bad number", "id", "1.5"),
    ]
    assert_same_rows(errors_df, expected)


def test_multiline_records_are_reassembled_only_once(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n,é\r\nNA,NA\r+4,"a""b"\n')
    delivery = CsvFolder(spark, str(tmp_path)).read(SCHEMA)
    expected = [(1, "two\nlines"), (None, "é"), (None, None), (4, 'a"b')]
    assert collect_ordered_rows(delivery) == [("a.csv", *row) for row in expected]
    delivery.records.explain()
    assert "collect_list" not in capsys.readouterr().out
