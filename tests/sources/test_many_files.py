"""Tests for directories with many small files. All file names and lines are synthetic."""

import pytest
from pyspark.sql.functions import format_string, lit

from nightledger.operators.frames import create_literal_df
from nightledger.sources import text_files
from nightledger.sources.text_files import list_files, write_named_files
from nightledger.storage import files

LINE_SCHEMA = "source_file string, line_id bigint, line string"


def read_partition_contents(folder) -> dict[str, bytes]:
    return {
        partition.name: b"".join(
            part.read_bytes() for part in sorted(partition.glob("part-*"))
        )
        for partition in folder.glob("source_file=*")
    }


def test_small_files_are_written_in_parallel_on_all_cores(spark, tmp_path):
    lines_df = spark.range(200).select(format_string("%d.csv", "id"), lit(0), lit(""))
    write_named_files(
        lines_df.toDF("source_file", "line_id", "line"), str(tmp_path / "input")
    )
    part_files = list(tmp_path.glob("input/*/part-*"))
    assert len(part_files) == 200
    assert (
        len({part.name[:10] for part in part_files})
        == spark.sparkContext.defaultParallelism
    )
    assert [path.name for path in tmp_path.iterdir()] == ["input"]


def test_listing_mounted_directory_avoids_per_file_jvm_calls(
    spark, tmp_path, monkeypatch
):
    names = {f"{n % 7}/{n}.csv" for n in range(300)} | {"0/.hidden", "top"}
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    jvm_calls = []
    original_send = client.send_command

    def count_and_send(command, *args, **kwargs):
        jvm_calls.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", count_and_send)
    assert set(files.walk(spark, str(tmp_path))) == names
    assert sum(jvm_calls) < 50


def test_output_is_identical_on_mounted_and_unmounted_storage(
    spark, tmp_path, monkeypatch
):
    names = [
        "a b+c.csv",
        "100%20.csv",
        "[x]{y}*?^#'\".csv",
        "enquête.csv",
        "_a/b=c:\\\t",
        "",
    ]
    lines = ["é", None, "", "x\r", *map(str, range(30))]
    lines_df = create_literal_df(
        spark, [(name, *row) for name in names for row in enumerate(lines)], LINE_SCHEMA
    )
    write_named_files(lines_df, str(tmp_path / "whole"))
    monkeypatch.setattr(text_files, "LINES_PER_WRITER", 20)
    write_named_files(lines_df, str(tmp_path / "parts"))
    with pytest.raises(FileExistsError):
        write_named_files(lines_df, str(tmp_path / "parts"))
    monkeypatch.setattr(files, "mounted_path", lambda spark, path: None)
    write_named_files(lines_df, str(tmp_path / "other"))

    single_part, multipart, unmounted = (
        read_partition_contents(tmp_path / name) for name in ("whole", "parts", "other")
    )
    assert single_part == multipart == unmounted
    assert len(list(tmp_path.glob("parts/*/part-*"))) > len(names)
    listed_files = list_files(spark, str(tmp_path / "whole")).collect()
    assert {row.source_file for row in listed_files} == set(names)
