import pytest

from nightledger.storage import files


@pytest.mark.parametrize("object_stores", [(), ("file",)])
def test_write_text_overwrites_entire_file(spark, tmp_path, monkeypatch, object_stores):
    monkeypatch.setattr(files, "_OBJECT_STORES", object_stores)
    path = str(tmp_path / "new" / "note.txt")
    assert files.read_bytes(spark, path) is None
    files.write_text(spark, path, "a longer first text")
    files.write_text(spark, path, "é")
    assert files.read_bytes(spark, path) == "é".encode()
    assert files.list_names(spark, str(tmp_path / "new")) == ["note.txt"]


def test_hdfs_rename_overwrites_existing_target(spark, tmp_path):
    (tmp_path / "draft").write_text("new")
    (tmp_path / "note").write_text("old")
    file_system, source_path = files._resolve_hadoop_path(
        spark, str(tmp_path / "draft")
    )
    _, target_path = files._resolve_hadoop_path(spark, str(tmp_path / "note"))
    files._rename_overwrite(spark, file_system, source_path, target_path)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "note": "new"
    }
