from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand

from nightledger.storage import scratch
from nightledger.storage.scratch import (
    SHARED_FOLDER_SETTING,
    in_stored_steps,
    materialize,
    materialize_and_count,
    scratch_folder,
    scratch_scope,
    shared_root,
)


def test_materialize_writes_to_shared_dir(spark):
    stored_df, row_count = materialize_and_count(
        spark.range(7).withColumn("noise", rand())
    )
    assert row_count == stored_df.count() == 7
    assert stored_df.inputFiles()
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in stored_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_dirs_on_error(spark):
    before = scratch_folder(spark, "before")
    with pytest.raises(OSError, match="outage"), scratch_scope():
        inside = scratch_folder(spark, "inside")
        Path(inside, "rows").touch()
        raise OSError("made-up outage")
    after = scratch_folder(spark, "after")
    assert [Path(path).exists() for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_in_stored_steps_keeps_only_final_result(spark):
    @in_stored_steps
    def doubled(df):
        return materialize(materialize(df).union(df))

    root = Path(shared_root(spark))
    original_conf = spark.conf.getAll
    existing = set(root.iterdir())
    assert doubled(spark.range(3)).count() == 6
    assert [path.name.partition("-")[0] for path in set(root.iterdir()) - existing] == [
        "doubled"
    ]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_unconfigured_local_session_sets_checkpoint_dir_once(spark, monkeypatch):
    paths = []
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: next(iter(paths), None)
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", paths.append)
    assert materialize_and_count(spark.range(3))[0].count() == 3
    assert [shared_root(spark)] == paths
