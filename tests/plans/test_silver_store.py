import pytest
from pyspark.sql.functions import explode, lit, sequence

from nightledger.datasets.sleep import SLEEP
from nightledger.operators.validation import QUARANTINE_FLAG, QUARANTINE_REASON, InRange
from nightledger.plans import silver_store
from nightledger.plans.dataset import DELIVERY
from nightledger.plans.silver_store import SilverStore
from nightledger.plans.workspace import Workspace
from nightledger.storage import files
from nightledger.storage.tables import write_parquet
from tests.compare import assert_same_rows
from tests.rows import LOADED_AT, bronze

STORED_AGES = [30, 30, 122, 200, 30]


def collect_people_by_id(store: SilverStore) -> dict[int, tuple]:
    """Map each ``person_id`` to (age, table, delivery), asserting that the IDs are unique."""
    rows = store.rows().collect()
    assert len(rows) == len({row.person_id for row in rows})
    return {
        row.person_id: (
            row.age,
            "quarantine" if row[QUARANTINE_FLAG] else "silver",
            row[DELIVERY],
        )
        for row in rows
    }


def assert_folders_are_current(spark, workspace: Workspace, store: SilverStore) -> None:
    silver_df, quarantine_df = map(
        spark.read.parquet, (workspace.silver, workspace.quarantine)
    )
    assert set(quarantine_df.columns) - set(silver_df.columns) == {
        QUARANTINE_FLAG,
        QUARANTINE_REASON,
    }
    assert set(store.silver().columns) - set(silver_df.columns) <= {DELIVERY}
    assert_same_rows(silver_df, store.silver().select(silver_df.columns))
    assert_same_rows(quarantine_df, store.quarantine().select(quarantine_df.columns))


@pytest.fixture
def workspace(tmp_path) -> Workspace:
    return Workspace.under(str(tmp_path / "live"))


@pytest.fixture
def store(spark, workspace) -> SilverStore:
    store = SilverStore(spark, SLEEP, workspace)
    row_counts = store.rebuild(bronze(spark, *({"age": age} for age in STORED_AGES)))
    assert row_counts == {"rows_valid": 3, "rows_quarantined": 2}
    return store


@pytest.fixture
def update(spark):
    update_df = bronze(
        spark,
        {"person_id": 4, "age": 40},
        {"person_id": 1, "age": 300},
        {"person_id": 2, "age": 50, "_ingested_at": LOADED_AT.replace(year=2024)},
        {"person_id": 6, "age": 60},
    )
    return update_df.drop("nap_duration_mins").withColumn("wearable", lit("Band"))


def test_merge_moves_rows_between_silver_and_quarantine_and_is_idempotent(
    spark, workspace, store, update
):
    for _ in range(2):
        store.merge(update, delivery=1)
        assert collect_people_by_id(store) == {
            1: (300, "quarantine", 1),
            2: (30, "silver", 0),
            3: (122, "quarantine", 0),
            4: (40, "silver", 1),
            5: (30, "silver", 0),
            6: (60, "silver", 1),
        }
    evolved_df = (
        store.silver().select(DELIVERY, "nap_duration_mins", "wearable").distinct()
    )
    assert_same_rows(evolved_df, [(0, 20, None), (1, None, "Band")])
    assert_folders_are_current(spark, workspace, store)


def test_silver_read_avoids_shuffle_after_large_merge(spark, store, capsys):
    person_ids = explode(sequence(lit(100).cast("bigint"), lit(260_099).cast("bigint")))
    store.merge(bronze(spark, {}).withColumn("person_id", person_ids), delivery=1)
    assert store.sizes() == {"rows_valid": 260_003, "rows_quarantined": 2}
    store.silver().explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("moves_done", [None, 1, 3])
def test_interrupted_merge_leaves_both_tables_usable(
    spark, workspace, store, update, moves_done
):
    original_move, move_results = files.move, []

    def inject_failure(*args):
        if len(move_results) == (moves_done or 0):
            raise OSError("made-up outage")
        move_results.append(original_move(*args))

    patch_target = (files, "move") if moves_done else (silver_store, "write_parquet")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(*patch_target, inject_failure)
        store.merge(update, delivery=1)
    if not moves_done:
        assert spark.read.parquet(workspace.silver).count() == 3
    assert store.sizes() == {"rows_valid": 4, "rows_quarantined": 2}
    store.fold()
    assert_folders_are_current(spark, workspace, store)


def test_release_moves_only_valid_rows_out_of_quarantine(spark, workspace, store):
    silver_files = set(store.silver().inputFiles())
    revalidated_df = store.release([InRange("age", 0, 125 + n) for n in range(300)])
    assert_same_rows(
        revalidated_df.select("person_id", "broken_rules"), [(3, 0), (4, 75)]
    )
    assert store.sizes() == {"rows_valid": 4, "rows_quarantined": 1}
    assert collect_people_by_id(store)[3] == (122, "silver", 0)
    assert_folders_are_current(spark, workspace, store)
    assert silver_files < set(store.silver().inputFiles())


def test_snapshot_is_plain_parquet_and_merges_like_its_source(
    spark, tmp_path, store, update
):
    store.merge(update, delivery=2)
    snapshot_workspace = Workspace.under(str(tmp_path / "copy"))
    snapshot = store.snapshot(snapshot_workspace)

    assert_same_rows(spark.read.parquet(snapshot_workspace.silver), store.silver())
    assert_same_rows(
        spark.read.parquet(snapshot_workspace.quarantine), store.quarantine()
    )
    for target_store in (store, snapshot):
        target_store.merge(bronze(spark, *[{"age": 70}] * 6), delivery=1)
    assert_same_rows(snapshot.rows(), store.rows())


def test_snapshot_cannot_overwrite_source_via_equivalent_path(tmp_path, store):
    with pytest.raises(FileExistsError):
        store.snapshot(Workspace.under(f"file://{tmp_path}/live/"))
    assert len(collect_people_by_id(store)) == len(STORED_AGES)


def test_rebuild_discards_previous_merges(spark, store, update):
    store.merge(update, delivery=1)
    assert store.rebuild(bronze(spark, {"age": 33})) == {
        "rows_valid": 1,
        "rows_quarantined": 0,
    }
    assert collect_people_by_id(store) == {1: (33, "silver", 0)}


def test_partial_rebuild_is_not_treated_as_complete(
    spark, monkeypatch, workspace, store, update
):
    def fail_on_quarantine(df, path):
        if path == workspace.quarantine:
            raise OSError("made-up outage")
        return write_parquet(df, path)

    monkeypatch.setattr(silver_store, "write_parquet", fail_on_quarantine)
    with pytest.raises(OSError, match="outage"):
        store.rebuild(bronze(spark, {"person_id": 4}))

    with pytest.raises(FileNotFoundError):
        store.rows()
    with pytest.raises(FileNotFoundError):
        store.merge(update, delivery=1)
    with pytest.raises(FileExistsError):
        store.create()
