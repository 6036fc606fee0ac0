"""Streaming results must not depend on micro-batch boundaries, restarts or replays.

All rows and log lines in these tests are synthetic.
"""

import os
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from nightledger.datasets.sleep import RISK_PROFILE, SLEEP
from nightledger.plans.layers import to_silver
from nightledger.queries import streams, streams_sql
from nightledger.sources.site_files import stream_logs
from nightledger.sources.text_files import stream_text
from nightledger.storage.files import list_names
from nightledger.storage.increments import IncrementalTable
from nightledger.storage.scratch import shared_root
from nightledger.storage.tables import stream_parquet
from nightledger.streaming.base import StreamJob, read_appended
from nightledger.streaming.layers import (
    BronzeIngest,
    StreamingPipeline,
    StreamingProfile,
    SilverUpsert,
)
from nightledger.streaming.replay import replay_in_order
from nightledger.streaming.runs import RunFollower
from tests.compare import to_tuples, assert_same_rows, run_sql
from tests.rows import bronze, make_csv_text, log, record

STREAMING_QUERY_NAMES = [name.lower() for name in dir(streams_sql) if "STREAM" in name]


@pytest.fixture
def crashes(monkeypatch) -> list[int]:
    """Fail the second micro-batch after its outputs are written, then restart the job."""
    real_start, failed_batch_ids = StreamJob.start, []

    def start_with_crash(job, stream_df):
        def process(batch_df, batch_id):
            type(job).process(job, batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("made-up crash")

        job.process = process
        query = real_start(job, stream_df)
        with suppress(StreamingQueryException):
            query.awaitTermination()
        return real_start(job, stream_df) if query.exception() else query

    monkeypatch.setattr(StreamJob, "start", start_with_crash)
    return failed_batch_ids


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_batch_replay_after_crash_is_idempotent(spark, odd_dir, crashes, name):
    result_df = getattr(streams, name)(spark, odd_dir)
    assert crashes == [1]
    assert_same_rows(result_df, run_sql(getattr(streams_sql, name.upper()), odd_dir))


def process_with_crash_between_commits(job, batch_df, batch_id):
    """Inject a failure between a batch's two commits, then retry the batch."""
    real_add, commits = IncrementalTable.add, []

    def fail_on_second_commit(*args):
        if commits:
            raise OSError("made-up crash")
        commits.append(real_add(*args))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(IncrementalTable, "add", fail_on_second_commit)
        job.process(job.prepare(batch_df), batch_id)
    job.process(job.prepare(batch_df), batch_id)


def test_streaming_profile_matches_full_recompute_after_each_batch(
    spark, tmp_path, as_if_huge
):
    job = StreamingProfile(spark, str(tmp_path), SLEEP, RISK_PROFILE, "profile")
    responses = [(1, 20), (2, 30), (1, 200), (2, 50), (1, 60), (2, 70)]
    df = bronze(
        spark, *({"person_id": person_id, "age": age} for person_id, age in responses)
    )
    # An invalid update and a late-arriving row, then a valid update and a duplicate row.
    batches = [[1, 4], [2, 3], [4, 5], [6]]
    for batch_id, row_seqs in enumerate(batches):
        process_with_crash_between_commits(
            job, df.filter(df.row_seq.isin(row_seqs)), batch_id
        )
        processed_df = df.filter(df.row_seq.isin(sum(batches[: batch_id + 1], [])))
        assert_same_rows(
            job.published(), RISK_PROFILE.build(to_silver(processed_df, SLEEP))
        )


def test_runs_and_segments_span_batch_boundaries(spark, tmp_path, as_if_huge):
    steps = [
        ("", "general"),
        ("a", "bronze"),
        ("", "bronze"),
        ("", "gold"),
        ("b", "gold"),
    ]
    df = log(
        spark, [record(run=run, layer=layer) for run, layer in [*steps, ("a", "gold")]]
    )
    job = RunFollower(spark, str(tmp_path))
    for batch_id, line_ids in enumerate([[1, 2], [], [3, 4, 5], [6]]):
        process_with_crash_between_commits(
            job, df.filter(df.line_id.isin(line_ids)), batch_id
        )
    progress_df = job.runs().select(
        "run_id", "line_count", "current_layer", "segment_count"
    )
    expected = [("no-id", 1, "general", 1), ("a", 4, "gold", 2), ("b", 1, "gold", 1)]
    assert_same_rows(progress_df, expected)


def test_late_valid_row_does_not_overwrite_newer_invalid_row(spark, tmp_path):
    bronze_df = bronze(
        spark, {"person_id": 1}, {"person_id": 1, "age": 200}, {"person_id": 1}
    )
    job = SilverUpsert(spark, str(tmp_path), SLEEP, fold_share=0.99)
    for batch_id, (row_seq, valid_count) in enumerate([(2, 0), (1, 0), (3, 1)]):
        job.process(bronze_df.filter(bronze_df.row_seq == row_seq), batch_id)
        assert job.store.sizes() == {
            "rows_valid": valid_count,
            "rows_quarantined": 1 - valid_count,
        }


def test_micro_batch_upserts_match_full_silver_build(spark, tmp_path, as_if_huge):
    df = bronze(spark, *({"person_id": n % 7, "age": 5 * n} for n in range(28)))
    df.repartition(4, "row_seq").write.parquet(str(tmp_path / "landing"))
    job = SilverUpsert(spark, str(tmp_path / "workspace"), SLEEP, fold_share=0.99)
    query = job.start(
        stream_parquet(spark, str(tmp_path / "landing"), df.schema, max_files=1)
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    assert_same_rows(spark.read.parquet(job.workspace.silver), to_silver(df, SLEEP))
    # Silver and quarantine are each rewritten only on the first batch and when the stream ends.
    assert len(list_names(spark, f"{job.workspace.changes}/replaced")) <= 4


def test_pending_changes_are_merged_while_awaiting_termination(
    spark, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    df = bronze(spark, {}, {})
    df.write.parquet(landing_dir)
    job = SilverUpsert(spark, str(tmp_path / "workspace"), SLEEP, fold_share=2)
    query = job.start(
        stream_parquet(spark, landing_dir, df.schema), "1 second", catch_up_seconds=0.1
    )
    query.processAllAvailable()
    assert job.store.waiting_share() == 1

    def catch_up_and_stop():
        SilverUpsert.catch_up(job)
        spark.streams.get(query.id).stop()

    monkeypatch.setattr(job, "catch_up", catch_up_and_stop)
    query.awaitTermination()
    assert spark.read.parquet(job.workspace.silver).count() == 2


def test_landing_files_are_ingested_once_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "landing [1]"
    landing_dir.mkdir()
    job = BronzeIngest(spark, str(tmp_path / "workspace"), SLEEP)
    scratch_before = list_names(spark, shared_root(spark))
    # A file moved into the landing directory keeps its original mtime, however old it is.
    for name, age, mtime in [("z.csv", 20, 1.7e9), ("a.csv", 30, 1.6e9)]:
        (landing_dir / name).write_text(make_csv_text({"age": age}, {"age": age + 1}))
        os.utime(landing_dir / name, (mtime, mtime))
        job.start(stream_text(spark, str(landing_dir))).awaitTermination()
    bronze_df = read_appended(spark, job.workspace.bronze).orderBy("row_seq")
    expected = [("z.csv", 20), ("z.csv", 21), ("a.csv", 30), ("a.csv", 31)]
    assert to_tuples(bronze_df.select("_source_file", "age")) == expected
    assert list_names(spark, shared_root(spark)) == scratch_before


def test_running_query_processes_new_log_files(spark, tmp_path):
    site_dir = tmp_path / "landing" / "site_id=3"
    site_dir.mkdir(parents=True)
    (site_dir / "001.log").write_text(record(run="a") + "\n")
    job = RunFollower(spark, str(tmp_path / "follower"))
    query = job.start(stream_logs(spark, str(site_dir.parent)), every="1 second")
    try:
        query.processAllAvailable()
        assert to_tuples(job.runs().select("site_id", "status")) == [(3, "running")]
        (tmp_path / "draft").write_text(record("Pipeline complete", run="") + "\n")
        (tmp_path / "draft").rename(site_dir / "002.log")
        query.processAllAvailable()
        assert to_tuples(job.runs().select("line_count", "status")) == [(2, "success")]
    finally:
        query.stop()


def test_file_stream_rejects_rotated_logs(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "job.log.1").write_text(record() + "\n")
    job = RunFollower(spark, str(tmp_path / "follower"))
    with pytest.raises(StreamingQueryException, match="job.log.1 has been rotated"):
        job.start(stream_logs(spark, str(tmp_path / "logs"))).awaitTermination()


def test_replaying_empty_table_produces_empty_output(spark, tmp_path):
    job = RunFollower(spark, str(tmp_path))
    replay_in_order(job, log(spark), "line_id")
    assert job.runs().isEmpty()


def test_listing_backlog_does_not_launch_one_task_per_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for person_id in range(100):
        (landing_dir / f"{person_id}.csv").write_text(
            make_csv_text({"person_id": person_id})
        )
    job = BronzeIngest(spark, str(tmp_path / "workspace"), SLEEP)
    query = job.start(stream_text(spark, str(landing_dir)))
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = (
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < 100
    assert read_appended(spark, job.workspace.bronze).count() == 100


def test_initial_load_writes_silver_without_an_increment(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    rows = [(1, 20), (1, 30), (2, 40), (2, -1)]
    (landing_dir / "a.csv").write_text(
        make_csv_text(*({"person_id": n, "age": age} for n, age in rows))
    )
    monkeypatch.delattr(IncrementalTable, "add")
    job = StreamingPipeline(spark, str(tmp_path / "workspace"), SLEEP)
    job.start(stream_text(spark, str(landing_dir))).awaitTermination()

    silver_df, quarantine_df = map(
        spark.read.parquet, (job.workspace.silver, job.workspace.quarantine)
    )
    assert to_tuples(silver_df.select("person_id", "age")) == [(1, 30)]
    reasons_df = quarantine_df.select("person_id", "_quarantine_reason")
    assert to_tuples(reasons_df) == [(2, "age out of range")]
