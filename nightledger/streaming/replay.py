"""Backfill streaming jobs by replaying stored tables.

Rows are written unchanged to a landing folder in rounds. The job starts and stops once per round,
so every round after the first resumes from the checkpoint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from nightledger.functions.columns import count_true
from nightledger.sources.text_files import stream_text, write_named_files
from nightledger.storage import files
from nightledger.storage.tables import stream_parquet
from nightledger.streaming.base import StreamJob

DEFAULT_REPLAY_ROUNDS = 2


def replay_shuffled(
    job: StreamJob,
    df: DataFrame,
    id_column: str,
    num_rounds: int = DEFAULT_REPLAY_ROUNDS,
) -> None:
    """Replay rows in rounds assigned by hashing ``id_column``, so that many arrive late."""
    _replay_rows(job, df, _hash_bucket(id_column, num_rounds), num_rounds)


def replay_in_order(
    job: StreamJob,
    df: DataFrame,
    position: str,
    num_rounds: int = DEFAULT_REPLAY_ROUNDS,
) -> None:
    """Replay rows in rounds of roughly equal size, by ascending ``position``."""
    boundaries = df.approxQuantile(
        position, [n / num_rounds for n in range(1, num_rounds)], 0.01
    )
    _replay_rows(
        job,
        df,
        count_true(col(position) > boundary for boundary in boundaries),
        num_rounds,
    )


def replay_files(
    job: StreamJob, lines_df: DataFrame, num_rounds: int = DEFAULT_REPLAY_ROUNDS
) -> None:
    """Replay archived ``source_file``, ``line_id`` and ``line`` rows as whole text files."""
    landing_dir = _landing_folder(job)
    # An empty file forces a micro-batch, so the outputs exist even if there are no lines.
    files.write_text(job.spark, f"{landing_dir}/empty", "")
    stream = stream_text(job.spark, landing_dir)
    for round_index in range(num_rounds):
        round_df = lines_df.filter(
            _hash_bucket("source_file", num_rounds) == round_index
        )
        write_named_files(round_df, f"{landing_dir}/wave-{round_index}")
        job.start(stream).awaitTermination()


def _replay_rows(
    job: StreamJob, df: DataFrame, round_expr: Column, num_rounds: int
) -> None:
    landing_dir = _landing_folder(job)
    stream = stream_parquet(job.spark, landing_dir, df.schema)
    for round_index in range(num_rounds):
        df.filter(round_expr == round_index).write.parquet(
            f"{landing_dir}/wave-{round_index}"
        )
        job.start(stream).awaitTermination()


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), num_buckets)


def _landing_folder(job: StreamJob) -> str:
    folder = f"{job.folder}/landing"
    files.make_folder(job.spark, folder)
    return folder
