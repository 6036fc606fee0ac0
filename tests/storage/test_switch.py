import pytest

from nightledger.storage import files
from nightledger.storage.switch import FileCommitter, FileReplacement

PATHS_BEFORE_SWITCH = [
    "some/kept",
    "some/old",
    "some/both",
    "all/old",
    "1/new",
    "1/both",
    "2/new",
    "3/new",
]
CONTENTS_AFTER_SWITCH = {
    "some/kept": "some/kept",
    "some/new": "1/new",
    "some/both": "1/both",
    "all/new": "2/new",
    "fresh/new": "3/new",
}


@pytest.mark.parametrize("moves_done", range(1, 8))
def test_commit_recovers_from_crash_after_any_move_without_data_loss(
    spark, tmp_path, moves_done
):
    for name in PATHS_BEFORE_SWITCH:
        files.write_text(spark, str(tmp_path / name), name)
    committer = FileCommitter(spark, str(tmp_path / "changes"))
    real_move = files.move
    moves = []

    def move_and_fail(*args):
        moves.append(real_move(*args))
        if len(moves) == moves_done:
            raise RuntimeError("made-up crash")

    specs = [("some", ["old"], "1"), ("all", ["old"], "2"), ("fresh", [], "3")]
    replacements = [
        FileReplacement(f"{tmp_path}/{dst}", old, f"{tmp_path}/{src}")
        for dst, old, src in specs
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="crash"
    ):
        patch.setattr(files, "move", move_and_fail)
        committer.commit(replacements)
    committer.finish()

    live_paths = (path for name, _, _ in specs for path in (tmp_path / name).iterdir())
    assert {
        str(path.relative_to(tmp_path)): path.read_text() for path in live_paths
    } == CONTENTS_AFTER_SWITCH
    replaced_contents = {
        path.read_text() for path in tmp_path.glob("changes/replaced/*/*")
    }
    assert replaced_contents == {"some/old", "some/both", "all/old"}
