"""The shared work folder stays the same however often a session asks for it."""

from shelfwise.session import checkpoint_root, new_run_folder


def test_run_folders_do_not_nest(spark):
    root = checkpoint_root(spark)
    folders = {new_run_folder(spark, "job") for _ in range(200)}
    assert len(folders) == 200
    assert {f.rsplit("/", 1)[0] for f in folders} == {root}
