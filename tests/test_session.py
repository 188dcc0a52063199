"""Work folders come from the session's checkpoint folder and never collide."""

from __future__ import annotations

from rotolake.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_folder_and_are_fresh(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second
