"""Session helpers: the shared checkpoint folder, run folders and commit markers."""

from __future__ import annotations

import os

from marquee import session


def test_work_dir_uses_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.work_dir(spark).startswith(configured.replace("file:", ""))


def test_run_dirs_are_fresh_and_under_the_work_dir(spark):
    a = session.new_run_dir(spark, "job")
    b = session.new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(session.work_dir(spark)) and os.path.basename(a).startswith("job-")
    assert not session.path_exists(spark, a)


def test_markers_and_removal_of_own_folders(spark):
    root = session.new_run_dir(spark, "markers")
    session.touch(spark, os.path.join(root, "commits", "3"))
    session.touch(spark, os.path.join(root, "commits", "10"))
    assert sorted(session.list_names(spark, os.path.join(root, "commits"))) == ["10", "3"]
    assert session.list_names(spark, os.path.join(root, "missing")) == []
    session.delete_own(spark, root)
    assert not session.path_exists(spark, root)


def test_declared_schemas_match_the_tables(spark, data_root):
    from marquee.sources.tables import LISTINGS_SCHEMA, VOTE_SNAPSHOTS_SCHEMA, read_table

    data_dir = os.path.join(data_root, "sf0.01")
    for name, schema in (("listings", LISTINGS_SCHEMA), ("vote_snapshots", VOTE_SNAPSHOTS_SCHEMA)):
        got = read_table(spark, data_dir, name).schema
        assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in schema.fields]
