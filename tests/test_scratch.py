"""Tests for checkpointing intermediate results and estimating their size."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from firmlink.plans.runs import side_jobs
from firmlink.scratch import (
    get_checkpoint_folder,
    materialize,
    measure,
    create_small_df,
    store,
    working_copies,
)


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session(None))


@pytest.mark.parametrize("keep", [materialize, store])
def test_size_estimate_accounts_for_long_values(spark, keep):
    df = create_small_df(spark, [(1, "x" * 5000), (2, None)], "id bigint, text string")
    measured = measure(df.selectExpr("id", "struct(text) AS nested"), keep)
    assert measured.rows == measured.frame.count() == 2
    assert 5000 < measured.size_bytes < 5200
    assert measure(df.filter("id > 2"), keep).rows == 0


def test_context_cleans_up_only_its_own_checkpoints_on_failure(spark):
    existing_df = store(spark.range(3))
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    with pytest.raises(ConnectionError), working_copies(spark):
        with side_jobs(spark) as submit:
            submit(store, existing_df)
            materialize(existing_df)
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
        raise ConnectionError
    assert set(checkpoint_dir.iterdir()) <= existing_paths and existing_df.count() == 3
