from unittest import mock

import pytest

from tests.builders import local_path
from topicmill.errors import TopicmillError
from topicmill.sources.scratch import materialize, shared_folder, temporary_results


def _make_session(master, checkpoint_dir=None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_shared_checkpoint_dir():
    assert shared_folder(_make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(TopicmillError, match="spark.checkpoint.dir"):
            shared_folder(_make_session(master))


def test_intermediate_results_are_written_to_shared_folder(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_only_temporary_results_are_removed(spark):
    before = materialize(spark.range(3))
    with temporary_results(spark):
        temporary = materialize(spark.range(4))
        files = temporary.inputFiles()
        assert temporary.count() == 4
    after = materialize(spark.range(5))
    assert files and not any(local_path(path).exists() for path in files)
    assert (before.count(), after.count()) == (3, 5)
