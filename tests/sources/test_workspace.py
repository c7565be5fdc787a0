from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.sources.workspace import new_scratch_path, get_checkpoint_dir


def make_stub_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert new_scratch_path(session, "job") != new_scratch_path(session, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
