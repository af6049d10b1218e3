from pathlib import Path
from types import SimpleNamespace

import pytest

from afterglow import scratch
from afterglow.session import run_concurrently


def get_data_dir(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with scratch.materialized(spark.range(3), "numbers") as df:
        path = get_data_dir(df)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_workspace_cleans_up_only_its_own_data(spark):
    def write_scratch_data(label):
        return get_data_dir(scratch.materialize(spark.range(3), label))

    existing_dir = write_scratch_data("before")
    with scratch.workspace(spark):
        workspace_dirs = [
            write_scratch_data("within"),
            *run_concurrently(spark, "ab", write_scratch_data).values(),
        ]
    assert (
        existing_dir.exists()
        and write_scratch_data("after").parent == existing_dir.parent
    )
    assert not any(path.exists() for path in workspace_dirs)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
