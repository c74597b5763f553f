"""Where intermediate data goes."""

from unittest.mock import MagicMock

import pytest

from tremolo.session import checkpoint_root


def session(master: str, default_fs: str) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    spark._jsc.hadoopConfiguration().get.return_value = default_fs
    return spark


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session(master, "file:///"))
    assert checkpoint_root(session(master, "hdfs://name:9000/")).startswith("hdfs://name:9000/tmp/tremolo-")


def test_local_mode_may_use_this_machine():
    assert "tremolo-ckpt-" in checkpoint_root(session("local[8]", "file:///"))
