"""Where jobs write: the named checkpoint folder, else the warehouse folder."""

from __future__ import annotations

from paymart.session import CLUSTER_CONF, DEFAULT_CONF, checkpoint_root, work_path


class _Context:
    def __init__(self, folder):
        self._folder = folder

    def getCheckpointDir(self):
        return self._folder


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    """A stand-in with only the two settings the folder lookup reads."""

    def __init__(self, checkpoint, warehouse):
        self.sparkContext = _Context(checkpoint)
        self.conf = _Conf({"spark.sql.warehouse.dir": warehouse})


def test_jobs_write_below_the_named_checkpoint_folder():
    session = _Session("hdfs://cluster/checkpoints/abc/", "hdfs://cluster/warehouse")
    assert checkpoint_root(session) == "hdfs://cluster/checkpoints/abc"
    assert work_path(session, "clean", "x") == "hdfs://cluster/checkpoints/abc/paymart/clean/x"


def test_without_a_checkpoint_folder_jobs_use_the_warehouse_folder():
    session = _Session(None, "s3a://bucket/warehouse/")
    assert checkpoint_root(session) == "s3a://bucket/warehouse/_paymart_work"


def test_cluster_settings_keep_adaptive_execution_on():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert CLUSTER_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
