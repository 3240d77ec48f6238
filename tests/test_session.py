"""Choice of the checkpoint folder: configured, already registered, local fallback, cluster error."""

import os

import pytest

from bankpulse.session import shared_work_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf=None, registered=None):
        self.master = master
        self._conf = _Conf(conf or {})
        self.registered = registered
        self.set_calls = []

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, folder):
        # Spark registers a fresh sub-folder of the given one.
        self.set_calls.append(folder)
        self.registered = os.path.join(folder, "sub")


class _Session:
    def __init__(self, context, conf=None):
        self.sparkContext = context
        self.conf = _Conf(conf or {})


def test_configured_folder_is_used_and_registered():
    sc = _Context("spark://cluster:7077", conf={"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert shared_work_dir(_Session(sc)) == "hdfs:///shared/ckpt"
    assert sc.set_calls == ["hdfs:///shared/ckpt"]
    assert shared_work_dir(_Session(sc)) == "hdfs:///shared/ckpt"
    assert sc.set_calls == ["hdfs:///shared/ckpt"]


def test_session_setting_wins_over_context_setting():
    sc = _Context("yarn", conf={"spark.checkpoint.dir": "hdfs:///a"})
    assert shared_work_dir(_Session(sc, conf={"spark.checkpoint.dir": "hdfs:///b"})) == "hdfs:///b"


def test_registered_folder_is_reused_without_a_setting():
    sc = _Context("yarn", registered="hdfs:///already/there")
    assert shared_work_dir(_Session(sc)) == "hdfs:///already/there"
    assert sc.set_calls == []


def test_local_master_without_setting_gets_one_fresh_folder():
    sc = _Context("local[2]")
    first = shared_work_dir(_Session(sc))
    assert len(sc.set_calls) == 1 and os.path.isdir(sc.set_calls[0])
    assert first == sc.registered
    assert shared_work_dir(_Session(sc)) == first
    assert len(sc.set_calls) == 1


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="shared folder"):
        shared_work_dir(_Session(_Context("spark://cluster:7077")))
