from unittest.mock import Mock

import pytest

from wearline.errors import WearlineError
from wearline.session import get_shared_dir


def _make_session(master, checkpoint_dir=None):
    session = Mock()
    settings = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "file:/tables/",
    }
    session.conf.get.side_effect = settings.get
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_uses_configured_checkpoint_dir():
    session = _make_session("yarn", "hdfs:///shared/")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_shared_dir_falls_back_to_warehouse_dir_only_in_local_mode():
    assert get_shared_dir(_make_session("local[2]")) == "file:/tables/wearline-work"
    with pytest.raises(WearlineError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_session("yarn"))
