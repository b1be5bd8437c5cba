import pytest

from tests.llm.support import SHARDED_CONF
from wearline.session import session_settings


@pytest.fixture
def sharded(spark):
    with session_settings(spark, SHARDED_CONF):
        yield
