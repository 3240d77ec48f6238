import pytest

from bankpulse.session import ship_package

WORDS = (
    "river stone garden winter light paper window morning bridge village letter music harbour table silver road "
    "forest engine market summer coffee yellow mountain doctor kitchen island orange station planet pencil"
).split()


@pytest.fixture(autouse=True)
def shipped(spark):
    """Python tasks find the package wherever the tests are started."""
    ship_package(spark)


@pytest.fixture
def words():
    return WORDS
