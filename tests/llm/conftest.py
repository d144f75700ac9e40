import pytest
from pyspark.sql import SparkSession


@pytest.fixture(params=["spark", "sliced"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default session and the one that forces large-table plans."""
    return request.getfixturevalue(request.param)
