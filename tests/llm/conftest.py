import pytest


@pytest.fixture(autouse=True)
def session(spark):
    """Ensure there is an active Spark session for the helpers that build DataFrames."""
