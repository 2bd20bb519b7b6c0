"""Autouse serialization check for every test in this package."""

import re
from unittest import mock

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def self_contained_kernels():
    """Fail if a pickled kernel references starloom modules outside `llm`, which executors may not have installed."""
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_validate(serializer, value):
        pickled = original_dumps(serializer, value)
        assert not re.findall(rb"starloom\.(?!llm)\w+", pickled)
        return pickled

    with mock.patch.object(CloudPickleSerializer, "dumps", dump_and_validate):
        yield
