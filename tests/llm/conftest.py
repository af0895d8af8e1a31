from __future__ import annotations

import io

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class SelfContainedPickler(cloudpickle.Pickler):
    def persistent_id(self, value: object) -> None:
        module = str(getattr(value, "__module__", ""))
        assert module.startswith("tallyhouse.llm") or not module.startswith(
            "tallyhouse"
        ), f"a task needs {value!r}"


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail if a task references library code outside `tallyhouse.llm`. Local workers can import it, masking this."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, command: object) -> bytes:
        SelfContainedPickler(io.BytesIO()).dump(command)
        return original_dumps(serializer, command)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
