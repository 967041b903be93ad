import pytest

from tests.helpers import capture_plans


@pytest.fixture
def only_spark_sql(monkeypatch):
    """Fail if any written or checkpointed DataFrame runs Python on executors."""

    def assert_no_python_udfs(plan: str) -> None:
        assert not [
            node for node in ("EvalPython", "InArrow", "InPandas") if node in plan
        ]

    capture_plans(monkeypatch, assert_no_python_udfs)
