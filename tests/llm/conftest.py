import pytest


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path / "scratch")
