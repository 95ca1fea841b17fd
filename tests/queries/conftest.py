"""Parametrize query tests over the configured wiki datasets."""

import pytest

from tests.queries import wikis


def pytest_generate_tests(metafunc):
    if "wiki" in metafunc.fixturenames:
        names = metafunc.config.getoption("wikis").split(",")
        metafunc.parametrize("wiki", names, indirect=True, scope="session")
