"""Parametrize tests with the query and datasets that produce their ``result``."""

import pytest


def parametrize_query(query, *datasets: str):
    cases = [
        pytest.param(query, name, id=name)
        for name in datasets or ("given", "odd", "empty")
    ]
    return pytest.mark.parametrize(("query", "data"), cases)
