"""Tests for model declarations."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import create_df
from tests.worked_example import FIRST_END, at
from vaultwright import load_vault


def test_readme_example_model_loads(spark, vault):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = [
        block
        for block in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "ACCOUNTS" in block
    ]
    namespace = {}
    exec(example, namespace)
    model = namespace["ACCOUNTS"]
    branch_updates = [
        {"op": "U", "at": at(1, hour), "id": 1, "branch": branch}
        for hour, branch in enumerate("aab")
    ]
    report = load_vault(
        vault, create_df(spark, branch_updates, model.feed), model, "core", FIRST_END
    )
    assert list(report.rows.values()) == [3, 2, 1, 2, 2, 2]
