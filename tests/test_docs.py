"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

ROOT = Path(__file__).parents[1]


def test_readme_example_runs(spark, sample_dir, capsys, monkeypatch):
    monkeypatch.setattr("cloudspend.session.build_session", lambda: spark)
    readme = (ROOT / "README.md").read_text("utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"DATA_DIR": sample_dir})
    assert "total_cost_usd" in capsys.readouterr().out
