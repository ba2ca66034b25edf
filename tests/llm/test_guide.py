"""Tests that the corpus guide stays in sync with the code."""

import re
from pathlib import Path

from cloudspend.llm.__main__ import main
from tests.llm.corpora import collect_by_id, read_texts


def test_guide_example_runs(spark, sample_dir, capsys, monkeypatch):
    monkeypatch.setattr("cloudspend.session.build_session", lambda: spark)
    guide = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text("utf-8")
    [example] = re.findall(r"```python\n(.*?)```", guide, re.DOTALL)
    exec(example, {"DATA_DIR": str(Path(sample_dir).with_name("sf0.001"))})
    assert "removed" in capsys.readouterr().out


def test_query_runs_from_cli(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "findings")
    main(["secret_findings", sample_dir, output_dir])
    assert (
        collect_by_id(spark.read.parquet(output_dir)).keys()
        == read_texts(sample_dir).keys()
    )
