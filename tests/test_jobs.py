"""The landed-page jobs: file landing, silver, gold and validation, against DuckDB."""

import pytest
from brewlake.sources.layers import EmptyResultError


def test_command_line_run(spark, sf0001, tmp_path, capsys):
    from brewlake.__main__ import main
    assert main(["--pages", f"{sf0001}/landed_pages.parquet", "--root", str(tmp_path / "layers")]) == 0
    assert "'validation_passed': True" in capsys.readouterr().out
