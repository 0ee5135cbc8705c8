"""Tests for the main pipeline and CLI: restarts, reports and configuration."""

import json
from pathlib import Path

import pytest

from shelfrank import Inputs, cli
from shelfrank.config import load_config
from shelfrank.jobs import JOBS
from tests.helpers import write_tables
from tests.shop import generate_edge_case_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **generate_edge_case_tables())


def read_latest_report(output_dir) -> dict:
    return json.loads(max(output_dir.glob("run_report/*/report.json")).read_text())


def test_example_config_reads_password_from_environment(monkeypatch):
    config_path = Path(__file__).parents[1] / "config.example.toml"
    monkeypatch.delenv("CATALOGUE_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="CATALOGUE_PASSWORD"):
        load_config(config_path)
    # Dummy password for testing.
    monkeypatch.setenv("CATALOGUE_PASSWORD", "letmein")
    assert (
        Inputs(tables=load_config(config_path).tables)
        .tables["goods_info"]
        .options["password"]
        == "letmein"
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        assert "--input" in capsys.readouterr().out
