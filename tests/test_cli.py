import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from backshop import cli
from backshop.registry import find_jobs
from tests.support import collect_rows


def test_every_job_has_a_subcommand_with_its_own_defaults():
    parser = cli.build_parser()
    for name, job in find_jobs().items():
        assert parser.parse_args([name, "in"]).job is job
    assert parser.parse_args(
        ["token_status", "in", "--as-of", "2025-01-02"]
    ).as_of == datetime(2025, 1, 2, tzinfo=UTC)
    assert parser.parse_args(["gateway_decisions", "in", "--burst", "3"]).burst == 3


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"| `{name}` |" not in readme] == []


def test_loads_alert_rules_from_file(spark, awkward_dir, tmp_path, monkeypatch):
    rule = {
        "name": "Busy",
        "signal": "process_cpu_usage",
        "comparison": ">",
        "threshold": 0.5,
    }
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([rule | {"hold_seconds": 30, "severity": "info"}]))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "evaluate_alerts",
            awkward_dir,
            "--rules",
            str(rules_path),
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert set(
        collect_rows(spark.read.parquet(str(tmp_path / "result")), "alert", "severity")
    ) == {("Busy", "info")}

    rules_path.write_text(json.dumps([rule]))
    with pytest.raises(SystemExit):
        cli.main(["evaluate_alerts", awkward_dir, "--rules", str(rules_path)])
