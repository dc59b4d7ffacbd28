import pytest

from tests.building import read_rows
from trailmill import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)


def test_prints_result(awkward_tables, capsys):
    cli.main(["users_by_mode", awkward_tables, "--mode", "САМОЛЁТ"])
    assert "|c      |" in capsys.readouterr().out


def test_saves_result(awkward_tables, output):
    cli.main(
        [
            "top_users_by_activities",
            awkward_tables,
            "--count",
            "1",
            "--save",
            f"{output}/top.parquet",
        ]
    )
    assert read_rows(output, "top") == [
        {"user_rank": 1, "user_id": "d", "n_activities": 6}
    ]


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
