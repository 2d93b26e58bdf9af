"""Tests for the command-line interface."""

from cinefold.cli import build_parser, main
from cinefold.job import discover_jobs
from tests.tables import write_tables


def parse(command_line: str) -> dict:
    return vars(build_parser().parse_args(command_line.split()))


def test_every_job_has_a_subcommand():
    for name, job in discover_jobs().items():
        assert parse(f"{name} data") == {
            "command": job,
            "data_dir": "data",
            "save_result": None,
            "conf": [],
        }


def test_save_result_writes_parquet(spark, small_dir, tmp_path):
    main(
        [
            "changed_rows",
            small_dir,
            "--since",
            "2024-05-31T23:59:59",
            "--save-result",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_sync_resume_reload_and_compact(spark, small_dir, tmp_path, capsys):
    index_dir = str(tmp_path / "index")
    state_dir = str(tmp_path / "state")
    main(["sync", small_dir, index_dir, state_dir])
    assert "|movies|4|" in capsys.readouterr().out.replace(" ", "")
    main(["sync", small_dir, index_dir, state_dir])
    assert "movies" not in capsys.readouterr().out

    main(["sync", small_dir, index_dir, str(tmp_path / "lost-state")])
    assert "|movies|4|" in capsys.readouterr().out.replace(" ", "")
    main(["compact", index_dir])
    assert len(capsys.readouterr().out.splitlines()) == 6


def test_dump_and_load(spark, small_dir, tmp_path, capsys):
    main(["dump", small_dir, str(tmp_path / "dump")])
    main(["load", str(tmp_path / "dump"), str(tmp_path / "tables")])
    assert "|person_film_work|10|0|" in capsys.readouterr().out.replace(" ", "")


def test_captured_edits_can_be_applied_in_place(spark, small_dir, tmp_path, capsys):
    target_dir = write_tables(tmp_path)
    main(["capture", target_dir, small_dir, "2024-07-02T00:00:00", target_dir])
    main(["apply_all_edits", target_dir, "--output-dir", target_dir])
    assert "|film_work|4|" in capsys.readouterr().out.replace(" ", "")


def test_load_requests(spark, tmp_path, capsys):
    # Synthetic access log line.
    line = '192.0.2.1 - 7 [01/Jul/2024:03:00:00 +0300] "GET /?page=2 HTTP/1.1" 200 5 "-" "-" "-"'
    (tmp_path / "access.log.1").write_text(line)
    main(["load_requests", f"{tmp_path}/access.log*", str(tmp_path / "tables")])
    assert "|7|GET|/|2|2024-07-0100:00:00|" in capsys.readouterr().out.replace(" ", "")
