import pytest

from ebbtide import cli
from ebbtide.queries.trends import PLAYS_BY_HOUR_SQL
from ebbtide.sources.storage import Output
from ebbtide.sources.tables import table_path
from tests.support import assert_same_rows, fetch_sql_rows


def test_list_prints_query_names_and_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "nothing", "anywhere"])
    assert "no query 'nothing'" in capsys.readouterr().err


def test_query_writes_result_to_output_directory(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "hours")
    cli.main(["query", "plays_by_hour", small_dir, "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), fetch_sql_rows(small_dir, PLAYS_BY_HOUR_SQL)
    )


def test_job_parses_typed_options(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "sample",
            table_path(small_dir, "activity_log"),
            str(tmp_path),
            "--fraction",
            "1",
        ]
    )
    [(n_clean,)] = fetch_sql_rows(
        small_dir, "SELECT count(*) FROM activity_log WHERE user_id <> ''"
    )
    assert Output(spark, str(tmp_path)).current().read("log").count() == n_clean
    assert "user_id" in capsys.readouterr().out


def test_accounts_writes_full_history_of_requested_users(
    spark, awkward_dir, as_if_large, tmp_path
):
    log_path = table_path(awkward_dir, "activity_log")
    output_dir = str(tmp_path / "histories")
    event_counts_sql = (
        "SELECT user_id, count(*) FROM activity_log WHERE user_id <> '' GROUP BY 1"
    )
    user_id, n_rows = max(
        fetch_sql_rows(awkward_dir, event_counts_sql), key=lambda row: row[1]
    )
    cli.main(
        ["accounts", log_path, f"{user_id},{user_id},unknown", "--output", output_dir]
    )
    expected = [(user_id, position) for position in range(1, n_rows + 1)]
    assert_same_rows(
        spark.read.parquet(output_dir).select("user_id", "position"), expected
    )


def test_assess_validates_and_reports_requested_metrics(
    spark, small_dir, tmp_path, capsys
):
    command = [
        "assess",
        table_path(small_dir, "activity_log"),
        str(tmp_path),
        "--metrics",
    ]
    with pytest.raises(ValueError, match="unknown metrics"):
        cli.main([*command, "luck"])
    cli.main([*command, "auc,log_loss", "--classifier", "naive_bayes"])
    stdout = capsys.readouterr().out
    assert "log_loss" in stdout and "weighted_f1" not in stdout


def test_timeline_prints_first_events(spark, small_dir, capsys):
    cli.main(["timeline", table_path(small_dir, "activity_log"), "9", "--first", "3"])
    rows = [
        line.split("|")[1:3]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert [[cell.strip() for cell in row] for row in rows[1:]] == [
        ["9", n] for n in "123"
    ]
