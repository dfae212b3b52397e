"""Log repair scales by adding tasks, keeping task size bounded as the log grows."""

from ebbtide.plans.preparation import repair_log
from ebbtide.queries.cleaning import RECOVERED_USER_IDS_SQL
from ebbtide.sources.tables import read_log
from tests.support import assert_same_rows, run_sql, settings, capture_write_plans


def test_deduplicates_with_bounded_task_size(spark, awkward_dir, tmp_path, monkeypatch):
    log = read_log(spark, awkward_dir)
    plans = capture_write_plans(monkeypatch)
    identified_df = log.where("user_id != ''")
    with settings(spark, {"spark.ebbtide.taskRows": str(identified_df.count() // 20)}):
        run = repair_log(log, str(tmp_path))

    post_scan_plan = plans["log"].split("FileScan")[0]
    assert post_scan_plan.count("Exchange") == 1
    assert "Aggregate" not in post_scan_plan.split("Exchange")[1]
    assert len(run.read("log").inputFiles()) >= 20
    assert_same_rows(
        run.read("log").where("NOT recovered").drop("recovered"),
        identified_df.distinct(),
    )
    columns, expected = run_sql(awkward_dir, RECOVERED_USER_IDS_SQL)
    assert_same_rows(run.read("matches").select(columns), expected)
