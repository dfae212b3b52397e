from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from ebbtide.sources.ledger import Ledger
from ebbtide.sources.storage import Output, get_shared_folder, new_work_folder
from tests.support import collect_rows


def make_stub_session(master, conf):
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = new_work_folder(spark, "a")
    second = new_work_folder(spark, "a")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_only_completed_runs_replace_output(spark, tmp_path):
    output = Output(spark, str(tmp_path / "output"))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.new_run() as run:
        run.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), output.new_run() as run:
        run.write("numbers", spark.range(1, 2))
        raise InterruptedError
    assert collect_rows(output.current().read("numbers")) == [(0,)]
    with output.new_run() as run:
        run.write("numbers", spark.range(2, 3))
    assert [collect_rows(run.read("numbers")) for run in output.complete_runs()] == [
        [(2,)],
        [(0,)],
    ]


def test_ledger_compacts_segments_without_losing_rows(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    for run_index in range(8):
        ledger = Ledger.after(output.latest(), "ids", ["id"])
        with output.new_run() as run:
            ledger.add(run, spark.range(10 * run_index, 10 * run_index + 10))
    ledger = Ledger.after(output.current(), "ids", ["id"])
    assert len(ledger.segments) <= 3
    assert sorted(row.id for row in ledger.read(like=spark.range(0)).collect()) == list(
        range(80)
    )
