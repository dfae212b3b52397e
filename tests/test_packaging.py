import subprocess
import sys

from pyspark import cloudpickle

from ebbtide.functions.clock import midnight_ms


def test_pickled_functions_run_on_workers_without_package_installed():
    worker_script = (
        "import datetime, pickle, sys; sys.modules['ebbtide'] = None; "
        "print(pickle.load(sys.stdin.buffer)(datetime.date(1970, 1, 2)))"
    )
    payload = cloudpickle.dumps(midnight_ms)
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", worker_script], input=payload
            )
        )
        == 86_400_000
    )
