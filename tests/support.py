"""Result assertions and other shared test helpers."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from ebbtide.sources.storage import Run


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and small floating-point differences."""
    actual, expected = (
        sorted(collect_rows(rows) if hasattr(rows, "collect") else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def weighted_f1(pairs: list[tuple[int, int]]) -> float:
    """Compute the support-weighted F1 of both classes from (label, prediction) pairs."""
    total = 0.0
    for class_label in (0, 1):
        n_actual = sum(label == class_label for label, _ in pairs)
        n_predicted = sum(prediction == class_label for _, prediction in pairs)
        if n_actual:
            total += (
                n_actual
                * 2
                * pairs.count((class_label, class_label))
                / (n_actual + n_predicted)
            )
    return total / len(pairs)


def majority_f1(labels: list[int]) -> float:
    """Compute the weighted F1 of a baseline that always predicts the majority class."""
    majority_label = int(2 * sum(labels) > len(labels))
    return weighted_f1([(label, majority_label) for label in labels])


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch) -> dict[str, str]:
    """Patch ``Run.write`` to record each physical plan in the returned dict, keyed by table name."""
    plans, original_write = {}, Run.write

    def capture_plan(run, name, df, *args):
        with settings(df.sparkSession, {"spark.sql.debug.maxToStringFields": "100"}):
            plans[name] = physical_plan(df)
        return original_write(run, name, df, *args)

    monkeypatch.setattr(Run, "write", capture_plan)
    return plans


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
