"""Helpers for building input tables and comparing results."""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playledger import crosscheck, schemas
from playledger.schemas import Layout
from playledger.settings import PREFIX

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(layout: Layout, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in layout.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, layout: Layout, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(layout, rows))


def append_input_file(
    data_dir: Path | str, layout: Layout, rows: Iterable[Sequence]
) -> str:
    """Append rows to an input table as a new Parquet file and return the data directory."""
    table_dir = Path(data_dir, f"{layout.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(layout, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )
    return str(data_dir)


def query_duckdb(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a data directory and return the result."""
    with duckdb.connect() as connection:
        for layout in schemas.INPUTS:
            path = Path(data_dir, f"{layout.name}.parquet")
            table = (
                pq.read_table(path) if path.exists() else create_arrow_table(layout, [])
            )
            connection.register("arrow_rows", table)
            connection.execute(
                f"CREATE TABLE {layout.name} AS SELECT * FROM arrow_rows"
            )
            connection.unregister("arrow_rows")
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows, excluding floats from the sort key because their last digits may differ."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([cell for cell in row if type(cell) is not float]),
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2e-7, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


def assert_matches_sql(result: DataFrame, job: str, data_dir: Path | str) -> None:
    """Assert that the result has the same columns, types and rows as the output of the job's reference SQL."""
    actual = result.toArrow()
    expected = query_duckdb(data_dir, crosscheck.build_reference_sql(job))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Recursively list all Parquet part files on disk under a directory."""
    return set(Path(directory).rglob("part-*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash-partitioned shuffle in the physical plan."""
    return [
        re.findall(r"(\w+)#", shuffle)
        for shuffle in re.findall(r"hashpartitioning\(.*", get_physical_plan(df))
    ]


class Stopped(Exception):
    """Raised to simulate a job crashing mid-run."""


def fail_after(
    monkeypatch,
    target_class: type,
    method_name: str,
    should_fail: Callable[..., bool],
    times: int = 1,
) -> list:
    """Patch a method to raise :class:`Stopped` after it completes.

    Only the first ``times`` calls whose positional arguments satisfy ``should_fail`` raise.
    Returns a list that records the positional arguments of each failed call.
    """
    original = getattr(target_class, method_name)
    failures = []

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if len(failures) < times and should_fail(*args):
            failures.append(args)
            raise Stopped
        return result

    monkeypatch.setattr(target_class, method_name, failing_wrapper)
    return failures


@contextmanager
def configured(
    spark: SparkSession, spark_settings: dict | None = None, **own_settings
) -> Iterator[None]:
    """Temporarily override Spark and library settings, restoring the previous values on exit."""
    overrides = {
        **(spark_settings or {}),
        **{PREFIX + name: value for name, value in own_settings.items()},
    }
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
