"""Shared test helpers for writing input tables and comparing results."""

import io
import json
import random
import tracemalloc
import uuid
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.jobs import JOBS
from shelfrank.session import Limit
from shelfrank.sources import published
from shelfrank.sources.tables import SCHEMAS
from shelfrank.sql_definitions import resolve_relations

# Low enough that a few rows trigger the large-data plans.
TINY_LIMITS = {
    Limit.BROADCAST_BYTES: 0,
    Limit.TASK_ROWS: 8,
    Limit.BLOCK_CELLS: 64,
    Limit.TILE_ROWS: 8,
    Limit.LOOKUP_KEYS: 0,
}


@contextmanager
def configured(spark, settings: dict):
    """Override Spark settings for the duration of the block."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def override_limits(spark, overrides: dict):
    """Override size limits for the duration of the block."""
    return configured(
        spark, {limit.value[0]: value for limit, value in overrides.items()}
    )


@contextmanager
def numpy_within(megabytes: float):
    """Assert that the block's peak memory for new NumPy arrays and Python objects is at most `megabytes`."""
    tracemalloc.start()
    try:
        yield
        peak_mb = tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
    assert peak_mb <= megabytes, f"{peak_mb:.0f} MB at the peak"


@contextmanager
def stopping_before_publishing(table: str):
    """Inject a failure after `table` is written but before it is published, and assert that the block raises."""
    create_file = published.create_file

    def create_file_or_fail(spark, path, *content):
        if f"/{table}/" in path:
            raise RuntimeError("stopped by the test")
        create_file(spark, path, *content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(published, "create_file", create_file_or_fail)
        yield


def _arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def add_input_file(input_dir, table: str, rows: list[tuple]) -> None:
    """Append the rows to an input table as one Parquet file. Missing trailing values are null."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(rows, SCHEMAS[table]),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(input_dir, **tables: list[tuple]) -> str:
    """Write all input tables and return their directory. Unspecified tables are empty."""
    for table in SCHEMAS:
        add_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def make_click(key, uid, gid, event_time=None) -> tuple:
    """Build a click row for the key-value dump."""
    return f"click:{key}", json.dumps({"userkey": uid, "gid": gid}), event_time


def mutate_json_texts(texts: list[str], count: int, rng: random.Random) -> list[str]:
    """Return randomly corrupted copies of JSON texts, with characters or tokens deleted, inserted or replaced."""
    tokens = [
        *'{}[]",:\\ \t-.0e7',
        "",
        "",
        "",
        '"gid"',
        '"gid":5,',
        ',"userkey":"v"',
        "null",
    ]
    mutation_points = [
        (text, rng.randint(0, len(text))) for text in rng.choices(texts, k=count)
    ]
    return [
        text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 1, 1, 3, 999]) :]
        for text, pos in mutation_points
    ]


def parse_strict_json(text: str, **hooks):
    """Parse the text, returning None if it is not well-formed JSON."""
    try:
        return json.loads(text, parse_constant=int, **hooks)
    except ValueError:
        return None


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def recorded_plans():
    """Capture the physical plans of all DataFrames that are staged, written or fetched as Arrow in the block."""
    plans = []

    def wrap_method(method, get_df):
        def record_plan(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return method(self, *args, **kwargs)

        return record_plan

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "toArrow"):
            patch.setattr(
                ClassicFrame,
                name,
                wrap_method(getattr(ClassicFrame, name), lambda df: df),
            )
        for name in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter,
                name,
                wrap_method(getattr(DataFrameWriter, name), lambda writer: writer._df),
            )
        yield plans


@contextmanager
def measured_work(spark):
    """Yield a Counter that is filled on exit with the input, shuffle and output metrics of the block's Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=attempt.inputRecords(), rows_written=attempt.outputRecords()
        )
        metrics.update(
            rows_shuffled=attempt.shuffleWriteRecords(),
            bytes_shuffled=attempt.shuffleWriteBytes(),
        )


def run_jobs_concurrently(
    spark, input_dir: str, job_names, fetch, settings: dict | None = None
) -> dict[str, Future]:
    """Run the named jobs and `fetch` their results. Jobs are mostly idle on small tables, so they run concurrently."""

    def run_job(name: str):
        return fetch(JOBS[name](spark, input_dir, **(settings or {}).get(name, {})))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def collect_sorted(df: DataFrame, decimals: int = 6) -> list[tuple]:
    """Collect the rows as sorted tuples, with floats rounded."""
    rows = [
        tuple(round(v, decimals) if isinstance(v, float) else v for v in row)
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class ExpectedResults:
    """Results of the reference SQL definitions for one input directory, computed lazily and cached."""

    def __init__(self, input_dir: str):
        self.db = duckdb.connect(config={"temp_directory": ""})
        self._done = set()
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            self.db.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        for relation, query in resolve_relations(name).items():
            if relation not in self._done:
                self.db.execute(f"CREATE TABLE {relation} AS {query}")
                self._done.add(relation)
        return pa.table(self.db.table(name))


get_expected_results = cache(ExpectedResults)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_df_equal(df: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = df.toArrow() if isinstance(df, DataFrame) else df
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_nested(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_numpy(), expected_col.to_numpy(), err_msg=name
            )
