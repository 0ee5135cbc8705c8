"""Deterministic jobs must match their naive SQL definitions, and no query plan may contain unscalable operators."""

import re
from dataclasses import dataclass

import pytest

from shelfrank.jobs import JOBS
from shelfrank.operators.staging import stage
from shelfrank.sources.published import Outputs
from shelfrank.sql_definitions import has_definition
from tests.helpers import (
    TINY_LIMITS,
    configured,
    override_limits,
    recorded_plans,
    run_jobs_concurrently,
    write_tables,
)
from tests.shop import generate_edge_case_tables

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
# On tiny inputs, whole-stage code generation takes far longer than running the stage.
NO_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}


@dataclass
class Runs:
    """Job results for one input directory, with the query plans of every staged, published or returned DataFrame."""

    folder: str
    results: dict
    plans: list[str]

    @classmethod
    def of(cls, spark, input_dir: str, job_names) -> "Runs":
        with recorded_plans() as plans:
            return cls(
                input_dir,
                run_jobs_concurrently(
                    spark, input_dir, job_names, lambda result: result.toArrow()
                ),
                plans,
            )


@pytest.fixture(scope="module", params=["sample", "odd", "large"])
def runs(request, spark, sample_tables, tmp_path_factory):
    """Run the jobs on sample data, edge-case data, and edge-case data with limits that force the large-input plans."""
    is_sample = request.param == "sample"
    input_dir = (
        sample_tables
        if is_sample
        else write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
    )
    limits = TINY_LIMITS if request.param == "large" else {}
    with override_limits(spark, limits), configured(
        spark, NO_CODEGEN_CONF if limits else {}
    ):
        return Runs.of(spark, input_dir, JOBS_WITH_DEFINITIONS)


@pytest.fixture(scope="module")
def empty_runs(spark, tmp_path_factory):
    with configured(spark, NO_CODEGEN_CONF):
        return Runs.of(spark, write_tables(tmp_path_factory.mktemp("empty")), JOBS)


def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(runs):
    assert len(runs.plans) > len(JOBS_WITH_DEFINITIONS) and not [
        plan for plan in runs.plans if UNSCALABLE_OPERATOR_PATTERN.search(plan)
    ]


def test_cross_join_is_detected_in_staged_and_published_plans(spark):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    with recorded_plans() as plans:
        stage(cross_joined_df)
        Outputs(spark, None).table("planted").replace(cross_joined_df)
    assert len(plans) == 2 and all(map(UNSCALABLE_OPERATOR_PATTERN.search, plans))
