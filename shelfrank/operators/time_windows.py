"""Summing a user's events over a span after each of their requests, without pairing the two.

A range join would pair every request of a busy shared account with every one of its events nearby. Here
time is cut into slots as long as the span, so that a span is the rest of one slot plus the beginning of
the next, and both are differences of running totals. The totals are kept on two levels, the seconds of a
slot and the microseconds of a second, so that no window partition can grow with the traffic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scalars import MICROS_PER_SECOND, floor_div
from shelfrank.operators.joins import join_dimension

_POSITION_COLUMNS = ["uid", "fine", "unit", "step"]


def sums_after(
    requests: DataFrame, events: DataFrame, amounts: Sequence[str], span_seconds: int
) -> DataFrame:
    """Sum the `amounts` of the events from each request's time up to, but not including, the span's end.

    Both frames have `uid` and `micros`. Requests must be distinct rows, and are read more than once.
    Those whose sums are all zero may be left out of the result.
    """

    def placed(frame: DataFrame, *places: str) -> DataFrame:
        return (
            frame.selectExpr("*", f"{floor_div('micros', MICROS_PER_SECOND)} AS second")
            .selectExpr(
                "*",
                f"{floor_div('second', span_seconds)} AS slot",
                f"pmod(second, {span_seconds}) AS in_slot",
                f"pmod(micros, {MICROS_PER_SECOND}) AS in_second",
            )
            .selectExpr(
                *frame.columns,
                f"stack({len(places)}, {', '.join(places)}) AS (sign, fine, unit, step)",
            )
        )

    marks = placed(events, "0, false, slot, in_slot", "0, true, second, in_second")
    probes = placed(
        requests,
        f"1, false, slot, {span_seconds}L",
        "-1, false, slot, in_slot",
        "-1, true, second, in_second",
        "1, false, slot + 1, in_slot",
        f"1, true, second + {span_seconds}, in_second",
    ).filter("step > 0")

    earlier = "OVER (PARTITION BY uid, fine, unit ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    totals = (
        marks.unionByName(probes, allowMissingColumns=True)
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.expr("max(sign != 0) AS probed"),
            *(F.sum(amount).alias(amount) for amount in amounts),
        )
        .selectExpr(
            *_POSITION_COLUMNS,
            "probed",
            *(f"sum({amount}) {earlier} AS {amount}" for amount in amounts),
        )
        .filter(f"probed AND {amounts[0]} IS NOT NULL")
        .drop("probed")
    )
    signed = (F.expr(f"sum(sign * {amount}) AS {amount}") for amount in amounts)
    return (
        join_dimension(probes, totals, _POSITION_COLUMNS)
        .groupBy(*requests.columns)
        .agg(*signed)
    )
