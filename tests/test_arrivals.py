import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import day, create_df, records
from wickmill.operators.arrivals import (
    WatermarkPolicy,
    with_arrival_status,
    with_release_status,
)

ARRIVALS_SCHEMA = "row_id long, symbol string, bar_date date, reason string"
BUFFER_SCHEMA = "symbol string, date date, released boolean"


def process_batch(
    spark, buffer: list, batch: list, policy: WatermarkPolicy
) -> tuple[list, list, list]:
    """Return the batch's arrival statuses, the bars due for release and the updated buffer."""
    buffer_df = create_df(spark, BUFFER_SCHEMA, buffer)
    arrivals_df = create_df(
        spark,
        ARRIVALS_SCHEMA,
        [(n, symbol, day(bar_day)) for n, symbol, bar_day in batch],
    )
    status_df = with_arrival_status(arrivals_df, buffer_df, policy)
    accepted_df = status_df.where("status = 'accepted'").select(
        "symbol", "bar_date", lit(False)
    )
    bars = sorted(with_release_status(buffer_df.union(accepted_df), policy).collect())
    statuses = [status for _, status in records(status_df, "row_id", "status")]
    return statuses, [b[:2] for b in bars if b.is_due], [b[:3] for b in bars if b.stays]


@pytest.mark.parametrize("delay", [0, 4])
def test_arrival_and_release_status_match_reference_implementation(spark, delay):
    rng = np.random.default_rng(delay)
    rows = [
        (n, f"S{rng.integers(12)}", n // 25 + int(rng.integers(8))) for n in range(600)
    ]
    accepted_by_symbol, released, buffer = {}, [], []
    for start, end in ((0, 7), (7, 300), (300, 600)):
        statuses, due, buffer = process_batch(
            spark, buffer, rows[start:end], WatermarkPolicy(delay)
        )
        for (_, symbol, bar_day), status in zip(rows[start:end], statuses, strict=True):
            accepted_days = accepted_by_symbol.setdefault(symbol, set())
            is_late = bar_day < max(accepted_days, default=0) - delay
            assert status == (
                "late"
                if is_late
                else "repeat" if bar_day in accepted_days else "accepted"
            )
            accepted_days.update([] if is_late else [bar_day])
        released += due
        assert sorted(released) == sorted(
            (symbol, day(bar_day))
            for symbol, accepted_days in accepted_by_symbol.items()
            for bar_day in accepted_days
            if accepted_days.issuperset(range(max(accepted_days) - delay, bar_day))
        )
        assert len(buffer) <= 12 * (delay + 1)


def test_idle_timeout_releases_buffered_bars_and_marks_backfills_late(spark):
    policy = WatermarkPolicy(delay_days=5, idle_days=10)
    _, due, buffer = process_batch(
        spark, [], [(0, "QUIET", 1), (1, "QUIET", 3), (2, "A", 13)], policy
    )
    assert due == []
    _, due, buffer = process_batch(spark, buffer, [(3, "A", 14)], policy)
    assert due == [("QUIET", day(1)), ("QUIET", day(3))]
    statuses, _, _ = process_batch(
        spark, buffer, [(n + 2, "QUIET", n) for n in (2, 3, 4)], policy
    )
    assert statuses == ["late", "repeat", "accepted"]
