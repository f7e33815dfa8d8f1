"""Tests that streaming jobs produce the same tables regardless of arrival order, crashes and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from claimwing.records.corrections import CurrentFlights, RouteCounts
from claimwing.sources.files import Files
from claimwing.streaming import flights, scores
from claimwing.streaming.feeds import (
    run_available_now,
    for_each_batch,
    read_table_stream,
    replay_table,
)
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    column,
    make_flight,
    make_input_df,
    score,
    update,
    write_input_tables,
)


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Return a runner that, for each batch, crashes and restarts the job just before and then just after a commit."""
    source_dir = tmp_path / "feed"
    commit = Files.create_text
    source_dir.mkdir()

    def fail_before_commit(*_):
        raise OSError("lost before the commit")

    def fail_after_commit(*args):
        commit(*args)
        raise OSError("lost after the commit")

    def run(table_name, batches, build_job):
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(table_name, rows), source_dir / f"{batch_id}.parquet"
            )
            for failing_commit in (fail_before_commit, fail_after_commit):
                job = build_job(
                    read_table_stream(spark, str(source_dir), table_name, 1)
                )
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost"
                ):
                    patch.setattr(Files, "create_text", failing_commit)
                    run_available_now(job)
            run_available_now(
                build_job(read_table_stream(spark, str(source_dir), table_name, 1))
            )

    return run


def test_replay_delivers_each_row_exactly_once_across_batches(workspace, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data", flights=[make_flight(i) for i in range(10)]
    )
    batches = []
    stream_df = replay_table(workspace, data_dir, "flights")
    run_available_now(
        for_each_batch(
            workspace,
            "ids",
            stream_df,
            lambda batch_df: batches.append(batch_df.collect()),
        )
    )
    assert len(batches) == 3 and sorted(
        row.record_id for batch in batches for row in batch
    ) == list(range(10))


def test_replay_batch_count_scales_with_input_bytes(workspace, tmp_path):
    (table_dir := tmp_path / "flights.parquet").mkdir()
    for record_id in range(6):
        pq.write_table(
            make_arrow_table("flights", [make_flight(record_id)]),
            path := table_dir / f"{record_id}.parquet",
        )
    stream_df = replay_table(
        workspace, str(tmp_path), "flights", batch_bytes=path.stat().st_size
    )
    batch_sizes = []
    run_available_now(
        for_each_batch(
            workspace,
            "sizes",
            stream_df,
            lambda batch_df: batch_sizes.append(batch_df.count()),
        )
    )
    assert batch_sizes == [1] * 6


def test_file_with_old_modification_time_is_not_ignored(spark, workspace, tmp_path):
    source_dir, rows = tmp_path / "feed", []
    source_dir.mkdir()
    for record_id, year in enumerate((2024, 2020)):
        pq.write_table(
            make_arrow_table("flights", [make_flight(record_id)]),
            path := source_dir / f"{year}.parquet",
        )
        os.utime(path, (datetime(year, 1, 1).timestamp(),) * 2)
        stream_df = read_table_stream(spark, str(source_dir), "flights", 1)
        run_available_now(
            for_each_batch(
                workspace,
                "ids",
                stream_df,
                lambda batch_df: rows.extend(batch_df.collect()),
            )
        )
    assert [row.record_id for row in rows] == [0, 1]


def test_late_records_update_aggregates_for_their_event_date(
    workspace, run_with_crashes
):
    batches = [
        [make_flight(1), make_flight(2, fl_date="2023-01-01")],
        [make_flight(3, arr_delay=200.0), make_flight(4, cancelled=1.0)],
    ]
    run_with_crashes(
        "flights",
        batches,
        lambda stream_df: flights.keep_daily_airport_delays(workspace, stream_df),
    )
    expected = [
        ("AAA", date(2021, 5, 3), 3, 1, 2, 1, 50.0),
        ("AAA", date(2023, 1, 1), 1, 0, 1, 0, 0.0),
    ]
    assert_same_rows(
        workspace.read_table(flights.DAILY_AIRPORT_DELAYS).collect(), expected
    )


def test_stateful_stream_writes_small_partition_as_single_file(workspace, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data", flights=[make_flight(i, origin=f"A{i}") for i in range(50)]
    )
    run_available_now(
        flights.keep_daily_airport_delays(
            workspace, replay_table(workspace, data_dir, "flights", n_batches=1)
        )
    )
    assert len(workspace.read_table(flights.DAILY_AIRPORT_DELAYS).inputFiles()) == 1


def test_out_of_order_update_is_counted_but_does_not_replace_latest(
    workspace, run_with_crashes
):
    latest_update = update(1, day=9)
    batches = [[latest_update], [update(2, day=3, arr_delay=300.0), latest_update]]
    run_with_crashes(
        "flight_updates",
        batches,
        lambda stream_df: flights.keep_flight_states(workspace, stream_df),
    )
    (state,) = workspace.read_table(flights.FLIGHT_STATES).collect()
    assert (
        state.update_id,
        state.n_filings,
        state.is_claimable,
        state.claim_withdrawn,
    ) == (1, 2, False, True)


def test_each_alert_is_emitted_exactly_once(spark, workspace, run_with_crashes):
    quote_ids = count()
    cheap_quote, expensive_quote, late_quote = (
        {
            "quote_id": next(quote_ids),
            "flight_id": 1,
            "quoted_at": datetime(2024, month, 1),
            "ticket_price_eur": price,
        }
        for month, price in ((5, 10.0), (5, 500.0), (1, 20.0))
    )
    scores_df = make_input_df(spark, "flight_scores", [score(1, p_delay=0.9)])
    batches = [[cheap_quote, cheap_quote, expensive_quote], [cheap_quote, late_quote]]
    run_with_crashes(
        "fare_quotes",
        batches,
        lambda stream_df: scores.write_fare_alerts(workspace, stream_df, scores_df),
    )
    assert column(workspace.read_table(scores.FARE_ALERTS), "quote_id", "quote_id") == [
        0,
        2,
    ]


def test_model_monitor_counts_each_score_exactly_once(workspace, run_with_crashes):
    batches = [
        [score(1, p_delay=0.9), score(2, p_delay=None)],
        [score(3, p_delay=0.1, delay_minutes=180.0)],
    ]
    run_with_crashes(
        "flight_scores",
        batches,
        lambda stream_df: scores.monitor_models(workspace, stream_df),
    )
    expected = [("m", date(2024, 5, 6), 1, 0, 1, 1, 0, 0.5, 0.5)]
    assert_same_rows(
        workspace.read_table(scores.WEEKLY_MODEL_QUALITY).collect(), expected
    )


def test_corrections_upsert_whole_records_by_received_time(
    spark, workspace, run_with_crashes
):
    current_flights = CurrentFlights(workspace)
    current_flights.load(
        make_input_df(
            spark,
            "flights",
            [make_flight(1), make_flight(2), make_flight(3, fl_number=2)],
        )
    )
    newer_updates = [update(50, day=9, arr_delay=None), update(60, day=1, fl_number=7)]
    older_updates = [
        update(51, day=8, arr_delay=99.0),
        update(61, day=1, fl_number=7, arr_delay=5.0),
    ]
    run_with_crashes(
        "flight_updates",
        [newer_updates, older_updates],
        lambda stream_df: flights.apply_corrections(current_flights, stream_df),
    )
    stored_df = current_flights.table.read().select(
        "flight_number", "outcome", "source_id", "delay_minutes"
    )
    assert_same_rows(
        stored_df.collect(),
        [(1, "updated", 50, None), (2, "unchanged", 2, 10.0), (7, "inserted", 61, 5.0)],
    )


def test_corrections_decrement_counts_and_delete_empty_groups(
    spark, workspace, run_with_crashes
):
    route_counts = RouteCounts(workspace)
    route_counts.load(
        make_input_df(
            spark,
            "flights",
            [
                make_flight(1, arr_delay=200.0),
                make_flight(2),
                make_flight(3, dest="CCC"),
            ],
        )
    )
    batches = [
        [update(1, day=1, arr_delay=5.0)],
        [update(2, day=1, fl_number=3, dest="CCC", cancelled=1.0)],
    ]
    run_with_crashes(
        "flight_updates",
        batches,
        lambda stream_df: flights.apply_corrections(route_counts, stream_df),
    )
    assert_same_rows(
        route_counts.table.read().collect(),
        [("AAA", "BBB", date(2021, 5, 1), 2, 0, 1, 0.0)],
    )
