"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    get_partition_sizes,
)
from tieout import Workspace, align
from tieout.queries import insurer, streams
from tieout.sources.batch_tables import REMOVED_COLUMN, MergeTable
from tieout.streaming import break_alerts as break_alerts_module
from tieout.streaming import dual_run as dual_run_module
from tieout.streaming import load_check as load_check_module
from tieout.streaming.break_alerts import stream_break_alerts
from tieout.streaming.dual_run import stream_dual_run_match
from tieout.streaming.load_check import stream_load_check
from tieout.streaming.replica import stream_replica
from tieout.streaming.table_diff import stream_table_diff
from tieout.streaming.window_totals import stream_window_totals

NOON = datetime(2026, 1, 5, 12)


class StreamSourceDirs:
    """Streaming source directories that tests populate incrementally."""

    def __init__(self, spark, folder: Path, data_dir: str):
        self.spark = spark
        self.folder = folder
        self.data_dir = data_dir
        self.streamed = set()

    def stream(self, name):
        (self.folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        self.streamed.add(name)
        return insurer.stream(self.spark, str(self.folder), name)

    def standing(self, name):
        return insurer.read(self.spark, self.data_dir, name)

    def feed(self):
        return insurer.policy_feed(self.stream("policy_feed"))

    def deliver_share(self, chunk_index: int, num_chunks: int):
        for offset, name in enumerate(sorted(self.streamed)):
            table = pq.read_table(f"{self.data_dir}/{name}.parquet")
            self._deliver(
                name, table[(chunk_index + offset) % num_chunks :: num_chunks]
            )

    def publish(self, event_id, origin, minute, delay=timedelta(0)):
        event_time = NOON + timedelta(minutes=minute)
        event = {
            "event_id": event_id,
            "origin": origin,
            "op": "upsert",
            "version_id": 1,
            "premium": Decimal(5),
        }
        event |= {"event_time": event_time, "arrived_at": event_time + delay}
        schema = pq.read_schema(f"{self.data_dir}/policy_feed.parquet")
        self._deliver("policy_feed", pa.Table.from_pylist([event], schema))

    def _deliver(self, name, table):
        folder = self.folder / f"{name}.parquet"
        pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.fixture
def inbox(spark, tmp_path, odd_tables):
    return StreamSourceDirs(spark, tmp_path / "inbox", odd_tables)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every checkpoint and unpartitioned workspace write."""
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    write = Workspace.write

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: checkpoint(capture_plan(df))
    )
    monkeypatch.setattr(
        Workspace, "write", lambda self, table, df: write(self, table, capture_plan(df))
    )
    return plans


def table_diff(inbox, workspace):
    return stream_table_diff(
        align(inbox.stream("posting_new"), inbox.stream("posting_old")), workspace
    )


def replica(inbox, workspace):
    initial_df = inbox.standing("policy_old").select(
        "version_id", "contract_id", "status", "premium"
    )
    return stream_replica(initial_df, inbox.feed(), "old", workspace)


def load_check(inbox, workspace):
    stream_df = inbox.stream("policy_new")
    static_df = inbox.standing("policy_old")
    pair = align(
        stream_df, static_df, keys=insurer.POLICY_KEY, ignore=insurer.RECODED_COLUMNS
    )
    return stream_load_check(pair, "load_batch", workspace)


def dual_run(inbox, workspace):
    return stream_dual_run_match(inbox.feed(), workspace, period_seconds=1800)


def window_totals(inbox, workspace):
    return stream_window_totals(inbox.feed(), "premium", workspace)


def break_alerts(inbox, workspace):
    return stream_break_alerts(inbox.feed(), workspace, period_seconds=1800)


def events(spark, ids: range, seconds_apart: int):
    """Generate events for a single version, alternating between the new and old systems."""
    return spark.range(ids.start, ids.stop).selectExpr(
        "id AS event_id",
        "IF(id % 2 = 0, 'new', 'old') AS origin",
        "'upsert' AS op",
        f"timestampadd(SECOND, id * {seconds_apart}, TIMESTAMP_NTZ '{NOON}') AS event_time",
        "1L AS version_id",
        "string(id DIV 3) AS status",
        "CAST(5 AS DECIMAL(12, 2)) AS premium",
    )


def crash_before_commit(job):
    """Fail a micro-batch after it writes its output, forcing Spark to replay it."""

    def handle_and_fail(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        raise ConnectionError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, handle_batch=handle_and_fail).catch_up()


@pytest.mark.parametrize(
    ("build", "statement"),
    [
        (table_diff, streams.STREAM_TABLE_DIFF_SQL),
        (replica, streams.STREAM_REPLICA_UPSERT_SQL),
        (load_check, streams.STREAM_LOAD_CHECK_SQL),
        (dual_run, streams.STREAM_DUAL_RUN_MATCH_SQL),
        (window_totals, streams.STREAM_WINDOW_TOTALS_SQL),
        (break_alerts, streams.STREAM_BREAK_ALERTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_is_unaffected_by_batching_restarts_and_replay(
    inbox, workspace, odd_tables, build, statement
):
    assert build(inbox, workspace).result().columns
    for chunk_index in range(3):
        inbox.deliver_share(chunk_index, 3)
        if chunk_index == 1:
            crash_before_commit(build(inbox, workspace))
        else:
            result = build(inbox, workspace).catch_up()
    assert_matches_sql(result, statement, odd_tables)


@pytest.mark.parametrize("build", [dual_run, break_alerts])
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, inbox, workspace, monkeypatch, build
):
    rows_read, read_parts = [], Workspace.read_parts

    def read_parts_spy(self, *args):
        df = read_parts(self, *args)
        rows_read[-1] += sum(
            pq.read_metadata(file).num_rows for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Workspace, "read_parts", read_parts_spy)
    job = build(inbox, workspace)
    for batch_id in range(10):
        rows_read.append(0)
        job.handle_batch(
            events(spark, range(200 * batch_id, 200 * batch_id + 200), seconds_apart=9),
            batch_id,
        )
    assert rows_read[-1] < rows_read[2] + 20


def test_hot_key_event_pairs_are_spread_across_partitions(spark):
    burst_df = events(spark, range(2400), seconds_apart=0)
    sizes = get_partition_sizes(
        dual_run_module._match_event_pairs(
            burst_df, burst_df.limit(0), insurer.policy_feed(burst_df), 600
        )
    )
    assert sum(sizes) == 1200**2 and sizes[0] < 0.8 * sum(sizes)


def test_load_check_pushes_key_range_down_to_static_table(spark, workspace):
    static_df = workspace.write("standing", spark.range(1000))
    filtered_df = static_df.where(
        load_check_module._key_range_predicate(spark.range(10, 20, numPartitions=1))
    )
    assert "GreaterThanOrEqual(id,10), LessThanOrEqual(id,19)" in get_physical_plan(
        filtered_df
    )


def test_load_check_batches_enable_aqe_for_skew_handling(inbox, workspace):
    aqe_settings = []

    def capture_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    job = replace(load_check(inbox, workspace), handle_batch=capture_aqe_setting)
    inbox.deliver_share(0, 1)
    job.catch_up()
    assert aqe_settings == ["true"]


def test_load_check_writes_all_mismatched_rows_to_exceptions(inbox, workspace):
    job = load_check(inbox, workspace)
    inbox.deliver_share(0, 1)
    counts = (
        job.catch_up()
        .groupBy()
        .sum("null_key_rows", "unknown_rows", "changed_rows")
        .first()
    )
    expected = zip(["null_key", "unknown", "changed"], counts, strict=True)
    assert_same_rows(
        workspace.read("exceptions").groupBy("row_class").count(), expected
    )


def test_late_events_update_then_retract_alert(inbox, workspace):
    job = break_alerts(inbox, workspace)
    inbox.publish(1, "new", minute=0)
    assert_same_rows(job.catch_up(), [(1, NOON, None)])
    inbox.publish(2, "old", minute=20)
    assert_same_rows(job.catch_up(), [(1, NOON, NOON + timedelta(minutes=20))])
    inbox.publish(3, "old", minute=15, delay=timedelta(days=30))
    assert job.catch_up().isEmpty()


def test_window_over_non_skewed_keys_uses_single_shuffle(
    spark, inbox, workspace, stored_plans
):
    break_alerts(inbox, workspace).handle_batch(
        events(spark, range(200), seconds_apart=9), 0
    )
    (window_plan,) = (plan for plan in stored_plans if "Window" in plan)
    assert window_plan.count("Exchange hashpartitioning") == 1
    assert not any("rangepartitioning" in plan for plan in stored_plans)


def test_key_with_many_new_or_reprocessed_events_is_range_partitioned(
    spark, inbox, workspace, stored_plans
):
    job = break_alerts(inbox, workspace)
    num_events = break_alerts_module.CROWDED_EVENTS + 1
    for batch_id, ids in enumerate([range(1, num_events + 1), range(1)]):
        stored_plans.clear()
        job.handle_batch(events(spark, ids, seconds_apart=1), batch_id)
        assert any("rangepartitioning" in plan for plan in stored_plans)


@pytest.mark.parametrize("crowded_events", [0, 8, 1000])
def test_alerts_match_sql_with_nulls_duplicates_and_late_or_empty_batches(
    frame, inbox, workspace, odd_tables, monkeypatch, crowded_events
):
    monkeypatch.setattr(break_alerts_module, "CROWDED_EVENTS", crowded_events)
    rng = Random(0)
    choices = {
        "origin string": ["new", "old"],
        "op string": ["upsert"] * 9 + ["delete"],
        "event_time timestamp_ntz": [
            NOON + timedelta(minutes=5 * step) for step in range(40)
        ],
        "version_id bigint": [None] * 5 + [1] * 5 + list(range(2, 12)),
        "status string": [None, None, "", "a", " a "],
        "premium decimal(12,2)": [None] * 9 + [Decimal(5)],
    }
    schema = f"event_id bigint, {', '.join(choices)}"
    rows = [(event_id, *map(rng.choice, choices.values())) for event_id in range(200)]
    on_time = sorted(rows[:180], key=lambda row: row[3])
    late = rows[180:]
    job = break_alerts(inbox, workspace)
    for batch_id, batch in enumerate([on_time[:90] * 2, [], on_time[80:], late]):
        job.handle_batch(frame(schema, *batch), batch_id)
    conn = connect_duckdb(odd_tables)
    conn.register("policy_feed", frame(schema, *rows).toArrow())
    assert_same_rows(
        job.result(), conn.sql(streams.STREAM_BREAK_ALERTS_SQL).to_arrow_table()
    )


def test_alerts_and_closings_are_written_without_extra_shuffle(
    spark, inbox, workspace, stored_plans
):
    job = break_alerts(inbox, workspace)
    for batch_id, ids in enumerate([range(300), range(300, 600)]):
        job.handle_batch(events(spark, ids, seconds_apart=9), batch_id)
        *_, window_plan, alerts_plan, closings_plan = stored_plans
        assert "Window" in window_plan and "Exchange" not in alerts_plan + closings_plan


@pytest.mark.parametrize("crowded_events", [2, 1000])
def test_closings_are_independent_of_batching_with_nulls_and_duplicates(
    spark, frame, inbox, tmp_path, monkeypatch, crowded_events
):
    monkeypatch.setattr(break_alerts_module, "CROWDED_EVENTS", crowded_events)
    monkeypatch.setattr(break_alerts_module, "EVENTS_PER_TASK", 1)
    schema = "event_id long, origin string, op string, event_time timestamp_ntz, version_id long, status string"
    origins = ["new", "old"]
    keys = [None, None, 1, 2, 3]
    statuses = [None, "", " "]
    rows = [
        (
            n,
            origins[n % 2],
            "upsert",
            NOON + timedelta(minutes=6 * n),
            keys[n % 5],
            statuses[n % 3],
            None,
        )
        for n in range(25)
    ]

    def run_batches(*batches):
        workspace = Workspace(spark, str(tmp_path / f"batches-{len(batches)}"))
        job = break_alerts(inbox, workspace)
        for batch_id, batch in enumerate(batches):
            job.handle_batch(
                frame(f"{schema}, premium decimal(12,2)", *batch), batch_id
            )
        closings_schema = (
            workspace.read("closings/changes").select("version_id", "closings").schema
        )
        return (
            job.result(),
            MergeTable(workspace, "closings", closings_schema, ["version_id"]).read(),
        )

    alerts_df, closings_df = run_batches(rows[:10] * 2, [], rows[13:], rows[10:15])
    single_batch_alerts_df, single_batch_closings_df = run_batches(rows)
    assert_same_rows(
        closings_df.selectExpr("version_id", "array_size(closings)"),
        [(key, 5) for key in set(keys)],
    )
    assert_same_rows(closings_df, single_batch_closings_df)
    assert_same_rows(alerts_df, single_batch_alerts_df)


def test_task_count_scales_with_batch_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    assert [
        break_alerts_module._task_count(spark, size) for size in (0, 1000, 10**6, 10**9)
    ] == [2, 2, 40, 800]


def test_late_events_are_quarantined_once_with_bounded_state(inbox, workspace):
    job = stream_window_totals(
        inbox.feed(), "premium", workspace, forget_after="7 days"
    )
    for _ in range(2):
        inbox.publish(1, "new", minute=59, delay=timedelta(hours=2))
        inbox.publish(2, "old", minute=59, delay=timedelta(hours=2, microseconds=1))
        totals_df = job.catch_up()
    assert_same_rows(totals_df, [(NOON, 1, 0, 5, 0, 1, "DIFF")])
    assert_same_rows(workspace.read("late_events").select("event_id"), [(2,)])


def test_merge_table_is_consistent_across_snapshots_and_replays_and_prunes_history(
    frame, workspace
):
    table = MergeTable(
        workspace,
        "table",
        StructType.fromDDL("k int, v string"),
        ["k"],
        snapshot_every=2,
    )
    table.load_once(
        frame("k int, v string", (1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, "a"))
    )
    batches = [
        [(1, "c", False)],
        [(None, None, True), (3, "d", False)],
        [(3, None, True)],
        [(3, "e", False)],
        [(4, "f", False)],
    ]
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.merge(
            frame(f"k int, v string, {REMOVED_COLUMN} boolean", *batches[batch_id]),
            batch_id,
        )
    assert workspace.parts("table/snapshots") == ["batch=1", "batch=3"]
    assert workspace.parts("table/changes") == [
        f"batch={batch_id}" for batch_id in (1, 2, 3, 4)
    ]
    assert_same_rows(table.read(before=3), [(1, "c"), (2, "a"), (2, "a")])
    assert_same_rows(table.read(), [(1, "c"), (2, "a"), (2, "a"), (3, "e"), (4, "f")])
