import glob
import os
import shutil

import pytest

from adlens.operators.identity import identity_components
from adlens.operators.reports import region_report
from adlens.plans import streams
from adlens.streaming import identity as stream_identity
from adlens.streaming import region_funnel
from adlens.streaming.sources import event_stream
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def event_files(spark, data_root, tmp_path_factory):
    """ad_events split into four Parquet files, to arrive one after another."""
    src = str(tmp_path_factory.mktemp("split"))
    spark.read.parquet(f"{data_root}/sf0.01/ad_events.parquet").repartition(4).write.parquet(f"{src}/all")
    return sorted(glob.glob(f"{src}/all/*.parquet"))


def _arrive(files, dest):
    os.makedirs(dest, exist_ok=True)
    for f in files:
        shutil.copy(f, dest)


def test_region_funnel_stream_survives_restart(spark, data_root, event_files, out_dir):
    landing, table, ckpt = f"{out_dir}/landing", f"{out_dir}/table", f"{out_dir}/ckpt"
    _arrive(event_files[:2], landing)
    q = region_funnel.start_region_funnel(event_stream(spark, landing, max_files_per_trigger=1), table, ckpt)
    q.awaitTermination()
    _arrive(event_files[2:], landing)
    for _ in range(2):  # a restart with new files, then one with none
        q = region_funnel.start_region_funnel(event_stream(spark, landing, max_files_per_trigger=1), table, ckpt)
        q.awaitTermination()
        assert q.exception() is None
    got = region_funnel.read_region_funnel(spark, table).collect()
    expected = region_report(spark.read.parquet(f"{data_root}/sf0.01/ad_events.parquet")).collect()
    assert_same_rows(got, expected, "stream_region_funnel")


def test_identity_stream_survives_restart(spark, data_root, event_files, out_dir):
    landing, state, ckpt = f"{out_dir}/landing", f"{out_dir}/state", f"{out_dir}/ckpt"
    _arrive(event_files[:1], landing)
    q = stream_identity.start_identity_components(event_stream(spark, landing, max_files_per_trigger=1), state, ckpt)
    q.awaitTermination()
    _arrive(event_files[1:], landing)
    for _ in range(2):
        q = stream_identity.start_identity_components(
            event_stream(spark, landing, max_files_per_trigger=1), state, ckpt
        )
        q.awaitTermination()
        assert q.exception() is None
    got = sorted(map(tuple, stream_identity.read_labels(spark, state).collect()))
    expected = sorted(map(tuple, identity_components(spark.read.parquet(f"{data_root}/sf0.01/ad_events.parquet")).collect()))
    assert got == expected


def test_identity_batches_write_only_what_is_new(spark, out_dir):
    # Ids made up for the test: two users, then a link between them with one new id.
    def add(edges, batch):
        stream_identity.merge_links(spark, out_dir, spark.createDataFrame(edges, "src string, dst string"), batch)

    def written(table, batch):
        rows = stream_identity.read_state(spark, out_dir, table).where(f"batch = {batch}").drop("batch")
        return sorted(map(tuple, rows.distinct().collect()))

    def labels():
        return dict(map(tuple, stream_identity.read_labels(spark, out_dir).collect()))

    assert labels() == {}
    add([("b", "b"), ("b", "c"), ("b", "d"), ("m", "n"), ("m", "m"), ("z", "z")], 0)
    assert labels() == {"b": "b", "c": "b", "d": "b", "m": "m", "n": "m", "z": "z"}
    joined = {"a": "a", "b": "a", "c": "a", "d": "a", "m": "a", "n": "a", "z": "z"}
    for _ in range(2):  # the second time as after a failure
        add([("n", "d"), ("n", "a"), ("z", "z")], 1)
        assert written("ids", 1) == [("a", "a")]
        assert written("links", 1) == [("b", "a"), ("m", "a")]
        assert labels() == joined
    add([("n", "d"), ("n", "a")], 2)
    assert written("ids", 2) == written("links", 2) == []
    assert labels() == joined


def test_identity_goes_on_from_a_snapshot(spark, out_dir):
    # Ids made up for the test: each batch links two users of earlier ones.
    def add(edges, batch):
        stream_identity.merge_links(spark, out_dir, spark.createDataFrame(edges, "src string, dst string"), batch)

    def labels():
        return dict(map(tuple, stream_identity.read_labels(spark, out_dir).collect()))

    add([("b", "c"), ("m", "n"), ("x", "y")], 0)
    add([("n", "c")], 1)
    for _ in range(2):  # the second time as after a failure
        stream_identity.write_snapshot(spark, out_dir, 1)
        assert labels() == {"b": "b", "c": "b", "m": "b", "n": "b", "x": "x", "y": "x"}
    ids, links = stream_identity._since_snapshot(spark, out_dir)
    assert ids.count() == 6 and links.isEmpty()
    for batch in (2, 1):  # a new batch, and one repeated that the snapshot already holds
        add([("n", "c")] if batch == 1 else [("y", "n"), ("y", "a")], batch)
        assert labels() == dict.fromkeys("abcmnxy", "a")


def test_identity_stream_with_snapshots(spark, data_root, event_files, out_dir, monkeypatch):
    monkeypatch.setattr(stream_identity, "SNAPSHOT_EVERY", 2)
    _arrive(event_files, f"{out_dir}/landing")
    stream = event_stream(spark, f"{out_dir}/landing", max_files_per_trigger=1)
    stream_identity.start_identity_components(stream, f"{out_dir}/state", f"{out_dir}/ckpt").awaitTermination()
    got = sorted(map(tuple, stream_identity.read_labels(spark, f"{out_dir}/state").collect()))
    log = spark.read.parquet(f"{data_root}/sf0.01/ad_events.parquet")
    assert got == sorted(map(tuple, identity_components(log).collect()))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_jobs_match_batch_jobs(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    log = spark.read.parquet(f"{tables_dir}/ad_events.parquet")
    assert_same_rows(
        streams.stream_region_funnel(spark, tables_dir).collect(), region_report(log).collect(), "stream_region_funnel"
    )
    assert sorted(map(tuple, streams.stream_identity_components(spark, tables_dir).collect())) == sorted(
        map(tuple, identity_components(log).collect())
    )


def test_stream_jobs_read_a_table_of_many_files(spark, data_root, out_dir):
    log = spark.read.parquet(f"{data_root}/sf0.001/ad_events.parquet")
    log.repartition(4).write.parquet(f"{out_dir}/ad_events.parquet")
    assert_same_rows(streams.stream_region_funnel(spark, out_dir).collect(), region_report(log).collect(), "stream_region_funnel")
    assert sorted(map(tuple, streams.stream_identity_components(spark, out_dir).collect())) == sorted(
        map(tuple, identity_components(log).collect())
    )


def test_totals_of_the_region_stream_are_kept_by_many_tasks(spark, event_files, out_dir):
    _arrive(event_files[:1], f"{out_dir}/landing")
    q = region_funnel.start_region_funnel(event_stream(spark, f"{out_dir}/landing"), f"{out_dir}/table", f"{out_dir}/ckpt")
    q.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(q.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))
