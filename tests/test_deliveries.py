"""Late log files: restated totals, the hourly stream and parts written again, on lines made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators import restatement
from adlens.plans import deliveries, streams
from adlens.schema import EVENT_SCHEMA
from adlens.sources.deliveries import delivery_days, land_deliveries
from adlens.sources.parts import read_parts, write_parts
from adlens.streaming import hourly_funnel
from adlens.streaming.sources import line_stream
from tests.oracle import assert_matches_sql, assert_same_rows

LINES = "file_name string, line_no long, line string"


def line(day: str, number: int, **fields) -> tuple:
    values = {"requestmode": 1, "processnode": 3} | fields
    return f"adlog/dt={day}/a.log" if day else "a.log", number, ",".join(str(values.get(c, "")) for c in EVENT_SCHEMA.names)


@pytest.fixture
def lines(spark):
    rows = [
        line("2026-12-01", 1, requestdate="2026-12-01 10:00:00"),
        line("2026-12-01", 2, requestdate="2026-12-01 23:59:59", requestmode=3, iseffective=1),
        line("2026-12-02", 1, requestdate="2026-12-01 10:30:00"),
        line("2026-12-02", 2, requestdate="2026-12-02 00:00:00"),
        line("2026-12-03", 1, requestdate="2026-12-01 10:59:59"),  # two days after its own
        line("2026-12-03", 2, requestdate="2026-12-01 24:00:00"),  # no real time
        line("", 1, requestdate="2026-12-02 00:00:01"),
        ("adlog/dt=2026-12-03/a.log", 9, "cut,short"),
    ]
    return spark.createDataFrame(rows, LINES)


def test_each_delivery_restates_the_days_it_touches(spark, lines, out_dir):
    landed = land_deliveries(lines, restatement.INPUTS)
    assert delivery_days(landed) == ["", "2026-12-01", "2026-12-02", "2026-12-03"]
    want = {
        ("2026-12-02", "", 1, 1), ("2026-12-01", "2026-12-01", 2, 1), ("2026-12-01", "2026-12-02", 3, 2),
        ("2026-12-02", "2026-12-02", 2, 2), ("2026-12-01", "2026-12-03", 5, 4),
    }

    def versions(as_of=None):
        return {tuple(r)[:4] for r in restatement.restated_totals(spark, out_dir, as_of).collect()}

    for day in delivery_days(landed):
        restatement.load_delivery(landed, out_dir, day)
    assert versions() == want
    restatement.load_delivery(landed, out_dir, "2026-12-02")  # once more
    assert versions() == want
    assert versions("2026-12-01") == {v for v in want if v[1] <= "2026-12-01"}
    # A corrected delivery without lines takes its share back and leaves other deliveries as they are.
    restatement.load_delivery(landed.where("false"), out_dir, "2026-12-02")
    assert versions() == {v for v in want if v[1] < "2026-12-02"} | {("2026-12-01", "2026-12-03", 4, 3)}


@pytest.mark.parametrize("files", [1, None])
def test_hours_close_after_the_delay(spark, lines, out_dir, files):
    landing, table, checkpoint = f"{out_dir}/landing", f"{out_dir}/table", f"{out_dir}/checkpoint"

    def arrive(condition):
        lines.where(condition).coalesce(1).write.mode("append").parquet(landing)
        hourly_funnel.start_hourly_funnel(line_stream(spark, landing, files), table, checkpoint).awaitTermination()

    for condition in ("file_name like '%-01/%' or file_name like '%-02/%'", "file_name like '%-03/%'", "file_name = 'a.log'"):
        arrive(condition)
    found = {r["hour"]: (r["n_lines"], r["raw_requests"], r["late_lines"]) for r in hourly_funnel.read_hourly_funnel(spark, table).collect()}
    assert found == {"2026-12-01 10": (2, 2, 1), "2026-12-01 23": (1, 0, 0), "2026-12-02 00": (1, 1, 1), "undated": (1, 1, 0)}
    late = {(r["file_name"], r["line_no"], r["hour"]) for r in hourly_funnel.read_late_lines(spark, table).collect()}
    assert late == {("adlog/dt=2026-12-03/a.log", 1, "2026-12-01 10"), ("a.log", 1, "2026-12-02 00")}
    # A batch repeated after a failure replaces what it wrote; closed hours have left the state.
    before = sorted(map(tuple, hourly_funnel.read_hourly_funnel(spark, table).collect()))
    hourly_funnel.add_batch(lines.where("file_name = 'a.log'"), table, 2)
    assert sorted(map(tuple, hourly_funnel.read_hourly_funnel(spark, table).collect())) == before
    state = read_parts(spark, f"{table}/hours", "hour string, open boolean").where("open and part = '000000000001'")
    assert {r["hour"] for r in state.collect()} == {"2026-12-02 00", "undated"}


def test_a_stream_in_pieces_equals_one_pass(spark, data_root, out_dir):
    tables = f"{data_root}/sf0.001"
    whole = streams.stream_hourly_funnel(spark, tables)
    assert_matches_sql(whole, tables, streams.STREAM_HOURLY_FUNNEL_SQL)
    raw = spark.read.parquet(f"{tables}/ad_log_lines.parquet")
    raw.repartition(3, F.col("line_no")).write.parquet(f"{out_dir}/landing")
    stream = line_stream(spark, f"{out_dir}/landing", 1)
    hourly_funnel.start_hourly_funnel(stream, f"{out_dir}/table", f"{out_dir}/checkpoint").awaitTermination()
    assert_same_rows(hourly_funnel.read_hourly_funnel(spark, f"{out_dir}/table").collect(), [tuple(r) for r in whole.collect()])


def test_restatement_matches_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert_matches_sql(deliveries.late_log_restatement(spark, tables), tables, deliveries.LATE_LOG_RESTATEMENT_SQL)


def test_parts_are_replaced_whole(spark, out_dir):
    def rows(values):
        return spark.createDataFrame(values, "x int, part string")

    write_parts(rows([(1, "a"), (2, "b"), (3, "")]), out_dir, ["a", "b", ""])
    write_parts(rows([(4, "a")]), out_dir, ["a", "b"])
    read = lambda **k: {tuple(r) for r in read_parts(spark, out_dir, "x int", **k).collect()}
    assert read() == {(4, "a"), (3, "")}
    assert read(first="a") == {(4, "a")} and read(last="") == {(3, "")} and read(first="z") == set()
