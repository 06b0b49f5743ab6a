import pytest

from adlens.plans import exports as X
from adlens.plans import ingest as N
from adlens.sources import raw_log
from adlens.sources.sinks import report_lines
from tests.oracle import assert_matches_sql

CASES = [
    (N.ingest_raw_log, N.INGEST_RAW_LOG_SQL),
    (N.raw_log_rejects, N.RAW_LOG_REJECTS_SQL),
    (N.ingest_field_audit, N.INGEST_FIELD_AUDIT_SQL),
    (X.log_sql_query, X.LOG_SQL_QUERY_SQL),
    (X.region_event_counts, X.REGION_EVENT_COUNTS_SQL),
    (X.region_counts_json_export, X.REGION_COUNTS_JSON_EXPORT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)


def test_ingest_and_rejects_account_for_every_line(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{tables_dir}/ad_log_lines.parquet")
    kept = raw_log.typed_events(lines).count()
    rejected = raw_log.rejected_lines(lines).count()
    assert kept + rejected == lines.count()


def test_field_rules(spark):
    # made-up raw lines: short, exactly 85 fields, extra fields, junk numbers
    base = [""] * 85
    good = list(base)
    good[1], good[9], good[2] = "+5", "1.5d", " 12"
    lines = [
        ("f", 1, ",".join(base[:84])),
        ("f", 2, ",".join(base)),
        ("f", 3, ",".join(good)),
        ("f", 4, ",".join(base + ["x"])),
        ("f", 5, ""),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    events = raw_log.typed_events(df).collect()
    assert len(events) == 3
    typed = [e for e in events if e.advertisersid == 5][0]
    assert (typed.adprice, typed.adorderid, typed.sessionid) == (1.5, 0, "")
    rejects = {r.line_no: r.n_fields for r in raw_log.rejected_lines(df).collect()}
    assert rejects == {1: 84, 5: 1}


def test_report_text_lines(spark):
    report = spark.createDataFrame(
        [("p", None, 3, 0, 0, 0, 0, 0, 10000000, 2.5, 0.0)],
        "provincename string, cityname string, raw_requests bigint, valid_requests bigint, ad_requests bigint, "
        "impressions bigint, clicks bigint, bids bigint, wins bigint, win_amount double, payment_amount double",
    )
    line = report_lines(report, ["provincename", "cityname"]).collect()[0].value
    assert line == "(p,null),3.0,0.0,0.0,0.0,0.0,0.0,1.0E7,2.5,0.0"


def test_text_report_is_written(spark, data_root, out_dir):
    from adlens.plans.reports import carrier_funnel_report

    report = carrier_funnel_report(spark, f"{data_root}/sf0.01", report_dir=f"{out_dir}/carrier")
    text = spark.read.text(f"{out_dir}/carrier").collect()
    assert len(text) == report.count()
    assert all(len(r.value.split(",")) >= 10 for r in text)


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from adlens.operators.lookups import bounded_broadcast, side_table_size

    side = spark.createDataFrame([("a", "x" * 100), ("b", None)], "k string, v string")
    rows, size = side_table_size(side)
    assert rows == 2 and size > 100
    hinted = bounded_broadcast(side)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    plain = bounded_broadcast(side, max_bytes=10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plain.lower()


def test_ingest_log_files(spark, data_root, out_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/ad_log_lines.parquet").select("line")
    lines.write.text(f"{out_dir}/raw")
    events = N.ingest_log_files(spark, f"{out_dir}/raw", f"{out_dir}/events", f"{out_dir}/rejects")
    rejected = spark.read.parquet(f"{out_dir}/rejects").count()
    assert events.count() + rejected == lines.count()
    assert events.columns == [f.name for f in raw_log.EVENT_SCHEMA.fields]
