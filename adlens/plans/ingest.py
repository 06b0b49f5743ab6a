"""Ingest jobs: raw log lines to typed events, their quarantine and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans.sql_fragments import DECIMAL_PATTERN_SQL, decimal_sql
from adlens.schema import EVENT_FIELD_COUNT, EVENT_SCHEMA
from adlens.session import scratch_path
from adlens.sources import raw_log
from adlens.sources.tables import read_table


def ingest_raw_log(spark: SparkSession, tables_dir: str, events_out: str | None = None) -> DataFrame:
    """Type the raw log lines into the 85-column event table and write it as Parquet.

    Lines with fewer than 85 comma-separated fields are left out (see
    ``raw_log_rejects``). Writes to ``events_out`` (a fresh folder under the
    shared folder by default) and returns the written table.
    """
    events = raw_log.typed_events(read_table(spark, tables_dir, "ad_log_lines"))
    path = events_out or scratch_path(spark, "ad-events")
    raw_log.write_events(events, path)
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def ingest_log_files(spark: SparkSession, input_path: str, events_out: str, rejects_out: str | None = None) -> DataFrame:
    """Ingest raw log text files (a path or glob) into the typed event table at ``events_out``.

    Each file line is one raw event. With ``rejects_out``, lines with too few
    fields are also written there (with their file name and field count).
    Fails if ``events_out`` already exists. Returns the written table.
    """
    lines = raw_log.read_raw_log(spark, input_path)
    raw_log.write_events(raw_log.typed_events(lines), events_out)
    if rejects_out:
        raw_log.rejected_lines(lines).write.mode("errorifexists").parquet(rejects_out)
    return spark.read.schema(EVENT_SCHEMA).parquet(events_out)


def raw_log_rejects(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Raw lines with too few fields, written to a quarantine folder for inspection."""
    rejected = raw_log.rejected_lines(read_table(spark, tables_dir, "ad_log_lines")).select(
        "file_name", "line_no", "line", "n_fields"
    )
    path = quarantine_dir or scratch_path(spark, "raw-log-quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column: accepted lines whose field is empty or unreadable (so ingested as 0)."""
    return raw_log.field_audit(read_table(spark, tables_dir, "ad_log_lines"))


# Reference SQL for the jobs above, over the input tables as views.

_N_FIELDS = "(length(line) - length(replace(line, ',', '')) + 1)"
_FIELDS = f"(select string_split(line, ',') as f from ad_log_lines where {_N_FIELDS} >= {EVENT_FIELD_COUNT})"


def _int_valid(x: str) -> str:
    return f"(regexp_matches({x}, '^[+-]?[0-9]+$') and try_cast({x} as integer) is not null)"


def typed_fields_sql(names: list[str]) -> str:
    """The named event columns from the list ``f`` of a line's fields."""
    cols = []
    for i, f in enumerate(EVENT_SCHEMA.fields):
        if f.name not in names:
            continue
        x = f"f[{i + 1}]"
        kind = f.dataType.simpleString()
        if kind == "int":
            cols.append(f"case when {_int_valid(x)} then cast({x} as integer) else 0 end as {f.name}")
        elif kind == "double":
            cols.append(f"{decimal_sql(x)} as {f.name}")
        else:
            cols.append(f"{x} as {f.name}")
    return ",\n  ".join(cols)


def _audit_parts() -> str:
    parts = []
    for i, f in enumerate(EVENT_SCHEMA.fields):
        x = f"f[{i + 1}]"
        kind = f.dataType.simpleString()
        if kind == "int":
            valid = _int_valid(x)
        elif kind == "double":
            valid = f"regexp_matches({x}, '{DECIMAL_PATTERN_SQL}')"
        else:
            continue
        parts.append(
            f"select '{f.name}' as column_name, count(*) filter (where {x} = '') as empty_fields,\n"
            f"  count(*) filter (where {x} <> '' and not {valid}) as bad_fields from {_FIELDS}"
        )
    return "\nunion all\n".join(parts)


INGEST_RAW_LOG_SQL = f"select\n  {typed_fields_sql(EVENT_SCHEMA.names)}\nfrom {_FIELDS}"
RAW_LOG_REJECTS_SQL = f"""select file_name, line_no, line, cast({_N_FIELDS} as integer) as n_fields
from ad_log_lines where {_N_FIELDS} < {EVENT_FIELD_COUNT}"""
INGEST_FIELD_AUDIT_SQL = _audit_parts()
