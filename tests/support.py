"""Helpers for building small test tables and comparing results."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ticketlake.plans.catalog import get_expected_sql, with_views
from ticketlake.session import session_settings
from ticketlake.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to every input table in `folder`; omitted tables get a zero-row file."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def append_rows(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a file to an input table so a running stream never reads a partial write."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])


def make_input_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from `rows` using the named input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(SCHEMAS[table_name], rows), SCHEMAS[table_name]
    )


def evaluate_expression(spark, schema: str, inputs, expression) -> list:
    """Evaluate `expression` for each input, in order. Pass tuples for multi-column schemas."""
    rows = [
        (n, *(item if isinstance(item, tuple) else [item]))
        for n, item in enumerate(inputs)
    ]
    df = spark.createDataFrame(rows, f"place int, {schema}")
    return [value for _, value in collect_sorted_rows(df.select("place", expression))]


def ticket(number: int = 1, **overrides) -> dict:
    """Build a valid synthetic ticket, with optional field overrides."""
    return {
        "ticket_id": f"00000000-0000-4000-8000-{number:012x}",
        "client_id": 1000,
        "creation_date": START_TIME.isoformat(),
        "request": "La pompe fuit.",
        "type": "Connexion",
        "priority": "BASSE",
    } | overrides


def make_message(offset: int, value: dict | bytes | None, **overrides) -> dict:
    return {
        "feed_id": 1,
        "partition_no": 0,
        "msg_offset": offset,
        "msg_time": at(seconds=offset),
        "msg_key": b"1000",
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    } | overrides


def make_lake_row(row_id: int, **overrides) -> dict:
    metadata = {
        "row_id": row_id,
        "feed_id": 1,
        "file_id": 1,
        "last_processed_at": at(hours=1),
    }
    return metadata | ticket(row_id) | overrides


def entry(entry_id: int, **overrides) -> dict:
    metadata = {"entry_id": entry_id, "feed_id": 1, "queued_at": at(seconds=entry_id)}
    return metadata | ticket(entry_id) | {"created_at": START_TIME} | overrides


def make_audit_body(
    confirmed: int | None, last_update: str | None = START_TIME.isoformat()
) -> str:
    """Build synthetic audit file JSON with the given confirmed count and one error."""
    counters = {
        "sent_attempts": (confirmed or 0) + 1,
        "confirmed": confirmed,
        "errors": 1,
    }
    metrics = counters | {"start_time": START_TIME.isoformat()}
    return json.dumps({"last_update": last_update, "metrics": metrics}, indent=4)


def query(tables: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def read_table_rows(tables: str, table_name: str) -> list[dict]:
    """Read all rows from an input table or a SQL view over the input tables."""
    return query(tables, with_views(f"FROM {table_name}")).to_pylist()


def assert_matches_sql(df, tables: str, job_name: str) -> None:
    """Assert that types and rows match the job's reference SQL, ignoring order and extra columns."""
    expected = query(tables, get_expected_sql(job_name))
    actual = df.toArrow().select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shared_folder(spark, folder: str):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": folder}):
            yield


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(c, _ARROW_TYPES[dtype]) for c, dtype in columns])
    )


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalise_float(value):
        return f"{value:.12g}" if isinstance(value, float) else value

    return Counter(
        tuple(map(normalise_float, row.values())) for row in table.to_pylist()
    )
