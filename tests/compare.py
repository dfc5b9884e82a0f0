"""Order-insensitive comparison of a Spark result with a DuckDB statement's result.

The Spark result is written to Parquet and compared inside DuckDB with
``EXCEPT ALL`` in both directions, so large results are never collected into
Python.  Doubles are rounded to 9 significant digits on both sides.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import duckdb

TABLES = (
    "trip_records",
    "taxi_zones",
    "holiday_calendar",
    "daily_weather",
    "staged_files",
    "lookup_requests",
)

# DuckDB type names for the Spark types the queries return.
DUCK_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "int": "INTEGER",
}

_SCRATCH = tempfile.mkdtemp(prefix="hourcast-compare-")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _select_list(columns, types) -> str:
    out = []
    for c, t in zip(columns, types):
        q = f'"{c}"'
        if t == "DOUBLE":
            # 9 significant digits, and -0.0 equal to 0.0.
            out.append(
                f"CASE WHEN {q} = 0 THEN 0.0 WHEN isnan({q}) THEN NULL "
                f"ELSE round({q}, 8 - CAST(floor(log10(abs({q}))) AS INTEGER)) END AS {q}"
            )
        else:
            out.append(q)
    return ", ".join(out)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the Spark result and the statement's result (empty when equal)."""
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    d_types = [str(t) for t in rel.types]
    s_cols = spark_df.columns
    s_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    if s_cols != d_cols:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    problems = [
        f"type of {c}: spark {st} vs duckdb {dt}"
        for c, st, dt in zip(s_cols, s_types, d_types)
        if DUCK_TYPES.get(st, st) != dt
    ]
    path = os.path.join(_SCRATCH, uuid.uuid4().hex)
    spark_df.write.parquet(path)
    sel = _select_list(d_cols, d_types)
    con.execute(f"CREATE OR REPLACE TEMP VIEW _spark AS SELECT {sel} FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW _duck AS SELECT {sel} FROM ({sql})")
    n_s = con.execute("SELECT COUNT(*) FROM _spark").fetchone()[0]
    n_d = con.execute("SELECT COUNT(*) FROM _duck").fetchone()[0]
    if n_s != n_d:
        problems.append(f"row count: spark {n_s} vs duckdb {n_d}")
    only_s = con.execute("SELECT * FROM (SELECT * FROM _spark EXCEPT ALL SELECT * FROM _duck) LIMIT 3").fetchall()
    only_d = con.execute("SELECT * FROM (SELECT * FROM _duck EXCEPT ALL SELECT * FROM _spark) LIMIT 3").fetchall()
    if only_s or only_d:
        problems.append(f"values differ; only spark {only_s}; only duckdb {only_d}")
    return problems
