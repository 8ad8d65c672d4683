"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets inside DuckDB: the Spark result is handed over
as Arrow, doubles are rounded to 9 significant digits on both sides, and
timestamps are compared as UTC instants.
"""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa

PROJECT_TABLES = ["position_polls", "route_lines", "stop_lists", "feed_replies", "poll_replies", "corridors", "corridor_stops"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _columns(con: duckdb.DuckDBPyConnection, relation: str) -> list[tuple[str, str]]:
    return [(c[0], c[1]) for c in con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()]


def _sig(q: str, digits: int) -> str:
    return (
        f"CASE WHEN {q} IS NULL OR {q} = 0 OR isnan({q}) OR isinf({q}) THEN {q} "
        f"ELSE round({q}, CAST({digits} - ceil(log10(abs({q}))) AS INTEGER)) END"
    )


def _numbered(relation: str, cols: list[tuple[str, str]]) -> str:
    """Rows of ``relation`` numbered in a canonical order; doubles only coarsely rounded for ordering."""
    select, order = [], []
    for name, typ in cols:
        q = _quote(name)
        if typ.startswith("TIMESTAMP"):
            select.append(f"epoch_us({q}) AS {q}")
            order.append(f"epoch_us({q}) NULLS LAST")
        else:
            select.append(q)
            order.append(f"CAST({q} AS VARCHAR) NULLS LAST" if typ not in ("DOUBLE", "FLOAT") else f"{_sig(q, 6)} NULLS LAST")
    non_double = [f"CAST({_quote(n)} AS VARCHAR) NULLS LAST" for n, t in cols if t not in ("DOUBLE", "FLOAT")]
    doubles = [f"{_sig(_quote(n), 6)} NULLS LAST" for n, t in cols if t in ("DOUBLE", "FLOAT")]
    order = non_double + doubles
    return f"SELECT {', '.join(select)}, row_number() OVER (ORDER BY {', '.join(order) or '1'}) AS _rn FROM {relation}"


def spark_arrow(df) -> pa.Table:
    return df.toArrow()


def assert_same(df, root: str, sql: str, rel_tol: float = 1e-9) -> int:
    """Assert the Spark result equals the DuckDB statement's rows; returns the row count."""
    con = duck(root)
    got = spark_arrow(df)
    con.register("spark_result", got)
    con.execute(f"CREATE TEMP VIEW oracle_result AS {sql}")
    s_cols = _columns(con, "spark_result")
    d_cols = _columns(con, "oracle_result")
    assert [c[0] for c in s_cols] == [c[0] for c in d_cols], f"columns differ: {s_cols} vs {d_cols}"
    n_s = con.execute("SELECT count(*) FROM spark_result").fetchone()[0]
    n_d = con.execute("SELECT count(*) FROM oracle_result").fetchone()[0]
    assert n_s == n_d, f"row counts differ: spark {n_s} vs duckdb {n_d}"
    a = _numbered("spark_result", s_cols)
    b = _numbered("oracle_result", d_cols)
    checks = []
    for name, typ in s_cols:
        q = _quote(name)
        if typ in ("DOUBLE", "FLOAT"):
            checks.append(
                f"NOT ((a.{q} IS NULL AND b.{q} IS NULL) OR (isnan(a.{q}) AND isnan(b.{q})) "
                f"OR abs(a.{q} - b.{q}) <= {rel_tol} * greatest(1, abs(b.{q})))"
            )
        else:
            checks.append(f"a.{q} IS DISTINCT FROM b.{q}")
    bad = con.execute(
        f"SELECT a.*, b.* FROM ({a}) a JOIN ({b}) b USING (_rn) WHERE {' OR '.join(checks)} LIMIT 3"
    ).fetchall()
    assert not bad, "rows differ (spark columns, then duckdb columns):\n" + "\n".join(map(str, bad))
    return n_s
