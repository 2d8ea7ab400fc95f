"""Compare a Spark result with DuckDB SQL run over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "transactions", "transaction_items", "installments", "credit_cards", "card_updates", "payments",
    "invoice_payments", "messages", "model_replies", "reviews", "merchant_rules", "taxonomy", "pages", "documents", "benchmark", "labels", "cancellations",
)


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return None if math.isnan(v) else _Approx(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


class _Approx(float):
    """A double compared with a small tolerance, sorted on a coarse value."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-6)

    def __hash__(self):
        return hash(round(float(self), 3))

    def __repr__(self):
        return repr(float(self))


def _key(row):
    return tuple((x is None, f"{float(x):.3f}" if isinstance(x, _Approx) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, root: str, sql: str, max_show: int = 5) -> int:
    """Assert equal multisets of rows (column order by name); return the row count."""
    cols, drows = duckdb_rows(root, sql)
    srows = spark_df.select(*cols).collect()
    got, want = normalized(srows), normalized(drows)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:max_show]
        missing = [r for r in want if r not in gs][:max_show]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}\ncolumns {cols}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
    return len(got)
