"""Order-insensitive comparison of a Spark result with rows from DuckDB or numpy."""

import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits=6, columns=None):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{columns or ''}\n{x}\n!=\n{y}"


def assert_df_matches_sql(df, con, sql, digits=6):
    exp = con.execute(sql).fetchall()
    exp_cols = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in exp_cols], (df.columns, exp_cols)
    assert_same_rows(rows_of(df), exp, digits, df.columns)
