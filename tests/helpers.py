"""Plain-Python references used by the tests."""

import datetime as dt

import duckdb


def day_walk_business_seconds(start, end, holidays, open_hour=8, close_hour=18):
    """Business seconds between two naive UTC datetimes, walking day by day."""
    if start is None or end is None or end <= start:
        return 0.0
    total = 0.0
    day = start.date()
    while day <= end.date():
        if day.weekday() < 5 and day not in holidays:
            lo = dt.datetime.combine(day, dt.time(open_hour))
            hi = dt.datetime.combine(day, dt.time(0)) + dt.timedelta(hours=close_hour)
            lo, hi = max(lo, start), min(hi, end)
            if hi > lo:
                total += (hi - lo).total_seconds()
        day += dt.timedelta(days=1)
    return total


def duck_rows(sql, tables):
    """Run DuckDB SQL over Parquet files registered as views; return sorted rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(rows):
    """Rows as sortable tuples with floats rounded for comparison."""
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, list):
                v = tuple(v)
            t.append(v)
        out.append(tuple(t))
    return sorted(out, key=lambda x: tuple((v is None, str(type(v)), repr(v)) for v in x))


def day_walk_business_micros(start, end, holidays, open_hour=8, close_hour=18):
    """Business microseconds between two naive UTC datetimes, exact (integer arithmetic)."""
    if start is None or end is None or end <= start:
        return 0
    total = 0
    one = dt.timedelta(microseconds=1)
    day = start.date()
    while day <= end.date():
        if day.weekday() < 5 and day not in holidays:
            lo = max(dt.datetime.combine(day, dt.time(open_hour)), start)
            hi = min(dt.datetime.combine(day, dt.time(0)) + dt.timedelta(hours=close_hour), end)
            if hi > lo:
                total += (hi - lo) // one
        day += dt.timedelta(days=1)
    return total
