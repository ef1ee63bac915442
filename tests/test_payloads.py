import json
import math

import pytest
from pyspark.sql import functions as F
from tickweave.sources import read_table

NUMERIC = ("DOUBLE", "FLOAT")


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    return None


def brute_flatten(rows):
    out = {}
    for rid, payload in rows:
        try:
            doc = json.loads(payload)
        except (ValueError, TypeError):
            continue
        res = doc.get("results") if isinstance(doc, dict) else None
        if not isinstance(res, dict) or not res:
            continue
        names = sorted(res)
        ids = next((res[f]["idColumn"]["values"] for f in names
                    if (res[f].get("idColumn") or {}).get("values")), None)
        if ids is None:
            continue

        def sec(name):
            for f in names:
                for s in res[f].get("secondaryColumns") or []:
                    if (s.get("name") or "").strip().upper() == name:
                        return s.get("values")
            return None
        dates, ccys = sec("DATE"), sec("CURRENCY")
        for f in names:
            vc = res[f].get("valuesColumn") or {}
            vals = vc.get("values") or []
            vt = (vc.get("type") or "").strip().upper() or None
            if vt and (vt in NUMERIC or vt.startswith("INT")):
                num = True
            elif vt in ("STRING", "DATE", "DATETIME"):
                num = False
            else:
                num = all(v is None or _is_num(v) for v in vals)
            for i, t in enumerate(ids):
                v = vals[i] if i < len(vals) else None
                vn = float(v) if num and _is_num(v) else None
                vt_ = None
                if not num and v is not None:
                    vt_ = _text(v) if not _is_num(v) else None
                d = dates[i] if dates is not None and i < len(dates) else None
                c = ccys[i] if ccys is not None and i < len(ccys) else None
                out[(rid, i, f)] = (t if t is not None else "", vn, vt_, d, c, v)
    return out


def brute_paths(doc, path=""):
    if isinstance(doc, dict):
        for k, v in doc.items():
            yield from brute_paths(v, k if path == "" else f"{path}.{k}")
    elif isinstance(doc, list):
        for i, v in enumerate(doc):
            yield from brute_paths(v, f"{path}[{i}]")
    else:
        yield path, doc


def test_column_profile_exact_counts(spark, odd):
    from tickweave.plans import profile as pr
    got = {(r.table_name, r.column_name): r for r in pr.column_profile(spark, odd).collect()}
    for t in pr.PROFILED_TABLES:
        df = read_table(spark, odd, t)
        n = df.count()
        for c in df.columns:
            g = got[(t, c)]
            assert g.rows == n
            assert g.nulls == df.filter(F.col(c).isNull()).count()
            exact = df.select(c).dropna().distinct().count()
            assert abs(g.distinct_approx - exact) <= max(1, 0.05 * exact)


def test_preview_cuts_and_flags(spark):
    from tickweave.plans import profile as pr
    rows = [(i, f"T{i}", "x" * (i * 30)) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "security_id long, ticker string, name string")
    got = pr.preview(df, ["security_id"], max_rows=3, max_chars=80).orderBy("security_id").collect()
    assert [r.security_id for r in got] == [1, 2, 3]
    assert [len(r.name) for r in got] == [30, 60, 80]
    assert [r.truncated for r in got] == [False, False, True]
    assert all(r.rows_truncated for r in got)
    full = pr.preview(df, ["security_id"], max_rows=5).collect()
    assert not any(r.rows_truncated for r in full)


def test_unflatten_ignores_other_paths(spark):
    from tickweave.plans import profile as pr
    rows = [("A.tickData[0].value", "1.5"), ("A.tickData[0].size", "10"), ("A.tickData[1].value", "2"),
            ("A.meta.count", "2"), ("B.x.tickData[0].value", "7")]
    got = {(r.prefix, r.position): (r.value, r.size) for r in
           pr.unflatten_paths(spark.createDataFrame(rows, "path string, value string"), ["value", "size"]).collect()}
    assert got == {("A", 0): ("1.5", "10"), ("A", 1): ("2", None), ("B.x", 0): ("7", None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_preview_matches_sql(spark, request, which):
    from tests.compare import assert_same, duck
    from tickweave.plans import profile as pr
    base = request.getfixturevalue(which)
    assert_same(pr.preview_rows(spark, base), duck(base), pr.PREVIEW_ROWS_SQL)
