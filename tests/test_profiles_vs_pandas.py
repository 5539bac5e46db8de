"""Profiles agree with pandas on the menu table."""

import math

from furrow.plans import menu


def close(a, b):
    if a is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def test_describe_numeric_matches_pandas(spark, sf001):
    m = menu.read_menu(spark, sf001)
    got = {r.column: r for r in menu.describe_numeric(m).collect()}
    pdf = m.toPandas()
    d = pdf[menu.numeric_columns(m)].astype("float64").describe()
    for col in d.columns:
        r = got[col]
        assert r["count"] == d.loc["count", col]
        for mine, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"), ("median", "50%"), ("q75", "75%"), ("max", "max")]:
            assert close(r[mine], d.loc[theirs, col]), (col, mine)


def test_describe_strings_matches_pandas(spark, sf001):
    m = menu.read_menu(spark, sf001)
    got = {r.column: r for r in menu.describe_strings(m).collect()}
    pdf = m.toPandas().sort_values("row_no")
    for col in menu.TEXT_COLUMNS:
        s = pdf[col].dropna()
        counts = s.value_counts(sort=False)
        best = counts.max()
        first_seen = {v: i for i, v in reversed(list(enumerate(s)))}
        top = min((v for v, c in counts.items() if c == best), key=lambda v: first_seen[v])
        r = got[col]
        assert (r["count"], r["unique"], r.top, r.freq) == (len(s), s.nunique(), top, best)


def test_zscores_match_numpy(spark, sf001):
    m = menu.read_menu(spark, sf001)
    got = menu.zscores(m).toPandas().set_index("row_no").sort_index()
    pdf = m.toPandas().set_index("row_no").sort_index()
    for c in menu.NUTRIENTS:
        x = pdf[c].astype("float64")
        z = (x - x.mean()) / x.std(ddof=0)
        assert ((got[f"z_{c}"] - z).abs().fillna(0) < 1e-9).all()
