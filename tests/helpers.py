"""Builders of small message tables for the tests."""

import datetime as dt
import json

from feedpulse.schema import MESSAGE_SCHEMA

T0 = 1704067000  # a 500-second window boundary


def ts(seconds: float) -> dt.datetime:
    """A UTC time as Spark returns it: naive, in UTC."""
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def listing(post: dict) -> str:
    return json.dumps({"kind": "Listing", "data": {"children": [{"kind": "t3", "data": post}]}})


def messages(spark, rows):
    """rows: (seq, arrival seconds, value) or (seq, arrival seconds, feed, value)."""
    out = []
    for r in rows:
        if len(r) == 3:
            seq, at, value = r
            feed = "f"
        else:
            seq, at, feed, value = r
        out.append((seq, ts(at), feed, value))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def post(id_=None, **fields):
    p = {} if id_ is None else {"id": id_}
    p.update(fields)
    return p


_MISSING = object()


def hand_window_rows():
    """The hand-written posts: two repeats, a boundary, ties, dirty flags."""
    def p(id_, title, author, domain, adult, oc, created, subs):
        d = {"id": id_, "title": title, "author": author, "domain": domain}
        for k, v in (("over_18", adult), ("is_original_content", oc),
                     ("created_utc", created), ("subreddit_subscribers", subs)):
            if v is not _MISSING:
                d[k] = v
        return listing(d)
    M = _MISSING
    return [
        (0, T0, p("a", "new game new", "ann", "i.example", True, False, T0 - 100, 100)),
        (1, T0 + 60, p("a", "new game new", "ann", "i.example", True, False, T0 - 100, 999)),
        (2, T0 + 120, p("b", "New game ", "bob", "self.example", False, True, T0, 104)),
        (3, T0 + 499, p("c", " game", "ann", "i.example", M, False, T0 + 199, 98)),
        (4, T0 + 500, p("d", "b a", "zed", "x.example", "TRUE", 1, T0 + 400, M)),
        (5, T0 + 560, p("e", "", "amy", None, False, False, T0 + 400, 200)),
        (6, T0 + 620, p("f", " ", None, "x.example", False, False, M, 230)),
        (7, T0 + 1100, p("b", "New game ", "bob", "self.example", False, True, T0, 250)),
        (8, T0 + 1500, p("g", "solo", None, None, False, True, T0 + 1400, 300)),
    ]


def normalized(pdf):
    """A pandas frame as sorted rows of text, for multiset comparison."""
    import math

    import pandas as pd

    df = pdf.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        else:
            def cell(x):
                if x is None or x is pd.NA or (isinstance(x, float) and math.isnan(x)):
                    return "None"
                if isinstance(x, float):
                    return f"{x:.10g}"
                if isinstance(x, (bytes, bytearray, memoryview)):
                    return bytes(x).hex()
                if hasattr(x, "__len__") and not isinstance(x, (str, bytes)):
                    return str(list(x))
                return str(x)
            df[c] = s.map(cell)
    return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)
