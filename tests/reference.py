"""Plain-Python statements of what the queries compute, written directly from
their definitions and run over the Parquet files with pandas.  They are slow
and simple on purpose, to check the Spark jobs against."""

from __future__ import annotations

import json
import re

import pandas as pd

TOKEN = re.compile(r"[^\W_](?:[^\s\x1c-\x1f]*[^\W_])?")


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def decode(v):
    return None if v is None else bytes(v).decode("utf-8", errors="replace")


def _reject_constant(c):
    raise ValueError(c)


def parse_json(text):
    """(ok, value): ok when text is exactly one strict JSON text."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def field_text(obj, name):
    if not isinstance(obj, dict) or name not in obj:
        return None
    v = obj[name]
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def records_once(df: pd.DataFrame, key=("topic", "partition", "offset")) -> pd.DataFrame:
    return df.drop_duplicates(list(key))


def decoded_mentions(tables_dir: str) -> pd.DataFrame:
    df = records_once(read(tables_dir, "mention_records"))
    df = df[df.topic == "mentions"]
    out = []
    for r in df.itertuples():
        empty = r.value is None or len(r.value) == 0
        text = None if empty else decode(r.value)
        ok, obj = (False, None) if empty else parse_json(text)
        tweet, company = field_text(obj, "tweet"), field_text(obj, "company")
        if empty:
            status = "empty"
        elif not ok:
            status = "malformed"
        elif tweet is not None and company is not None:
            status = "ok"
        else:
            status = "incomplete"
        out.append((r.partition, r.offset, r.timestamp, tweet, company, status, text))
    return pd.DataFrame(out, columns=["partition", "offset", "event_time", "tweet", "company", "status", "raw"])


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def polarity(text, lexicon: pd.DataFrame):
    if text is None:
        return None
    lex = {r.term: r for r in lexicon.itertuples()}
    toks = tokens(text)
    vals = []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if e is None or e.kind != "word" or pd.isna(e.polarity):
            continue
        p = e.polarity
        prev = lex.get(toks[i - 1]) if i >= 1 else None
        prev2 = lex.get(toks[i - 2]) if i >= 2 else None
        intens = prev is not None and prev.kind in ("booster", "dampener")
        if intens:
            scale = 1.0 if pd.isna(prev.intensity) else prev.intensity
            p = max(-1.0, min(1.0, p * scale))
        if (prev is not None and prev.kind == "negator") or (intens and prev2 is not None and prev2.kind == "negator"):
            p = p * -0.5
        vals.append(p)
    return sum(vals) / len(vals) if vals else 0.0


STORE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?$")


def parse_time(text):
    if text is None or not STORE_TIME.match(text):
        return None
    core = text[:-6] if text.endswith("+00:00") else text
    try:
        return pd.Timestamp(core).to_pydatetime()
    except ValueError:
        return None


def canonical(text):
    if text is None:
        return None
    m = re.fullmatch(r"(negative|neutral|positive)( sentiment)?", text.lower())
    return m.group(1) if m else None


def store_rows(tables_dir: str) -> pd.DataFrame:
    cells = read(tables_dir, "store_cells").drop_duplicates(["row_key", "family", "qualifier", "cell_time"])
    newest = cells.sort_values("cell_time").groupby(["row_key", "qualifier"]).tail(1)
    out = []
    for key, g in newest.groupby("row_key"):
        c = {r.qualifier: r for r in g.itertuples()}

        def text(q):
            if q not in c:
                return None
            t = decode(c[q].value)
            return None if t == "None" else t

        parsed = parse_time(decode(c["time"].value)) if "time" in c else None
        if parsed is None:
            parsed = c["company"].cell_time if "company" in c else (c["sentiment"].cell_time if "sentiment" in c else None)
        out.append((key, text("company"), canonical(text("sentiment")), text("tweet"), parsed))
    return pd.DataFrame(out, columns=["row_key", "company", "sentiment", "tweet", "event_time"])


def cooldown_alerts(mentions: pd.DataFrame, cooldown_us: int) -> set:
    """Sequential scan per company, as the rule states it."""
    m = mentions.assign(t=mentions.event_time.map(lambda x: int(pd.Timestamp(x).value // 1000)))
    m = m.sort_values(["company", "t", "partition", "offset"])
    last, alerts = {}, set()
    for r in m.itertuples():
        L = last.get(r.company)
        if L is None or r.t >= L + cooldown_us:
            alerts.add((int(r.partition), int(r.offset)))
            last[r.company] = r.t
    return alerts


def tag_counts(docs: list[tuple[int, str | None]], names: list[str | None]) -> dict:
    """Occurrences of each name key in each document, scanning the text directly."""
    keys = {n.strip().lower() for n in names if n is not None} - {""}
    out = {}
    for doc_id, text in docs:
        if text is None:
            continue
        t = text.lower()
        for k in keys:
            i = n = 0
            while True:
                j = t.find(k, i)
                if j < 0:
                    break
                if (j == 0 or not t[j - 1].isalnum()) and (j + len(k) >= len(t) or not t[j + len(k)].isalnum()):
                    n += 1
                    i = j + len(k)
                else:
                    i = j + 1
            if n:
                out[(doc_id, k)] = n
    return out
