"""Per-company alert cooldown.

Rule: a company's mentions are taken in ``(event_time, partition, offset)``
order; a mention raises an alert when its company has no earlier alert or
its time is at least one cooldown after the company's last alert.
Suppressed mentions do not extend the cooldown, so whether a mention alerts
depends on the last *emitted* alert.  That is a recurrence, not a window
function, and no lag/lead or session window expresses it.

Splitting a hot company
-----------------------
One company may carry a large share of all rows, and most of them may come in
one burst, so the work is not grouped by company.  All mentions are sorted by
company and time and cut after every ``rows_per_chunk`` of them; the part of a
company in one such chunk is a group, so no group is larger.  The recurrence
is solved in three passes:

1. *Chunk summaries* (parallel over chunks).  Inside a chunk the alerts
   follow from a single input, the entry threshold ``E`` = last alert before
   the chunk + cooldown.  ``E`` can only pick one of the mentions in the
   chunk's first cooldown as the chunk's first alert; for each such start the
   pass records where its chain of alerts ends (pointer doubling in numpy).
2. *Entry thresholds* (sequential per company, over summaries only).  Walking
   the chunks in time order resolves each chunk's true entry, one binary
   search per chunk.  This pass reads one row per candidate start, not the
   mentions.
3. *Alerts* (parallel over chunks).  Each chunk recomputes its chain from its
   true entry, and emits decisions for its mentions.

Within a chunk all work is vectorised over whole Arrow batches; a chunk that
spans batches is carried to the next one, so memory holds at most one chunk
plus one batch.  The result equals a sequential scan of each company.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.sinks.tables import materialised

DEFAULT_COOLDOWN = "9 seconds"
DEFAULT_ROWS_PER_CHUNK = 200_000

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def interval_micros(text: str | int) -> int:
    """'9 seconds', '1 hour', '500 milliseconds' (or a number of microseconds)."""
    if isinstance(text, int):
        return text
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * _UNITS[unit])


_MENTION_COLS = ["company", "chunk", "t", "partition", "offset"]  # sort order inside a partition
_SUMMARY_SCHEMA = "company string, chunk long, lo long, end_t long"
_ENTRY_SCHEMA = "company string, chunk long, prev_alert long"
_DECISION_SCHEMA = "company string, t long, partition int, offset long, alerted boolean, last_alert long"


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted batches so that no (company, chunk) group spans two frames."""
    pending = None
    for pdf in batches:
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf.iloc[-1]
        tail = np.ones(len(pdf), dtype=bool)
        for k in keys:
            tail &= (pdf[k] == last[k]).to_numpy()
        # The rows are sorted, so the tail group is a suffix of the frame.
        first_tail = int(np.argmax(tail)) if tail.any() else len(pdf)
        done, pending = pdf.iloc[:first_tail], pdf.iloc[first_tail:].reset_index(drop=True)
        if len(done):
            yield done.reset_index(drop=True)
    if pending is not None and len(pending):
        yield pending


class _Frame:
    """Sorted mentions of whole (company, chunk) groups, as numpy arrays."""

    def __init__(self, pdf: pd.DataFrame, cooldown: int):
        self.pdf = pdf
        self.t = pdf["t"].to_numpy(dtype=np.int64)
        company = pdf["company"].to_numpy(dtype=object)
        chunk = pdf["chunk"].to_numpy(dtype=np.int64)
        n = len(pdf)
        new_group = np.ones(n, dtype=bool)
        new_group[1:] = (company[1:] != company[:-1]) | (chunk[1:] != chunk[:-1])
        self.group = np.cumsum(new_group) - 1
        self.group_first = np.flatnonzero(new_group)
        # First row of each instant: later rows at the same time never alert.
        new_instant = new_group.copy()
        new_instant[1:] |= self.t[1:] != self.t[:-1]
        self.instant_rows = np.flatnonzero(new_instant)
        self.instant_of_row = np.cumsum(new_instant) - 1
        it = self.t[self.instant_rows]
        ig = self.group[self.instant_rows]
        self.chunk_start = self.t[self.group_first]
        # Keys that increase across groups and keep in-group time differences.
        last = np.append(self.group_first[1:], n) - 1
        span = int((self.t[last] - self.chunk_start).max()) + cooldown + 2
        rel = it - self.chunk_start[ig]
        self.key = ig * span + rel
        self.span = span
        self.cooldown = cooldown
        self.it, self.ig = it, ig
        ngroups = len(self.group_first)
        self.g_lo = np.searchsorted(ig, np.arange(ngroups), side="left")
        self.g_hi = np.searchsorted(ig, np.arange(ngroups), side="right")
        nxt = np.searchsorted(self.key, self.key + cooldown, side="left")
        self.nxt = np.minimum(nxt, self.g_hi[ig])  # == group end when none

    def chain(self, starts: np.ndarray) -> np.ndarray:
        """Boolean mask over instants: alerts of each group's chain from ``starts``."""
        alerted = np.zeros(len(self.it), dtype=bool)
        cur = starts.copy()
        ends = self.g_hi.copy()
        active = cur < ends
        while active.any():
            idx = cur[active]
            alerted[idx] = True
            cur[active] = self.nxt[idx]
            active = cur < ends
        return alerted

    def chain_ends(self) -> np.ndarray:
        """For every instant, the last instant of the chain that starts there."""
        m = len(self.it)
        ends = self.g_hi[self.ig]
        f = np.where(self.nxt < ends, self.nxt, np.arange(m))
        while True:
            g = f[f]
            if np.array_equal(g, f):
                return f
            f = g


def _summaries(cooldown: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _groups(batches, ["company", "chunk"]):
            fr = _Frame(pdf, cooldown)
            ends = fr.chain_ends()
            # Candidate starts: instants within the first cooldown of the
            # chunk, plus the first instant after it (or "none").
            ngroups = len(fr.group_first)
            limit = np.searchsorted(fr.key, np.arange(ngroups) * fr.span + cooldown, side="left")
            limit = np.minimum(limit, fr.g_hi)
            counts = limit - fr.g_lo + 1
            grp = np.repeat(np.arange(ngroups), counts)
            offs = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            j = fr.g_lo[grp] + offs
            has_start = j < fr.g_hi[grp]
            jj = np.minimum(j, len(fr.it) - 1)
            end_t = np.where(has_start, fr.it[ends[jj]], np.iinfo(np.int64).min)
            lo = np.where(j > fr.g_lo[grp], fr.it[np.maximum(j - 1, 0)], np.iinfo(np.int64).min)
            # Consecutive starts with the same chain end behave alike: keep the first.
            keep = np.ones(len(j), dtype=bool)
            keep[1:] = (grp[1:] != grp[:-1]) | (end_t[1:] != end_t[:-1])
            first_rows = fr.group_first[grp[keep]]
            out = pd.DataFrame(
                {
                    "company": pdf["company"].to_numpy(dtype=object)[first_rows],
                    "chunk": pdf["chunk"].to_numpy(dtype=np.int64)[first_rows],
                    "lo": pd.array(np.where(lo[keep] == np.iinfo(np.int64).min, 0, lo[keep]), dtype="Int64"),
                    "end_t": pd.array(np.where(end_t[keep] == np.iinfo(np.int64).min, 0, end_t[keep]), dtype="Int64"),
                }
            )
            out.loc[lo[keep] == np.iinfo(np.int64).min, "lo"] = pd.NA
            out.loc[end_t[keep] == np.iinfo(np.int64).min, "end_t"] = pd.NA
            yield out

    return run


def _entries(cooldown: int):
    """Walk each company's chunk summaries in order to find the true entry of every chunk.

    The loop runs once per chunk; inside a chunk the summary row in force is
    found with a binary search over its candidate starts.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        company_cur, last = None, None
        for pdf in _groups(batches, ["company", "chunk"]):
            companies = pdf["company"].to_numpy(dtype=object)
            chunks = pdf["chunk"].to_numpy(dtype=np.int64)
            los = pdf["lo"].to_numpy(dtype="float64", na_value=np.nan)
            ends = pdf["end_t"].to_numpy(dtype="float64", na_value=np.nan)
            n = len(pdf)
            new = np.ones(n, dtype=bool)
            new[1:] = (companies[1:] != companies[:-1]) | (chunks[1:] != chunks[:-1])
            firsts = np.flatnonzero(new)
            stops = np.append(firsts[1:], n)
            out_company, out_chunk, out_prev = [], [], []
            for a, b in zip(firsts.tolist(), stops.tolist()):
                if companies[a] != company_cur:
                    company_cur, last = companies[a], None
                out_company.append(companies[a])
                out_chunk.append(int(chunks[a]))
                out_prev.append(last)
                # Row a is the chunk's own first mention (no lower bound); the
                # others follow in increasing lower bound of the entry.
                chosen = a if last is None else a + int(np.searchsorted(los[a + 1 : b], last + cooldown, side="left"))
                if not np.isnan(ends[chosen]):
                    last = int(ends[chosen])
            yield pd.DataFrame(
                {"company": out_company, "chunk": np.array(out_chunk, dtype=np.int64), "prev_alert": pd.array(out_prev, dtype="Int64")}
            )

    return run


def _decisions(cooldown: int, alerts_only: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _groups(batches, ["company", "chunk"]):
            fr = _Frame(pdf, cooldown)
            prev = pdf["prev_alert"].to_numpy(dtype="float64", na_value=np.nan)[fr.group_first]
            has_prev = ~np.isnan(prev)
            prev_i = np.where(has_prev, prev, 0).astype(np.int64)
            entry_rel = np.where(has_prev, prev_i + cooldown - fr.chunk_start, 0)
            entry_rel = np.clip(entry_rel, 0, fr.span - 1)
            ngroups = len(fr.group_first)
            starts = np.searchsorted(fr.key, np.arange(ngroups) * fr.span + entry_rel, side="left")
            starts = np.minimum(np.maximum(starts, fr.g_lo), fr.g_hi)
            alerted_instant = fr.chain(starts)
            row_is_first = np.zeros(len(pdf), dtype=bool)
            row_is_first[fr.instant_rows] = True
            alerted = row_is_first & alerted_instant[fr.instant_of_row]
            if alerts_only:
                sel = alerted
                out = pdf.loc[sel, ["company", "t", "partition", "offset"]].copy()
                out["alerted"] = True
                out["last_alert"] = out["t"]
                yield out
                continue
            # Latest alert at or before each row: forward fill within the group,
            # falling back to the last alert before the chunk.
            n = len(pdf)
            idx = np.where(alerted, np.arange(n), -1)
            idx = np.maximum.accumulate(idx)
            grp = fr.group
            same_group = (idx >= 0) & (grp[np.maximum(idx, 0)] == grp)
            last = np.where(same_group, fr.t[np.maximum(idx, 0)], np.where(has_prev[grp], prev_i[grp], np.iinfo(np.int64).min))
            out = pdf[["company", "t", "partition", "offset"]].copy()
            out["alerted"] = alerted
            out["last_alert"] = pd.array(np.where(last == np.iinfo(np.int64).min, 0, last), dtype="Int64")
            out.loc[last == np.iinfo(np.int64).min, "last_alert"] = pd.NA
            yield out

    return run


def chunked(mentions: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Each mention once, with the ``chunk`` of at most ``rows_per_chunk`` consecutive mentions it falls in.

    Mentions are consecutive by company and time; a later chunk has a larger
    number.
    """
    ordered = mentions.distinct().orderBy("company", "t", "partition", "offset")
    number = F.monotonically_increasing_id()
    in_partition = number.bitwiseAND(F.lit((1 << 33) - 1))
    return materialised(ordered.withColumn("chunk", number - in_partition % F.lit(rows_per_chunk)), "cooldown-chunks")


def _cooldown(mentions: DataFrame, cooldown: str | int, chunk_width: str | int | None, alerts_only: bool, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    cd = interval_micros(cooldown)
    if cd <= 0:
        raise ValueError("cooldown must be positive")
    prepared = mentions.select("company", F.unix_micros("event_time").alias("t"), "partition", "offset")
    if chunk_width is None:
        grouped = chunked(prepared, rows_per_chunk).repartition("company", "chunk")
    else:
        width = interval_micros(chunk_width)
        if width <= 0:
            raise ValueError("chunk width must be positive")
        # Copies of a record fall in the same partition, so removing them needs no shuffle of its own.
        grouped = prepared.withColumn("chunk", F.floor(F.col("t") / width).cast("long")).repartition("company", "chunk").distinct()
    summaries = grouped.sortWithinPartitions(*_MENTION_COLS).mapInPandas(_summaries(cd), _SUMMARY_SCHEMA)
    entries = (
        summaries.repartition("company")
        .sortWithinPartitions("company", "chunk", F.col("lo").asc_nulls_first())
        .mapInPandas(_entries(cd), _ENTRY_SCHEMA)
    )
    with_entry = grouped.join(entries, ["company", "chunk"], "left")
    return with_entry.sortWithinPartitions(*_MENTION_COLS).mapInPandas(_decisions(cd, alerts_only), _DECISION_SCHEMA)


def throttle_alerts(
    mentions: DataFrame,
    cooldown: str | int = DEFAULT_COOLDOWN,
    chunk_width: str | int | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Alerts raised by the cooldown: ``partition, offset, company, alert_time``.

    ``mentions`` holds valid mentions with ``partition, offset, company,
    event_time``; redelivered copies (identical rows) are allowed.  With
    ``chunk_width`` the timeline is cut into chunks of that width instead of
    ``rows_per_chunk`` mentions each.  Of several mentions of a company at one
    instant, at most the first by (partition, offset) alerts.
    """
    decided = _cooldown(mentions, cooldown, chunk_width, True, rows_per_chunk)
    return decided.select("partition", "offset", "company", F.timestamp_micros("t").alias("alert_time"))


def alert_decisions(
    mentions: DataFrame,
    cooldown: str | int = DEFAULT_COOLDOWN,
    chunk_width: str | int | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """The cooldown decision for every mention.

    ``alerted`` tells whether it raised an alert; ``last_alert_time`` is its
    own time when it did, else the time of the company's latest alert at or
    before it, whose cooldown suppressed it.
    """
    decided = _cooldown(mentions, cooldown, chunk_width, False, rows_per_chunk)
    return decided.select(
        "partition",
        "offset",
        "company",
        F.timestamp_micros("t").alias("event_time"),
        "alerted",
        F.timestamp_micros("last_alert").alias("last_alert_time"),
    )


def cooldown_state(decisions: DataFrame) -> DataFrame:
    """Per-company state after all mentions: last alert, alert count, mention count.

    One aggregation with a map-side combine, so a hot company costs no more
    than a small one.  Companies without an alert are left out.
    """
    return (
        decisions.groupBy("company")
        .agg(
            F.max(F.when(F.col("alerted"), F.col("event_time"))).alias("last_alert_time"),
            F.count(F.when(F.col("alerted"), F.lit(1))).alias("alerts"),
            F.count(F.lit(1)).alias("mentions"),
        )
        .where(F.col("alerts") > 0)
    )
