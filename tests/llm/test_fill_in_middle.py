"""Texts with their middle put last, against plain Python and back again."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from brandlens.llm import fill_in_middle as fim

ODD = ["", None, "one line", "\n", "\n\n\n", "a\nb\nc", "é\n日本\n😀😀\nend\n", "has <S> inside\nand more", "a<\n<P\nS>\nM>\n", "x" * 100_000 + "\n" + "y\n" * 50_000, "r\r\nn m\x0b\n", "a\nb\nc"]


def expected(key, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in fim.MARKS):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


def test_odd_texts_equal_plain_python(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD * 4)] + [(None, "a\nb", "clash"), (5, "a\nb\nc", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, [(r.doc_id, *r[1:6]) for r in got])) == sorted(repr((k, *expected(k, t))) for k, t, _ in rows)
    texts = {k: t or "" for k, t, _ in rows}
    assert all(r.back == texts[r.doc_id] for r in got)


def test_all_documents_equal_plain_python(spark, small):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: tuple(r)[1:] for r in fim.rearranged_documents(spark, small).collect()}
    want = {k: expected(k, t) for k, t in texts.items()}
    assert got == {k: (*w[:4], sha(w[4]), sha(texts[k] or "")) for k, w in want.items()}


def test_rates_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc") for i in range(400)], "doc_id long, text string")
    forms = [r.form for r in fim.fill_in_middle(docs, rate=50, suffix_first=0).collect()]
    assert set(forms) == {"plain", "psm"} and 150 < forms.count("plain") < 250
    assert fim.fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("most_error", [0, 1, 127, 5000])
def test_the_index_is_exact(most_error):
    rng = np.random.default_rng(3)
    for offsets in (np.array([0]), np.arange(5000) * 7, np.cumsum(rng.integers(1, 90, 20_000)), np.cumsum(rng.pareto(0.6, 3000).astype(np.int64) + 1)):
        index = fim.RankIndex(offsets, most_error)
        assert index.at(np.arange(len(offsets))).tolist() == offsets.tolist()
    assert len(fim.RankIndex(np.arange(5000) * 7, most_error).starts) == 1
