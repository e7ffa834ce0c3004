"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import os
import re
import textwrap
import zlib

import numpy as np
import pytest

from brandlens.llm import decontamination, jaccard, languages, licences, lines, packing, quality, secrets, sharding

SCHEMA = "doc_id long, text string, lang string, n int, score string"
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [BASE, BASE, BASE.upper(), BASE.replace("word59", "other"), BASE.replace("word30", "x"), "one two three", "One  two\nthree", "", None, " \n ", "a b c d e f g", "é" * 50_000, "a b c d e f g h"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", i, "kept") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_texts_match_all_pairs(docs, none):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least))}
    assert jaccard.similar_texts(none).count() == 0


def test_lone_pairs_link_at_every_size(spark):
    # Numbers of shingles; a text has four more words.
    sizes = [(20, 25), (23, 24), (24, 25), (24, 30), (25, 26), (30, 31), (31, 38)]
    rows = [(2 * i + j, " ".join(f"p{i}w{k}" for k in range(n + 4))) for i, pair in enumerate(sizes) for j, n in enumerate(pair)]
    got = {r.doc_id: r.component_id for r in jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i in range(2 * len(sizes))}


def test_packing_keeps_every_token_once(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.read_ranks(), keep_ids=True).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = [p for p in pieces if p.doc_id == i]
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(ids) for p in own)
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack(none, packing.read_ranks()).count() == 0


def test_shards_fit_and_copies_are_paged(spark, none):
    rows = [(i, "x" * (i % 90)) for i in range(400)] + [(1000, "y" * 40)] * 100 + [(2000, "z" * 900), (None, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shard_bytes=500).collect()
    assert len(got) == len(rows)
    sums = {}
    for r in got:
        sums.setdefault(r.shard, []).append(r.doc_bytes)
    assert all(sum(s) <= 500 or max(s) == 900 for s in sums.values())
    assert all(r.shard_bytes == sum(sums[r.shard]) for r in got)
    assert sharding.assign_shards(none).count() == 0


def test_secrets_and_linked_parts(spark, none):
    # Credentials made up for the test.
    opaque = "aB3dE5fG7hJ9kL1mN3pQ5rS7tU9vW1xY3zA5"
    texts = ['é token = "abcdef123" x', "AKIA" + "A1B2" * 4 + " near " + opaque, opaque + " alone", "secret=token:abcdefg", None, ""]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].spans == "assign:2:20" and found[0].n_assign == 1
    assert found[0].base_sha256 == hashlib.sha256(b"assign:2:20").hexdigest()
    assert found[1].spans == f"access:0:20,opaque:26:{26 + len(opaque)}" and found[1].n_access == 1
    assert [found[i].spans for i in (2, 3, 4, 5)] == [""] * 4
    assert secrets.find_secrets(none).count() == 0


def test_licences_in_any_layout(spark, none):
    texts = ["Copyright (c) 2020 Someone\nreleased under the\nMIT licence", "Text.\n** Licensed under CC BY-NC 4.0 **\nMore.", "I read the MIT License.", None, ""]
    found = {r.doc_id: (r.whole_text_licence, r.licences) for r in licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.known_notices(spark)).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["CC-BY-NC-4.0"]), 2: (None, []), 3: (None, []), 4: (None, [])}
    assert licences.find_licences(none, licences.known_notices(spark)).count() == 0


def test_licence_files_and_headers(spark):
    mit, apache = licences.NOTICES["MIT"][-1], licences.NOTICES["Apache-2.0"][-1]
    bsd = licences.NOTICES["BSD-3-Clause"][0]

    def wrapped(text, width, mark="", gap=()):
        # Laid out as files do, with blank lines before the given sentences.
        for start in gap:
            text = text.replace(start, "\0" + start)
        return f"\n{mark}\n".join("\n".join(mark + line for line in textwrap.wrap(part, width)) for part in text.split("\0"))

    mit_file = "The MIT License (MIT)\n\nCopyright (c) 2021 Some One\n\n" + wrapped(mit, 72, gap=("The above copyright", "THE SOFTWARE IS"))
    listed = bsd.replace("Redistributions of", "\n\n1. Redistributions of").replace("Redistributions in", "\n\n2. Redistributions in").replace("Neither the name of the copyright holder", "\n\n3. Neither the name of Made Up, Inc.").replace("THIS SOFTWARE", "\n\nTHIS SOFTWARE")
    header = "#!/bin/sh\n# Copyright 2020 Some One\n#\n" + wrapped(apache, 70, "# ", gap=("You may", "Unless", "See the")) + "\n\necho hello\n"
    cases = [
        (mit_file, "MIT", ["MIT"]),
        (listed, "BSD-3-Clause", ["BSD-3-Clause"]),
        (header, None, ["Apache-2.0"]),
        (mit_file + "\n\n" + header, None, ["Apache-2.0", "MIT"]),
        (mit_file.replace("free of charge", "for a fee"), None, []),
        (mit_file[:-30], None, []),
        ("word " * 300_000 + "\n" + mit_file + "\nline" * 50_000, None, ["MIT"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(cases)] * 2, "doc_id long, text string")
    found = licences.find_licences(docs, licences.known_notices(spark)).collect()
    assert len(found) == 2 * len(cases)
    assert all((r.whole_text_licence, r.licences) == cases[r.doc_id][1:] for r in found)
    assert licences.find_licences(docs, licences.known_notices(spark).where("false")).where("size(licences) > 0").count() == 0


def test_changed_questions_are_found_if_names_correspond(spark, none):
    asked = spark.createDataFrame([(1, "So Mia has 2 apples and gives 1 to Ben, then Mia buys 4 kg more at the shop")], "item_id long, text string")
    texts = ["He said Tom has 7 apples and gives 9 to Eva, then Tom buys 8 pounds more at the shop", "He said Tom has 7 apples and gives 9 to Eva, then Max buys 7 pounds more at the shop", "Tom has apples", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, asked).collect()] == [(0, 1)]
    assert decontamination.find_leaks(none, asked).count() == 0


def test_questions_are_found_after_a_variant_of_their_start(spark):
    asked = spark.createDataFrame([(1, "So Mia has 2 apples and gives 1 to Ben, then Mia buys 4 kg more at the shop")], "item_id long, text string")
    text = "So Tom has 7 apples and gives 9 to Eva, then Tom buys. So Mia has 2 apples and gives 1 to Ben, then Mia buys 4 kg more at the shop"
    docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage, r.agreement) for r in decontamination.find_leaks(docs, asked).collect()] == [(0, 1, 1.0, 1.0)]


def test_two_numbers_of_a_question_may_become_one(spark):
    asked = spark.createDataFrame([(1, "So Mia has 2 apples and gives 1 to Ben, then Mia buys 4 kg more at the shop")], "item_id long, text string")
    docs = spark.createDataFrame([(0, "So Tom has 7 apples and gives 7 to Eva, then Tom buys 7 kg more at the shop")], "doc_id long, text string")
    assert [r.agreement for r in decontamination.find_leaks(docs, asked).collect()] == [1.0]


def test_short_questions_are_found_word_for_word(spark):
    asked = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "How many legs has a spider?"), (3, "")], "item_id long, text string")
    texts = ["Quiz: who wrote Hamlet? Shakespeare.", "Who wrote Emma? How many legs has a spider", "How many legs has a beetle?", "Who", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, asked).collect()) == [(0, 1), (1, 2)]


def test_short_questions_with_other_numbers_but_not_single_words(spark):
    asked = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "Why?"), (3, "How old?")], "item_id long, text string")
    texts = ["What is 6 times 9?", "The committee did not say why it had changed its plan.", "She asked how old it was."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, asked).collect()] == [(0, 1)]


def test_names_at_the_start_of_a_sentence_may_change(spark):
    asked = spark.createDataFrame([(1, "Mia has 12 apples in her basket. Ben gives her 4 more of them. Mia then eats 3 apples. How many are left?")], "item_id long, text string")
    texts = [
        "Ana has 20 apples in her basket. Tom gives her 5 more of them. Ana then eats 8 apples. How many are left?",
        "Ana has 20 apples in her basket. Tom gives her 5 more of them. Tom then eats 8 apples. How many are left?",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (2, "word " * 60_000 + texts[0])], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, asked).collect()) == [(0, 1), (2, 1)]


def test_repeated_passages_stay_once(spark, none):
    long_line = " ".join(f"w{i}" for i in range(60))
    texts = ["Start one.\n" + long_line + "\nEnd one.", "Start two.\n" + long_line + "\nEnd two.", long_line, "short\nlines", "short\nlines", None, "a\x01b"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    got = {r.doc_id: r.text for r in lines.without_repeats(docs).collect()}
    assert got == {0: texts[0], 1: "Start two.\nEnd two.", 2: "", 3: texts[3], 4: texts[4], 5: None, 6: texts[6]}
    assert lines.without_repeats(docs, keep_emptied=False).count() == 6
    assert lines.without_repeats(none).count() == 0


def test_passages_of_several_lines_go_whatever_stands_around_them(spark):
    def passage(i):
        return "\n".join(" ".join(f"p{i}w{k}" for k in range(at, at + 11)) for at in range(0, 55, 11))

    rows = [(2 * i + j, f"Before {i} {j}.\n{passage(i)}\n\nAfter {i} {j}.") for i in range(20) for j in range(2)]
    rows += [(100, "one two\nthree"), (101, "one two\nthree\nfour"), (102, "\n".join(["la " * 9 + "la"] * 4))]
    got = {r.doc_id: r.text for r in lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {i: f"Before {i // 2} 1.\nAfter {i // 2} 1." if i < 100 and i % 2 else t for i, t in rows}
    assert got == want | {102: "\n".join(["la " * 9 + "la"] * 2)}


def _lines(name, n, words=12):
    return [" ".join(f"{name}{i}w{k}" for k in range(words)) for i in range(n)]


def _deduplicated(spark, texts):
    rows = texts if isinstance(texts[0], tuple) else list(enumerate(texts))
    return [r.text for r in lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "text").collect()]


def test_passages_that_no_document_holds_whole_stay(spark):
    p, q, r, x, y = _lines("a", 5)
    texts = ["\n".join(t) for t in ([p, q, x], [y, q, r], [p, q, r])]
    assert _deduplicated(spark, texts) == texts


def test_a_whole_copy_of_each_removed_passage_stays(spark):
    # The third text holds the first copy of "a b", of which others hold each line with another neighbour.
    a, b, c, d, e, f, x, y = _lines("b", 8)
    texts = ["\n".join(t) for t in ([c, a, x], [b, d, y], [c, a, b, d], [e, a, b, f])]
    got = _deduplicated(spark, texts)
    assert any(f"{a}\n{b}" in t for t in got) and got[3] == f"{e}\n{f}"


def test_passages_of_all_lengths_go_whole(spark):
    rows, want = [], []
    for i, (n, words) in enumerate([(2, 26), (3, 17), (5, 11), (9, 6), (4, 25), (20, 5), (1, 60), (30, 3)]):
        passage = "\n".join(_lines(f"q{i}x", n, words))
        for j in range(3):
            around = ["\n".join(_lines(f"r{i}y{j}z{k}", 3, 9)) for k in range(2)]
            rows.append((10 * i + j, f"{around[0]}\n{passage}\n{around[1]}"))
            want.append(rows[-1][1] if j == 0 else "\n".join(around))
    got = _deduplicated(spark, rows)
    kept = [len(g.split()) - len(w.split()) for g, w in zip(got, want)]
    # At the ends of a passage of very short lines a few may stay.
    assert got[:21] == want[:21] and max(kept) <= 12


def test_copies_without_ids_and_clashing_columns(spark):
    passage = "\n".join(_lines("n", 4))
    rows = [(None, f"First.\n{passage}", 1), (None, f"Second.\n{passage}", 2), (None, f"Third.\n{passage}", 3), (None, None, 4), (5, passage, 5), (5, passage, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passages int")
    got = sorted((r.passages, r.text) for r in lines.without_repeats(docs).collect() if r.text is not None)
    assert got == [(1, "First."), (2, "Second."), (3, "Third."), (5, passage), (5, passage)]


def test_very_long_texts_of_repeated_lines(spark):
    long = "\n".join(["over and over the same line of ten words again"] * 40_000)
    got = _deduplicated(spark, [long, "Once.\n" + "\n".join(_lines("m", 3))])
    assert got[0].count("\n") == 1 and got[1].startswith("Once.")


def test_texts_that_lose_nothing_are_not_sent_to_a_join(spark):
    passage = "\n".join(_lines("s", 4))
    rows = [(i, f"Only {i}.\n" + "\n".join(_lines(f"t{i}x", 3))) for i in reversed(range(200))] + [(200 + i, f"Copy {i}.\n{passage}") for i in range(2)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        got = [(r.doc_id, r.text) for r in lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    finally:
        spark.conf.set(threshold, before)
    # A join would have changed their order.
    assert [r for r in got if r[0] < 200] == rows[:200]
    assert sorted(got)[200:] == [rows[200], (201, "Copy 1.")]


def test_samples_are_bounded_without_ids(spark, none):
    rows = [(None, f"text {i}") for i in range(500)] + [(7, f"more {i}") for i in range(500)] + [(None, "copy")] * 500
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = languages.distinct_sample(table, 100).collect()
    assert len(got) == len(set(got)) == 100 and 20 < sum(r.doc_id == 7 for r in got) < 80
    assert languages.distinct_sample(table, 2000).count() == 1001
    assert languages.distinct_sample(none, 100).count() == 0


def test_passages_go_from_texts_with_control_characters(spark):
    # A control character put in for the test.
    passage = "\n".join(" ".join(f"c{n}w{k}" for k in range(12)) for n in range(4))
    docs = spark.createDataFrame([(0, "First.\n" + passage), (1, "Sec\x01ond.\n" + passage + "\nEnd.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.without_repeats(docs).collect()} == {0: "First.\n" + passage, 1: "Sec\x01ond.\nEnd."}


def test_held_out_accuracy(spark, medium, docs, none):
    known = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, medium).where("held_out").join(known, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    rated = quality.document_quality(spark, medium).where("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    assert rated.where("predicted = quality").count() >= 0.93 * rated.count()
    model = languages.fit(docs.select("lang", "text"))
    assert {r.doc_id for r in languages.predict(docs, model).where("lang_pred = 'und'").collect()} == {7, 8, 9}
    assert {r.lang_pred for r in languages.predict(docs, languages.fit(none)).collect()} == {"und"}
    scored = quality.with_scores(docs, quality.fit(none.selectExpr("true AS good", "text")))
    assert scored.columns == docs.columns and scored.where("score BETWEEN 0 AND 1").count() == len(TEXTS)
