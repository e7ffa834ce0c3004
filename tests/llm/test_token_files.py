"""Token files: exact round trips of the coding, of files and of whole tables."""

import os
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandlens.llm import simple8b, token_files

TEXTS = ["The Cat's 42 mats", "", None, " \t\n ", "naïve café É́ 　x", "a<|endoftext|>b <|startoftext|>", "x\x0by\x0cz\x1c\x85w", "word " * 30_000, "y" * 20_000, "once", "once", "Ά ΣΑΣ ΟΔΟΣ", "e ́ áb"]


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300), st.integers(1, 90))
@settings(max_examples=200, deadline=None)
def test_numbers_of_any_size_come_back(values, block):
    words, firsts = simple8b.encode(np.array(values, np.uint64), block)
    assert simple8b.decode(words).tolist() == values
    # Each block can be read alone.
    parts = np.split(words, firsts[1:])
    assert all(simple8b.decode(part).tolist() == values[i * block : (i + 1) * block] for i, part in enumerate(parts))


def test_small_numbers_share_words():
    assert len(simple8b.encode(np.ones(600, np.uint64))[0]) == 10
    assert len(simple8b.encode(np.full(40, 30_000, np.uint64))[0]) == 10


def test_packing_takes_a_few_times_as_long_as_reading():
    def seconds(call, value):
        began = time.thread_time()
        call(value)
        return time.thread_time() - began

    values = np.random.default_rng(2).integers(0, 49_408, 1 << 20).astype(np.uint64)
    words, _ = simple8b.encode(values)
    packing, reading = (min(seconds(call, value) for _ in range(7)) for call, value in ((lambda v: simple8b.encode(v, 8192), values), (simple8b.decode, words)))
    assert packing < 5 * reading


def test_a_file_gives_single_documents():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 49_408, n).astype(np.uint32) for n in (1, 20_000, 5, 8192, 1)]
    keys = [None, -7, 3, 3, 2**62]
    data = token_files.to_bytes(5, keys, [len(d) for d in docs], np.concatenate(docs)) + bytes(8)
    file = token_files.TokenFile(data)
    assert file.keys == keys and file.place == 5 and file.n_ids == sum(map(len, docs))
    assert all(file.document(i).tolist() == d.tolist() for i, d in enumerate(docs))
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(80))


def test_a_long_file_is_written_and_read_in_little_memory():
    ids, n = np.arange(1 << 14, dtype=np.uint32), 512
    tracemalloc.start()
    try:
        file = token_files.FileBuilder()
        for key in range(n):
            file.add(key, ids.copy())
        data = file.to_bytes(0) + bytes(8)
        packing = tracemalloc.get_traced_memory()[1]
        del file
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        for _, docs in token_files.TokenFile(data).runs():
            assert all(np.array_equal(doc, ids) for doc in docs)
        reading = tracemalloc.get_traced_memory()[1] - before
    finally:
        tracemalloc.stop()
    # Unpacked, the ids alone take 32 MB, and unpacking them all at once several times that.
    assert packing < 2 * len(data) + (40 << 20)
    assert reading < 20 << 20


def test_known_words_take_little_memory():
    encoder = token_files.LowerCaseEncoder(token_files.read_vocabulary())
    text = pa.array([" ".join(f"w{i:x}" for i in range(100_000))])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        list(encoder.encode(text))
        kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert kept < 60 * 100_000


def test_tables_come_back_in_order_of_their_keys(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE))
    keys = [9, 3, 12, 0, -4, 7, 1, 2, 30, 5, 5, 11, None]
    docs = spark.createDataFrame([(k, t, "en", 0) for k, t in zip(keys, TEXTS)], "doc_id long, text string, file string, start int").repartition(3)
    for name, file_ids in (("one", 1 << 20), ("many", 10)):
        path = str(tmp_path / name)
        token_files.write_token_files(docs, path, token_files.read_vocabulary(), file_ids=file_ids)
        got = token_files.read_token_files(spark, path, keep_ids=True).orderBy("start").collect()
        start = 0
        assert [r.doc_id for r in got] == sorted(keys, key=lambda k: -100 if k is None else k)
        for r in got:
            ids = tokenizer.encode(TEXTS[keys.index(r.doc_id)] or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(r.ids))
            start += len(ids)


def test_new_words_with_digits_are_encoded_together():
    encoder = token_files.LowerCaseEncoder(token_files.read_vocabulary())
    tokenizer, calls = encoder._tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counting()
    text = " ".join(f"x{i}y-{i}" for i in range(500)) + " plain words"
    ids = list(encoder.encode(pa.array([text])))
    assert [x.tolist() for x in ids] == [tokenizer.encode(text, add_special_tokens=False).ids]
    assert len(calls) == 2


def test_an_empty_table_and_text_keys(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, token_files.read_vocabulary())
    assert token_files.read_token_files(spark, path).count() == 0
    with pytest.raises(TypeError):
        token_files.write_token_files(spark.createDataFrame([], "doc_id string, text string"), path + "2", token_files.read_vocabulary())


def test_all_documents_equal_the_tokenizer(spark, small):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE))
    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: r for r in token_files.tokenised_documents(spark, small).collect()}
    start = 0
    assert got.keys() == texts.keys()
    for key in sorted(texts):
        ids = np.array(tokenizer.encode(texts[key] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
