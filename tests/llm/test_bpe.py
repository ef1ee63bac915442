import os

import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import SCHEMA, tables
from tickweave.llm import bpe
from tickweave.llm.bpe import decoder, encoder


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))


def test_equals_the_tokenizers_library(spark, sf001, odd, library):
    for df, _ in tables(spark, sf001, odd):
        got = df.select("text", encoder()("text").alias("ids")).select("text", "ids", decoder()("ids").alias("back")).collect()
        expected = [e.ids for e in library.encode_batch([r.text or "" for r in got], add_special_tokens=False)]
        for r, ids in zip(got, expected):
            assert r.ids == ids and r.back == library.decode(ids, skip_special_tokens=False)


def test_odd_strings(spark, library, monkeypatch):
    # Texts made up for this test.
    texts = ["Don't <|endoftext|>stop<|startoftext|> İSTANBUL ΟΔΟΣ", "é café a b c\x85d", " \x0b\x0c lead", "x\x1cy\x1fz", "¼ ½ ٣ 12'34 _a_",
             "́ alone ̈", "日本語テキスト 😀😀", "A" * 3000, "\x00 nul"]
    got = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("text", encoder()("text").alias("ids")).collect()
    assert [r.ids for r in got] == [library.encode(r.text, add_special_tokens=False).ids for r in got]


def test_decode_leaves_out_unknown_ids(spark, library):
    rows = [([267, 10**6, 320, -1, None],), ([],), (None,), ([49407],)]
    got = [r[0] for r in spark.createDataFrame(rows, "ids array<int>").select(decoder()("ids")).collect()]
    assert got == [library.decode([267, 320]), "", "", "<|endoftext|>"]


def test_chunks_cover_all_texts_in_order(monkeypatch):
    import numpy as np
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 10)
    assert bpe._chunks(np.array([4, 6, 1, 50, 0, 3])) == [(0, 2), (2, 1), (3, 1), (4, 2)]
    assert bpe._chunks(np.array([], int)) == []


def test_empty_table(spark):
    assert spark.createDataFrame([], SCHEMA).select(encoder()("text")).collect() == []
