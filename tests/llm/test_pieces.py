import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import SCHEMA, tables
from tickweave.llm import pieces
from tickweave.llm.pieces import piece_decoder, piece_encoder

# Texts made up for these tests.
HARD = ["", " ", "a", "a  b", "  lead", "tail  ", "x\x00y", "日本語テキスト 😀😀", " " * 100 + "日x", "a" * 4096, "ion" * 500, "the" * 100, "banana" * 30,
        "▁x▁▁y", "\n\n   z", "́ alone", "<s> </s> <0x41> <unk>", "1234567890" * 20]


@pytest.fixture(scope="module")
def merges():
    return pieces.Merges(pieces.model_bytes())


def test_equals_the_library(spark, sf001, odd, merges):
    for df, _ in tables(spark, sf001, odd):
        got = df.select("text", piece_encoder()("text").alias("ids")).select("text", "ids", piece_decoder()("ids").alias("back")).collect()
        for r in got:
            ids = merges.library.encode(r.text or "", add_bos=True, add_eos=True)
            assert r.ids == ids and r.back == merges.library.decode(ids)


def test_rounds_and_queue_equal_the_library(merges):
    draw = random.Random(1)
    texts = HARD + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60)))
                    for letters in ("abc ", "theion ", "   ab", "éa▁ \n", "ation ") for _ in range(500)]
    words, counts = pieces.words_of(pa.array(texts))
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words.to_pylist()])
    by_few = [pieces.merge_rounds(merges, merges.chars[codes], word, few) for few in (1, 64, 10**9)]
    for other in by_few[1:]:
        assert all((a == b).all() for a, b in zip(by_few[0], other))
    expected = [merges.library.encode(t, add_bos=True, add_eos=True) for t in texts]
    assert pieces.encode_texts(merges, pa.array(texts)).to_pylist() == expected
    assert pieces.encode_texts(merges, pa.array(["cut off", *texts]).slice(1)).to_pylist() == expected
    assert pieces.decode_ids(merges, pa.array(expected, pa.list_(pa.int32()))).to_pylist() == [merges.library.decode(x) for x in expected]


def test_decode_of_odd_ids(spark, merges):
    library = merges.library
    rows = [([1, 264, 10**6, -1, None, 287],), ([],), (None,), ([3 + 0xE6],), ([2, 1],), ([0, 264],)]
    got = [r[0] for r in spark.createDataFrame(rows, "ids array<int>").select(piece_decoder()("ids")).collect()]
    assert got == [library.decode(x) for x in ([264, 287], [], [], [3 + 0xE6], [], [0, 264])]


def test_packed_ids(spark):
    got = spark.createDataFrame([([1, 300],), ([],), (None,)], "ids array<int>").select(pieces.packed("ids")).collect()
    assert [bytes(r[0]) for r in got] == [b"\x01\0\0\0\x2c\x01\0\0", b"", b""]


def test_digests_of_documents(spark, sf001, merges):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = pieces.piece_encoded_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = merges.library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == sha256(merges.library.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    assert spark.createDataFrame([], SCHEMA).select(piece_encoder()("text")).collect() == []
