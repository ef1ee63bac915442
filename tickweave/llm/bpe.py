"""Byte-pair encoding and decoding of texts through tables of distinct words.

White space always ends a word, so a text's ids are those of its words in a row. Each batch of texts
is split into words, its distinct words are encoded once, and the ids are joined back by position.
Decoding joins ids with the table of pieces. No row leaves its partition.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickweave.llm.rows import documents

TOKENIZER = "word_bpe_49k.json"
#: Texts are taken together up to so many bytes; a longer text is taken alone.
CHUNK_BYTES = 8_000_000
#: The library keeps some 600 bytes a word until a call's results are read, so words go in by portions.
PORTION = 4096


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the word-level one in the folder ``$TOKENIZER_DIR``.

    Its pre-tokenizer must end words at white space, and it must have no decoder of its own: then
    decoding is the pieces joined by spaces.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        text = f.read()
    if json.loads(text).get("decoder") is not None:
        raise ValueError("the tokenizer has a decoder; only pieces joined by spaces are supported")
    return text


@lru_cache(maxsize=2)
def _tokenizer(text: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    out = Tokenizer.from_str(text)
    out.no_truncation()
    out.no_padding()
    return out


@lru_cache(maxsize=2)
def _pieces(text: str) -> pa.Array:
    """The table of pieces by id; null where no piece has the id."""
    names = {i: piece for piece, i in _tokenizer(text).get_vocab(with_added_tokens=True).items()}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def _chunks(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Slices (start, length) of consecutive texts that hold up to ``CHUNK_BYTES`` together."""
    ends = np.cumsum(sizes)
    out, start = [], 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        out.append((start, stop - start))
        start = stop
    return out


def encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """The ids of each text. Distinct words are encoded once."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary
    tables = [pa.array([e.ids for e in tokenizer.encode_batch_fast(distinct.slice(i, PORTION).to_pylist(), add_special_tokens=False)],
                       pa.list_(pa.int32())) for i in range(0, len(distinct), PORTION)]
    by_position = (pa.concat_arrays(tables) if tables else pa.array([], pa.list_(pa.int32()))).take(coded.indices)
    starts = words.offsets.to_numpy() - words.offsets[0].as_py()
    offsets = by_position.offsets.to_numpy()[starts] if len(by_position) else np.zeros(len(texts) + 1, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), by_position.flatten() if len(by_position) else pa.array([], pa.int32()))


def encoder(path: str | None = None):
    """A function of a text column that gives arrays of ids, without special tokens at the ends. Null counts as empty."""
    model = tokenizer_text(path)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = [encode_texts(texts.slice(*s), _tokenizer(model)) for s in _chunks(pc.binary_length(texts).to_numpy())]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Else Spark would encode again for each use of the ids.
    return encode.asNondeterministic()


def decoder(path: str | None = None):
    """A function of a column of id arrays that gives texts: the pieces joined by spaces. Ids without a piece, nulls too, are left out."""
    model = tokenizer_text(path)

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        pieces, out = _pieces(model), []
        for start, length in _chunks(4 * pc.list_value_length(ids).fill_null(0).to_numpy()):
            part = ids.slice(start, length).fill_null([])
            flat = part.flatten()
            known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces))).fill_null(False)
            found = pieces.take(pc.if_else(known, flat, None))
            offsets = part.offsets.to_numpy() - part.offsets[0].as_py()
            if found.null_count:
                offsets = np.concatenate([[0], np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))])[offsets]
                found = found.drop_null()
            out.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), " "))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return decode


def ids_text(ids: Column) -> Column:
    """Ids as decimal numbers joined by one space."""
    return F.array_join(ids.cast("array<string>"), " ")


def encoded_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    ids = documents(spark, base).select("doc_id", encoder(tokenizer)("text").alias("ids"))
    return (ids.select("doc_id", "ids", decoder(tokenizer)("ids").alias("decoded"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids_text(F.col("ids")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
