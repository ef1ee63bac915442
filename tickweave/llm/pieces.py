"""Encoding and decoding of texts with a public SentencePiece model, by merge rounds over flat arrays.

Such a model joins neighbouring symbols of a text, the pair of the best score first, until no two
neighbours form a piece. A blank only ever begins a piece, so words are independent, and the distinct
words of a batch are encoded once. Their symbols lie in one flat array. Each round finds the best pair
of every word, joins its occurrences in all words at once and packs the array; words that are finished
leave it. Characters without a piece become their UTF-8 bytes, for which the model has pieces.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.rows import documents

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
#: Distinct words are merged by portions of so many: a bound on the size of the flat arrays.
PORTION = 16_384
#: Texts are encoded together up to so many bytes, or one text more.
SLICE = 3_000_000
#: Once a round joins fewer than one in so many symbols, the words left are finished pair by pair.
FEW = 64
NEVER = np.iinfo(np.int32).max


class Merges:
    """The tables of one model: symbols, and the pairs that form a piece with their rank (0 is best)."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        data = [i for i in range(size) if lib.is_byte(i)]
        normal = {names[i]: i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        if len(data) != 256 or lib.normalize("  ﬁ  A ") != f"{BLANK * 3}ﬁ{BLANK * 2}A{BLANK}":
            raise ValueError("only models that keep texts as they are and have pieces for bytes are supported")
        if any(BLANK in name.lstrip(BLANK) for name in normal):
            raise ValueError("the model has pieces that go on after a blank; words are not independent in it")
        self.first_byte = data[0]
        symbols = dict(normal)
        for char in sorted({c for name in normal for c in name} - set(normal)):
            symbols[char] = size + len(symbols)  # Only a part of longer pieces: ends as bytes when left alone.
        self.size = size
        self.chars = np.full(0x110000, -1, np.int32)
        for name, i in symbols.items():
            if len(name) == 1:
                self.chars[ord(name)] = i
        self.chars[ord(" ")] = self.chars[ord(BLANK)]
        scores = np.array([lib.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = [(symbols[a], symbols[b], i) for name, i in normal.items() for k in range(1, len(name))
                 if (a := name[:k]) in symbols and (b := name[k:]) in symbols]
        left, right, made = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(rank[made[order]], NEVER).astype(np.int32)
        self.made = np.append(made[order], -1).astype(np.int32)
        text = [name.replace(BLANK, " ").encode() for name in names]
        for i in range(size):
            if lib.is_control(i):
                text[i] = b""
            elif lib.is_unknown(i):
                text[i] = lib.decode([i]).encode()
            elif lib.is_byte(i):
                text[i] = bytes([i - self.first_byte])
        # A second time for the beginning of a text, without the blank put in front.
        self.text = pa.array(text + [t[1:] if name.startswith(BLANK) else t for name, t in zip(names, text)], pa.binary())
        self.dropped = np.array([lib.is_control(i) for i in range(size)])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; NEVER where they form none. Symbols below 0 form none."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.searchsorted(self.keys, key)
        at[(self.keys[at] != key) | (left < 0) | (right < 0)] = len(self.keys) - 1
        return self.ranks[at], self.made[at]


def _one_by_one(merges: Merges, symbols: np.ndarray) -> np.ndarray:
    """Positions' final symbols of one word, -2 where a symbol was taken up by the one before it."""
    n = len(symbols)
    out, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    rank, made = (x.tolist() for x in merges.look_up(symbols[:-1], symbols[1:]))
    queue = [(r, i, m, out[i], out[i + 1]) for i, (r, m) in enumerate(zip(rank, made)) if r != NEVER]
    heapq.heapify(queue)
    known = {}
    while queue:
        _, i, piece, a, b = heapq.heappop(queue)
        j = after[i]
        if out[i] != a or j >= n or out[j] != b:
            continue
        out[i], out[j], after[i] = piece, -2, after[j]
        if after[i] < n:
            before[after[i]] = i
        for p, q in ((before[i], i), (i, after[i])):
            if p >= 0 and q < n:
                pair = out[p], out[q]
                if pair not in known:
                    known[pair] = tuple(int(x[0]) for x in merges.look_up(np.array(pair[:1]), np.array(pair[1:])))
                if known[pair][0] != NEVER:
                    heapq.heappush(queue, (known[pair][0], p, known[pair][1], *pair))
    return np.array(out, np.int32)


def merge_rounds(merges: Merges, symbols: np.ndarray, word: np.ndarray, few: int = FEW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Final symbols of all words with the word and first position of each, in order.

    ``symbols`` is flat and ``word`` holds each one's ascending word number. Of a word's best pair all
    occurrences are joined from the left, up to one that forms an equal or better pair with a
    neighbour: that pair has to go first.
    """
    place = np.arange(len(symbols))
    ends = np.append(word[1:] != word[:-1], True)[:len(word)]
    rank, made = merges.look_up(symbols, np.append(symbols[1:], -1)[:len(symbols)])
    rank[ends] = NEVER
    done = []
    while len(symbols):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        over = best == NEVER
        if over.any():
            done.append((symbols[over], word[over], place[over]))
            symbols, word, place, rank, made, best = (x[~over] for x in (symbols, word, place, rank, made, best))
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == best)
        # Of occurrences that overlap, every second one from the left.
        k = np.arange(len(hits))
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) != 1), k, 0))
        hits = hits[(k - run) % 2 == 0]
        piece, owner, n = made[hits], word[hits], len(symbols)
        joined = np.append(False, (hits[1:] - hits[:-1] == 2) & (owner[1:] == owner[:-1]))
        has_left = (hits > 0) & (word[hits - 1] == owner)
        right_at = np.minimum(hits + 2, n - 1)
        has_right = (hits + 2 < n) & (word[right_at] == owner)
        left = np.where(joined, np.append(-1, piece[:-1]), np.where(has_left, symbols[hits - 1], -1))
        left_rank, left_made = merges.look_up(left, piece)
        right_rank, right_made = merges.look_up(piece, np.where(has_right, symbols[right_at], -1))
        stops = np.minimum(left_rank, right_rank) <= rank[hits]
        stopped = np.cumsum(stops) - stops
        first = np.append(True, owner[1:] != owner[:-1])
        go = stopped == np.maximum.accumulate(np.where(first, stopped, 0))
        hits, piece, joined, has_left = hits[go], piece[go], joined[go], has_left[go]
        symbols[hits], rank[hits], made[hits] = piece, right_rank[go], right_made[go]
        at = (hits - 1 - joined)[has_left]
        rank[at], made[at] = left_rank[go][has_left], left_made[go][has_left]
        stay = np.ones(n, bool)
        stay[hits + 1] = False
        symbols, word, place, rank, made = (x[stay] for x in (symbols, word, place, rank, made))
        if len(hits) * few < len(symbols):
            bounds = np.append(np.flatnonzero(np.append(True, word[1:] != word[:-1])), len(word))
            symbols = np.concatenate([_one_by_one(merges, symbols[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
            done.append(tuple(x[symbols != -2] for x in (symbols, word, place)))
            break
    symbols, word, place = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word, place)
    order = np.argsort(place, kind="stable")
    return symbols[order], word[order], place[order]


def encode_words(merges: Merges, words: pa.Array) -> pa.ListArray:
    """The ids of each word; a word begins with its blanks."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy()
    symbols, word, place = merge_rounds(merges, merges.chars[codes], np.repeat(np.arange(len(words)), sizes))
    alone = (symbols < 0) | (symbols >= merges.size)
    lost = codes[place[alone]]
    width = np.ones(len(symbols), np.int64)
    width[alone] = 1 + (lost > 0x7F) + (lost > 0x7FF) + (lost > 0xFFFF).astype(np.int64)
    ids = np.repeat(symbols, width)
    ids[np.repeat(alone, width)] = merges.first_byte + np.frombuffer(lost.tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int32)
    counts = np.bincount(np.repeat(word, width), minlength=len(words))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in a row, and the number of words of each text.

    A text gets a blank in front unless it is empty, and a word goes from a blank after another character to the next such blank.
    """
    texts = pc.replace_substring(texts, BLANK, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    begins[:offsets[0]] = False
    at = np.flatnonzero(begins).astype(np.int32)
    counts = np.diff(np.searchsorted(at, offsets))
    bounds = pa.py_buffer(np.append(at, offsets[-1]).astype(np.int32))
    return pa.StringArray.from_buffers(len(at), bounds, pa.py_buffer(data)), counts


def encode_texts(merges: Merges, texts: pa.Array) -> pa.ListArray:
    """The ids of each text between the model's begin and end ids."""
    words, counts = words_of(texts)
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    ends = pa.array([[merges.library.bos_id()], [merges.library.eos_id()]], pa.list_(pa.int32()))
    table = pa.concat_arrays([encode_words(merges, distinct.slice(i, PORTION)) for i in range(0, len(distinct), PORTION)] + [ends])
    text = np.repeat(np.arange(len(texts)), counts)
    stops = np.cumsum(counts + 2)
    index = np.full(len(words) + 2 * len(texts), len(distinct))
    index[stops - 1] = len(distinct) + 1
    index[np.arange(len(words)) + 2 * text + 1] = coded.indices.to_numpy()
    ids = table.take(pa.array(index, pa.int32()))
    offsets = ids.offsets.to_numpy()[np.append(0, stops)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.values)


def decode_ids(merges: Merges, ids: pa.Array) -> pa.Array:
    """The text of each array of ids: its pieces in a row, without the blank put in front when it was encoded."""
    ids = ids.fill_null([])
    flat = ids.flatten()
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, merges.size)).fill_null(False).to_numpy(zero_copy_only=False)
    known[known] = ~merges.dropped[flat.to_numpy(zero_copy_only=False)[known].astype(np.int64)]
    offsets = np.append(0, np.cumsum(known))[offsets]
    flat = flat.filter(pa.array(known)).to_numpy()
    shown = flat.copy()
    shown[offsets[:-1][offsets[:-1] < offsets[1:]]] += merges.size
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), merges.text.take(pa.array(shown))), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # Pieces of bytes that form no characters.
        return pa.array([merges.library.decode(x.tolist()) for x in np.split(flat, offsets[1:-1])], pa.string())


@lru_cache(maxsize=2)
def _merges(model: bytes) -> Merges:
    return Merges(model)


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``, by default that of the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def piece_encoder(path: str | None = None):
    """A function of a text column that gives arrays of ids, between the begin and end ids. Null counts as empty."""
    model = model_bytes(path)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE
        bounds = [*np.flatnonzero(np.diff(part, prepend=-1)), len(texts)]
        return pa.concat_arrays([encode_texts(_merges(model), texts.slice(a, b - a)) for a, b in zip([0, *bounds[1:-1]], bounds[1:] or [0])])

    # Else Spark would encode again for each use of the ids.
    return encode.asNondeterministic()


def piece_decoder(path: str | None = None):
    """A function of a column of id arrays that gives texts. Ids without a piece, nulls too, are left out; a null array is an empty text."""
    model = model_bytes(path)

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(_merges(model), ids)

    return decode


@F.arrow_udf(T.BinaryType())
def packed(ids: pa.Array) -> pa.Array:
    """Each array of ids as little-endian 32-bit integers in a row."""
    ids = ids.fill_null([])
    data = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    offsets = 4 * (ids.offsets.to_numpy() - ids.offsets[0].as_py())
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def piece_encoded_documents(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    ids = documents(spark, base).select("doc_id", piece_encoder(model)("text").alias("ids"))
    return (ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), packed("ids").alias("packed"), piece_decoder(model)("ids").alias("decoded"))
            .select("doc_id", "n_tokens", F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
