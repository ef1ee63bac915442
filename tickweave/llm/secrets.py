"""Secrets in texts: known key formats, and random strings told from ordinary identifiers.

Two character Markov models, one of random strings and one of ordinary words and identifiers, are
trained from labelled samples by counting character pairs. A long token is taken for a secret when
its log-likelihood ratio per character is in favour of the random model.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.rows import documents

#: Formats by kind, in the order in which spans with one start are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Stands for characters of spans already found while the rest of a text is searched.
COVER = "\x01"


def whole_runs(characters: str) -> str:
    """Pattern of whole runs of 20 or more of these characters that touch no covered ones."""
    return rf"(?<![\x01{characters}])[{characters}]{{20,}}+(?!\x01)"


#: What the models score: runs of characters that keys in base64, base32 or hexadecimal are made of.
TOKEN = whole_runs("A-Za-z0-9+/_=-")
#: The parts of such runs between separators: behind a long path, a key weighs little in the whole run.
PART = whole_runs("A-Za-z0-9+")
KINDS = [*PATTERNS, "random"]
SPANS = "array<struct<start:int,kind:int,end:int,text:string>>"
CODES = 128
#: Matches whose places are added up together.
BLOCK = 256


def matches(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``, each with the text (``gap``) that lies between it and the one before; the last has only a gap."""
    return F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"), F.split(text, pattern, -1).alias("gap"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, also where ``use`` reads it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans_of(text: Column, pattern: str, kind: int) -> Column:
    """The matches of ``pattern`` as structs of start, kind, end (code points, end exclusive) and text.

    The pieces between matches give the positions. They are added up in blocks, since every step
    copies the spans found so far: a text with many matches copies one block per match, not all.
    """
    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["text"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["text"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        of_block = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return once(of_block, lambda x: F.struct(x["at"].alias("at"), F.array_append(state["blocks"], x["spans"]).alias("blocks")))

    none = F.array().cast(SPANS)
    found = F.filter(matches(text, pattern), lambda x: x["text"].isNotNull())
    blocks = once(found, lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda i: F.slice(all_, i, F.lit(BLOCK))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(blocks, start, add_block, lambda s: F.flatten(s["blocks"]))).otherwise(none)


def covered(text: Column, pattern: str, taken: Callable[[Column], Column]) -> Column:
    """``text`` with every character of the matches that are ``taken`` replaced by ``COVER``; all positions stay."""
    piece = lambda x: F.when(taken(x["text"]), F.repeat(F.lit(COVER), F.length(x["text"]))).otherwise(F.coalesce(x["text"], F.lit("")))
    whole = F.array_join(F.transform(matches(text, pattern), lambda x: F.concat(x["gap"], piece(x))), "")
    return F.when(F.regexp_like(text, F.lit(pattern)), whole).otherwise(text)


def pairs_of(token: Column) -> Column:
    """The character pairs of an ASCII token, each as one number below ``CODES`` squared."""
    code = lambda i: F.ascii(F.substring(token, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: code(i) * CODES + code(i + 1))


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each character pair.

    ``samples`` holds (text, random): labelled ASCII tokens. A pair's probability given its first
    character is smoothed with a count of one over the 65 characters that tokens are made of.
    Other tokens, nulls and tokens of one character are left out. The result has a fixed size.
    """
    pairs = (samples.filter(F.regexp_like("text", F.lit(r"^[\x21-\x7E]{2,}$")) & F.col("random").isNotNull())
             .select("random", F.explode(pairs_of(F.col("text"))).alias("pair")))
    n = lambda random: F.count(F.when(F.col("random") == random, 1))
    counts = pairs.groupBy("pair").agg(n(True).alias("r"), n(False).alias("o"))
    every = samples.sparkSession.range(CODES * CODES).select(F.col("id").cast("int").alias("pair"), F.floor(F.col("id") / CODES).alias("first"))
    counts = every.join(counts, "pair", "left").fillna(0, ["r", "o"])
    totals = counts.groupBy("first").agg(F.sum("r").alias("rs"), F.sum("o").alias("os"))
    share = lambda part, whole: F.log((F.col(part) + 1) / (F.col(whole) + 65))
    ratios = counts.join(totals, "first").select("pair", (share("r", "rs") - share("o", "os")).alias("ratio"))
    row = ratios.agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", "ratio"))), lambda x: x["ratio"]).alias("ratios")).first()
    return [float(x) for x in row.ratios]


def random_score(token: Column, ratios: Column) -> Column:
    """Log-likelihood ratio per character pair: above 0, the token looks random."""
    total = F.aggregate(pairs_of(token), F.lit(0.0), lambda s, pair: s + F.get(ratios, pair))
    return total / (F.length(token) - 1)


def labelled_samples(docs: DataFrame, most: int = 2000) -> DataFrame:
    """(text, random) for training: digests in common encodings, and the ordinary words of some documents.

    Both come from about ``most`` documents, chosen by a hash of their ids. Words that stand in a
    known key format aren't ordinary and are cut out first.
    """
    step = max(1, docs.count() // most)
    some = docs.filter((F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0) & F.col("text").isNotNull())
    key = F.unhex(F.sha2(F.concat(F.lit("sample "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256))
    codes = F.array(F.base64(key), F.lower(F.hex(key)), F.upper(F.regexp_replace(F.base64(F.unhex(F.md5(key))), "[+/=]", "")),
                    F.translate(F.base64(F.reverse(key)), "+/=", "-_"))
    plain = F.col("text")
    for pattern in PATTERNS.values():
        plain = F.regexp_replace(plain, pattern, " ")
    ordinary = some.select(F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).alias("text"), F.lit(False).alias("random"))
    return some.select(F.explode(codes).alias("text"), F.lit(True).alias("random")).unionByName(ordinary)


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: the spans found in the whole text, by start, then kind.

    ``kind`` is an index of ``KINDS``. Each format's matches run from left to right without overlap;
    an assigned value has 6 characters or more. A token of 20 or more characters that overlaps no
    such match is added as ``random`` when it scores above ``threshold``, or else those of its parts
    between separators that do. A null text has no spans, nor has an empty one. A column of ``docs``
    that is named ``secrets`` is replaced. Work grows in step with the text, however many secrets it holds.
    """
    model = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    assigned = lambda match: F.length(F.regexp_extract(match, PATTERNS["assign"], 1)) >= 6
    random = lambda match: random_score(match, model) > threshold
    rows = docs.drop("secrets")
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = [spans_of(F.col("text"), pattern, KINDS.index(kind)) for kind, pattern in PATTERNS.items()]
    rows = rows.select("doc", F.concat(F.filter(found[0], lambda x: assigned(x["text"])), *found[1:]).alias("secrets"),
                       F.translate("text", COVER, " ").alias("rest"))
    for pattern, taken in zip(PATTERNS.values(), (assigned, lambda match: match.isNotNull(), lambda match: match.isNotNull())):
        rows = rows.withColumn("rest", covered(F.col("rest"), pattern, taken))
    for pattern in (TOKEN, PART):
        more = F.filter(spans_of(F.col("rest"), pattern, KINDS.index("random")), lambda x: random(x["text"]))
        rows = rows.select("doc", F.concat("secrets", more).alias("secrets"), covered(F.col("rest"), pattern, random).alias("rest"))
    return rows.select("doc.*", F.array_sort("secrets").alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    docs = documents(spark, base).select("doc_id", "text")
    found = find_secrets(docs, train_models(labelled_samples(docs))).select("doc_id", "secrets")
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda x: x["kind"] < len(PATTERNS))
    return found.select("doc_id", *[of(k) for k in KINDS], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
