"""Toxicity of texts: gradient-boosted trees over a few dense features, with isotonic calibration.

Besides a fixed list of English insults, the features use words learned from labelled texts, so
that insults of every language with labels count.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Collection

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.rows import documents, numbered, stored

#: Insults, by themselves enough to make a sentence hostile.
INSULTS = frozenset("""
airhead arse arsehole ass asshole bastard bigot bimbo bitch blockhead bonehead bozo brainless brat bullshit clown coward crap creep cretin
crook cunt degenerate despicable dickhead dimwit disgrace disgusting dolt douchebag dumb dumbass dunce dummy fatso fool freak fraud fuck
fucker fucking garbage goon halfwit hypocrite idiot idiotic idiots ignoramus imbecile incompetent jackass jerk knucklehead lame lazybones
liar loser losers lowlife lunatic maggot moron moronic morons motherfucker nitwit numbskull oaf parasite pathetic pig pinhead prick psycho
punk rat repulsive retard scoundrel scum scumbag shit shithead shut simpleton sissy skank slob slut snake stupid stupidity swine thug
trash traitor twat twit vermin vile wanker weasel weirdo whore wimp worthless wretch
""".split()) - {"shut", "snake", "rat", "punk"}
SECOND_PERSON = frozenset("you your yours yourself yourselves ur u ya thou thy thee".split())
#: Letters that digits and signs stand in for, as in "1d10t".
STAND_INS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"} | dict.fromkeys("*._-"))
WORD = re.compile(r"[^\W\d_]+")
#: Words with signs or digits inside or before them. Each run is tried once, so time grows with the text's length alone.
BROKEN = re.compile(r"(?<![a-z])[a-z]++(?:[0-9@$!*._-]++[a-z]++)+|(?<![0-9@$!])[0-9@$!]++[a-z][a-z0-9@$!]*")
EVERY = bytes(range(256))
NOT_UPPER = bytes(set(EVERY) - set(string.ascii_uppercase.encode()))
NOT_SIGNS = bytes(set(EVERY) - set(string.punctuation.encode()))
#: Beyond so many words, a second person says nothing about an insult.
NEAR = 10
FEATURES = ["insults", "insult_rate", "you_rate", "you_near", "capitals", "signs", "shouts", "disguised", "broken_rate", "words",
            "learned", "learned_rate"]
#: A learned word stands in so many toxic texts at least, and so many times as often in toxic texts as in others.
LEAST, LIFT = 3, 16
#: Letters of a word's start, which stands for all forms of the word.
START = 6
#: Training rows fall into so many parts. Each part's features use words learned from the others, since its own would fit it too well.
PARTS = 4


def text_features(text: str | None, learned: Collection[str] = frozenset()) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; a null text counts as empty."""
    lower, raw = (text or "").lower(), (text or "").encode("utf-8", "replace")
    words = WORD.findall(lower)
    size, chars = max(1, len(words)), max(1, len(raw))
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near, k = NEAR, 0
    for i in insults:
        while k < len(you) and you[k] < i:
            k += 1
        near = min([near, *(abs(i - j) for j in you[max(0, k - 1):k + 1])])
    broken = BROKEN.findall(lower)
    hits = sum(w[:START] in learned or w in learned for w in words)
    disguised = sum(w.translate(STAND_INS) in INSULTS for w in broken)
    return [float(min(len(insults), 20)), len(insults) / size, len(you) / size, 1 - near / NEAR, len(raw.translate(None, NOT_UPPER)) / chars,
            len(raw.translate(None, NOT_SIGNS)) / chars, (raw.count(b"!") + raw.count(b"?")) / size, float(min(disguised, 20)), len(broken) / size,
            float(size), float(min(hits, 20)), hits / size]


def features(learned: list[frozenset[str]]) -> Callable[[Column, Column], Column]:
    """The features of a text, with the words that :func:`learned_words` found without the given part."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def of(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, learned[p]) for t, p in zip(texts, parts)], dtype=object)

    return of


@F.pandas_udf(T.ArrayType(T.StringType()))
def forms(texts: pd.Series) -> pd.Series:
    """The distinct words and word starts of each text."""
    words = (set(WORD.findall((t or "").lower())) for t in texts)
    return pd.Series([list(w | {x[:START] for x in w}) for w in words], dtype=object)


def learned_words(samples: DataFrame) -> list[frozenset[str]]:
    """Words and word starts far more frequent in toxic texts: for each part those found without it, then those found in all.

    ``samples`` holds (text, label, part).
    """
    sizes = {(r.label, r.part): r["count"] for r in samples.groupBy("label", "part").count().collect()}
    n = lambda label, part: F.count(F.when((F.col("label") == label) & (F.col("part") == part), 1)).alias(f"n_{label}_{part}")
    counts = (samples.select("label", "part", F.explode(forms("text")).alias("word")).groupBy("word")
              .agg(*[n(label, part) for label in (0, 1) for part in range(PARTS)]))

    def counts_without(part: int) -> Column:
        others = [p for p in range(PARTS) if p != part]
        clean, toxic = (sum(F.col(f"n_{label}_{p}") for p in others) for label in (0, 1))
        n_clean, n_toxic = (sum(sizes.get((label, p), 0) for p in others) for label in (0, 1))
        return (toxic >= LEAST) & (toxic * n_clean >= LIFT * (clean + 0.5) * n_toxic)

    found = counts.select("word", F.array(*[counts_without(p) for p in range(PARTS + 1)]).alias("found")).filter(F.array_contains("found", True)).collect()
    return [frozenset(r.word for r in found if r.found[p]) for p in range(PARTS + 1)]


def id_remainder(id_: Column) -> Column:
    """crc32 of an id's text, modulo 3. Rows with remainder 1 are held out of all training."""
    return F.pmod(F.crc32(id_.cast("string").cast("binary")), F.lit(3))


def train(rows: DataFrame, trees: int = 20, depth: int = 3, seed: int = 7) -> Callable[[DataFrame], DataFrame]:
    """A scorer trained on ``rows`` (features, label 0 or 1, calibrates).

    Some rows train the trees and the others the calibration, which maps what the trees say to the
    share of toxic texts. The scorer adds ``score`` (0 to 1) to a table that has ``features``. Where
    the rows don't hold both labels, there is nothing to learn and every score is 0.
    """
    rows = stored(rows.select(array_to_vector("features").alias("vector"), F.col("label").cast("double").alias("label"), "calibrates").coalesce(4),
                  "toxicity-samples")
    sides = {(r.calibrates, r.label) for r in rows.select("calibrates", "label").distinct().collect()}
    if not {(False, 0.0), (False, 1.0)} <= sides:
        return lambda df: df.withColumn("score", F.lit(0.0))
    trees_ = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, seed=seed).fit(rows.filter("not calibrates"))

    def say(df: DataFrame) -> DataFrame:
        out = trees_.transform(df).withColumn("said", vector_to_array("probability")[1])
        return out.drop(trees_.getRawPredictionCol(), trees_.getProbabilityCol(), trees_.getPredictionCol())

    both = {(True, 0.0), (True, 1.0)} <= sides
    steps = IsotonicRegression(featuresCol="said", labelCol="label", predictionCol="share").fit(say(rows.filter("calibrates") if both else rows))

    def score(df: DataFrame) -> DataFrame:
        out = steps.transform(say(df.withColumn("vector", array_to_vector("features"))))
        # The share alone is flat over wide steps; a little of the trees' own answer keeps texts in order there.
        return out.withColumn("score", 0.98 * F.col("share") + 0.02 * F.col("said")).drop("vector", "said", "share")

    return score


def labelled(texts: DataFrame, labels: DataFrame, most: int = 20_000, seed: int = 7) -> DataFrame:
    """(text, label, part) of at most ``most`` of ``texts`` (row, id, text), those whose ids have the smallest hashes.

    Rows without a label and those held out are left out. An id labelled twice is toxic if one label says so.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("label"))
    order = F.xxhash64(F.lit(seed), "id")
    some = texts.select("row", "id").filter(id_remainder(F.col("id")) != 1).join(known, "id").orderBy(order, "id", "row").limit(most)
    some = stored(some.select("row", "label", F.pmod(order, F.lit(PARTS)).cast("int").alias("part")), "toxicity-labels")
    return stored(texts.join(F.broadcast(some), "row").select("text", "label", "part"), "toxicity-texts")


def learn(texts: DataFrame, labels: DataFrame) -> Callable[[DataFrame, Column], DataFrame]:
    """A scorer learned from the labels of ``texts`` (row, id, text). It adds ``score`` to a table, given the column of its texts."""
    samples = labelled(texts, labels)
    of = features(learned_words(samples))
    score = train(samples.select(of("text", "part").alias("features"), "label", (F.col("part") == 0).alias("calibrates")))
    return lambda df, text: score(df.withColumn("features", of(text, F.lit(PARTS)))).drop("features")


def toxicity(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity score of every document, learned from the labels of those that aren't held out."""
    texts = numbered(documents(spark, base).select("doc_id", "text")).select("row", F.col("doc.doc_id").alias("id"), F.col("doc.text").alias("text"))
    rows = learn(texts, spark.read.parquet(f"{base}/labels.parquet"))(texts.select("id", "text"), F.col("text"))
    return rows.select(F.col("id").alias("doc_id"), F.coalesce(id_remainder(F.col("id")) == 1, F.lit(False)).alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, by a scorer trained on their labels."""
    rows = numbered(docs)
    score = learn(rows.select("row", F.col("doc.doc_id").alias("id"), F.col("doc.text").alias("text")), labels)
    return score(rows.select("doc"), F.col("doc.text")).filter(F.col("score") < threshold).select("doc.*")
