"""Documents made up for the tests: nulls, empty and long texts, repeated rows, clashing column names."""

from hashlib import sha256

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string, key string, copy int"
LONG = "Ünder the long réad. " * 2500


def rows():
    texts = [None, "", " \n\t", "same text here", "same  text\nhere", "same text here", "Straße\nwith a shared line\nend",
             "other\n  WITH a shared LINE\t\nend\n", "with a shared line\nwith a shared line", LONG, LONG + " ", LONG[:-3] + "x", "a" * 4096,
             "a" * 4097, "a" * 8192, "x\x0by", "x\x85y", "emoji 😀 text", "É capital É line\né capital é line"]
    ids = [*range(len(texts))]
    out = [(i, t, "en", "big" if i % 3 else None, len(t or ""), 1, "x", "k", 5) for i, t in zip(ids, texts)]
    return [*out, out[3], out[3], (None, "same text here", None, None, None, None, None, None, None), (None, None, None, "tiny", 0, 1, "", "", 1)]


def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def tables(spark, *folders):
    """The made-up documents, then the documents of each folder, each with their rows in Python."""
    for df in [docs(spark), *[spark.read.parquet(f"{x}/documents.parquet") for x in folders]]:
        yield df, [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def digest(text):
    return sha256(text.encode()).hexdigest()
