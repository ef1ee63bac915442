import re
from collections import Counter

from tests.llm.made_up import SCHEMA, tables
from tickweave.llm.licenses import NAMES, NOTICES, scan_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def names_in(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(i, label) for label, name in NAMES for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
    return len(words), tuple(sorted(places))


def test_names_equal_brute_force(spark, sf001, odd):
    for df, rows in tables(spark, sf001, odd):
        got = Counter((r.doc_id, r.n_words, tuple((p.start, p.label) for p in r.places if p.named)) for r in scan_licenses(df).collect())
        assert got == Counter((i, *names_in(t)) for i, t in rows)


def test_notices_and_key_phrases(spark):
    texts = [f"/* {notice.upper()} */ é 1" for _, _, notice in NOTICES]
    texts += ["MIT-License, mit  license; the GNU General\nPublic License! commit license", "hereby granted free of charge", "Apache Licenses", None]
    got = [r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()]
    for (label, _, _), r in zip(NOTICES, got):
        assert label in {p.label for p in r.places} and r.score == 1.0
    rest = got[len(NOTICES):]
    assert [(p.start, p.label) for p in rest[0].places if p.named] == [(0, "mit"), (2, "mit"), (6, "gpl")]
    assert [(list(r.places), r.score) for r in rest[1:]] == [([], 0.0)] * 3


def test_short_statements(spark):
    cases = {"Licensed under CC BY-NC 4.0.": {"cc-by-nc"}, "photo: CC BY 3.0": {"cc-by"}, "released under CC-BY": {"cc-by"}, "CC BY-NC-SA": {"cc-by-nc-sa"},
             "a Creative Commons Attribution-ShareAlike 4.0 licence": {"cc-by-sa"}, "// SPDX-License-Identifier: MIT": {"mit"},
             "# SPDX-License-Identifier: BSD-3-Clause": {"bsd"}, "Licensed under the GPLv3, or Apache-2.0": {"gpl", "apache"}, "the ISC license": {"isc"},
             "Mozilla Public License 2.0": {"mpl"}, "LGPL-2.1-or-later": {"lgpl"}, "cc by mail, mit dem Zug, an apache helicopter": set(), "cc": set()}
    got = scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [{p.label for p in r.places} for r in got] == list(cases.values())
    assert [r.score for r in got] == [float(bool(x)) for x in cases.values()] and not any(p.named for r in got for p in r.places)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
