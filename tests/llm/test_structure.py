import random
from collections import defaultdict

import pytest

from tests.llm.repairs import report, search
from tickweave.llm import structure
from tickweave.llm.structure import repair_report, repaired

SCHEMA = "conv_id long, turn int, role string, text string, row long, edit string, first boolean"
TEXTS = [None, "", " \n", "Well.", "Well", "Yes! ", "No?\n", "é…", "Ok.", "a: b."]  # Turns made up for the tests.


def chats(seed, conversations, turns):
    draw = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    return [(c if c else None, draw.choice([None, *range(t, t + 3)]), draw.choice(roles), draw.choice(TEXTS), 1, "x", None)
            for c in range(conversations) for t in range(draw.randint(1, turns))]


def expected(rows):
    by_id = defaultdict(list)
    for id_, turn, role, text, *_ in rows:
        by_id[id_].append((turn, role, text))
    return {id_: report(x) for id_, x in by_id.items()}


@pytest.mark.parametrize("block", [2, 4096])
def test_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(structure, "BLOCK", block)
    rows = chats(1, 150, 14)
    got = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == expected(rows) and len(got) == 150


def test_long_conversations(spark):
    """Texts made up for the test: no two turns are equal, and every tenth breaks the order of roles."""
    rows = [(c, t, "user" if t % 2 == 0 or t % 10 == c else "assistant", f"Turn {t}" + "." * (t % 7 > 0), 0, "", None) for c in (1, 3) for t in range(9000)]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    for c in (1, 3):
        assert tuple(got[c])[1:] == expected([r for r in rows if r[0] == c])[c]


def test_repaired_rows_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Again."), (1, 2, "assistant", "Hello.")]  # Made up for the test.
    found, turns = repaired(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert found.first().audit == "DKK"
    assert [(r.role, r.text) for r in turns.orderBy("row", "part").collect()] == [("user", "Again."), ("assistant", "Hello.")]


def test_rules_stand_for_their_texts():
    draw = random.Random(2)
    texts = ["".join(draw.choice("AB") for _ in range(draw.randint(1, 40))) for _ in range(50)] + ["A" * 33, "C"]
    sequences, rules = structure.rules_of(texts)

    def spelled(x):
        return chr(x) if x < 128 else "".join(map(spelled, rules[x - 128]))

    assert ["".join(map(spelled, s)) for s in sequences] == texts
    assert sum(map(len, sequences)) + 2 * len(rules) < sum(map(len, texts))


def test_ropes_compare_like_texts():
    draw = random.Random(3)

    def rope(text):
        if len(text) < 2 or draw.random() < 0.2:
            return structure.leaf(text)
        k = draw.randint(0, len(text))
        return structure.joined(rope(text[:k]), rope(text[k:]))

    for _ in range(3000):
        a, b = ("".join(draw.choice("DK") for _ in range(draw.randint(0, 6))) for _ in range(2))
        assert structure.text_of(rope(a)) == a and structure.comes_first(rope(a), rope(b)) == (a < b)


def test_search_of_no_rows_and_empty_table(spark):
    assert search([]) == (0, "", ())
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0
    one = repair_report(empty, spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(one)[:8] == (5, 0, 0, 0, 0, 0, 0, "")
