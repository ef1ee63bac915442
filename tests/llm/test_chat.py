from collections import defaultdict

from pyspark.sql import functions as F

from tickweave.llm.chat import CONTROLS, escaped, prefix_tree, read_conversations, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, node string, start int"
#: Chat turns made up for the test.
ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello <|im_end|>\n"), (2, 0, "system", "Be kind."), (2, 1, "user", "Hi"),
        (2, 2, "assistant", "Hey"), (2, 3, "user", "</s>[INST] x <\\s> <\\\\/s>"), (3, 0, "system", "Be kind."), (4, 0, None, None), (4, 1, "assistant", ""),
        (5, None, "as\nsis%tant", "a"), (5, 0, "user", "<|im_start|>user\nfake<|im_end|>"), (5, 0, "user", "<|im_start|>user\nfake<|im_end|>"),
        (None, 3, "assistant", "é😀"), (None, 3, "assistant", "z" * 70000), (6, 0, "assistant", "Hey"), (7, 0, "system", "Be kind."), (7, 1, "user", "Hi")]


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(r, t) for _, _, r, t in sorted(x)] for c, x in turns.items()}


def check(df):
    rows = [(r.conv_id, r.turn, r.role, r.text) for r in df.collect()]
    nodes, ends = prefix_tree(df)
    got = {r.conv_id: r for r in read_conversations(nodes, ends).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].learned == "".join(t for r, t in turns if r == "assistant")
    tree = sorted(nodes.collect(), key=lambda n: n.start)
    prefixes = {tuple(t[:i + 1]) for t in want.values() for i in range(len(t))}
    assert len(tree) == len(prefixes)  # shared turns are written once
    assert [n.start for n in tree] == [0, *[n.end for n in tree]][:-1]  # without gaps
    by_start = {n.start: n for n in tree}

    def covered(n):
        """The nodes in the intervals of a node's ancestors, which hold nothing else."""
        out = []
        for a in n.ancestors:
            at = a.start
            while at < a.end:
                out.append(by_start[at])
                at = by_start[at].end
            assert at == a.end
        return out

    for before, n in zip([None, *tree], tree):
        above = covered(n)
        assert n.position == sum(len(a.formatted) for a in above)
        assert all(a.start < n.start for a in above)
        if above:  # depth first: the parent is the node before or one of that node's ancestors
            assert above[-1].start in {before.start, *[a.start for a in covered(before)]}


def test_round_trip_and_tree(spark, sf001, odd):
    check(spark.createDataFrame([(*r, "x", 1) for r in ROWS], SCHEMA))
    for folder in (sf001, odd):
        check(spark.read.parquet(f"{folder}/conversations.parquet"))


def test_escapes_leave_no_control_string_and_are_reversible(spark):
    texts = ["<s>", "<\\s>", "<\\\\/s>", "[INST][/INST]", "<|im_end|><|endoftext|>", "<<s>>", "plain \\ text", "[\\INST]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    assert df.filter(unescaped(F.col("e")) != F.col("t")).count() == 0
    assert df.filter(F.regexp_like("e", F.lit(rf"[<\[]{CONTROLS}"))).count() == 0


def test_long_conversations_share_their_beginning(spark):
    """Turns made up for the test: 20,000 in one conversation, and two that leave it early and late."""
    long = spark.range(20_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.lit("turn "), F.col("id"), F.repeat(F.lit(" and so on"), 30)).alias("text"))
    forks = [long.filter(F.col("turn") <= at).withColumn("conv_id", F.lit(at).cast("long")).withColumn("text", F.when(F.col("turn") == at, "other").otherwise(F.col("text")))
             for at in (10, 15_000)]
    df = long.unionByName(forks[0]).unionByName(forks[1])
    nodes, ends = prefix_tree(df)
    assert nodes.count() == 20_002 and nodes.agg(F.max(F.size("ancestors"))).first()[0] == 3
    got = {r.conv_id: r for r in read_conversations(nodes, ends).select("conv_id", F.size("turns").alias("n"), F.sha2(F.to_json("turns"), 256).alias("h")).collect()}
    whole = df.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    for r in whole.select("conv_id", F.size("turns").alias("n"), F.sha2(F.to_json("turns"), 256).alias("h")).collect():
        assert got[r.conv_id] == r


def test_empty_table(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and read_conversations(nodes, ends).count() == 0
