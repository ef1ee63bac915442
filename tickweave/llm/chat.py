"""Chat formatting as a prefix tree: conversations that begin with the same turns share them.

Every distinct beginning of a conversation is one node, which holds its last turn as formatted text.
The nodes stand one after the other in depth-first order, so each shared turn is written once.
A node carries the position of its first character within its conversations and the intervals of
its ancestors, which are all that its characters may attend to besides the node itself.

Nodes with a single child stand in a row with it. Only rows of nodes have a path and are searched for
ancestors, so a long conversation costs no more than its length. The order comes from a distributed sort
and running sums: no task holds the tree of a first turn that a third of all conversations share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.rows import bound_batches, digest, stored

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning in common chat templates: they may not appear in a text as they are.
CONTROLS = r"(?:\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"
#: The role whose texts are learned from.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """A text in which no control string is left: each gets a backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*{CONTROLS})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{CONTROLS})", "$1$2")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns with the digests of their conversation's beginning, without and with the turn, and the characters before it."""
    now, depth, node, position = object(), 0, b"", 0
    for batch in batches:
        depths, parents, nodes, positions = [], [], [], []
        for id_, text, size in zip(batch.column("conv_id").to_pylist(), batch.column("formatted"), batch.column("size").to_pylist()):
            if id_ != now:
                now, depth, node, position = id_, 0, b"", 0
            depths.append(depth)
            parents.append(node)
            positions.append(position)
            node = blake2b(node + blake2b(text.as_buffer(), digest_size=16).digest(), digest_size=16).digest()
            nodes.append(node)
            depth, position = depth + 1, position + size
        own = [pa.array(depths, pa.int32()), pa.array(parents, pa.binary()), pa.array(nodes, pa.binary()), pa.array(positions, pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *own], [*batch.schema.names, "depth", "parent", "node", "position"])


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations' common tree, and the last node of each conversation.

    ``conversations`` holds (conv_id, turn, role, text); rows with one conv_id are one conversation, also
    those without an id. Turns are ordered by turn, then role and text; nulls come first, and a null
    role or text counts as empty. Repeated rows are turns of their own.

    Nodes: node (16 bytes), start and end (where its formatted text stands in the depth-first order,
    in code points), position (the place of its first character in its conversations), formatted,
    learn_start and learn_end (the characters under the loss mask, null if none), ancestors (the
    intervals before it, from the root; neighbours with a single child share one), row_start (where its
    own row of such nodes begins). Ends: conv_id, node. An empty table has no nodes and no ends.
    """
    bound_batches(conversations.sparkSession)
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", "turn", blank("role"), blank("text")).repartition("conv_id").sortWithinPartitions(*order)
    head = F.concat(F.lit(BEGIN), F.url_encode("role"), F.lit("\n"))
    formatted = F.concat(head, escaped(F.col("text")), F.lit(END + "\n"))
    rows = rows.select("conv_id", formatted.alias("formatted"), F.length(formatted).alias("size"), F.when(F.col("role") == LEARNED, F.length(head)).alias("learn_start"))
    kinds = ", ".join(f"{c} {kind}" for c, kind in rows.dtypes)
    turns = stored(rows.mapInArrow(_chained, f"{kinds}, depth int, parent binary, node binary, position long"), "conversations")
    ends = turns.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    links = turns.groupBy("node").agg(F.first("parent").alias("parent"))
    forks = links.groupBy("parent").agg(F.count(F.lit(1)).alias("children")).filter("children > 1 and parent <> X''").select("parent", F.lit(True).alias("fork"))
    # First turns have no parent to look up; a key of their own keeps them from meeting in one task.
    parent = F.when(F.col("depth") > 0, F.col("parent")).otherwise(digest(F.coalesce(F.col("conv_id").cast("string"), F.lit(""))))
    places = turns.select("conv_id", "depth", "node", parent.alias("parent")).join(forks, "parent", "left")
    places = stored(places.select("conv_id", "depth", "node", (F.col("fork").isNotNull() | (F.col("depth") == 0)).alias("fork")), "turn-places")
    before = Window.partitionBy("conv_id").orderBy("depth")
    heads = stored(places.filter("fork").select("node", F.collect_list("node").over(before).alias("path")).groupBy("node").agg(F.first("path").alias("path")), "row-paths")
    places = places.select("node", F.last(F.when(F.col("fork"), F.col("node")), ignorenulls=True).over(before).alias("row"))
    owner = places.groupBy("node").agg(F.first("row").alias("row")).join(heads.withColumnRenamed("node", "row"), "row")
    nodes = turns.groupBy("node").agg(*[F.first(c).alias(c) for c in ("depth", "position", "formatted", "size", "learn_start")]).join(owner, "node")
    nodes = stored(nodes.repartitionByRange("path", "depth").withColumn("part", F.spark_partition_id()), "nodes")
    sums = nodes.groupBy("part").agg(F.sum("size").alias("total"))  # one row per partition
    offsets = sums.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("path", "depth")) - F.col("size")
    nodes = nodes.withColumn("inside", inside).join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("inside"))
    nodes = stored(nodes.select("node", "row", "start", (F.col("start") + F.col("size")).alias("end"), "position", "formatted", "learn_start",
                                F.when(F.col("learn_start").isNotNull(), F.col("size") - len(END) - 1).alias("learn_end")), "placed-nodes")
    spans = stored(nodes.groupBy("row").agg(F.min("start").alias("start"), F.max("end").alias("end")), "row-spans")
    above = (heads.select(F.col("node").alias("below"), F.posexplode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("depth", "row")).join(spans, "row")
             .groupBy("below").agg(F.array_sort(F.collect_list(F.struct("depth", "start", "end"))).alias("above")))
    rows_ = spans.select("row", F.col("start").alias("row_start")).join(above.withColumnRenamed("below", "row"), "row", "left")
    none = F.array().cast("array<struct<start:long,end:long>>")
    earlier = F.coalesce(F.transform("above", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))), none)
    own = F.when(F.col("start") > F.col("row_start"), F.array(F.struct(F.col("row_start").alias("start"), F.col("start").alias("end")))).otherwise(none)
    return stored(nodes.join(rows_, "row").withColumn("ancestors", F.concat(earlier, own)).drop("above", "row"), "prefix-tree"), ends


def read_conversations(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Conversations read back from the tree by intervals: conv_id, formatted, turns (role, text) and learned.

    ``learned`` is all text under the loss mask, without escapes, in order and with nothing between.
    """
    # Up to its last node, a conversation covers whole rows of nodes from their beginning.
    earlier = F.filter("ancestors", lambda a: a["start"] < F.col("row_start"))
    own = F.array(F.struct(F.col("row_start").alias("start"), "end"))
    spans = ends.join(nodes.select("node", F.explode(F.concat(earlier, own)).alias("span")), "node")
    seen = spans.select("conv_id", F.col("span.start").alias("row_start"), F.col("span.end").alias("high"))
    mask = unescaped(F.expr("substring(formatted, learn_start + 1, learn_end - learn_start)"))
    texts = nodes.select("row_start", "start", "position", "formatted", F.coalesce(mask, F.lit("")).alias("learned"))
    parts = seen.join(texts, "row_start").filter(F.col("start") < F.col("high"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", "formatted", "learned"))).alias("parts"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    pattern = rf"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
    group = lambda k: F.regexp_extract_all("formatted", F.lit(pattern), F.lit(k))
    turns = F.zip_with(group(1), group(2), lambda role, text: F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text")))
    return (whole.select("conv_id", joined("formatted").alias("formatted"), joined("learned").alias("learned"))
            .select("conv_id", "formatted", turns.alias("turns"), "learned"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Turns, learned text and length of every conversation, read back from the formatted tree."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(*prefix_tree(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
