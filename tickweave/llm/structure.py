"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong role.

A sound conversation is empty or an optional system turn and then user and assistant turns by turns. The
cheapest edits that make one are found over short codes: each row becomes a letter for its role and fault,
and a letter is a matrix that says, for every two states of the pattern, the least cost and the edits
between them. Matrices multiply like numbers, so common pairs of letters are replaced by rules first (Re-Pair)
and each rule's matrix is computed once for all conversations of a batch. Edits are ropes: trees of shared
parts that join and compare without being written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.rows import WHITE, bound_batches, digest, stored

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn. Each role leads on from some.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
SOUND_ENDS = (0, 3)
RIGHT_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Faults by number; a row's letter is A and four times its fault, plus the place of its role in "sua" or 3.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Rows of a conversation are taken together up to so many.
BLOCK = 4096

# ---- Ropes: (size, hash, text, None) or (size, hash, left, right)

PRIME, BASE = 2**61 - 1, 1_000_003
Rope = tuple


@lru_cache(maxsize=100_000)
def _power(n: int) -> int:
    return pow(BASE, n, PRIME)


@lru_cache(maxsize=10_000)
def leaf(text: str) -> Rope:
    return len(text), reduce(lambda h, c: (h * BASE + ord(c)) % PRIME, text, 0), text, None


def joined(a: Rope, b: Rope) -> Rope:
    if not a[0] or not b[0]:
        return a if a[0] else b
    return a[0] + b[0], (a[1] * _power(b[0]) + b[1]) % PRIME, a, b


def text_of(rope: Rope) -> str:
    out, open_ = [], [rope]
    while open_:
        _, _, left, right = open_.pop()
        if right is None:
            out.append(left)
        else:
            open_ += [right, left]
    return "".join(out)


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``. Equal parts are skipped by size and hash."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x[:2] == y[:2]:
            continue
        if x[3] is None and y[3] is None:
            n = min(x[0], y[0])
            if x[2][:n] != y[2][:n]:
                return x[2] < y[2]
            left += [leaf(x[2][n:])] * (x[0] > n)
            right += [leaf(y[2][n:])] * (y[0] > n)
        elif y[3] is None or (x[3] is not None and x[0] >= y[0]):
            left += [x[3], x[2]]
            right.append(y)
        else:
            right += [y[3], y[2]]
            left.append(x)
    return bool(right)


# ---- Matrices: {(state before, state after): (cost, edits)}

Matrix = dict


def _keep_best(out: Matrix, key: tuple[int, int], cost: int, edits: Rope) -> None:
    old = out.get(key)
    if old is None or cost < old[0] or (cost == old[0] and comes_first(edits, old[1])):
        out[key] = cost, edits


def product(a: Matrix, b: Matrix) -> Matrix:
    """The edits of two stretches of rows, one after the other."""
    out: Matrix = {}
    for (p, q), (cost, edits) in a.items():
        for r in range(4):
            step = b.get((q, r))
            if step is not None and ((p, r) not in out or cost + step[0] <= out[p, r][0]):
                _keep_best(out, (p, r), cost + step[0], joined(edits, step[1]))
    return out


def inserts() -> Matrix:
    """Turns put in where no row is; each state is reached by the fewest."""
    out = {(p, p): (0, leaf("")) for p in range(4)}
    for p in range(4):
        q = p
        for n in (1, 2):
            q = NEXT[q]["a" if q == 2 else "u"]
            out.setdefault((p, q), (n * INSERT, leaf("I" * n)))
    return out


def letter_matrix(letter: str) -> Matrix:
    """What can be done with one row, after any inserts before it."""
    fault, role = divmod(ord(letter) - ord("A"), 4)
    out: Matrix = {}
    for p in range(4):
        _keep_best(out, (p, p), DELETE, leaf("D"))
        if fault in (SOUND, TRUNCATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            for r, q in NEXT[p].items():
                if r == "sua?"[role]:
                    _keep_best(out, (p, q), extra, leaf("K"))
                if r != "s":
                    _keep_best(out, (p, q), REROLE + extra, leaf("R"))
    return product(inserts(), out)


def rules_of(texts: list[str]) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """``texts`` as numbers below 128 for letters and above for rules, and the pair that each rule stands for.

    As long as a pair of neighbours occurs twice, the most frequent pairs become rules. Pairs that
    share no symbol can't overlap and are replaced together.
    """
    symbols = np.frombuffer("".join(texts).encode(), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        pairs = np.where(owner[1:] == owner[:-1], symbols[:-1] << 32 | symbols[1:], -1)
        found, index, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        counts[found == -1] = 0
        new, used = np.full(len(found), -1), set()
        for k in np.argsort(-counts, kind="stable"):
            pair = int(found[k]) >> 32, int(found[k]) & 0xFFFFFFFF
            if counts[k] < 2 or 2 * counts[k] < counts.max():
                break
            if used.isdisjoint(pair):
                used.update(pair)
                new[k] = 128 + len(rules)
                rules.append(pair)
        hits = np.flatnonzero(new[index] >= 0)
        if not len(hits):
            break
        k = np.arange(len(hits))
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) != 1), k, 0))
        hits = hits[(k - run) % 2 == 0]  # Of a run of equal symbols, every second pair.
        symbols[hits] = new[index[hits]]
        stay = np.ones(len(symbols), bool)
        stay[hits + 1] = False
        symbols, owner = symbols[stay], owner[stay]
    bounds = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
    return [x.tolist() for x in np.split(symbols, bounds)], rules


def matrices(texts: list[str]) -> dict[str, Matrix]:
    """The matrix of each text of letters. A row that has to go is the same letter whatever its role and fault."""
    plain = [t.translate({c: "I" for c in range(ord("I"), ord("Q"))}) for t in texts]
    distinct = list(dict.fromkeys(plain))
    sequences, rules = rules_of(distinct)
    known = {ord(c): letter_matrix(c) for c in "ABCDEFGHI"}
    for i, (a, b) in enumerate(rules):
        known[128 + i] = product(known[a], known[b])
    of = {t: reduce(product, (known[x] for x in s)) for t, s in zip(distinct, sequences)}
    return {t: of[p] for t, p in zip(texts, plain)}


def written(letters: str, audit: str) -> list[str]:
    """What stands in each row's place: k keeps it, u or a changes its role, U and A are turns put in, nothing deletes it."""
    out, now, state, rows = [], "", 0, iter(letters)
    for edit in audit:
        due = "a" if state == 2 else "u"
        if edit == "I":
            now, state = now + due.upper(), NEXT[state][due]
            continue
        own = "sua?"[(ord(next(rows)) - ord("A")) % 4]
        if edit != "D":
            now, state = now + ("k" if edit == "K" else due), NEXT[state][own if edit == "K" else due]
        out.append(now)
        now = ""
    out[-1] += now
    return out


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
MENDED = T.StructType([T.StructField(c, T.LongType()) for c in REPORT] + [
    T.StructField("audit", T.StringType()), T.StructField("edits", T.ArrayType(T.ArrayType(T.StringType())))])


def cheapest(blocks: list[str], of: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given as consecutive blocks of letters."""
    so_far: Matrix = {(0, 0): (0, leaf(""))}
    for block in blocks:
        so_far = product(so_far, of[block])
    ends: Matrix = {}
    for (_, q), (cost, edits) in product(so_far, inserts()).items():
        if q in SOUND_ENDS:
            _keep_best(ends, (0, 0), cost, edits)
    return ends[0, 0][0], text_of(ends[0, 0][1])


@F.arrow_udf(MENDED)
def mended(conversations: pa.Array) -> pa.Array:
    """Faults and cheapest edits of conversations, each a list of blocks (first, letters, low, high, turns)."""
    lists = conversations.to_pylist()
    of = matrices(list({b["letters"] for blocks in lists for b in blocks}))
    known: dict[tuple[str, ...], tuple] = {}
    out = []
    for blocks in lists:
        key = tuple(b["letters"] for b in blocks)
        if key not in known:
            letters = "".join(key)
            faults = [(ord(c) - ord("A")) // 4 for c in letters]
            roles = ["sua?"[(ord(c) - ord("A")) % 4] for c in letters]
            cost, audit = cheapest(list(key), of)
            edits, ends = written(letters, audit), np.cumsum([len(k) for k in key])
            known[key] = ({"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                           "illegal": sum(a + b not in RIGHT_PAIRS for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit,
                           "edits": [edits[e - len(k):e] for k, e in zip(key, ends)]})
        dated = [b for b in blocks if b["turns"]]
        turns = sum(b["turns"] for b in dated) - sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
        out.append({"gaps": dated[-1]["high"] - dated[0]["low"] + 1 - turns if dated else 0, **known[key]})
    return pa.array(out, pa.struct([(c, pa.int64()) for c in REPORT] + [("audit", pa.string()), ("edits", pa.list_(pa.list_(pa.string())))]))


def ordered_rows(conversations: DataFrame) -> DataFrame:
    """(row, conv_id, turn, role, text), stored in the order of ``row``: by conversation, turn, role and text, nulls first."""
    bound_batches(conversations.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id().cast("long")), "turns")
    place = rows.metadataColumn("_metadata")["row_index"]
    return rows.select((F.shiftleft("part", 36) + place).alias("row"), *order)


def letters(rows: DataFrame) -> DataFrame:
    """(row, conv_id, turn, letter): the role and the first fault of every row."""
    firsts = rows.groupBy("conv_id", "role", digest(F.col("text")).alias("digest")).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    text = F.rtrim(F.col("text"), F.lit(WHITE))
    flagged = rows.select("row", "conv_id", "turn", F.substring("role", 1, 1).alias("role"), (text == "").alias("blank"),
                          F.substring(text, -1, 1).isin(".", "!", "?").alias("ended")).join(firsts, "row", "left")
    fault = (F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND))
    role = F.when(F.col("role").isin("s", "u", "a"), F.instr(F.lit("sua"), F.col("role")) - 1).otherwise(3)
    return flagged.select("row", "conv_id", "turn", F.char(ord("A") + 4 * fault + role).alias("letter"))


def repaired(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of (conv_id, turn, role, text), and the rows of the repaired conversations.

    Rows are taken by turn, nulls first, and rows of one turn by role and text; a null role or text counts as
    one blank. Rows without an id are one conversation. A row's first fault counts: ``blank`` (nothing but
    white space), ``duplicate`` (role and text seen before in the conversation), ``truncated`` (no final
    ``.``, ``!`` or ``?``). The report holds the number of each, the missing turn numbers (``gaps``), the
    neighbours whose roles don't follow each other (``illegal``), the ``cost`` of the cheapest repair and its
    edits (``audit``): K keeps a row, R gives it to the user or assistant, D deletes it and I puts in an
    empty turn. Blank and duplicate rows have to go. Of equally cheap repairs the first by name is taken.

    Repaired rows: conv_id, row and part (their order), role and text. An empty table has no report and no rows.
    """
    rows = ordered_rows(conversations)
    block = F.shiftright("row", BLOCK.bit_length() - 1)
    blocks = letters(rows).groupBy("conv_id", block.alias("block")).agg(
        F.min("row").alias("first"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "letter"))), lambda x: x["letter"]), "").alias("letters"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "letters", "low", "high", "turns"))).alias("blocks"))
    found = stored(whole.select("conv_id", F.col("blocks.first").alias("firsts"), mended("blocks").alias("found")).select("conv_id", "firsts", "found.*"), "repairs")
    edits = (found.select(F.explode(F.arrays_zip("firsts", "edits")).alias("block"))
             .select("block.firsts", F.posexplode("block.edits").alias("at", "edit")).filter("edit <> ''")
             .select((F.col("firsts") + F.col("at")).alias("row"), "edit"))
    turns = rows.join(edits, "row").select("conv_id", "row", "role", "text", F.posexplode(F.split("edit", "")).alias("part", "edit"))
    given = F.when(F.lower("edit") == "u", ROLES["u"]).when(F.lower("edit") == "a", ROLES["a"]).otherwise(F.col("role"))
    return (found.drop("firsts", "edits"),
            turns.select("conv_id", "row", "part", given.alias("role"), F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text")))


def _line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, digest) of consecutive lines (conv_id, line) joined by newlines; no conversation is held whole."""
    now, state = None, None
    for batch in batches:
        ids, done = batch.column("conv_id").to_pylist(), []
        for id_, line in zip(ids, batch.column("line")):
            if state is not None and id_ == now:
                state.update(b"\n")
            else:
                done += [(now, state.hexdigest())] if state is not None else []
                now, state = id_, sha256()
            state.update(line.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], batch.schema.field("conv_id").type), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        schema = batch.schema
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], schema.field("conv_id").type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The report of :func:`repaired` with a digest of each repaired conversation's ``role:text`` lines.

    ``ids`` may name conversations (conv_id) that get a row even if no rows of theirs are left.
    """
    report, rows = repaired(conversations)
    kind = report.schema["conv_id"].dataType.simpleString()
    lines = rows.select("conv_id", "row", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "row", "part").select("conv_id", "line")
    digests = lines.mapInArrow(_line_digests, f"conv_id {kind}, sha256 string").withColumnRenamed("conv_id", "owner")
    ids = (report if ids is None else ids).select(F.col("conv_id").alias("id")).distinct()
    either: Column = F.col("id").eqNullSafe(F.col("conv_id"))
    out = ids.join(report, either, "left").join(digests, F.col("id").eqNullSafe(F.col("owner")), "left")
    return out.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in REPORT], F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
