"""Faults and cheapest repair of one conversation by a plain best-first search."""

import heapq
from hashlib import sha256

WHITE = " \t\n\x0b\x0c\r"
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def search(rows):
    """Cost, edits and lines of the cheapest repair of rows (role, text, fault)."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, out
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(5, "I", i, r, (name, "")) for r, name in (("u", "user"), ("a", "assistant"))]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                steps += [(more, "K", i + 1, role[:1], (role, text))]
                steps += [(1 + more, "R", i + 1, r, (name, text)) for r, name in (("u", "user"), ("a", "assistant"))]
        for price, edit, j, r, line in steps:
            if (last, r) in NEXT:
                heapq.heappush(queue, (cost + price, edits + edit, j, r, (*out, line)))


def report(rows):
    """What the report says of one conversation's rows (turn, role, text)."""
    found = sorted(((t, *(" " if x is None else x for x in (r, text))) for t, r, text in rows),
                   key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, marked = set(), []
    for _, role, text in found:
        end = text.rstrip(WHITE)[-1:]
        marked.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    turns = {t for t, _, _ in found if t is not None}
    cost, audit, lines = search(marked)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[sum(f == name for _, _, f in marked) for name in ("blank", "duplicate", "truncated")],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])), cost, audit,
            sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest())
