"""Repairing the structure of conversations by the cheapest list of edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. Each turn is kept (K), given the other
role (R) or deleted (D), and empty turns can be inserted (I); the letters, in
order, are the conversation's audit. Of equally cheap audits the least wins.

Turns are sorted by range, so a long conversation is spread over tasks. Only
one letter per turn takes part in the search, which runs over stretches of
turns side by side: for each state before a stretch it finds the best way to
each state behind it. One pass over each conversation's stretches then links
the ways, and one pass over its texts applies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .documents import saved

#: What the turns so far end with: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (NOTHING, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
#: What edits cost, and what a turn costs that stays though its text breaks off.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: Stands for a turn that has to go; others are given by their role's initial, as a capital if the text breaks off.
GONE = "d"
#: Turns searched at a time.
STRETCH = 4096
WHITE = " \t\n\x0b\f\r"
BASE, PRIME = 0x5851F42D4C957F2D, (1 << 61) - 1


class Audits:
    """Strings that grow by one letter and share their beginnings.

    A string is a node that links to the one without its last letter. A table
    of rolling hashes finds a string that is there already, and a match is
    verified by its letter and link, so equal strings are one node. Each node
    also knows its ancestors 1, 2, 4 ... letters back.
    """

    def __init__(self) -> None:
        self.letter, self.length, self.hash, self.back = [""], [0], [1], [[0]]
        self.known: dict[int, int] = {}

    def add(self, node: int, letter: str) -> int:
        value = (self.hash[node] * BASE + ord(letter)) % PRIME
        slot = value
        while (found := self.known.get(slot)) is not None:
            if self.back[found][0] == node and self.letter[found] == letter:
                return found
            slot += 1
        back = [node]
        while (further := self.back[back[-1]])[0] and len(further) >= len(back):
            back.append(further[len(back) - 1])
        self.known[slot] = new = len(self.letter)
        self.letter.append(letter)
        self.length.append(self.length[node] + 1)
        self.hash.append(value)
        self.back.append(back)
        return new

    def shortened(self, node: int, length: int) -> int:
        while (rest := self.length[node] - length) > 0:
            back = self.back[node]
            node = back[min(rest.bit_length(), len(back)) - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether string a comes before string b: the letters after their longest common prefix decide."""
        shorter = min(self.length[a], self.length[b])
        x, y = self.shortened(a, shorter), self.shortened(b, shorter)
        if x == y:
            return self.length[a] < self.length[b]
        while self.back[x][0] != self.back[y][0]:
            k = max(k for k in range(min(len(self.back[x]), len(self.back[y]))) if self.back[x][k] != self.back[y][k])
            x, y = self.back[x][k], self.back[y][k]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(letters))


def search(turns: str, start: int) -> list[tuple[int, int, str]]:
    """(state, cost, audit) of the best way from a state through some turns to each state behind them."""
    audits = Audits()

    def offer(best: dict, state: int | None, cost: int, node: int, letter: str) -> bool:
        if state is None or (state in best and best[state][0] < cost):
            return False
        new = audits.add(node, letter)
        if state in best and best[state][0] == cost and not audits.less(new, best[state][1]):
            return False
        best[state] = cost, new
        return True

    def with_inserts(best: dict) -> dict:
        todo = list(best)
        while todo:
            state = todo.pop()
            for role in "ua":
                if offer(best, FOLLOWS.get((state, role)), best[state][0] + INSERT, best[state][1], "I"):
                    todo.append(FOLLOWS[state, role])
        return best

    best = with_inserts({start: (0, 0)})
    for turn in turns:
        after: dict = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE, node, "D")
            if turn != GONE:
                stays = cost + (BROKEN if turn.isupper() else 0)
                offer(after, FOLLOWS.get((state, turn.lower())), stays, node, "K")
                for role in "ua":
                    offer(after, FOLLOWS.get((state, role)), stays + REROLE, node, "R")
        best = with_inserts(after)
    return [(state, cost, audits.text(node)) for state, (cost, node) in best.items()]


@lru_cache(maxsize=50_000)
def ways(turns: str) -> list[dict]:
    """The best ways from every state; conversations of a kind are searched once."""
    return [{"from": start, "to": to, "cost": cost, "edits": edits} for start in range(4) for to, cost, edits in search(turns, start)]


# ---------------------------------------------------------------- stretches of sorted turns

ORDER = ["conv_id", "turn", "role", "digest"]
WAYS = "array<struct<from:int,to:int,cost:long,edits:string>>"
COUNTS = ("blank", "duplicate", "truncated", "illegal")


def stretches(schema: pa.Schema):
    """Cuts sorted turns into stretches of one conversation each, with their ways and counts."""

    def close(part: dict) -> dict:
        part["ways"] = ways("".join(part.pop("letters")))
        return part

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                initial = row["role"][:1] or " "
                if part is None or part["conv_id"] != row["conv_id"] or len(part["letters"]) >= STRETCH:
                    if part:
                        done.append(close(part))
                    part = {k: row[k] for k in ORDER} | dict.fromkeys(COUNTS, 0) | {"letters": [], "n_turns": 0, "low": None, "high": None, "first": initial, "last": None}
                if row["turn"] is not None and row["turn"] != part["high"]:
                    part["n_turns"] += 1
                    part["low"] = row["turn"] if part["low"] is None else part["low"]
                    part["high"] = row["turn"]
                copies = row["copies"]
                part["illegal"] += copies - 1 + (part["last"] is not None and part["last"] + initial not in LEGAL_PAIRS)
                part["last"] = initial
                if row["blank"] or row["seen"]:
                    part["blank" if row["blank"] else "duplicate"] += copies
                    part["letters"].append(GONE * copies)
                else:
                    part["duplicate"] += copies - 1
                    part["truncated"] += row["broken"]
                    letter = initial if initial in "sua" else "x"
                    part["letters"].append((letter.upper() if row["broken"] else letter) + GONE * (copies - 1))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if part:
            yield pa.RecordBatch.from_pylist([close(part)], schema)

    return cut


def before(a: tuple, b: tuple) -> bool:
    """Whether the edits linked by ``a`` come before those linked by ``b``, for equally many stretches."""
    left, right = [], []
    while a is not b:
        left.append(a[1])
        right.append(b[1])
        a, b = a[0], b[0]
    return "".join(reversed(left)) < "".join(reversed(right))


def best_edits(parts: list[list[dict]]) -> tuple[int, list[str]]:
    """The cheapest edits of a conversation, by stretch, from the ways through each."""
    best = {NOTHING: (0, None)}
    for part in parts:
        after: dict = {}
        for way in part:
            if way["from"] in best:
                cost, link = best[way["from"]]
                new = cost + way["cost"], (link, way["edits"])
                old = after.get(way["to"])
                if old is None or new[0] < old[0] or (new[0] == old[0] and before(new[1], old[1])):
                    after[way["to"]] = new
        best = after
    cost, link = None, None
    for state in COMPLETE:
        if state in best and (cost is None or best[state][0] < cost or (best[state][0] == cost and before(best[state][1], link))):
            cost, link = best[state]
    edits = []
    while link:
        edits.append(link[1])
        link = link[0]
    return cost, edits[::-1]


def link_stretches(schema: pa.Schema):
    """Adds the chosen edits to the sorted stretches of each conversation; its totals stand in the first one's row."""

    def finish(parts: list[dict]) -> list[dict]:
        cost, edits = best_edits([p.pop("ways") for p in parts])
        total = {k: sum(p[k] for p in parts) for k in COUNTS}
        total["illegal"] += sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in zip(parts, parts[1:], strict=False))
        numbered = [p for p in parts if p["n_turns"]]
        turns = sum(p["n_turns"] for p in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:], strict=False))
        total["gaps"] = numbered[-1]["high"] - numbered[0]["low"] + 1 - turns if numbered else 0
        nothing = dict.fromkeys([*total, "cost"], 0)
        return [{k: p[k] for k in ORDER} | {"edits": e} | (nothing if i else total | {"cost": cost}) for i, (p, e) in enumerate(zip(parts, edits, strict=True))]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if parts and parts[0]["conv_id"] != row["conv_id"]:
                    done += finish(parts)
                    parts = []
                parts.append(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if parts:
            yield pa.RecordBatch.from_pylist(finish(parts), schema)

    return link


# ---------------------------------------------------------------- repair


def with_digest(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, digest), nulls in role and text as empty strings."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def arrow_schema(df: DataFrame, more: dict[str, pa.DataType]) -> pa.Schema:
    ids = {"conv_id": df.limit(0).toArrow().schema.field("conv_id").type, "turn": pa.int64(), "role": pa.string(), "digest": pa.binary()}
    return pa.schema(list((ids | more).items()))


def find_edits(turns: DataFrame) -> DataFrame:
    """The best edits of every conversation, by stretches of up to ``STRETCH`` turns.

    Each row has the place where its stretch begins (turn, role, digest) and
    its ``edits``. Counts of faults and gaps and the cost of the whole
    conversation stand in its first row and are 0 in the others, so sums give
    the totals. Turns are in order of ``turn`` (nulls first), then role and
    digest; rows that repeat one another are adjacent.

    A turn's first fault counts: ``blank`` (no text but white space),
    ``duplicate`` (the same role and text came before) or ``truncated`` (the
    text doesn't end in . ! or ?). ``illegal`` counts neighbours whose roles
    don't follow each other, ``gaps`` the numbers missing between turns.
    """
    end: Column = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = with_digest(turns).select(*ORDER, (end == "").alias("blank"), (~end.isin("", ".", "!", "?")).alias("broken"))
    # Copies of a row travel as one.
    single = rows.groupBy(ORDER).agg(F.count("*").alias("copies"), F.first("blank").alias("blank"), F.first("broken").alias("broken"))
    first = single.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("digest").alias("said")).agg(F.min(F.struct("turn")).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("said"))
    marked = single.join(first, same).select(*single.columns, (~F.col("turn").eqNullSafe(F.col("first.turn"))).alias("seen"))

    text, number = pa.string(), pa.int64()
    way = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", number), ("edits", text)]))
    counts = dict.fromkeys(COUNTS, number)
    part = arrow_schema(turns, counts | {"n_turns": number, "low": number, "high": number, "first": text, "last": text, "ways": way})
    chosen = arrow_schema(turns, {"edits": text} | counts | {"gaps": number, "cost": number})
    ids = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, digest binary"
    long = lambda names: ", ".join(f"{n} long" for n in names)

    cut = marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(stretches(part), f"{ids}, {long([*COUNTS, 'n_turns', 'low', 'high'])}, first string, last string, ways {WAYS}")
    return saved(cut.repartition("conv_id").sortWithinPartitions(*ORDER).mapInArrow(link_stretches(chosen), f"{ids}, edits string, {long([*COUNTS, 'gaps', 'cost'])}"))


def audits(edits: DataFrame) -> DataFrame:
    """One row per conversation: gaps, the counts of faults, cost and audit."""
    in_order = F.array_sort(F.collect_list(F.struct("turn", "role", "digest", "edits")))
    totals = [F.sum(c).alias(c) for c in ("gaps", *COUNTS, "cost")]
    return edits.groupBy("conv_id").agg(*totals, F.array_join(F.transform(in_order, lambda e: e["edits"]), "").alias("audit"))


def apply_edits(schema: pa.Schema):
    """Turns sorted together with their edits, as they are after the repair."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, letters, at, state = None, "", 0, NOTHING
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["edits"] is not None:
                    if conversation is None or conversation[0] != row["conv_id"]:
                        conversation, state = (row["conv_id"],), NOTHING
                    letters, at = row["edits"], 0
                else:
                    letter, role, text = letters[at], row["role"], row["text"]
                    at += 1
                    if letter == "R":
                        role = "assistant" if state == USER else "user"
                    if letter != "D":
                        state = FOLLOWS[state, role[0]]
                        out.append({"conv_id": row["conv_id"], "role": role, "text": text})
                while letters[at : at + 1] == "I":
                    role = "assistant" if state == USER else "user"
                    state, at = FOLLOWS[state, role[0]], at + 1
                    out.append({"conv_id": row["conv_id"], "role": role, "text": ""})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)

    return edit


def repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, role, text) of the repaired conversations.

    The turns of a conversation are together and in order within a partition.
    They are read one after the other, so its length takes no memory.
    """
    texts = with_digest(turns).withColumn("edits", F.lit(None).cast("string"))
    both = texts.unionByName(edits.select(*ORDER, F.lit(None).cast("string").alias("text"), "edits"))
    # The edits of a stretch come right before its first turn.
    in_order = both.repartition("conv_id").sortWithinPartitions(*ORDER, F.col("edits").isNull())
    schema = arrow_schema(turns, {"text": pa.string()})
    kind = turns.schema["conv_id"].dataType.simpleString()
    return in_order.mapInArrow(apply_edits(pa.schema([schema.field(c) for c in ("conv_id", "role", "text")])), f"conv_id {kind}, role string, text string")
