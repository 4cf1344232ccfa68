"""Repair of conversation structure at the least cost, shared between conversations by a grammar.

A repaired conversation is an optional system turn and then pairs of a user and an assistant turn.
Each turn is kept, given another role or deleted, and empty turns can be inserted.  Only a turn's
role and fault matter for the choice, so a conversation is a string over nine symbols.

Most conversations consist of the same few runs.  Re-Pair finds them: the most frequent pair of
neighbouring symbols becomes a symbol of its own, again and again.  Each symbol has one min-plus
matrix, the least cost and its edits from every state before the run to every state after it, and the
matrix of a pair is the product of its halves.  A conversation then takes one step for each symbol
that is left.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.storage import stored

WORD_SIGN = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLE_NAMES = {"u": "user", "a": "assistant"}

# Limits of the grammar, which change the speed alone: rounds of new rules, rules a round, turns in a rule.
ROUNDS, RULES_A_ROUND, LONGEST_RULE = 12, 32, 4096

# (state before, state after) -> (cost, one letter for each edit)
Matrix = dict[tuple[int, int], tuple[int, str]]


def _insertions() -> Matrix:
    """Up to two empty turns; more never pay off."""
    out = {(s, s): (0, "") for s in range(4)}
    for s in range(4):
        one = NEXT.get((s, "u"), ASSISTANT)
        two = NEXT.get((one, "u"), ASSISTANT)
        for n, after in ((1, one), (2, two)):
            out.setdefault((s, after), (n * INSERT, n * "I"))
    return out


INSERTIONS = _insertions()


def product(left: Matrix, right: Matrix) -> Matrix:
    """Both runs in a row: the cheapest way between any two states, the first by letters among equals.

    Ways of equal cost over the same turns never begin with one another, so the order of the letters
    is settled within each half.
    """
    out: Matrix = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, further) in right.items():
            if b == c:
                way = (cost + more, edits + further)
                out[a, d] = min(way, out.get((a, d), way))
    return out


def turn_matrix(symbol: str) -> Matrix:
    """One turn: 'x' has to go; otherwise the first letter of its role, upper case if truncated."""
    out = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol != "x":
        extra = TRUNCATED * symbol.isupper()
        for (before, role), after in NEXT.items():
            if role == symbol.lower():
                out[before, after] = (extra, "K")
            elif role != "s":
                out[before, after] = (REROLE + extra, "R")
    return product(INSERTIONS, out)


class Repairer:
    """Finds the edits of symbol strings by the rules ``(pair, its symbol)``, in the order they were made."""

    def __init__(self, rules: Sequence[tuple[str, str]]) -> None:
        self.rules = rules
        self.matrices = {s: turn_matrix(s) for s in "xsuaoSUAO"}
        for (left, right), symbol in rules:
            self.matrices[symbol] = product(self.matrices[left], self.matrices[right])

    def compressed(self, symbols: str) -> str:
        for pair, symbol in self.rules:
            symbols = symbols.replace(pair, symbol)
        return symbols

    def audit(self, symbols: str) -> tuple[int, str]:
        """Least cost and its edits, from the last symbol to the first.

        The edits are a rope, the piece of one symbol and the rope of what follows it, so a long
        conversation's letters are joined once.
        """
        ends = ((s, min(way for (a, b), way in INSERTIONS.items() if a == s and b in COMPLETE)) for s in range(4))
        best = {s: (cost, (edits, None)) for s, (cost, edits) in ends}
        for symbol in reversed(self.compressed(symbols)):
            ways: dict = {}
            for (before, after), (cost, edits) in self.matrices[symbol].items():
                more, rest = best[after]
                way = (cost + more, (edits, rest))
                if before not in ways or _better(way, ways[before]):
                    ways[before] = way
            best = ways
        cost, rope = best[START]
        pieces = []
        while rope:
            piece, rope = rope
            pieces.append(piece)
        return cost, "".join(pieces)


def _better(one: tuple, other: tuple) -> bool:
    """Whether the first of two ``(cost, rope)`` is cheaper or, at equal cost, first by its letters."""
    if one[0] != other[0]:
        return one[0] < other[0]
    (a, one), (b, other) = one[1], other[1]
    while a or b or one is not other:
        n = min(len(a), len(b))
        if a[:n] != b[:n]:
            return a < b
        a, b = a[n:], b[n:]
        if not a and one:
            a, one = one
        if not b and other:
            b, other = other
    return False


# --- in Spark ----------------------------------------------------------------------------------


def _streamed(rows: DataFrame, each: Callable[[object, Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """``each`` applied to one conversation at a time, whose rows it reads as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        found = chain.from_iterable(each(conv, rows) for conv, rows in groupby(read, key=lambda row: row[0]))
        size, out = 0, []
        for row in found:
            out.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str))
            if size > 1 << 22:
                yield batch_of(out)
                size, out = 0, []
        yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    kinds = {name: {"long": pa.int64(), "string": pa.string()}[kind] for name, kind in map(str.split, schema.split(", "))}
    return rows.mapInArrow(run, schema)


def _examined(conv: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults of one conversation's ``(conv, turn, first letter of the role, fault)``, and its symbols."""
    counts: Counter = Counter()
    symbols, last, illegal = [], None, 0
    least = most = None
    for _, turn, role, fault in rows:
        counts[fault] += 1
        illegal += last is not None and last + role not in ("su", "ua", "au")
        last = role
        known = role if role in ("s", "u", "a") else "o"
        symbols.append("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        if turn is not None:
            counts["turns"] += turn != most
            least, most = turn if least is None else least, turn
    gaps = most - least + 1 - counts["turns"] if counts["turns"] else 0
    yield conv, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, "".join(symbols)


def learn_rules(sequences: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair rules for the symbol strings ``symbols``, each weighted by ``n``.

    A round counts neighbouring symbols in Spark and makes rules of the most frequent pairs that don't
    overlap.  Only the top pairs reach the driver.
    """
    rules: list[tuple[str, str]] = []
    lengths = dict.fromkeys("xsuaoSUAO", 1)
    for _ in range(ROUNDS):
        repairer = Repairer(rules)

        def count(batches: Iterator[pa.RecordBatch], repairer=repairer) -> Iterator[pa.RecordBatch]:
            pairs: Counter = Counter()
            for batch in batches:
                for symbols, n in zip(*(c.to_pylist() for c in batch.columns)):
                    short = repairer.compressed(symbols)
                    for pair in zip(short, short[1:]):
                        pairs[pair] += n
            yield pa.RecordBatch.from_arrays([pa.array(["".join(p) for p in pairs], pa.string()),
                                              pa.array(pairs.values(), pa.int64())], ["pair", "n"])

        top = (sequences.select("symbols", "n").mapInArrow(count, "pair string, n long").groupBy("pair")
               .agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(RULES_A_ROUND).collect())
        firsts, seconds = set(), set()
        for left, right in (r["pair"] for r in top):
            if left not in seconds and right not in firsts and lengths[left] + lengths[right] <= LONGEST_RULE:
                firsts.add(left)
                seconds.add(right)
                symbol = chr(0x4E00 + len(rules))
                rules.append((left + right, symbol))
                lengths[symbol] = lengths[left] + lengths[right]
        if not firsts:
            break
    return rules


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation: a report and the repaired turns.

    Turns are read in order of their number, missing numbers first, turns of one number by role and a hash
    of the text.  A turn's first fault counts: blank
    (nothing but white space), duplicate (same role and text as an earlier one) or truncated (does not
    end with ``.``, ``!`` or ``?``).  Blank and duplicate turns have to go.  Deleting costs 3, another
    role 2, an empty turn 2, and a truncated turn that stays 1.

    The report has one row per conversation: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbouring turns out of order), ``cost`` and ``audit``
    (Keep, Rerole, Delete, Insert by first letters, the first in ASCII order of all cheapest repairs).
    The repaired turns are ``conv_id``, ``place``, ``role`` and ``text``; each partition holds whole
    conversations, one after another and in order.  A missing role or text counts as empty, rows
    without an id form a conversation, and an empty table gives empty results.

    A conversation is read as a stream by one task, so its length does not matter for memory.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                       F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    order = (F.col("turn").asc_nulls_first(), "role", "digest")
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    judged = own.select("conv", "turn", "role", "digest", F.when(~F.col("text").rlike(WORD_SIGN), "blank")
                        .when(~F.col("text").rlike(SENTENCE_END), "truncated").otherwise("").alias("fault"))
    judged = judged.repartition("conv").withColumn("fault", F.when((F.col("fault") != "blank") & seen, "duplicate")
                                                   .otherwise(F.col("fault")))
    # Among equal turns of one number the duplicates follow the first.
    judged = judged.sortWithinPartitions("conv", *order, F.col("fault") == "duplicate")
    examined = stored(_streamed(
        judged.select("conv", "turn", F.substring("role", 1, 1), "fault"), _examined,
        "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, symbols string"), "examined")
    repairer = Repairer(learn_rules(stored(examined.groupBy("symbols").agg(F.count("*").alias("n")), "sequences")))

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit = lru_cache(1 << 16)(repairer.audit)
        for batch in batches:
            cost, edits = zip(*map(audit, batch.column("symbols").to_pylist())) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(cost, pa.int64()), pa.array(edits, pa.string())],
                                             [*batch.schema.names[:-1], "cost", "audit"])

    report = stored(examined.mapInArrow(audited, "conv long, gaps long, blank long, duplicate long, truncated long, "
                                                 "illegal long, cost long, audit string"), "audits")

    # The edits travel as a conversation's first row, ahead of its turns.
    edits = report.select("conv", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    both = edits.unionByName(own.withColumn("kind", F.lit(1)))
    repaired = _streamed(
        both.repartition("conv").sortWithinPartitions("conv", "kind", *order).select("conv", "role", "text"), _edited,
        "conv long, place long, role string, text string")
    return report.withColumnRenamed("conv", id_col), repaired.withColumnRenamed("conv", id_col)


def _edited(conv: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Carries out the edits in a conversation's first row on the turns that follow it."""
    state, place = START, 0
    for edit in next(rows)[2]:
        role, text = ("", "") if edit == "I" else next(rows)[1:]
        if edit == "D":
            continue
        letter = role[:1] if edit == "K" else "a" if state == USER else "u"
        yield conv, place, role if edit == "K" else ROLE_NAMES[letter], text
        state, place = NEXT[state, letter], place + 1


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each repaired conversation's ``role:text`` lines, for rows in the order that
    :func:`repair_conversations` gives them.  A conversation that nothing is left of has no row."""

    def digest(conv: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        found = hashlib.sha256()
        for _, place, role, text in rows:
            found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv, found.hexdigest()

    id_col = repaired.columns[0]
    return _streamed(repaired, digest, "conv long, repaired_sha256 string").withColumnRenamed("conv", id_col)
