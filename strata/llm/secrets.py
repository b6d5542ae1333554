"""Secrets in texts, found by one automaton that is compiled from all rules.

Every rule's regular expression is read backwards into one nondeterministic automaton, which
subset construction and minimisation turn into a table of transitions.  A single pass from the
last byte of a text to its first then marks where a match of each rule begins.  From those
places a small forward automaton per rule runs to the end of the longest match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` must be ASCII.  A match is dropped, though it still takes up its text, if fewer
    than ``least`` characters follow up to its end once it first could have ended (that one included).
    Text that fits ``rest`` right after ``pattern`` belongs to the match; a match may do without it."""

    kind: str
    pattern: str
    least: int = 1
    rest: str = ""

    def whole(self) -> str:
        return f"{self.pattern}(?:{self.rest})?" if self.rest else self.pattern


# What stands between the lines of a key: white space, quotes, escapes and signs that mark lines.
_BREAK = r"""(?:\\[nr]|[\x09-\x0D\x20"'\\#*>,|])+"""
# The rest of a private key, up to its last line.  Where that line is missing, it is the long runs
# of base64, with the headers of an encrypted key before them and one shorter run after them.
_KEY_BODY = (
    r"(?:-?[^\x00-])*-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type: 4,ENCRYPTED|DEK-Info: [A-Z0-9a-f,-]+))*"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]{{20,}})+(?:{_BREAK}[A-Za-z0-9+/=]+)?")

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 12),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("platform", r"gh[pousr]_[A-Za-z0-9]+", 36),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_BODY),
)
MASK = "[secret]"


class Automaton:
    """A nondeterministic automaton over bytes, built from parsed expressions."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.moves: list[tuple[np.ndarray, int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def add(self, tree, start: int, backwards: bool, fold: bool = False) -> int:
        """Append ``tree`` after ``start`` and return the state where it ends."""
        for kind, value in reversed(tree) if backwards else tree:
            if kind is op.SUBPATTERN:
                _, on, _, inner = value
                start = self.add(inner, start, backwards, fold or bool(on & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    begin = self.state()
                    self.empty[start].append(begin)
                    self.empty[self.add(branch, begin, backwards, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                low, high, inner = value
                for _ in range(low):
                    start = self.add(inner, start, backwards, fold)
                end = self.state()
                if high is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[start] += [loop, end]
                    self.empty[self.add(inner, loop, backwards, fold)] += [loop, end]
                else:
                    self.empty[start].append(end)
                    for _ in range(high - low):
                        start = self.add(inner, start, backwards, fold)
                        self.empty[start].append(end)
                start = end
            else:
                begin, end = self.state(), self.state()
                self.empty[start].append(begin)
                self.moves[begin] = (byte_set(kind, value, fold), end)
                start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def byte_set(kind, value, fold: bool) -> np.ndarray:
    out = np.zeros(256, bool)
    items = value if kind is op.IN else [(kind, value)]
    for what, item in items:
        if what is op.LITERAL and item < 128:
            out[item] = True
        elif what is op.RANGE and item[1] < 128:
            out[item[0]:item[1] + 1] = True
        elif what is not op.NEGATE:
            raise ValueError(f"not supported in a rule: {what} {item}")
    if fold:
        out[65:91] |= out[97:123]
        out[97:123] |= out[65:91]
    return ~out if items[0][0] is op.NEGATE else out


@dataclass
class Table:
    """Deterministic transitions: ``moves[state, classes[byte]]``; ``accepts[state]`` has a bit per rule."""

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def rows(self) -> list[list]:
        """The transitions as linked lists: each entry is the next state's list, the last one its bits."""
        rows: list[list] = [[] for _ in self.moves]
        for row, targets, bits in zip(rows, self.moves.tolist(), self.accepts.tolist(), strict=True):
            row += [*(rows[t] for t in targets), bits]
        return rows


def compile_rules(patterns: list[str], backwards: bool, anywhere: bool) -> Table:
    """One minimal deterministic automaton for all ``patterns``; ``anywhere``: matches may begin at any byte."""
    nfa = Automaton()
    begin = nfa.state()
    ends = {nfa.add(regex_parser.parse(p), begin, backwards): 1 << i for i, p in enumerate(patterns)}
    used = np.array([m[0] for m in nfa.moves if m])
    _, example, classes = np.unique(used, axis=1, return_index=True, return_inverse=True)
    steps = {s: (m[0][example], m[1]) for s, m in enumerate(nfa.moves) if m}

    start = nfa.closure([begin])
    numbers, order, moves = {start: 0}, [start], []
    for subset in order:  # grows while it is read
        row = []
        for c in range(len(example)):
            after = {steps[s][1] for s in subset if s in steps and steps[s][0][c]}
            target = nfa.closure(after | {begin} if anywhere else after)
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        moves.append(row)
    accepts = np.array([sum(bit for end, bit in ends.items() if end in subset) for subset in order])
    return minimise(Table(classes.ravel().astype(np.uint8), np.array(moves), accepts))


def minimise(table: Table) -> Table:
    """Merge states that no text can tell apart, by refining classes until none splits."""
    _, label = np.unique(table.accepts, return_inverse=True)
    while True:
        _, first, refined = np.unique(np.column_stack([label, label[table.moves]]), axis=0,
                                      return_index=True, return_inverse=True)
        refined = refined.ravel()
        if refined.max() == label.max():
            break
        label = refined
    # The start state comes first.
    rank = np.argsort(np.argsort(np.where(np.arange(len(first)) == refined[0], -1, first)))
    order = np.argsort(rank)
    return Table(table.classes, rank[refined[table.moves[first[order]]]], table.accepts[first[order]])


class Scanner:
    """Finds the secrets of texts; built once per task from the compiled tables."""

    def __init__(self, rules: tuple[Rule, ...], begins: Table, runs: list[Table]):
        self.rules = rules
        self.classes, self.start = begins.classes.tobytes(), begins.rows()[0]
        self.runs = [(t.classes.tobytes(), t.rows()[0]) for t in runs]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule) in bytes by start, then rule: leftmost, longest and apart per rule."""
        row, marks = self.start, []
        for at, c in enumerate(text[::-1].translate(self.classes), 1):
            row = row[c]
            if row[-1]:
                marks.append((at, row[-1]))
        found, free = [], [0] * len(self.rules)
        for at, bits in reversed(marks):
            begin = len(text) - at
            for i, rule in enumerate(self.rules):
                if bits >> i & 1 and begin >= free[i]:
                    first, free[i] = self.longest(i, text, begin)
                    if free[i] - first >= rule.least:
                        found.append((begin, free[i], i))
        return found

    def longest(self, i: int, text: bytes, begin: int) -> tuple[int, int]:
        """Where the shortest match from ``begin`` has its last byte, and the end of the longest."""
        classes, row = self.runs[i]
        dead, first, end, at = row, None, begin, begin
        while at < len(text):
            row = row[classes[text[at]]]
            at += 1
            if row[-1]:
                first, end = at - 1 if first is None else first, at
            elif all(r is row for r in row[:-1]):
                break
        return first, end


def _compiled(rules: tuple[Rule, ...]):
    begins = compile_rules([r.pattern for r in rules], backwards=True, anywhere=True)
    return begins, [compile_rules([r.whole()], backwards=False, anywhere=False) for r in rules]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets array<struct<kind, start, end>>) for every row of ``docs`` (doc_id, text).

    Offsets count code points, the end is exclusive, and secrets come by start, then in the
    order of ``rules``.  Matches of one rule never overlap, those of two rules may.  Null and
    empty texts have none.  Each row is handled by itself, so ids may be null or repeat.
    """
    tables = _compiled(rules)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(rules, *tables)
        for batch in batches:
            secrets = []
            for text in batch["text"]:
                spans = scanner.spans(text or b"")
                if spans:
                    points = np.cumsum([0, *((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
                    spans = [(rules[i].kind, int(points[a]), int(points[b])) for a, b, i in spans]
                secrets.append(spans)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": secrets})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInPandas(scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def masked(text: Column, rules: tuple[Rule, ...] = RULES, mask: str = MASK) -> Column:
    """``text`` with every secret replaced by ``mask``; overlapping secrets by one.  Null stays null."""
    tables, put = _compiled(rules), mask.encode()

    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(rules, *tables)
        for batch in batches:
            out = []
            for text in batch:
                pieces, done = [], 0
                for begin, end, _ in scanner.spans(text) if text else ():
                    if begin >= done:
                        pieces += [text[done:begin], put]
                    done = max(done, end)
                out.append(b"".join([*pieces, text[done:]]).decode() if pieces else text and text.decode())
            yield pd.Series(out, dtype=object)

    return replace(text.cast("binary"))
