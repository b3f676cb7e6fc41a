"""Find credentials in texts by known patterns and by what literals are assigned to.

Patterns catch the usual ``password=...`` forms, access key ids and long hexadecimal keys.
Beyond them, source code and configuration are read as pairs of a name and a literal.  A
literal passed on from one name to another counts for both, so ``k = "..."`` followed by
``api_secret = k`` is found.  Its score grows with how telling the names are and how random it looks.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: How telling a word in a name is.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0, "credential": 0.9,
             "credentials": 0.9, "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4, "key": 0.4, "signing": 0.4, "encryption": 0.4}
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|dummy|xxxx|\*\*\*\*|<[^>]*>|\$\{|%\(|\{\{")
#: A name, an assignment sign and literals or names joined by plus signs.
PAIR = re.compile(r"""(?a:([A-Za-z_][\w.-]{0,80})["']?[ \t]*(?::=|=>|[:=])[ \t]*
    ((?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[\w/+.=-]+)(?:[ \t]*\+[ \t]*(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[A-Za-z_][\w.]*))*))""", re.X)
PART = re.compile(r""""(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[^\s"'+]+(?:\+[^\s"'+]+)*""")
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
MIN_SCORE = 0.6
EDGE = 12  # characters kept of both ends of a value, more than any placeholder word has
LONGEST = 1e100

SPANS = "array<struct<kind: string, start: long, end: long, name: string, score: double>>"


def name_score(name: str) -> float:
    """How likely a value of this name is secret, from 0 to 1."""
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in set(NAME_WORD.findall(name))))


class Literal:
    """What a value's score depends on, so that values joined from many pieces need not be written out."""

    __slots__ = ("counts", "length", "excluded", "opens", "closes", "head", "tail")

    def __init__(self, value: str):
        self.counts: dict[str, float] = Counter(value)
        self.length = float(len(value))
        self.excluded = " " in value or bool(PLACEHOLDER.search(value))
        self.opens, self.closes = "<" in value, ">" in value
        self.head, self.tail = value[:EDGE], value[-EDGE:]

    def __add__(self, after: Literal) -> Literal:
        joined = Literal("")
        joined.length = min(self.length + after.length, LONGEST)  # a value joined to itself again and again soon exceeds any number
        share = joined.length / ((self.length + after.length) or 1.0)
        joined.counts = dict(self.counts)
        for character, n in after.counts.items():
            joined.counts[character] = joined.counts.get(character, 0) + n
        if share < 1:
            joined.counts = {c: n * share for c, n in joined.counts.items()}
        joined.excluded = (self.excluded or after.excluded or self.opens and after.closes
                           or bool(PLACEHOLDER.search(self.tail + after.head)))
        joined.opens, joined.closes = self.opens or after.opens, self.closes or after.closes
        joined.head, joined.tail = (self.head + after.head)[:EDGE], (self.tail + after.tail)[-EDGE:]
        return joined

    def score(self) -> float:
        """How much the value looks like a key rather than a word or a placeholder, from 0 to 1."""
        if self.length < 8 or self.excluded:
            return 0.0
        entropy = -sum(n / self.length * math.log2(n / self.length) for n in self.counts.values() if n)
        kinds = sum(any(test(c) for c in self.counts) for test in (str.isdigit, str.islower, str.isupper))
        return min(1.0, entropy / 4 + (kinds - 1) * 0.15) if kinds > 1 or entropy > 3.5 else 0.3


def named_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Literals with telling names: start, end, name and score.

    A value stands as its new pieces and links to the values that it joins, so the work grows with the text alone.
    """
    known: dict[str, tuple[int, Literal]] = {}
    pieces: list[list[tuple[int, int]]] = []
    joins: list[list[int]] = []
    scores: list[tuple[float, str]] = []
    for pair in PAIR.finditer(text):
        name, own, earlier, whole = pair[1], [], [], Literal("")
        for part in PART.finditer(text, pair.start(2), pair.end(2)):
            value, start, end = part[0], part.start(), part.end()
            if value in known and value[0] not in "\"'":
                at, literal = known[value]
                earlier.append(at)
            else:
                if value[0] in "\"'":
                    value, start, end = value[1:-1], start + 1, end - 1
                literal = Literal(value)
                own.append((start, end))
            whole = whole + literal if whole.length else literal
        telling = name_score(name)
        known[name] = len(pieces), whole
        pieces.append(own)
        joins.append(earlier)
        scores.append((telling * whole.score() if telling else 0.0, name))
    # A value's score counts for all that it was joined from, and those came before it.
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for at in range(len(pieces) - 1, -1, -1):
        if scores[at][0] >= MIN_SCORE:
            for before in joins[at]:
                scores[before] = max(scores[before], scores[at])
            for span in pieces[at]:
                best[span] = max(best.get(span, (0.0, "")), scores[at])
    for (start, end), (score, name) in best.items():
        if end > start:
            yield start, end, name, score


def find_in(text: str) -> list[dict]:
    """All spans of one text in order, in code points, the end exclusive."""
    low, spans = text.lower(), []
    if any(w in low for w in ASSIGN_WORDS):
        spans += [("assign", m.start(), m.end(), m[1], 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), None, 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", m.start(), m.end(), None, 1.0) for m in HEX.finditer(text)]
    if any(w in low for w in SENSITIVE):
        starts, farthest = [], []
        for _, start, end, _, _ in sorted(spans, key=lambda x: x[1]):
            starts.append(start)
            farthest.append(max(end, farthest[-1] if farthest else 0))
        for start, end, name, score in named_literals(text):
            before = bisect.bisect_left(starts, end)  # a span that begins before the literal ends may overlap it
            if not before or farthest[before - 1] <= start:
                spans.append(("named", start, end, name, score))
    spans.sort(key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), s)) for s in spans]


def find_secrets(documents: DataFrame, *, text: str = "text", result: str = "secrets") -> DataFrame:
    """Documents with an array column ``result`` of secret spans, replacing any column of that name.

    Each span has ``kind`` (see ``KINDS``), ``start`` and ``end`` in code points, the ``name`` it is assigned
    to and a ``score``.  Null and empty texts have none.  Every row is searched, repeated or not.
    """
    documents = documents.drop(result).withColumn(result, F.lit(None).cast(SPANS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(result)
            found = [find_in(value.as_py() or "") for value in batch.column(text)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(found, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
