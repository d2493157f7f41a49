"""Licence scans: notice phrases, identifier tags and licence expressions in whole texts.

One automaton finds every phrase in a single pass over the normalised words.  A text with an
``SPDX-License-Identifier`` tag has the tag's expression parsed (and, or, with, parentheses) and
valued: ``or`` leaves the choice of the freer licence, ``and`` binds to the stricter one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases whose places are counted, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices, labelled but not counted as places.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
# How freely a text under the licence may be reused, 0 to 1.
FREEDOM = {
    "cc0": 1.0, "mit": 0.95, "bsd": 0.95, "apache": 0.9, "cc-by": 0.85, "mpl": 0.6, "cc-by-sa": 0.5,
    "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
    "unlicense": 1.0, "0bsd": 1.0, "wtfpl": 1.0, "isc": 0.95, "zlib": 0.95, "bsl": 0.95, "postgresql": 0.95, "python": 0.9,
    "psf": 0.9, "artistic": 0.8, "ofl": 0.8, "epl": 0.6, "cddl": 0.6, "lppl": 0.6, "eupl": 0.5, "odbl": 0.5, "sspl": 0.1,
}
UNKNOWN = 0.0
STRENGTH = {"or": 1, "and": 2, "with": 3}

# Word characters are ASCII letters and digits, lower-cased, and every non-ASCII character.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, expressions array<string>, score double")


@lru_cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def licence_label(identifier: str) -> str:
    """The label of an identifier such as ``GPL-2.0-or-later``; its own name when unknown."""
    name = identifier.lower().rstrip("+")
    known = [label for label in FREEDOM if name == label or name.startswith(f"{label}-")]
    return max(known, key=len, default=name)


def _identifies(token: str) -> bool:
    """Whether a token can be a licence or exception: a known one, or a name with a version or hyphens."""
    return token == "(" or licence_label(token) in FREEDOM or any(c in "-0123456789" for c in token)


def postfix(expression: str) -> list[str]:
    """The expression in postfix order; ValueError when it is malformed.

    It ends where prose goes on: at a word after a licence, or at an ``and`` that leads to no licence.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = False  # whether the last token ended an operand
    tokens = _TOKEN.findall(expression)
    for token, following in zip(tokens, [*tokens[1:], "("]):
        word = token.lower()
        if operand and word in STRENGTH and not _identifies(following):
            break
        if word in STRENGTH or token == ")":
            if not operand:
                raise ValueError(f"licence missing before {token!r}")
            while waiting and waiting[-1] != "(" and (token == ")" or STRENGTH[waiting[-1]] >= STRENGTH[word]):
                out.append(waiting.pop())
            if token == ")":
                if not waiting:
                    raise ValueError("unopened parenthesis")
                waiting.pop()
            else:
                waiting.append(word)
                operand = False
        elif operand:
            break  # prose after the expression
        elif token == "(":
            waiting.append(token)
        else:
            out.append(token)
            operand = True
    if not operand or "(" in waiting:
        raise ValueError("unfinished expression")
    return out + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], float]:
    """The labels an expression names and how freely it allows reuse.

    An exception (``with``) leaves its licence's value.  A malformed expression has no labels and
    the value of an unknown licence.
    """
    try:
        steps = postfix(expression)
    except ValueError:
        return set(), UNKNOWN
    stack: list[tuple[set[str], float]] = []
    for step in steps:
        if step not in STRENGTH:
            label = licence_label(step)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        stack.append((left, a) if step == "with" else (left | right, (max if step == "or" else min)(a, b)))
    return stack[0]


def scan_text(text: str | None) -> tuple:
    """The values of :data:`SCHEMA` for one whole text; a null text is empty.

    The score is that of the strictest notice or expression, 0 when there is none.
    """
    text = text or ""
    found = text.encode("utf-8", "surrogatepass").translate(_NORMAL).split()
    normal = f" {b' '.join(found).decode('utf-8', 'surrogatepass')} "
    places: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    expressions: list[str] = []
    spaces = counted = 0  # up to the last place of a phrase
    for end, phrase in _automaton().iter(normal):
        if phrase in BASE_PHRASES:
            spaces, counted = spaces + normal.count(" ", counted, end), end
            places.append(spaces - len(phrase.split()))
            base.add(BASE_PHRASES[phrase])
        elif phrase != TAG:
            labels.add(MORE_PHRASES[phrase])
        elif not expressions:
            expressions = [e.strip() for e in _EXPRESSION.findall(text)]
    scores = [FREEDOM[x] for x in base | labels]
    for expression in expressions:
        named, value = evaluate(expression)
        labels |= named
        scores.append(value)
    return (len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), expressions, min(scores, default=0.0))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the scan's columns, one row per input row.

    Documents are scanned where they are read: no shuffle, one batch in memory at a time.
    """
    rows = docs.select("doc_id", text)
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.string()), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [scan_text(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([r[i] for r in results], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    return rows.mapInArrow(scan, f"doc_id {rows.schema[0].dataType.simpleString()}, {SCHEMA}")
