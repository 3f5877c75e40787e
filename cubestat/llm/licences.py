"""Find licences in documents: notice phrases, identifier tags, expressions.

One Aho-Corasick automaton finds all phrases in one pass over the words of a
document.  Where the phrase is the words of an identifier tag
(``SPDX-License-Identifier: ...``), the licence expression that follows on the
line is evaluated with a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.llm.textbytes import ALPHANUMERIC, LOWER, Words, text_slices

#: Phrases that name a licence by themselves.
LICENCE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further notices: phrase, label, and how surely it marks a licensed text.
NOTICE_PHRASES = {
    "mozilla public license": ("mpl", 0.9),
    "gnu lesser general public license": ("lgpl", 0.9),
    "bsd license": ("bsd", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "permission is hereby granted free of charge": ("mit", 0.9),
    "all rights reserved": ("all-rights-reserved", 0.5),
    "licensed under": ("licensed", 0.4),
}
IDENTIFIER_TAG = "spdx license identifier"
LICENCE_PHRASE_WEIGHT = 0.9

#: Identifiers of licences that ask for attribution at most.
PERMISSIVE = frozenset((
    "0bsd", "afl-3.0", "apache-1.0", "apache-1.1", "apache-2.0", "blueoak-1.0.0", "bsd-1-clause", "bsd-2-clause", "bsd-2-clause-patent",
    "bsd-3-clause", "bsd-3-clause-clear", "bsd-4-clause", "bsl-1.0", "cc-by-1.0", "cc-by-2.0", "cc-by-2.5", "cc-by-3.0", "cc-by-4.0",
    "cc0-1.0", "curl", "isc", "libpng-2.0", "mit", "mit-0", "ncsa", "openssl", "postgresql", "psf-2.0", "python-2.0", "unicode-3.0",
    "unlicense", "upl-1.0", "wtfpl", "x11", "zlib"))
#: Families, followed by a version, whose licences ask for the same terms or forbid some uses.
RESTRICTED = re.compile(
    "(?:agpl|busl|cc-by-nc|cc-by-nc-nd|cc-by-nc-sa|cc-by-nd|cc-by-sa|cddl|cecill|cpl|epl|eupl|gpl|lgpl|mpl|ms-rl|osl|sspl)"
    "(?:-[0-9.]+)?(?:-only|-or-later|-no-copyleft-exception)?")
#: What an expression allows, from the least to the most.
_TERMS = ("restricted", "unknown", "permissive")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
#: A token inside other text, without the punctuation around it.
_PART = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?", re.ASCII | re.IGNORECASE)

SCHEMA = pa.schema({
    "doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(),
    "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()})


def terms_of(identifier: str) -> int:
    """The place in ``_TERMS`` of a licence, by its whole identifier in lower case."""
    name = identifier.removesuffix("+")
    return 2 if name in PERMISSIVE else 0 if RESTRICTED.fullmatch(name) else 1


def parse_expression(text: str) -> tuple[list[str], str] | None:
    """The identifiers of a licence expression and the best terms it lets a user
    choose: ``permissive``, ``restricted``, or ``unknown`` where that depends on
    an identifier not known here; None where the text is no valid expression.

    ``or`` gives a choice, ``and`` binds to both sides, ``with`` adds an
    exception and binds tightest.  An exception frees works that link with the
    text, not the text itself, so its terms stay.  Case does not matter."""
    names: list[str] = []
    values: list[int] = []
    operators: list[str] = []

    def reduce() -> None:
        op, right, left = operators.pop(), values.pop(), values.pop()
        values.append(left if op == "with" else max(left, right) if op == "or" else min(left, right))

    operand = True                      # whether a name or "(" must come next
    for token in _TOKEN.findall(text.lower()):
        if operand != (token not in _PRECEDENCE and token != ")"):
            return None
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                reduce()
            if not operators:
                return None
            operators.pop()
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                reduce()
            operators.append(token)
            operand = True
        else:
            if not (operators and operators[-1] == "with"):
                names.append(token)
            values.append(terms_of(token))
            operand = False
    if operand or "(" in operators:
        return None
    while operators:
        reduce()
    return names, _TERMS[values[0]]


def leading_expression(line: str) -> str:
    """The longest licence expression that ``line`` begins with, after any
    punctuation; empty where there is none.  Prose, the end of a comment, or an
    operator without a name behind it are no part of it."""
    operand, depth, start, end, last = True, 0, None, 0, 0
    for match in _PART.finditer(line):
        token = match[0].lower()
        # Between names and operators stand blanks, or quotes and brackets around a name.
        if start is not None and line[last:match.start()].strip(" \t\r\"'`<>[]{}"):
            break
        if operand != (token not in _PRECEDENCE and token != ")") or token == ")" and not depth:
            break
        start, last = match.start() if start is None else start, match.end()
        depth += (token == "(") - (token == ")")
        operand = token == "(" or token in _PRECEDENCE
        if not operand and not depth:
            end = last
    return line[start:end] if end else ""


def _automaton():
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for phrase in {*LICENCE_PHRASES, *NOTICE_PHRASES, IDENTIFIER_TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def phrase_places(automaton, words: Words) -> Iterator[tuple[int, int, str]]:
    """(row, first word, phrase) of every place where the words of a phrase
    stand consecutively inside one row."""
    if not len(words):
        return
    # All words in lower case with one blank around each, as one string in
    # which a position is a byte: phrases are ASCII, so Latin-1 keeps them.
    lengths = words.ends - words.starts
    begins = np.cumsum(lengths + 1) - lengths
    joined = np.full(int(lengths.sum()) + len(words) + 1, 32, dtype=np.uint8)
    data = words.texts.data
    inside = ALPHANUMERIC[data]
    joined[np.arange(int(lengths.sum())) + np.repeat(np.arange(1, len(words) + 1), lengths)] = LOWER[data[inside]]
    for end, phrase in automaton.iter(joined.tobytes().decode("latin-1")):
        first = int(np.searchsorted(begins, end - len(phrase)))
        row = int(np.searchsorted(words.row_words, first, side="right")) - 1
        if first + phrase.count(" ") < words.row_words[row + 1]:
            yield row, first, phrase


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        rows = [{"doc_id": i, "n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
                for i in batch["doc_id"].to_pylist()]
        for part in text_slices(batch["text"]):
            words = part.words(ALPHANUMERIC)
            for i, n in enumerate(np.diff(words.row_words).tolist()):
                rows[part.first_row + i]["n_words"] = n
            found: dict[int, list[tuple[int, str]]] = {}
            for row, first, phrase in phrase_places(automaton, words):
                found.setdefault(row, []).append((first, phrase))
            for row, places in found.items():
                rows[part.first_row + row] |= _describe(words, row, places)
        yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


def _describe(words: Words, row: int, places: list[tuple[int, str]]) -> dict:
    begin, end = int(words.row_words[row]), int(words.texts.offsets[row + 1])
    base = [(first - begin, LICENCE_PHRASES[phrase]) for first, phrase in places if phrase in LICENCE_PHRASES]
    labels, doubt = {label for _, label in base}, (1 - LICENCE_PHRASE_WEIGHT) ** len(base)
    for first, phrase in places:
        if phrase in NOTICE_PHRASES:
            label, weight = NOTICE_PHRASES[phrase]
            labels.add(label)
            doubt *= 1 - weight
        elif phrase == IDENTIFIER_TAG:
            after = int(words.ends[first + phrase.count(" ")])
            line = words.texts.data[after:end].tobytes().partition(b"\n")[0].decode("utf-8", "replace")
            parsed = parse_expression(leading_expression(line))
            if parsed:
                labels.update(f"id:{name}" for name in parsed[0])
                labels.add(parsed[1])
                doubt = 0.0
    return {"n_base": len(base), "first_word": min((w for w, _ in base), default=None),
            "last_word": max((w for w, _ in base), default=None),
            "base_labels": ",".join(sorted({label for _, label in base})),
            "labels": ",".join(sorted(labels)), "score": 1.0 - doubt}


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): number of words;
    places of licence phrases (``n_base``) with the smallest and largest word
    they start at, counted from 0, null where there is none; the labels of
    those phrases; all labels with those of further notices and identifier
    tags; and a score from 0 (no sign of a licence) to 1 (a valid identifier).

    Labels are distinct, sorted and joined by commas.  A null or empty text
    has no words and no labels; repeated rows each give their own row."""
    return docs.select("doc_id", "text").mapInArrow(_scan, from_arrow_schema(SCHEMA))
