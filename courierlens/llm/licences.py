"""Find licence identifiers and notices in texts and weigh the licence expressions they form.

One Aho-Corasick automaton over the words of a text finds all notice phrases and
identifier tags in a single pass.  Operands joined by "and", "or" and "with" are
put into postfix order (shunting-yard) and evaluated: "and" binds to the stricter
side, "or" leaves the choice of the milder one, "with" grants an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courierlens.llm.shared import LOWER_WORDS, slices

# Notices that are always reported with their places.
CORE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Further notices: words as they stand in a text, and their label.
NOTICE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache-2",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}

# Obligation of a label between 0 (free use) and 1 (no use); identifiers are matched by their longest known beginning.
OBLIGATION = {
    "0bsd": 0.1, "agpl": 0.9, "apache": 0.2, "apache-2": 0.2, "bsd": 0.2, "cc-by": 0.3, "cc-by-nc": 0.9, "cc-by-sa": 0.6, "cc0": 0.1,
    "epl": 0.5, "gpl": 0.8, "isc": 0.2, "lgpl": 0.6, "mit": 0.2, "mpl": 0.5, "proprietary": 1.0, "unlicense": 0.1,
}
UNKNOWN_OBLIGATION = 0.7
EXCEPTION_RELIEF = 0.2

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAG = "spdx license identifier"
_TAGGED = re.compile(rb"(?i)spdx-license-identifier[ \t]*:?([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
_FILLER = {"a", "either", "license", "licensed", "terms", "of", "the", "under", "version", "2", "0", "3"}

SCHEMA = "doc_id bigint, n_words bigint, n_places bigint, first_word bigint, last_word bigint, core_labels string, labels string, score double"


def obligation(label: str) -> float:
    """Obligation of a licence label or identifier ('gpl-3.0-only' counts as 'gpl')."""
    known = [k for k in OBLIGATION if label == k or label.startswith(f"{k}-")]
    return OBLIGATION[max(known, key=len)] if known else UNKNOWN_OBLIGATION


def expression_tokens(text: str) -> list[str]:
    """The licence expression at the start of ``text``: it ends where an operand or operator is out of place."""
    out: list[str] = []
    depth, operand_next = 0, True
    for token in _TOKEN.findall(text.lower()):
        if token == "(":
            if not operand_next:
                break
            depth += 1
        elif token == ")":
            if operand_next or not depth:
                break
            depth -= 1
        elif (token in _PRECEDENCE) == operand_next:
            break
        else:
            operand_next = not operand_next
        out.append(token)
    while out and (out[-1] in _PRECEDENCE or out[-1] == "("):
        depth -= out.pop() == "("
    return out + [")"] * depth


def evaluate(tokens: list[str]) -> float:
    """Obligation of a well-formed infix expression; 0 for an empty one."""
    postfix: list[str] = []
    waiting: list[str] = []
    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                postfix.append(waiting.pop())
            waiting.pop()
        elif token in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                postfix.append(waiting.pop())
            waiting.append(token)
        else:
            postfix.append(token)
    values: list[float] = []
    for token in postfix + waiting[::-1]:
        if token in _PRECEDENCE:
            right, left = values.pop(), values.pop()
            values.append(
                max(left, right) if token == "and" else min(left, right) if token == "or" else max(0.0, left - EXCEPTION_RELIEF)
            )
        else:
            values.append(obligation(token))
    return values[0] if values else 0.0


def automaton(core: Mapping[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    phrases = {**{p: (label, False) for p, label in NOTICE_PHRASES.items()}, **{p: (label, True) for p, label in core.items()}}
    for phrase, (label, is_core) in phrases.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, is_core))
    found.add_word(f" {_TAG} ", (len(_TAG) + 1, "", False))
    found.make_automaton()
    return found


def scan_text(text: bytes | None, finder: ahocorasick.Automaton) -> tuple:
    """One text's row of :func:`scan`, without its id."""
    words = (text or b"").translate(LOWER_WORDS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    found = [(end - length, end, label, is_core) for end, (length, label, is_core) in finder.iter(joined)]
    found.sort(key=lambda match: (match[0], -match[1]))
    if not found:
        return len(words), 0, None, None, "", "", 0.0
    core, at, place = [], 0, 0
    for start, _, label, is_core in found:
        if is_core:
            at, place = start, place + joined.count(" ", at, start)
            core.append((place, label))
    labels = {label for _, _, label, _ in found if label}
    score = 0.0
    # Notices in running text: neighbours joined by one operator word form one expression.
    expression: list[str] = []
    last_end = 0
    for start, end, label, _ in found:
        if not label:
            for tagged in _TAGGED.findall(text):
                tokens = expression_tokens(tagged.decode("latin-1"))
                labels.update(t for i, t in enumerate(tokens) if t not in _PRECEDENCE and t not in "()" and tokens[i - 1 : i] != ["with"])
                score = max(score, evaluate(tokens))
            text = b""  # all tags of the text are read by now
            continue
        if expression and end <= last_end:
            continue
        between = joined[last_end:start].split() if start >= last_end and start - last_end < 60 else ["-"]
        operators = [w for w in between if w in _PRECEDENCE]
        if expression and len(operators) == 1 and all(w in _FILLER or w in _PRECEDENCE for w in between):
            expression += [operators[0], label]
        else:
            score, expression = max(score, evaluate(expression)), [label]
        last_end = end
    places = [p for p, _ in core]
    return (
        len(words), len(core), min(places, default=None), max(places, default=None),
        ",".join(sorted({label for _, label in core})), ",".join(sorted(labels)), max(score, evaluate(expression)),
    )


def scan(documents: DataFrame, core: Mapping[str, str] | None = None) -> DataFrame:
    """One row per document: its words, the places of the core notices, all licence labels, and their obligation.

    ``core`` maps lower-case phrases to labels (default: :data:`CORE_PHRASES`).
    NULL and empty texts have no words, no labels and score 0; repeated rows each
    give a row; other columns are ignored.  The whole text is searched in one pass.
    """
    core = dict(CORE_PHRASES if core is None else core)
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton(core)
        for part, texts in slices(batches):
            columns = list(zip(*(scan_text(t, finder) for t in texts), strict=True))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names
            )

    return documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, SCHEMA)


def build_licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence scan of the ``documents`` table."""
    return scan(spark.read.parquet(f"{root}/documents.parquet")).withColumnsRenamed(
        {"n_places": "n_base", "core_labels": "base_labels"}
    )
