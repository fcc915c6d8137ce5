"""Secrets in texts: passwords, tokens and keys in source code, configuration and prose.

Three strict patterns find the sure spans. Beyond them, the text is read as
source or configuration syntax: every ``name = literal`` pair is lexed, names
that stand for other names are followed to the literal, and a literal is
scored by how sensitive the names are that receive it and by how random it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wholesail.llm.arrow_text import with_columns
from wholesail.llm.spans import Span, apart, digest, in_order, written

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ASSIGNING = re.compile(r"[:=]")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: A name (dotted, dashed, quoted or in brackets), an operator, and a quoted literal or a bare word.
_PAIR = re.compile(r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["'\]]{0,2}[ \t]*+(?::=|=>|[:=])[ \t]*+"""
                   r"""(?:"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|([^\s"',;(){}\[\]]++))""")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: Parts of names that receive secrets, and how strongly each speaks for one.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8,
             "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "private": 0.5, "auth": 0.5, "key": 0.5,
             "access": 0.3, "api": 0.4, "signing": 0.4, "encryption": 0.4, "bearer": 0.7}
#: Literals that as a whole stand for a secret to be filled in: ``<password>``, ``your-api-key``. Secrets may hold such parts.
_PLACEHOLDER = re.compile(
    r"<[\w .:-]*>|(?=.*(?:your|example|sample|change|placeholder))(?:(?:your|my|the|example|sample|change|me|placeholder"
    r"|insert|enter|replace|with|this|here|value|string|password|passwd|secret|token|credentials?|api|access|private|auth|key)"
    r"[ _-]?)++", re.IGNORECASE)
#: References that are replaced by a value elsewhere; what stands around them is judged.
_REFERENCE = re.compile(r"\$\{[\w.]++\}|\{\{[\s\w.]*+\}\}")


def sure_spans(text: str) -> list[Span]:
    """What the strict patterns find: per kind leftmost, without overlaps, in order of their start."""
    found = []
    if _ASSIGNING.search(text):
        found += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [Span(*m.span(), "hex") for m in _HEX.finditer(text)]
    return in_order(found, KINDS)


def name_sensitivity(name: str) -> float:
    """0 to 1: how much a name speaks for a secret, by its parts (``dbPassword``, ``API_KEY``)."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in set(_PARTS.findall(name))))


def randomness(literal: str) -> float:
    """0 to 1: bits per character against those of random letters and digits, less for short literals."""
    if not literal:
        return 0.0
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    mixed = sum(any(f(c) for c in literal) for f in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum()))
    return min(1.0, bits / 4) * min(1.0, n / 12) * (0.5 + 0.25 * min(2, mixed - 1))


def assigned_spans(text: str, threshold: float = 0.6) -> list[Span]:
    """Literals that sensitive names receive, directly or through other names."""
    if not _ASSIGNING.search(text):
        return []
    pairs = []
    for match in _PAIR.finditer(text):
        which = next(i for i in (2, 3, 4) if match[i] is not None)
        pairs.append((match[1], Span(*match.span(which), "assign"), which == 4))
    defined = {name: at for at, (name, _, _) in enumerate(pairs)}
    receives = [name_sensitivity(name) for name, _, _ in pairs]
    # A bare word that is itself a defined name passes the sensitivity on to what that name holds. Last definitions
    # come first here, so that chains resolve; each pair is followed until its chain ends or repeats.
    for at in range(len(pairs)):
        seen, here = {at}, at
        while pairs[here][2]:
            following = defined.get(text[pairs[here][1].start:pairs[here][1].end])
            if following is None or following in seen or receives[following] >= receives[at]:
                break
            receives[following] = receives[at]
            seen.add(following)
            here = following
    found = []
    for (_, span, bare), sensitive in zip(pairs, receives, strict=True):
        literal = text[span.start:span.end]
        value = _REFERENCE.sub("", literal)
        if sensitive and len(value) >= 8 and not (bare and literal in defined) and not _PLACEHOLDER.fullmatch(value) \
                and sensitive * randomness(value) >= threshold:
            found.append(span)
    return found


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The sure spans, and all spans: those plus assigned literals that overlap none of them."""
    sure = sure_spans(text)
    return sure, in_order(sure + apart(assigned_spans(text), sure), KINDS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the number of sure spans of each kind, their digest, and all spans.

    Spans are written as ``kind:start:end``, joined by commas. A null text is
    treated as empty and has no spans. Repeated rows each get their own result.
    """
    schema = with_columns(docs.select(id_col), ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1):
                sure, every = secret_spans(text.as_py() or "")
                counts.append([sum(s.kind == k for s in sure) for k in KINDS])
                digests.append(digest(sure))
                spans.append(written(every))
            numbers = np.array(counts, dtype=np.int64).reshape(-1, len(KINDS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers), pa.array(digests, pa.string()),
                                              pa.array(spans, pa.string())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(find, schema)
