"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks (digit counts, checksums) find the sure spans.
Generators with high recall propose further spans, which may overlap. Boosted
trees, trained on sure spans, on other ways to write them in the same place and
on known look-alikes, score each proposal, and one threshold per kind, calibrated on held-out documents, decides
which of them are added.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.arrow_text import with_columns
from wholesail.llm.spans import Span, apart, digest, in_order, written
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload

KINDS = ("email", "ip", "card", "phone")

# Every pattern reads a text once from left to right: repeats are possessive, so
# a long run of letters or digits is not tried again from each of its characters.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}|[0-9]++")
_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"[+(]{0,2}[0-9]++(?:[ ().\-/]{1,2}[0-9]++)*+")
_AT = re.compile(r"@|[(\[]at[)\]]", re.IGNORECASE)
_BEFORE_AT = re.compile(r"[\w.%+-]{1,64}\s?$")
_AFTER_AT = re.compile(r"\s?[\w-]{1,63}(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]{1,63})*", re.IGNORECASE)
_DATE = re.compile(r"(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![0-9])")
#: Words before a span that hint at its kind, in the order of KINDS.
_HINTS = [re.compile(p, re.IGNORECASE) for p in (r"mail|contact|write", r"\bip\b|host|server|address",
                                                 r"card|visa|credit|account", r"phone|tel|call|fax|mobile")]


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: from the right, every second digit is doubled."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def sure_spans(text: str) -> list[Span]:
    """What the strict patterns find: per kind leftmost, without overlaps, in order of their start."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        before = text[max(last, text.rfind("@", last, at) + 1):at]
        if start := len(before) - len(before.rstrip(_LOCAL)):
            found.append(Span(at - start, match.end(), "email"))
            last = match.end()
    for match in _DOTTED.finditer(text):
        if "." in match[0] and all(len(n := part.lstrip("0")) < 4 and int(n or 0) < 256
                                        for part in match[0].split(".")):
            found.append(Span(*match.span(), "ip"))
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(Span(*match.span(), "card"))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match[0])) <= 15:
            found.append(Span(*match.span(), "phone"))
    return in_order(found, KINDS)


def proposals(text: str) -> list[Span]:
    """Everything that could be personal data; one stretch of text may be proposed for several kinds."""
    found = []
    for match in _AT.finditer(text):
        before = _BEFORE_AT.search(text[max(0, match.start() - 65):match.start()])
        after = _AFTER_AT.match(text, match.end(), match.end() + 255)
        if before and after:
            found.append(Span(match.start() - len(before[0]), after.end(), "email"))
    for match in _NUMBER.finditer(text):
        if match.end() - match.start() >= 7 and (n := len(_digits(match[0]))) >= 4:
            found += [Span(*match.span(), kind) for kind, fits in (("ip", match[0].count(".") >= 3), ("card", n >= 12),
                                                                   ("phone", n >= 7)) if fits]
    return found


def other_forms(written: str, kind: str) -> list[str]:
    """The same address or number as people also write it, in forms that the strict patterns pass over."""
    if kind == "email":
        name, _, host = written.partition("@")
        return [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}",
                f"{name} (at) {host}", f"{name} @ {host}"]
    groups = re.findall("[0-9]+", written)
    if kind == "phone" and len(groups) > 2:
        national = groups[1:] if sum(map(len, groups[1:])) >= 9 else groups
        return [written[1:], "-".join(groups), " ".join(groups), f"({national[0]}) {'-'.join(national[1:])}",
                "-".join(national), ".".join(national), " ".join(national), "/".join([national[0], "".join(national[1:])])]
    if kind == "card":
        digits = "".join(groups)
        return [sign.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for sign in "./"]
    return []


def is_look_alike(text: str, span: Span) -> bool:
    """Whether a proposal fails the checks of its kind, or is a date, a book number or a bare row of digits.

    Of what is neither sure nor a look-alike, nobody knows whether it is personal data.
    """
    inside = text[span.start:span.end]
    digits = _digits(inside)
    if span.kind == "email":
        return not re.search(r"\.|[(\[]dot[)\]]", _AT.split(inside, maxsplit=1)[-1], re.IGNORECASE)
    if text[max(0, span.start - 1):span.start].isalnum() or text[span.end:span.end + 1].isalnum():
        return True
    if span.kind == "ip":
        parts = inside.split(".")
        return len(parts) != 4 or not all(p.isdecimal() and int(p[-9:]) < 256 for p in parts)
    if span.kind == "card":
        return not 12 <= len(digits) <= 19 or not passes_luhn(digits)
    return (not 9 <= len(digits) <= 15 or inside == digits or bool(_DATE.match(inside))
            or len(digits) == 13 and digits.startswith(("978", "979")))


def examples_of(text: str) -> Iterator[tuple[str, float, list[float]]]:
    """Kind, label and features of what a text teaches: sure spans, one other form of each, and look-alikes."""
    sure = sure_spans(text)
    known = set(sure)
    for span in proposals(text):
        if span in known:
            yield span.kind, 1.0, features(text, span)
        elif is_look_alike(text, span):
            yield span.kind, 0.0, features(text, span)
    for span in sure:
        if forms := other_forms(text[span.start:span.end], span.kind):
            form = forms[(span.start + span.end) % len(forms)]
            before = text[max(0, span.start - 70):span.start]
            rewritten = before + form + text[span.end:span.end + 70]
            moved = Span(len(before), len(before) + len(form), span.kind)
            if moved in proposals(rewritten):
                yield span.kind, 1.0, features(rewritten, moved)


def features(text: str, span: Span) -> list[float]:
    """Format of a proposed span and its context, without the checks that make a span sure."""
    inside = text[span.start:span.end]
    groups = [len(g) for g in re.split("[^0-9]+", inside) if g] or [0]
    before, after = text[max(0, span.start - 30):span.start], text[span.end:span.end + 1]
    count = {c: inside.count(c) for c in "+().- @/"}
    return [float(x) for x in (
        *(span.kind == k for k in KINDS), len(inside), sum(groups), len(groups), groups[0], groups[-1], max(groups),
        *count.values(), sum(c.isalpha() for c in inside), inside[-4:-3] == "." or inside[-3:-2] == ".",
        before[-1:].isalnum(), before[-1:].isspace() or not before, after.isalnum(), after.isspace() or not after,
        *(bool(h.search(before)) for h in _HINTS))]


class Trees:
    """Boosted trees as arrays: for each node the feature, threshold and children (leaves: -1), and leaf values."""

    def __init__(self, model):
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            nodes: list[list[float]] = []
            self._add(tree._java_obj.rootNode(), nodes, weight)
            self.trees.append(np.array(nodes))

    def _add(self, node, nodes: list[list[float]], weight: float) -> int:
        at = len(nodes)
        nodes.append([-1, 0, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = [split.featureIndex(), split.threshold()]
            nodes[at][2:4] = [self._add(node.leftChild(), nodes, weight), self._add(node.rightChild(), nodes, weight)]
        return at

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(rows))
        for nodes in self.trees:
            at = np.zeros(len(rows), dtype=np.int64)
            while (inner := nodes[at, 0] >= 0).any():
                here = nodes[at]
                left = rows[np.arange(len(rows)), here[:, 0].astype(np.int64)] <= here[:, 1]
                at = np.where(inner, np.where(left, here[:, 2], here[:, 3]), at).astype(np.int64)
            margin += nodes[at, 4]
        return 1 / (1 + np.exp(-2 * margin))


class Detector:
    """Trees and the threshold of each kind; without trees, only sure spans are found."""

    def __init__(self, trees: Trees | None = None, thresholds: dict[str, float] | None = None):
        self.trees, self.thresholds = trees, thresholds or {}

    def added(self, text: str, sure: list[Span]) -> list[Span]:
        """Accepted proposals, the most probable first, that overlap neither a sure span nor each other."""
        if not self.trees or not self.thresholds:
            return []
        free = apart(proposals(text), sure)
        if not free:
            return []
        scores = self.trees.probability(np.array([features(text, s) for s in free]))
        taken: dict[int, Span] = {}
        for score, span in sorted(zip(scores, free, strict=True), key=lambda x: (-x[0], x[1])):
            if score >= self.thresholds.get(span.kind, 2) and taken.keys().isdisjoint(range(span.start, span.end)):
                taken |= dict.fromkeys(range(span.start, span.end), span)
        return sorted(set(taken.values()))


def training_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What all documents teach: held_out, kind, label and features, with the number of such examples as weight.

    A hash of the id holds out a third of the documents. Most spans look like many
    others, so there are far fewer rows than examples.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    split = docs.select((place % 3 == 0).alias("held_out"), F.col(text_col))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows += [(held_out, *example) for example in examples_of(text.as_py() or "")]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.bool_(), pa.string(), pa.float64(), pa.list_(pa.float64())), strict=True)],
                names=["held_out", "kind", "label", "features"])

    examples = split.mapInArrow(label, "held_out boolean, kind string, label double, features array<double>")
    return examples.groupBy(*examples.columns).agg(F.count("*").cast("double").alias("weight"))


def train_detector(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.98,
                   trees: int = 15, depth: int = 4) -> Detector:
    """Trains on the proposals of all documents.

    Right are sure spans and other forms of them, wrong are known look-alikes;
    other proposals are passed over. Two thirds of the documents train the trees. On the rest, each kind gets the lowest threshold
    from which on ``precision`` of the proposals are right; a kind without such
    a threshold, or documents without examples of both sorts, add nothing.
    """
    examples = write_and_reload(docs.sparkSession, training_examples(docs, id_col, text_col),
                                new_output_dir(docs.sparkSession, "personal_data_examples"))
    examples = examples.withColumn("features", array_to_vector("features"))
    train = examples.where("not held_out")
    if train.agg(F.countDistinct("label")).first()[0] < 2:
        return Detector()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, weightCol="weight").fit(train)
    chance = vector_to_array("probability")[1]
    scored = model.transform(examples.where("held_out")).select("kind", "label", "weight", F.floor(100 * chance).alias("bin"))
    counts: dict[str, np.ndarray] = {k: np.zeros((101, 2)) for k in KINDS}
    for row in scored.groupBy("kind", "bin").agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")).collect():
        counts[row.kind][int(row.bin)] += [row.n, row.right]
    thresholds = {}
    for kind, found in counts.items():
        above = found[::-1].cumsum(axis=0)[::-1]
        good = np.flatnonzero((above[:, 0] >= 20) & (above[:, 1] >= precision * above[:, 0]))
        if len(good):
            thresholds[kind] = good[0] / 100
    return Detector(Trees(model), thresholds)


def find_personal_data(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the number of sure spans of each kind, their digest, and all spans.

    Spans are written as ``kind:start:end``, joined by commas. A null text is
    treated as empty and has no spans. Repeated rows each get their own result.
    """
    schema = with_columns(docs.select(id_col), ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sure = sure_spans(text)
                counts.append([sum(s.kind == k for s in sure) for k in KINDS])
                digests.append(digest(sure))
                spans.append(written(in_order(sure + detector.added(text, sure), KINDS)))
            numbers = np.array(counts, dtype=np.int64).reshape(-1, len(KINDS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers), pa.array(digests, pa.string()),
                                              pa.array(spans, pa.string())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(find, schema)
