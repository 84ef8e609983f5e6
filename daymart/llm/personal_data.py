"""Personal data in texts: strict patterns, and looser spans that boosted trees accept."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.words import slices
from daymart.sinks.staging import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looser forms of each kind, tried where digits or an at sign occur.
_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\s?[\[({]\s?(?:at|@)\s?[\])}]\s?[\w-]{1,63}(?:\s?(?:\.|[\[({]\s?(?:dot|\.)\s?[\])}])\s?[\w-]{2,63}){1,5}", re.I),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\s?[\[({]\.[\])}]\s?[0-9]{1,3}){3}(?!\w)"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[./_\u00a0\u2009\u2013-][0-9]{3,6}){2,4}(?!\w)"),
    "phone": re.compile(r"(?<![\w+.-])(?:00[1-9][0-9]{0,2}[ .-]?)?\(?[0-9]{2,4}\)?[ .\u00a0-][0-9]{3,4}[ .\u00a0-][0-9]{3,4}(?!\w)"),
}
#: Words before a span are features by their hash, modulo this.
CUES = 61
#: Features are whole numbers below this.
VALUES = 1000
#: Gradients are added up in whole numbers of this fraction.
FINE = 1 << 20
#: Examples that a task looks at for each tree.
TASK_EXAMPLES = 500_000
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in re.findall(r"[0-9]+", text))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their at signs so that long words cost no more."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        size = 64
        while True:
            low = max(at - size, end)
            begin = low + len(text[low:at].rstrip(_LOCAL))
            if begin > low or low == end:
                break
            size *= 4
        match = begin < at and _DOMAIN.match(text, at + 1)
        if match:
            end = match.end()
            found.append((begin, end))
        at = text.find("@", max(at + 1, end))
    return found


def strict_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans that match a kind's pattern and pass its check, and those that fail it."""
    good = [("email", a, b) for a, b in emails(text)]
    bad = []
    if re.search("[0-9]", text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            for m in pattern.finditer(text):
                (good if valid(kind, m[0]) else bad).append((kind, *m.span()))
    return good, bad


def loose_spans(text: str) -> list[Span]:
    return [(kind, *m.span()) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)] if re.search("[0-9@]|[\\[({] ?at", text) else []


def loose_spelling(kind: str, own: str, style: int) -> str:
    """A span of the strict patterns as people spell it to be overlooked, in one of several styles."""
    digits = re.sub(r"[^0-9]", "", own)
    if kind == "email":
        name, domain = own.split("@")
        if style // 6 % 2 and domain.count(".") > 1:
            domain = domain.split(".", 1)[1]
        return name + ("[at]", " (at) ", " [at] ")[style % 3] + domain.replace(".", (".", " [dot] ")[style // 3 % 2])
    if kind == "ip":
        return own.replace(".", ("[.]", "(.)")[style % 2])
    if kind == "card":
        parts = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        if len(parts[-1]) < 3:
            parts[-2:] = ["".join(parts[-2:])]
        return "./-_"[style % 4].join(parts)
    return " .-"[style % 3].join((digits[-10:-7], digits[-7:-4], digits[-4:]))


def look_alike(text: str, span: Span, style: int) -> tuple[int, int, str]:
    """Something with the format of a loose spelling that isn't personal data, and where in the text
    to put it: words around "(at)", an address or card number that can't exist, or the digits of a
    phone number at another place."""
    kind, begin, end = span
    if kind == "email":
        words = re.findall(r"[^\W\d_]+", text[max(0, begin - 60) : begin] + " " + text[end : end + 60])[:3]
        return begin, end, "{} (at) {}.{}".format(*words, *["here"] * (3 - len(words)))
    own = loose_spelling(kind, text[begin:end], style)
    if kind == "ip":
        return begin, end, re.sub(r"^[0-9]+", str(256 + style % 700), own)
    if kind == "card":
        return begin, end, own[:-1] + str((int(own[-1]) + 1 + style % 9) % 10)
    at = text.find(" ", style % len(text))
    return at + 1, at + 1, own + " "


def examples_from(text: str, spans: list[Span]) -> list[tuple[int, list[int]]]:
    """From each strict span, a loose spelling in its place as an example and a look-alike as a
    counterexample: 1 or 0, and the features of what the loose patterns find there."""
    out = []
    for k, span in enumerate(spans):
        kind, begin, end = span
        style = sum(text[begin:end].encode()) + k
        for y, (a, b, own) in ((1, (begin, end, loose_spelling(kind, text[begin:end], style))), (0, look_alike(text, span, style))):
            low = max(0, a - 100)
            near = text[low:a] + own + text[b : b + 100]
            found = [s for s in loose_spans(near) if s[0] == kind and s[1] < a - low + len(own) and a - low < s[2]]
            out += [(y, features(near, s)) for s in found[:1]]
    return out


def features(text: str, span: Span) -> list[int]:
    """Format and context of a span; its own separators count alike whatever they are."""
    kind, begin, end = span
    own = text[begin:end]
    groups = [] if kind == "email" else re.findall(r"[0-9]+", own)  # digits say nothing about an address
    digits = "".join(groups)
    before = re.findall(r"\w+", text[max(0, begin - 30) : begin])
    cue = sum(before[-1].lower().encode()) % CUES if before else CUES
    parts = sorted(map(len, groups))
    return [
        KINDS.index(kind), min(len(own), 60), min(len(digits), 25), min(len(groups), 8), parts[-1] if parts else 0, parts[0] if parts else 0,
        min(max((int(g[:6]) for g in groups), default=0), 999), int(bool(digits) and luhn(digits)), int(text[max(0, begin - 1) : begin].isalnum()),
        int(text[end : end + 1].isalnum()), cue, min(sum(own.count(c) for c in "[({"), 8), min(own.count("."), 8), int(own[-1:].islower()),
        int(bool(re.search(r"\.[A-Z]|\w\s[\[({]\s?at", own))),
    ]


@dataclass
class Trees:
    """Boosted trees of depth two: (feature, threshold) at the root and both children, and the
    leaves' values; ``least`` is the probability from which a span of each kind is accepted."""

    base: float
    trees: list[tuple]
    least: dict[str, float]

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for (f, t), low, high, leaves in self.trees:
            right = x[:, f] > t
            deeper = np.where(right, x[:, high[0]] > high[1], x[:, low[0]] > low[1])
            score += np.asarray(leaves)[2 * right + deeper]
        return 1 / (1 + np.exp(-score))


def summed(examples: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``count(x, y)`` over all examples. Each task sends one array of whole numbers, so
    that the sum does not depend on how the examples are dealt."""

    def add(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + count(np.asarray(batch.column("x").flatten()).reshape(len(batch), -1), np.asarray(batch.column("y"))).astype(np.int64)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = examples.select("x", "y").mapInArrow(add, "total binary").collect()
    return sum(np.frombuffer(r["total"], np.int64) for r in parts)


def best_split(g: np.ndarray, h: np.ndarray) -> tuple[int, int]:
    """The feature and threshold that lower the loss most, from the sums of gradients and their
    slopes for each feature and value."""
    low, weight = np.cumsum(g, axis=1), np.cumsum(h, axis=1)
    every, all_weight = low[:, -1:], weight[:, -1:]
    gain = low**2 / (weight + 1) + (every - low) ** 2 / (all_weight - weight + 1) - every**2 / (all_weight + 1)
    feature, value = np.unravel_index(gain[:, :-1].argmax(), gain[:, :-1].shape)
    return (int(feature), int(value)) if gain[feature, value] > 1e-9 else (0, VALUES)


def fit_trees(examples: DataFrame, rounds: int = 60, rate: float = 0.3) -> Trees:
    """Gradient boosting for the logistic loss, with Newton steps in the leaves. ``examples`` has
    ``x``, features below `VALUES`, and ``y``, 0 or 1. Two passes over all of them make a tree."""
    model = Trees(0.0, [], {})

    def sums(root: tuple[int, int]) -> np.ndarray:
        """Gradients and their slopes by side of the root, feature and value."""

        def count(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            p = model.probability(x)
            side = (x[:, root[0]] > root[1]) * x.shape[1] * VALUES
            at = (side[:, None] + np.arange(x.shape[1]) * VALUES + x).ravel()
            weights = (np.repeat(np.rint(v * FINE), x.shape[1]) for v in (y - p, p * (1 - p)))
            return np.concatenate([np.bincount(at, v, 2 * x.shape[1] * VALUES) for v in weights])

        return summed(examples, count).reshape(2, 2, -1, VALUES) / FINE

    for _ in range(rounds):
        root = best_split(*sums((0, VALUES))[:, 0])
        sides = sums(root)
        children, leaves = [], []
        for g, h in (sides[:, 0], sides[:, 1]):
            f, t = best_split(g, h)
            children.append((f, t))
            leaves += [rate * float(g[f, part].sum() / (h[f, part].sum() + 1)) for part in (slice(t + 1), slice(t + 1, None))]
        model.trees.append((root, *children, leaves))
    return model


def train_detector(docs: DataFrame, precision: float = 0.98) -> Trees | None:
    """Learn which loose spellings are personal data.

    The texts' own strict spans are rewritten: as people spell them to be overlooked, which gives
    examples, and as look-alikes, which gives counterexamples (see `examples_from`). Every different
    one is used once. Each kind's threshold is the lowest, in thousandths, at which ``precision`` of a
    held-out fifth is right; a kind for which none is accepts nothing. Returns None without examples.
    """

    def examples(batches):
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                rows += examples_from(text or "", strict_spans(text or "")[0])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([y for y, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.list_(pa.int32()))], ["y", "x"])

    found = materialize(docs.select("text").mapInArrow(examples, "y int, x array<int>").distinct())
    rows, labels = found.agg(F.count("*"), F.count_distinct("y")).first()
    if labels < 2:
        return None
    found = found.withColumn("held", F.pmod(F.xxhash64("x", "y"), F.lit(5)) == 0)
    found = materialize(found.coalesce(1 + rows // TASK_EXAMPLES))  # they are read again for every tree
    model = fit_trees(found.where("not held"))

    def outcomes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = x[:, 0] * 1001 + (model.probability(x) * 1000).astype(np.int64)
        return np.concatenate([np.bincount(at[chosen], minlength=len(KINDS) * 1001) for chosen in (y == 1, y >= 0)])

    totals = summed(found.where("held"), outcomes) + np.zeros(2 * len(KINDS) * 1001, np.int64)
    right, seen = np.cumsum(totals.reshape(2, len(KINDS), 1001)[:, :, ::-1], axis=2)[:, :, ::-1]
    for k, kind in enumerate(KINDS):
        enough = np.flatnonzero((seen[k] > 0) & (right[k] >= precision * seen[k]))
        model.least[kind] = max(float(enough[0]) / 1000, 0.5) if len(enough) else 1.1
    return model


def find_personal_data(docs: DataFrame, model: Trees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

    Every span that passes the strict patterns counts. Looser spans count when the model accepts
    them and no accepted span overlaps them. Returns the id,
    ``strict`` and ``spans``, arrays of kind, start and end in code points with the end
    exclusive, by kind, then start. Null and empty texts have none; all rows stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<kind: string, start: long, end: long>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    order = {k: i for i, k in enumerate(KINDS)}

    def find(batches):
        trees = shared.value
        for batch in slices(batches, "text"):
            strict, spans = [], []
            for text in batch.column("text").to_pylist():
                good, _ = strict_spans(text or "")
                more = [s for s in loose_spans(text or "") if trees and not any(s[1] < b and a < s[2] for _, a, b in good)]
                if more:
                    p = trees.probability(np.array([features(text, s) for s in more]))
                    chosen = []
                    for _, s in sorted(((-q, s) for q, s in zip(p.tolist(), more, strict=True) if q >= trees.least[s[0]])):
                        if not any(s[1] < b and a < s[2] for _, a, b in chosen):
                            chosen.append(s)
                    more = chosen
                for out, found in ((strict, good), (spans, good + more)):
                    out.append([{"kind": k, "start": a, "end": b} for k, a, b in sorted(found, key=lambda s: (order[s[0]], s[1]))])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(strict, kind), pa.array(spans, kind)], ["id", "strict", "spans"])

    return rows.mapInArrow(find, f"id {dict(rows.dtypes)['id']}, strict {span}, spans {span}").withColumnRenamed("id", id_col)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping ones together."""
    out, at = [], 0
    for kind, begin, end in sorted(spans, key=lambda s: s[1:]):
        if begin >= at:
            out += [text[at:begin], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in all documents, as counts and places."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, train_detector(docs))
    count = lambda k: F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
