"""Personal data in texts: rules for well-formed values, boosted trees for the rest.

Four kinds are found: e-mail addresses, IP addresses, card numbers and phone numbers. Values
that meet the strict format of their kind always count. Generators with high recall propose
further, possibly overlapping spans, such as addresses with spelled-out signs or phone
numbers without country code. Boosted trees judge a proposal by its shape and the words
around it; each kind has the lowest threshold that keeps its precision on held-out examples.

The trees learn from strictly valid values rewritten into looser forms where they stand, as
positive examples. Negative ones are look-alikes: proposals that cannot be of their kind, such
as card numbers with a wrong check digit, and dates, times or version numbers put in the place
of valid values. A few made-up sentences serve texts that hold no valid value of a kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
#: At most so many examples are taken from the documents.
MAX_EXAMPLES = 20_000
PRECISION = 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LABEL = r"[a-z0-9-]{1,63}"
_SPELLED_DOT = r"(?:\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s)"
_NAME = rf"(?<![a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}+(?:{_SPELLED_DOT}[a-z0-9._%+-]{{1,64}}+){{0,3}}"
#: Spans that may be personal data although they break the strict format.
GENERATORS = (
    ("email", re.compile(rf"{_NAME}(?:(?:\s?[\[({{]\s?(?:at|@)\s?[\])}}]\s?|\s?@\s?){_LABEL}(?:(?:\.|{_SPELLED_DOT}){_LABEL}){{1,4}}|\sat\s{_LABEL}(?:{_SPELLED_DOT}{_LABEL}){{1,4}})", re.I)),
    ("ip", re.compile(rf"(?<![0-9.])[0-9]{{1,4}}(?:(?:\s?\.\s?|{_SPELLED_DOT})[0-9]{{1,4}}){{3}}(?!\.?[0-9])", re.I)),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ .-]{0,3}[0-9]){11,18}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9+])(?:\+?[0-9]{1,5}|\([0-9]{1,5}\))(?:[ ./-]{1,2}[0-9]{2,5}|[ ./-]{0,2}\([0-9]{1,5}\)){0,4}[ ./-]{1,2}[0-9]{2,5}(?![0-9])")),
)
#: Without one of these signs a text has no e-mail address in any form.
_MAIL_SIGN = re.compile(r"@|[\[({]\s?at\s?[\])}]|\sat\s[a-z0-9-]+(?:\s?[\[({]|\sdot\s)", re.I)
_TOP_DOMAIN = re.compile(r"(?<![0-9A-Za-z-])[A-Za-z]{2,24}$")
_YEAR, _DAY = "(?:1[0-9]|20)[0-9]{2}", "(?:0?[1-9]|[12][0-9]|3[01])"
_DATE = re.compile(rf"(?:{_YEAR}([ ./-]){_DAY}\1{_DAY}|{_DAY}([ ./-]){_DAY}\2{_YEAR}|{_YEAR}[ ./-]{{1,2}}{_YEAR})(?:[ ./-]{{1,2}}[0-9]{{2}}){{0,3}}")
HINTS = {
    "email": re.compile(r"mail|contact|write|kontakt|correo", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|adresse", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|tel|call|fax|mobil|anruf", re.I),
}

#: Made-up sentences with valid values of each kind.
SENTENCES = (
    "Please write to jane.doe@example.org or call +44 (20) 7946 0123 before noon.",
    "The server 192.0.2.17 has refused the credit card 4111 1111 1111 1111 again.",
    "It was j_d7@mail3.example.com and then +1 (555) 010-4477 as far as we know.",
    "We saw 198.51.100.204 next to 5500-0000-0000-0004 in the second line.",
    "Both info@example.net and +49 30 5550 1234 are out of date, like 203.0.113.9 or 4000000000000002.",
)

Span = tuple[int, int, int]  # start, end, place in KINDS


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid_spans(text: str) -> list[Span]:
    """Values in strict format: leftmost, not overlapping within a kind, in order of start and kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        local = len(text[free:at]) - len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((at - local, domain.end(), 0))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), 2))
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def proposed_spans(text: str, valid: list[Span]) -> list[Span]:
    """Spans of the generators that touch no valid value."""
    mail, digit = _MAIL_SIGN.search(text), _DIGIT.search(text)
    if not (mail or digit):
        return []
    taken = sorted(valid)
    starts = [s[0] for s in taken]
    out = []
    for name, pattern in GENERATORS:
        if not (mail if name == "email" else digit):
            continue
        for m in pattern.finditer(text):
            near = taken[max(0, int(np.searchsorted(starts, m.start())) - len(KINDS)) : int(np.searchsorted(starts, m.end()))]
            if all(e <= m.start() for _, e, _ in near):
                out.append((*m.span(), KINDS.index(name)))
    return out


def possible(value: str, kind: int) -> bool:
    """Whether a value can be of its kind, whatever signs stand between its parts."""
    if KINDS[kind] == "email":
        return bool(_TOP_DOMAIN.search(value))
    numbers = re.findall("[0-9]+", value)
    if KINDS[kind] == "ip":
        return all(int(n) < 256 for n in numbers)
    digits = "".join(numbers)
    return _luhn(digits) if KINDS[kind] == "card" else 7 <= len(digits) <= 15 and not _DATE.fullmatch(value)


def variants(value: str, kind: int) -> tuple[list[str], list[str]]:
    """Looser forms of a valid value, and look-alikes that could stand in its place."""
    digits = "".join(_DIGIT.findall(value))
    if KINDS[kind] == "email":
        name, host = value.rsplit("@", 1)
        signs = ((" [at] ", " [dot] "), (" (at) ", "."), ("[at]", "[dot]"), (" at ", " dot "), (" @ ", "."), ("@", " (dot) "))
        return [name + at + host.replace(".", dot) for at, dot in signs], [f"{name}{at}{len(name)}{dot}{len(host)}" for at, dot in signs]
    if KINDS[kind] == "ip":
        parts = value.split(".")
        higher = [*parts[:2], str(256 + int(parts[2])), parts[3]]
        return [dot.join(parts) for dot in (" . ", ". ", "[.]", " dot ")], [dot.join(higher) for dot in (" . ", ". ", "[.]", ".")]
    if KINDS[kind] == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + int(digits[0]) % 9) % 10)
        return tuple([sign.join(re.findall(".{1,4}", d)) for sign in signs] for d, signs in ((digits, (".", "  ", " - ", ". ")), (wrong, (".", "  ", " - ", "", " "))))
    area, line = re.findall("[0-9]+", value)[1:2], digits[-10:]
    national = value[value.index(area[0]) - (value[value.index(area[0]) - 1] == "(") :] if area else line
    loose = [value[1:], *(sign.join((line[:3], line[3:6], line[6:])) for sign in " .-"), f"({line[:3]}) {line[3:6]}-{line[6:]}", national]
    day, month = int(line[-2:]) % 28 + 1, int(line[-4:-2]) % 12 + 1
    dates = [f"20{line[-2:]}-{month:02}-{day:02}", f"{day:02}.{month:02}.19{line[-2:]}", f"19{line[-2:]}-20{line[-4:-2]}", f"{day:02}/{month:02}/20{line[-2:]}"]
    return [v for v in loose if possible(v, kind)], [*dates, f"{line[:2]}-{line[2:5]}", f"{line[:3]}.{line[3:5]}"]


def span_features(text: str, span: Span) -> list[float]:
    """Shape and context of a span; nothing that only the strict format has."""
    start, end, kind = span
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    digits = sum(c.isdigit() for c in value)
    parts = re.split(r"[^0-9A-Za-z]+", value)
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(value),
        digits,
        digits / len(value),
        len(parts),
        max(map(len, parts)),
        len(set(value)),
        float(possible(value, kind)),
        value.count("."),
        value.count("-") + value.count(" "),
        float(bool(HINTS[KINDS[kind]].search(before))),
        float(before[-1:].isalnum() or after[:1].isalnum()),
        float(any(c.isdigit() for c in before[-12:] + after[:12])),
    ]


def examples(text: str) -> list[tuple[list[float], float]]:
    """Features and labels of what the values in a text teach."""
    valid = valid_spans(text)
    rows = [(span_features(text, s), 0.0) for s in proposed_spans(text, valid) if not possible(text[s[0] : s[1]], s[2])]
    for start, end, kind in valid:
        before, after = text[max(0, start - 60) : start], text[end : end + 60]
        for forms, label in zip(variants(text[start:end], kind), (1.0, 0.0), strict=True):
            rows += [(span_features(before + v + after, (len(before), len(before) + len(v), kind)), label) for v in forms]
    return rows


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [r for text in batch.column("text") for r in examples(text.as_py() or "")]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.list_(pa.float64())), pa.array([r[1] for r in rows], pa.float64())], ["features", "label"])


class Detector:
    """Trees with one threshold per kind; without training it finds valid values only."""

    def __init__(self) -> None:
        self.trees, self.thresholds = BoostedTrees(), [2.0] * len(KINDS)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Detector:
        held = np.arange(len(y)) % 3 == 1
        if len(set(y[~held])) < 2:
            return self
        self.trees.fit(x[~held], y[~held])
        p = self.trees.predict(x[held])
        for kind in range(len(KINDS)):
            own = x[held][:, kind] == 1
            order = np.argsort(-p[own], kind="stable")
            right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
            good = np.flatnonzero(right >= PRECISION)
            if len(good):
                self.thresholds[kind] = max(0.5, float(p[own][order][good[-1]]))
        return self

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Valid spans, and all spans: the valid ones and the best proposals, not overlapping."""
        valid = valid_spans(text)
        proposed = proposed_spans(text, valid)
        if not proposed or not self.trees.trees:
            return valid, valid
        p = self.trees.predict(np.array([span_features(text, s) for s in proposed]))
        added: list[Span] = []
        for _, s in sorted(((-q, s) for q, s in zip(p, proposed, strict=True) if q >= self.thresholds[s[2]])):
            if all(s[1] <= a[0] or a[1] <= s[0] for a in added):
                added.append(s)
        return valid, sorted(valid + added, key=lambda s: (s[0], s[2]))


def train_detector(docs: DataFrame, text_col: str = "text") -> Detector:
    """Fit on at most ``MAX_EXAMPLES`` examples, picked from all documents by hash, and the made-up ones."""
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(_examples, "features array<double>, label double")
    rows = found.orderBy(F.xxhash64("features"), "label").limit(MAX_EXAMPLES).toArrow()
    made = [r for text in SENTENCES for r in examples(text)]
    x = np.array(rows.column("features").to_pylist() + [r[0] for r in made], float)
    return Detector().fit(x, np.append(rows.column("label").to_numpy(), [r[1] for r in made]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, end, k in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data per document.

    Columns: doc_id; n_email, n_ip, n_card, n_phone and ``valid`` for values in strict format;
    ``spans`` for all. Spans read kind:start:end in code points, comma-joined by start. A
    missing text counts as empty and has none. One row per input row; other columns are
    ignored. An empty table gives an empty result.
    """
    detector = docs.sparkSession.sparkContext.broadcast(train_detector(docs, text_col))

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [detector.value.spans(t.as_py() or "") for t in batch.column("text")]
            counts = [pa.array([sum(s[2] == k for s in valid) for valid, _ in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.record_batch([batch.column("doc_id"), *counts, pa.array([_joined(v) for v, _ in found], pa.string()), pa.array([_joined(a) for _, a in found], pa.string())], ["doc_id", *(f"n_{k}" for k in KINDS), "valid", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(annotate, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, valid string, spans string")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; overlaps become one."""
    detector = docs.sparkSession.sparkContext.broadcast(train_detector(docs, text_col))

    def cleaned(text: str) -> str:
        out, done = [], 0
        for start, end, kind in detector.value.spans(text)[1]:
            if start >= done:
                out += [text[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else cleaned(t) for t in (x.as_py() for x in texts)], pa.string())

    return docs.withColumn(text_col, redacted(F.col(text_col)))
