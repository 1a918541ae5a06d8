"""Personal data in text: e-mail addresses, IP addresses, cards and phones.

Fixed patterns find the plain cases. A semi-Markov conditional random field finds
more, such as two card numbers in a row that the pattern takes for one: it scores
whole candidate spans by their features, and a dynamic program picks the spans and
kinds that score best together. Its weights are fitted to the spans which the
patterns find in a bounded sample of the stretches that hold digits or an @.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import slices

KINDS = ("email", "ip", "card", "phone")

#: Stretches of text that the weights are fitted to, at most.
SAMPLE = 3000

#: Tokens in a candidate span, at most. E-mail addresses and spaced card numbers are shorter.
LONGEST = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HINT = re.compile("[0-9@]")
_WORD = re.compile(r"\S+")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)
_NO_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = _NO_DIGIT.sub("", text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def is_phone(text: str) -> bool:
    return 8 <= len(_NO_DIGIT.sub("", text)) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind and then start. Each takes time in
    proportion to the text, also for very long runs of one character class."""
    if not _HINT.search(text):
        return []
    found, end = [], 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for kind, pattern, valid in (("ip", _IP, is_ip), ("card", _CARD, is_card), ("phone", _PHONE, is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each row of words that hold a digit or an @."""
    start = end = None
    for m in _WORD.finditer(text):
        if not _HINT.search(m[0]):
            continue
        if end is not None and m.start() <= end + 1:
            end = m.end()
            continue
        if end is not None:
            yield start, text[start:end]
        start, end = m.span()
    if end is not None:
        yield start, text[start:end]


WHOLE = {
    "email": lambda s: bool(_EMAIL.fullmatch(s)),
    "ip": lambda s: bool(_IP.fullmatch(s)) and is_ip(s),
    "card": lambda s: bool(_CARD.fullmatch(s)) and is_card(s),
    "phone": lambda s: bool(_PHONE.fullmatch(s)) and is_phone(s),
}
#: Features of a span: constant, well-formed as its kind, continued to the left,
#: continued to the right, spaced, tokens of it over LONGEST.
N_FEATURES = 6


def candidates(text: str) -> tuple[int, dict[int, list[tuple[int, int, np.ndarray]]]]:
    """The number of tokens, and by end token the spans with start token, kind
    and features. A span has an @, three dots, or at least eight digits."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    count = lambda test: np.concatenate([[0], np.cumsum([test(text[a:b]) for a, b in tokens])]).tolist()
    digits = count(lambda t: len(t) if "0" <= t[0] <= "9" else 0)
    letters, ats, dots = count(lambda t: t.isalpha()), count(lambda t: t == "@"), count(lambda t: t == ".")
    spans: dict[int, list] = {}
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] == "+"):
            continue
        last = min(len(tokens), i + LONGEST)
        at_ahead = ats[last] > ats[i]  # letters and long numbers may still begin an address
        for j in range(i + 1, last + 1):
            b, n = tokens[j - 1][1], digits[j] - digits[i]
            if not text[b - 1].isalnum():
                continue
            if ats[j] > ats[i]:
                kinds = (0,) if ats[j] == ats[i] + 1 and dots[j] > dots[i] else ()
            elif letters[j] > letters[i]:
                if not at_ahead:
                    break
                kinds = ()
            else:
                kinds = [1] * (dots[j] - dots[i] == 3) + [2] * (13 <= n <= 19) + [3] * (text[a] == "+" and 8 <= n <= 15)
            for kind in kinds:
                left = a > 0 and (text[a - 1].isalnum() or text[a - 1] in "._%+-")
                right = b < len(text) and (text[b].isalnum() or text[b] in "@_-")
                features = [1, WHOLE[KINDS[kind]](text[a:b]), left, right, " " in text[a:b], (j - i) / LONGEST]
                spans.setdefault(j, []).append((i, kind, np.array(features, float)))
            if n > 19 and not at_ahead:
                break
    return len(tokens), spans


def best_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The spans without overlap whose scores sum highest."""
    n, spans = candidates(text)
    best, choice = [0.0] * (n + 1), [None] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for i, kind, features in spans.get(j, ()):
            score = best[i] + float(weights[kind] @ features)
            if score > best[j] + 1e-9:
                best[j], choice[j] = score, (i, kind)
    tokens, found, j = [m.span() for m in _TOKEN.finditer(text)] if n else [], [], n
    while j:
        if choice[j] is None:
            j -= 1
        else:
            i, kind = choice[j]
            found.append((KINDS[kind], tokens[i][0], tokens[j - 1][1]))
            j = i
    return found[::-1]


def fit(examples: list[str], rounds: int = 6) -> np.ndarray:
    """Weights by kind, by gradient ascent on the log-likelihood of each
    example's pattern spans under the field (forward and backward sums).

    Stretches with an overlong run of digits aren't used, as the patterns are
    unsure of them. Without examples all weights are low and no span is found.
    """
    weights = np.zeros((len(KINDS), N_FEATURES))
    weights[:, 0] = -2.0
    known = []
    for text in examples:
        if any(len(_NO_DIGIT.sub("", m[0])) > 19 for m in _CARD.finditer(text)):
            continue
        n, spans = candidates(text)
        if spans:
            ends = {m.start(): k for k, m in enumerate(_TOKEN.finditer(text))} | {len(text): n}
            gold = {(ends.get(a), ends.get(b), KINDS.index(kind)) for kind, a, b in pattern_spans(text)}
            known.append((n, spans, gold))
    for step in range(rounds):
        for n, spans, gold in known:
            forward, backward = np.zeros(n + 1), np.zeros(n + 1)
            scores = {(i, j, k): (float(weights[k] @ f), f) for j, own in spans.items() for i, k, f in own}
            by_end, by_start = {}, {}
            for (i, j, _), (score, _) in scores.items():
                by_end.setdefault(j, []).append((i, score))
                by_start.setdefault(i, []).append((j, score))
            for j in range(1, n + 1):
                forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[i] + s for i, s in by_end.get(j, ()))])
            for i in range(n - 1, -1, -1):
                backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[j] + s for j, s in by_start.get(i, ()))])
            for (i, j, k), (score, features) in scores.items():
                expected = np.exp(forward[i] + score + backward[j] - forward[n])
                weights[k] += 0.5 / (1 + step) * (((i, j, k) in gold) - expected) * features
    return weights


def fit_on(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit to at most ``sample`` stretches, chosen by hash among those of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0):
                texts = (t for t in batch.column(0).to_pylist() if t and _HINT.search(t))
                # Overlong stretches are tables of numbers, not examples.
                yield pa.RecordBatch.from_arrays([pa.array([s for t in texts for _, s in stretches(t) if len(s) < 200], pa.string())], ["s"])

    found = docs.select("text").mapInArrow(run, "s string")
    return fit([r.s for r in found.orderBy(F.xxhash64("s"), "s").limit(sample).collect()])


def find_spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """Pattern spans, and the field's further spans that overlap none of them."""
    base = pattern_spans(text)
    if not _HINT.search(text):
        return base, []
    taken, more, k = sorted((a, b) for _, a, b in base), [], 0
    for start, part in stretches(text):
        for kind, a, b in best_spans(part, weights):
            a, b = a + start, b + start
            while k < len(taken) and taken[k][1] <= a:
                k += 1
            if k == len(taken) or taken[k][0] >= b:
                more.append((kind, a, b))
    return base, more


def _in_order(spans: list) -> list:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _listed(spans: list) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in _in_order(spans))


def span_report(docs: DataFrame) -> DataFrame:
    """Per row: counts and a hash of the pattern spans, and all spans as text.

    Positions are code points, ends exclusive. A NULL or empty text has no
    spans; repeated rows each give a row.
    """
    weights = fit_on(docs)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                rows = []
                for text in batch.column(1).to_pylist():
                    base, more = find_spans(text or "", weights)
                    counts = [sum(s[0] == k for s in base) for k in KINDS]
                    rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + more)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*rows))], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def redacted(text: str, weights: np.ndarray) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping
    spans the whole covered stretch, named after the first."""
    base, more = find_spans(text, weights)
    parts, at = [], 0
    for kind, a, b in sorted(base + more, key=lambda s: (s[1], -s[2])):
        if a >= at:
            parts += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; NULL stays NULL."""
    weights, at = fit_on(docs.select(F.col(text).alias("text"))), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, at):
                made = pa.array([t and redacted(t, weights) for t in batch.column(at).to_pylist()], batch.schema.types[at])
                yield pa.RecordBatch.from_arrays([*batch.columns[:at], made, *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
