"""Personal data and credentials, found by rules and by a semi-Markov random field.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. Around tokens
with digits or signs, a semi-Markov conditional random field then scores whole candidate
spans of up to ``MOST_TOKENS`` tokens, by features of the span as a whole (its shape, its number of
digits, its length), and dynamic programming picks the best boundaries and types
together. It adds spans that the patterns miss, such as keys, tokens and passwords, or
addresses written with ``at`` and ``dot``; spans of the patterns always stay.

The field learns from text of the corpus itself: the patterns label real passages,
and made-up credentials and disguised addresses are planted in others.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from math import exp, log
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.sources.tables import read_table

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
MOST_TOKENS = 5

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind. Each kind is matched on its own."""
    found = [(a, b, "email") for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = "".join(DIGITS.findall(m[0]))
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
#: Signs at the edge of a token that are not part of it.
EDGES = ".,;:!?\"'()[]<>"
TRIGGER = re.compile(r"[0-9@=]|[(\[](?:at|AT)[)\]]| at [A-Za-z0-9-]+ dot |[A-Z]{16}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{16,}+")


def may_be_credential(piece: str) -> bool:
    """Whether a long run of letters and digits may be a key or password that no pattern knows."""
    return piece.isupper() or (DIGITS.search(piece) is not None and piece.strip("0123456789+/_-") != "")


def regions(text: str, around: int = 3) -> Iterator[list[tuple[int, int]]]:
    """Tokens near digits or signs, as stretches of positions without edge signs."""
    end = -1
    tokens: list[tuple[int, int]] = []
    for trigger in TRIGGER.finditer(text):
        if trigger.end() <= end:
            continue
        begin = trigger.start()
        for _ in range(around):
            begin = max(text.rfind(" ", 0, begin), text.rfind("\n", 0, begin), 0)
        if begin > end and tokens:
            yield tokens
            tokens = []
        for m in TOKEN.finditer(text, max(begin, end)):
            whole = m[0]
            left = len(whole) - len(whole.lstrip(EDGES))
            tokens.append((m.start() + left, max(m.start() + left, m.start() + len(whole.rstrip(EDGES)))))
            end = m.end()
            if m.start() > trigger.end():
                break
    if tokens:
        yield tokens


def shape(piece: str) -> str:
    """Runs of digits, small and capital letters as 9, a and A; other signs as they are."""
    out = ""
    for c in piece[:60]:
        c = "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        if not out.endswith(c):
            out += c
    return out[:16]


def span_features(text: str, start: int, end: int, tokens: int) -> tuple[str, ...]:
    """Features of a candidate span as a whole."""
    piece = text[start:end]
    digits = "".join(DIGITS.findall(piece))
    letters = sum(map(str.isalpha, piece))
    changes = len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", piece))
    return ("bias", f"tokens{tokens}", "shape" + shape(piece), f"digits{min(len(digits), 20)}",
            f"letters{min(letters // 4, 6)}", f"size{min((end - start) // 4, 12)}", f"changes{min(changes, 4)}",
            f"at{'@' in piece or ' at ' in piece.lower() or '(at)' in piece.lower()}",
            f"dots{min(piece.count('.') + piece.lower().count(' dot '), 4)}", f"equals{'=' in piece}",
            f"card{14 <= len(digits) <= 19 and luhn(digits)}",
            f"name{re.match('[a-z_]*', piece.lower())[0][:8] if '=' in piece else ''}")


class SpanField:
    """Semi-Markov conditional random field: weights for span features and neighbouring types."""

    def __init__(self):
        self.weights: dict[tuple[str, str], float] = {}

    def score(self, kind: str, features: tuple[str, ...]) -> float:
        get = self.weights.get
        return sum(get((kind, feature), 0.0) for feature in features)

    def segments(self, text: str, tokens: list[tuple[int, int]], end: int) -> list[tuple[int, str, float, tuple]]:
        """The segments that may end before token ``end``: start, kind, score, features.

        A segment without a type is one token long; only spans with a digit or a sign can
        have a type.
        """
        found, stop = [], tokens[end - 1][1]
        for n in range(1, min(MOST_TOKENS, end) + 1):
            start = tokens[end - n][0]
            typed = stop > start and TRIGGER.search(text, start, stop)
            if n > 1 and not typed:
                continue
            features = span_features(text, start, stop, n)
            if n == 1:
                found.append((end - 1, "", self.score("", features), features))
            if typed:
                found += [(end - n, kind, self.score(kind, features), features) for kind in KINDS]
        return found

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
        """The best segmentation's typed segments, as token positions; none before any training."""
        if not self.weights:
            return []
        top: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for end in range(1, len(tokens) + 1):
            top.append(max((top[start][0] + score, start, kind)
                           for start, kind, score, _ in self.segments(text, tokens, end)))
        out, at = [], len(tokens)
        while at:
            _, start, kind = top[at]
            if kind:
                out.append((start, at, kind))
            at = start
        return out[::-1]

    def learn(self, text: str, tokens: list[tuple[int, int]], gold: set[tuple[int, int, str]], rate: float) -> None:
        """One gradient step on the log-likelihood of a segmentation."""
        n = len(tokens)
        ends = [[], *(self.segments(text, tokens, end) for end in range(1, n + 1))]

        def total(values: list[float]) -> float:
            most = max(values)
            return most + log(sum(exp(v - most) for v in values))

        ahead = [0.0]
        for segments in ends[1:]:
            ahead.append(total([ahead[s] + score for s, _, score, _ in segments]))
        after: list[list[float]] = [[] for _ in range(n)] + [[0.0]]
        for end in range(n, 0, -1):
            here = total(after[end]) if after[end] else float("-inf")
            after[end] = [here]
            for start, _, score, _ in ends[end]:
                after[start].append(score + here)
        inside = {k for start, end, _ in gold for k in range(start, end)}
        for end in range(1, n + 1):
            for start, kind, score, features in ends[end]:
                true = (start, end, kind) in gold if kind else start not in inside
                step = rate * (true - exp(min(0.0, ahead[start] + score + after[end][0] - ahead[n])))
                if abs(step) > 1e-4:
                    for feature in features:
                        self.weights[kind, feature] = self.weights.get((kind, feature), 0.0) + step


def planted(rng: random.Random) -> tuple[str, str]:
    """A made-up credential or disguised address, with its kind."""
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    low, high, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    name = rng.choice(["password", "passwd", "secret", "token", "api_key", "key"])
    value = draw(rng.choice(["abcdef" + digits, low + high + digits]), rng.choice([16, 20, 32, 40]))
    return rng.choice([
        (rng.choice(["AKIA", "ASIA"]) + draw(high + "234567", 16), "secret"),
        (f"{name}={value}", "secret"),
        (f'{name} = "{value}', "secret"),
        (f"{draw(low, 6)} at {draw(low, 7)} dot {rng.choice(['com', 'org', 'net'])}", "email"),
        (f"{draw(low, 5)}(at){draw(low, 7)}.{rng.choice(['com', 'org', 'net'])}", "email"),
    ])


def examples(passages: list[str], seed: int = 0) -> Iterator[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]]:
    """Training regions: real ones labelled by the patterns, and each again with a planted span.

    Passages with a long token that no pattern explains are left out, as it may be a real credential.
    """
    rng = random.Random(seed)
    for cut in passages:
        known = pattern_spans(cut)
        if any(may_be_credential(m[0]) and not any(a < m.end() and m.start() < b for a, b, _ in known) for m in LONG.finditer(cut)):
            continue
        words = cut.split(" ")
        at = rng.randrange(len(words) + 1)
        ahead = " ".join(words[:at] + [""])
        extra, kind = planted(rng)
        for passage, more in ((cut, []), (f"{ahead}{extra} {' '.join(words[at:])}", [(len(ahead), len(ahead) + len(extra), kind)])):
            spans = more + [s for s in pattern_spans(passage)
                            if not any(s[0] < b and a < s[1] for a, b, _ in more)]
            for tokens in regions(passage):
                first, last = {a: k for k, (a, _) in enumerate(tokens)}, {b: k + 1 for k, (_, b) in enumerate(tokens)}
                gold = {(first[a], last[b], kind) for a, b, kind in spans
                        if a in first and b in last and last[b] - first[a] <= MOST_TOKENS}
                yield passage, tokens, gold


def training_passages(docs: DataFrame, most: int, size: int = 40) -> list[str]:
    """``most`` different passages near digits or signs, picked by hash from all places of all texts.

    A passage has up to ``size`` tokens; longer regions give several.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, str] = {}
        limit = 1 << 32
        for batch in batches:
            for text in batch["text"]:
                for tokens in regions(text or ""):
                    for k in range(0, len(tokens), size):
                        passage = text[tokens[k][0]:tokens[min(k + size, len(tokens)) - 1][1]]
                        pick = crc32(passage.encode())
                        if pick < limit:
                            kept[pick] = passage
                if len(kept) > 4 * most:
                    kept = dict(sorted(kept.items())[:most])
                    limit = max(kept)
        first = sorted(kept.items())[:most]
        yield pd.DataFrame(first, columns=["pick", "text"])

    rows = docs.select("text").mapInPandas(run, "pick long, text string")
    return [r["text"] for r in rows.groupBy("pick").agg(F.min("text").alias("text")).orderBy("pick").limit(most).collect()]


def fit(docs: DataFrame, most_passages: int = 1200, epochs: int = 6) -> SpanField:
    """Learn from a sample of up to ``most_passages`` passages of ``docs`` in which a span can be."""
    rows, field, rng = list(examples(training_passages(docs, most_passages))), SpanField(), random.Random(1)
    for epoch in range(epochs):
        rng.shuffle(rows)
        for text, tokens, gold in rows:
            field.learn(text, tokens, gold, 0.2 / (1 + epoch))
    return field


def all_spans(text: str, field: SpanField, base: list[Span]) -> list[Span]:
    """Spans of the patterns, and those of the field that touch none of them."""
    more = []
    for tokens in regions(text):
        for start, end, kind in field.best(text, tokens):
            a, b = tokens[start][0], tokens[end - 1][1]
            if not any(a < s[1] and s[0] < b for s in base):
                more.append((a, b, kind))
    return sorted(base + more, key=lambda span: (span[0], KINDS.index(span[2]))) if more else base


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans for every row of ``docs``.

    The counts and ``base_sha256`` cover the spans of the fixed patterns; ``spans`` lists
    all spans as kind:start:end, in code points with exclusive ends. NULL texts are empty.
    Other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base = pattern_spans(text)
                counts = [sum(span[2] == kind for span in base) for kind in KINDS[:4]]
                out.append((doc_id, *counts, hashlib.sha256(written(base).encode()).hexdigest(),
                            written(all_spans(text, field, base))))
            yield pd.DataFrame(out, columns=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]) \
                .astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, fit(docs))
