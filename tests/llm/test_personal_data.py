"""Pattern spans against plain regular expressions, and spans the field adds.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from cinemetric.llm import personal_data as pd_


def plain_luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 14, 19),
                                     ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or plain_luhn(digits)):
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], ("email", "ip", "card", "phone").index(s[2])))


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", ".", "@", "1", "12", "0004", "-", " ", "é", "+", "(", "4111111111111111"],
                                   k=rng.choice([3, 8, 20])))
        assert pd_.pattern_spans(text) == plain_spans(text), text


def test_field_adds_credentials_and_leaves_clean_text_alone(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["meadow", "at", "the", "river", "Version 2.0.", "stone", "in 1999,"]) for _ in range(n))
    rows = [(k, f"{prose(30)} jane.{k}@mail.example.com {prose(9)} 10.0.0.{k % 250} {prose(9)}") for k in range(200)]
    key = "AKIA" + "QWERTYUIOP234567"
    odd = [(900, f"{prose(20)} {key} {prose(20)}"), (901, prose(60)), (902, None), (None, ""), (903, "1" * 100_000),
           (904, "a@" * 20_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in pd_.find_personal_data(docs, pd_.fit(docs)).collect()}
    assert len(found) == len(rows + odd)
    start = odd[0][1].index(key)
    assert found[900].spans == f"secret:{start}:{start + len(key)}"
    assert found[901].spans == found[902].spans == ""
    for k, text in rows[:50]:
        base = pd_.written(plain_spans(text))
        assert found[k].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(base.split(",")) <= set(found[k].spans.split(","))
        assert (found[k].n_email, found[k].n_ip) == (1, 1)


def test_field_learns_from_long_texts(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["meadow", "at", "the", "river", "stone"]) for _ in range(n))
    some = lambda: " ".join(rng.choice(["meadow", "river", "Version 2.0.", "in 1999,", "stone"]) for _ in range(40))
    key = "AKIA" + "QWERTYUIOP234567"
    rows = [(k, f"{prose(5000)} {some()} jane.{k}@mail.example.com {some()}") for k in range(100)]
    rows.append((900, f"{prose(5000)} {key} {prose(20)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = pd_.fit(docs.filter("doc_id < 900"))
    found = {r.doc_id: r.spans for r in pd_.find_personal_data(docs, field).collect()}
    start = rows[-1][1].index(key)
    assert found.pop(900) == f"secret:{start}:{start + len(key)}"
    assert found == {k: pd_.written(plain_spans(text)) for k, text in rows[:-1]}


def test_untrained_field_adds_nothing():
    assert pd_.all_spans("the river in 1999, a=b", pd_.SpanField(), []) == []


def segmentations(text, tokens, field, end):
    """Every segmentation of the first ``end`` tokens with its score."""
    if not end:
        yield 0.0, []
        return
    for start, kind, score, _ in field.segments(text, tokens, end):
        for before, spans in segmentations(text, tokens, field, start):
            yield before + score, spans + ([(start, end, kind)] if kind else [])


def test_best_segmentation_is_best_of_all():
    rng = random.Random(9)
    for _ in range(60):
        text = " ".join(rng.choices(["a", "7", "x=1", "me@b", "9-9", "stone"], k=rng.randrange(1, 6)))
        tokens = [m.span() for m in re.finditer(r"\S+", text)]
        field = pd_.SpanField()
        for end in range(1, len(tokens) + 1):
            for _, kind, _, features in field.segments(text, tokens, end):
                for feature in features:
                    field.weights.setdefault((kind, feature), rng.gauss(0, 1))
        best, spans = max(segmentations(text, tokens, field, len(tokens)))
        assert field.best(text, tokens) == spans


def test_finds_credentials_although_training_texts_hold_some(spark):
    # All tokens are made up for the test.
    rng = random.Random(10)
    prose = lambda n: " ".join(rng.choice(["meadow", "at", "river", "Version 2.0.", "in 1999,", "+44 20 7946 0958"]) for _ in range(n))
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(k, f'{prose(40)} token = "{value()}" {prose(40)}' if k % 2 else prose(80)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pd_.find_personal_data(docs.filter("doc_id >= 200"), pd_.fit(docs.filter("doc_id < 200"), most_passages=250)).collect()}
    caught = [k for k, text in rows[200:] if k % 2 for end in [re.search('[0-9a-f]{40}', text).end()]
              if re.search(rf"secret:\d+:{end}\b", found[k])]
    assert len(caught) >= 95 and not any("secret" in found[k] for k, _ in rows[200:] if k % 2 == 0)
    assert pd_.fit(docs.limit(0)).weights == {}
    assert pd_.find_personal_data(docs.limit(0), pd_.SpanField()).count() == 0
