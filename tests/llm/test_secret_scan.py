"""Secret scan: known forms against Python's regular expressions, random strings against the tests written out."""

from __future__ import annotations

import base64
import math
import random
import re

import numpy as np

from armature.llm.secret_scan import ACCESS_KEY, ENCODED, ENCODINGS, FOLLOWS, LETTER_RATES, MOST_DEVIATIONS, SYMBOLS, _evidence, with_secrets
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KNOWN = {"assign": ASSIGN, "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def known_forms(text: str | None) -> list[tuple[str, int, int]]:
    found = [
        (m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(KNOWN.items()) for m in pattern.finditer(text or "")
        if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_texts(n: int = 300, seed: int = 4) -> list[str | None]:
    """Invented texts; every credential in them is made up for the test."""
    r = random.Random(seed)
    some = lambda letters, low, high: "".join(r.choice(letters) for _ in range(r.randrange(low, high)))
    word = lambda: some("etaoinshr", 2, 9)
    parts = [
        word, word, word, word, lambda: "🎉é日", lambda: "\n",
        lambda: r.choice(["password", "Passwd", "SECRET", "token", "api_key", "ApiKey"]) + r.choice(["=", ": ", '" : "', " ", "'='"]) + some("aB3+/_.=-", 1, 12),
        lambda: "AKIA" + some("ABC123", 10, 22), lambda: "AKIA" * r.randrange(1, 8), lambda: some("0123456789abcdef", 15, 45),
    ]
    out = [r.choice(["", " "]).join(r.choice(parts)() + r.choice(["", " "]) for _ in range(r.randrange(1, 60))) for _ in range(n)]
    return [None, "", "password=", "token: token: abcdef", "secret=abcdef" * 3, *out]


def test_known_forms_equal_their_patterns(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "secret=abcdef", "x")] * 2
    got = with_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    assert len(got) == len(rows) and sum(r.doc_id is None for r in got) == 2
    listed = {r.doc_id: [tuple(s) for s in r.secrets] for r in got}
    for i, text in enumerate(texts):
        assert [s for s in listed[i] if s[0] != "random"] == known_forms(text), text
        assert all(a[1] <= b[1] for a, b in zip(listed[i], listed[i][1:]))


def evidence(token: str) -> float | None:
    """The three tests and the likelihood ratio of a token, step by step."""
    size = next((k for characters, k in ENCODINGS if re.fullmatch(f"[{characters}]+", token)), None)
    if size is None:
        return None
    x = np.array([SYMBOLS.index(c) for c in token], float)
    n, apart = len(x), x - x.mean()
    counts = np.unique(x, return_counts=True)[1]
    uniform = (size / n * (counts**2).sum() - n - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    high = int((apart > 0).sum())
    expected = 2 * high * (n - high) / n
    if not apart.any() or expected <= 1:
        return None
    runs = (((apart[1:] > 0) != (apart[:-1] > 0)).sum() - expected) / math.sqrt(expected * (expected - 1) / (n - 1))
    serial = ((apart[1:] * apart[:-1]).sum() / (apart**2).sum() + 1 / n) * math.sqrt(n)
    if max(abs(uniform), abs(runs), abs(serial)) >= MOST_DEVIATIONS:
        return None
    kind = lambda c: 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3
    rate = lambda c: LETTER_RATES[ord(c.lower()) - 97] / sum(LETTER_RATES) if c.isalpha() else 0.1 if c.isdigit() else 0.25
    bits = -sum(math.log2(rate(c)) for c in token) + 2 - sum(math.log2(FOLLOWS[kind(a)][kind(b)]) for a, b in zip(token, token[1:]))
    return bits - n * math.log2(size) - math.log2(len(ENCODINGS))


def test_evidence_equals_the_tests_written_out(spark):
    r = random.Random(6)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", SYMBOLS[:62], SYMBOLS[:64], "ab", "etaoinshrdlu"]
    tokens = ["".join(r.choice(a) for _ in range(r.randrange(20, 90))) for a in alphabets for _ in range(40)]
    tokens += ["a" * 30, "abcdefghij" * 5, "01" * 20, SYMBOLS[:62] * 40, "ab+/_-" * 6]
    got = spark.createDataFrame([(t,) for t in tokens], "t string").select("t", _evidence(F.col("t")).alias("bits")).collect()
    passed = 0
    for row in got:
        wanted = evidence(row.t)
        assert (row.bits is None) == (wanted is None) and (wanted is None or math.isclose(row.bits, wanted, abs_tol=1e-6)), row
        passed += wanted is not None
    assert passed > 100


def test_random_strings_are_found_among_ordinary_ones(spark):
    r = random.Random(2)
    # Made up for the test: 60 random keys, and long names, paths and number series that aren't secrets.
    keys = [base64.b64encode(r.randbytes(30)).decode() for _ in range(60)]
    part = lambda: "".join(r.choice("etaoinsrhldcumfpgwybv") for _ in range(r.randrange(3, 9)))
    plain = ["/".join(part() for _ in range(6)) for _ in range(300)] + ["".join(part().title() for _ in range(6)) for _ in range(300)]
    plain += ["12345678901234567890", "abcdefghijklmnopqrstuvwxyz", "A" * 400, "-" * 80, "=" * 50, "20270101-20270102-20270103"]
    texts = [f"{part()} {x} {part()}" for x in keys + plain]
    got = with_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {x.doc_id: [texts[x.doc_id][s.start: s.end] for s in x.secrets if s.kind == "random"] for x in got}
    assert sum(found[i] == [k] for i, k in enumerate(keys)) >= 57
    assert sum(bool(found[i]) for i in range(len(keys), len(texts))) <= 3


def test_long_texts_and_empty_tables(spark):
    # Made up: a megabyte of one letter, many short assignments, and one very long random string.
    r = random.Random(1)
    texts = ["a" * 1_000_000, "token=abcdef " * 30_000, base64.b64encode(r.randbytes(60_000)).decode(), " " * 1_000_000]
    got = with_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [len(x.secrets) for x in got] == [1, 30_000, 1, 0]
    assert with_secrets(spark.createDataFrame([], "text string")).collect() == []
    assert re.search(ACCESS_KEY, "AKIA") is None and re.fullmatch(ENCODED, "x" * 20)
