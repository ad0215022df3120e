"""Secrets inside texts: known forms, and strings that look random.

Known forms are a value assigned to a name such as ``password``, access key
ids, and long hexadecimal strings.  Any other run of 20 or more characters of
an encoding's alphabet is tested for randomness under the narrowest encoding
that holds it: chi-squared uniformity over the alphabet, runs above and below
the mean, and serial correlation of neighbours.  One that fails a test isn't
random: a number series, a pattern, a path.

Ordinary words and names can pass by chance, short ones more easily.  So a
string that passes also needs evidence: how much likelier it is as random
characters than as ordinary writing, which grows with its length.  The
evidence that suffices is set over all strings of the corpus together, so
that of those reported at most one in a hundred is expected to be ordinary
(the Benjamini-Hochberg rule for likelihood ratios, which holds however the
strings depend on each other).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.shingles_sql import let
from armature.llm.tables import stored

#: Kinds of secrets, in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_VALUE = 6
ENCODED = r"[A-Za-z0-9+/_-]{20,}={0,2}"

#: Encodings by their characters, the narrowest first, and the size of their alphabets.
ENCODINGS = (
    ("0-9a-f", 16), ("0-9A-F", 16), ("A-Z2-7", 32), ("0-9a-z", 36), ("0-9A-Z", 36), ("0-9A-Za-z", 62), ("0-9A-Za-z+/", 64), ("0-9A-Za-z_-", 64),
)
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = LETTERS.upper() + LETTERS + "0123456789" + "+/_-"
#: How often each letter, a to z, occurs among 1,000 of ordinary Western European text.
LETTER_RATES = (82, 13, 33, 42, 142, 14, 17, 33, 73, 4, 7, 43, 28, 76, 61, 24, 5, 66, 71, 71, 43, 13, 11, 3, 9, 6)
#: How often an upper-case letter, lower-case letter, digit and sign follow each of these in ordinary writing.
FOLLOWS = ((0.44, 0.50, 0.03, 0.03), (0.04, 0.90, 0.03, 0.03), (0.03, 0.03, 0.90, 0.04), (0.15, 0.60, 0.20, 0.05))
#: A random string passes each test but for one time in about 3,000.
MOST_DEVIATIONS = 3.6
FALSE_SHARE = 0.01
#: Greater evidence, in bits, counts as this much.
MOST_BITS = 1000


def _running_sums(values: Column, block: int = 256) -> Column:
    """Sum of all values before each one.  Blocks keep the cost of growing arrays low."""
    add = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    sums = lambda xs: F.aggregate(xs, F.array(F.lit(0).cast("long")), add)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda k: sums(F.slice(values, k * block + 1, block)))
    shifted = lambda parts: let(sums(F.transform(parts, lambda p: F.element_at(p, -1))), lambda before: F.flatten(
        F.transform(parts, lambda p, k: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), lambda x: x + F.get(before, k)))))
    return let(blocks, shifted)


def _matches(text: Column, pattern: str, likely: str | None = None) -> Column:
    """Leftmost matches that don't overlap: their start, end (after the last character) and text.

    Texts without a match of ``likely`` are passed over.
    """
    pattern_column = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern_column, F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))

    def placed(m: Column, gaps: Column) -> Column:
        before = _running_sums(F.transform(m, lambda x, i: F.length(x) + F.get(gaps, i)))
        return let(before, lambda sums: F.transform(m, lambda x, i: let(F.get(sums, i) + F.get(gaps, i), lambda start: F.struct(
            start.alias("start"), (start + F.length(x)).alias("end"), x.alias("text")))))

    spans = let(found, lambda m: let(between, lambda gaps: F.when(F.size(m) > 0, placed(m, gaps))))
    none = F.array().cast("array<struct<start: long, end: long, text: string>>")
    return F.coalesce(F.when(text.rlike(likely or pattern), spans), none)


def _evidence(token: Column) -> Column:
    """Bits by which a token is likelier random than ordinary; null if it fails a test or fits no encoding."""
    alphabet = F.coalesce(*(F.when(token.rlike(f"^[{characters}]+$"), F.lit(k)) for characters, k in ENCODINGS))
    codes = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(SYMBOLS)) - 1)
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    kind = lambda c: (c >= 26).cast("int") + (c >= 52).cast("int") + (c >= 62).cast("int")
    rates = [r / sum(LETTER_RATES) for r in LETTER_RATES] * 2 + [0.1] * 10 + [0.25] * 4
    letter_bits = F.array(*(F.lit(-math.log2(r)) for r in rates))
    follow_bits = F.array(*(F.lit(-math.log2(r)) for row in FOLLOWS for r in row))

    def tested(x: Column, n: Column, k: Column, mean: Column) -> Column:
        counts = F.transform(F.array_distinct(x), lambda v: F.size(F.filter(x, lambda y: y == v)).cast("double"))
        chi_squared = k / n * total(F.transform(counts, lambda c: c * c)) - n
        uniform = (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.sequence(F.lit(1), n.cast("int") - 1)
        apart = lambda i: F.get(x, i) - mean
        high = total(F.transform(x, lambda c: (c > mean).cast("double")))
        changes = total(F.transform(pairs, lambda i: ((apart(i) > 0) != (apart(i - 1) > 0)).cast("double")))
        expected = 2 * high * (n - high) / n
        runs = F.try_divide(changes - expected, F.sqrt(expected * (expected - 1) / (n - 1)))
        products = total(F.transform(pairs, lambda i: apart(i) * apart(i - 1)))
        serial = (F.try_divide(products, total(F.transform(x, lambda c: (c - mean) * (c - mean)))) + 1 / n) * F.sqrt(n)
        passes = (F.abs(uniform) < MOST_DEVIATIONS) & (F.abs(runs) < MOST_DEVIATIONS) & (F.abs(serial) < MOST_DEVIATIONS)
        ordinary = total(F.transform(x, lambda c: F.get(letter_bits, c))) + 2 + total(
            F.transform(pairs, lambda i: F.get(follow_bits, kind(F.get(x, i - 1)) * 4 + kind(F.get(x, i)))))
        return F.when(passes, ordinary - n * F.log2(k) - math.log2(len(ENCODINGS)))

    return F.when(alphabet.isNotNull(), let(codes, lambda x: let(F.size(x).cast("double"), lambda n: let(
        total(x) / n, lambda mean: let(alphabet.cast("double"), lambda k: tested(x, n, k, mean))))))


def _spans(matches: Column, kind: str) -> Column:
    """Matches as (start, place of the kind, end, bits), which sort into listing order."""
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), F.lit(None).cast("int").alias("bits")))


def _enough_evidence(spans: DataFrame) -> int:
    """Least whole bits that a random-looking string must have to be reported, given all tested ones."""
    levels = spans.select(F.explode("spans").alias("s")).where(F.col("s.kind") == KINDS.index("random")).groupBy(
        F.coalesce("s.bits", F.lit(-1)).alias("bits")).count().orderBy(F.desc("bits")).collect()  # at most MOST_BITS + 2 rows
    tested, reached, least = sum(r["count"] for r in levels), 0, MOST_BITS + 1
    for row in levels:
        reached += row["count"]
        if row.bits > 0 and row.bits + math.log2(FALSE_SHARE * reached / tested) >= 0:
            least = row.bits
    return least


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` in place of ``text``: an array of kind, start and end, in order of start, then kind.

    Places are characters from 0; ``end`` is the place after the last one.
    Kinds are assign (with the name that the value is assigned to), access,
    hex and random.  Spans of one kind never overlap.  Random strings that hold
    or belong to a secret of a known form aren't listed again.

    Every row stands for itself, so repeated rows and null keys stay; null and
    empty texts have no secrets; a column named secrets is replaced.  The scan
    reads the texts once and stores the places that it finds, not the texts.
    """
    rest = [c for c in docs.columns if c not in {"secrets", text}]
    whole = F.coalesce(F.col(text), F.lit(""))
    value = lambda m: F.length(F.regexp_extract(m["text"], ASSIGNED, 2)) >= LEAST_VALUE
    known = "|".join((ACCESS_KEY, HEX, ASSIGNED))
    # Known forms take their characters first; what remains is tested.
    other = F.filter(_matches(whole, f"{ACCESS_KEY}|{HEX}|{ENCODED}|{ASSIGNED}", ENCODED), lambda m: ~m["text"].rlike(known))
    judged = F.transform(other, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), m["end"].alias("end"),
        F.floor(F.least(F.greatest(_evidence(F.rtrim(m["text"], F.lit("="))), F.lit(-1.0)), F.lit(float(MOST_BITS)))).cast("int").alias("bits")))
    spans = F.concat(
        _spans(F.filter(_matches(whole, ASSIGNED), value), "assign"), _spans(_matches(whole, ACCESS_KEY), "access"),
        _spans(_matches(whole, HEX), "hex"), judged)
    found = stored(docs.select(*rest, F.array_sort(spans).alias("spans")), "secrets")
    least = _enough_evidence(found)
    reported = F.filter("spans", lambda s: (s["kind"] < KINDS.index("random")) | F.coalesce(s["bits"] >= least, F.lit(False)))
    names = F.array(*map(F.lit, KINDS))
    return found.select(*rest, F.transform(reported, lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
