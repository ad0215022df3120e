"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; the hash's first bits choose one of 128 bins, and
a bin keeps its least hash.  An empty bin borrows from the filled bin that a
hash of the two bins' numbers ranks first, so two documents borrow alike where
they are alike.  Of each bin's hash, mixed with the bin's number, the four
lowest bits are stored, as one hexadecimal digit.  Unlike texts agree in one digit of 16 by chance, for which
the likeness is corrected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from armature.llm.shingles_sql import let, shingle_column

BINS = 128
_SHIFT = 56
_REST = (1 << _SHIFT) - 1
_LOW = (1 << 32) - 1


def fingerprint(text: Column, size: int = 5) -> Column:
    """128 hexadecimal digits for the text's shingles of ``size`` words; empty for a null or blank text."""
    ends = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), lambda i: F.shiftleft(i, _SHIFT).bitwiseOR(F.lit(_REST)))
    bin_of = lambda x: F.shiftright(x, _SHIFT)
    empty = lambda x: x.bitwiseAND(F.lit(_REST)) == F.lit(_REST)

    def least(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))

    def filled(bins: Column) -> Column:
        def from_donors(donors: Column) -> Column:
            # A random rank above, 32 bits of the donor's hash below.
            rank = lambda i, d: F.shiftleft(F.xxhash64(i, bin_of(d)).bitwiseAND(F.lit((1 << 30) - 1)), 32).bitwiseOR(d.bitwiseAND(F.lit(_LOW)))
            return F.transform(bins, lambda x, i: F.when(empty(x), F.array_min(F.transform(donors, lambda d: rank(i, d)))).otherwise(x))

        return let(F.filter(bins, lambda x: ~empty(x)), from_donors)

    def digits(shingles: Column) -> Column:
        keys = F.transform(shingles, lambda h: F.shiftrightunsigned(h, 1))
        bins = let(F.sort_array(F.concat(keys, ends)), least)
        whole = F.array_join(F.transform(let(bins, filled), lambda x, i: F.hex(F.xxhash64(x.bitwiseAND(F.lit(_LOW)), i).bitwiseAND(F.lit(15)))), "")
        return F.when(F.size(shingles) > 0, F.lower(whole)).otherwise("")

    return let(shingle_column(text, size), digits)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two blank texts are alike (1), a blank one is unlike any other (0); null with null.
    """
    same = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + (F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))).cast("int"))
    share = (same / BINS - 1 / 16) / (1 - 1 / 16)
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(F.greatest(F.lit(0.0), share))
