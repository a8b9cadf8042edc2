"""Document fingerprints from chains of content words after common words.

Wherever a common word ends, the next two content words make a spot.  The
spots tell what a text says rather than how a page frames it.  A fingerprint
keeps the smallest hashes of a text's spots and their number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Articles, prepositions and other words that any English, German, French or Spanish text has.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux avec dans du est et la le les par pas pour qui sur un une "
    "con de del el en es las los no para por que se su una y"
).split()
#: Spots that a fingerprint keeps; texts of fewer are compared exactly.
KEPT = 128
#: Sets whose numbers of spots differ by more than this factor are in different partitions and not compared.
LENGTH_RATIO = 8.0

#: ASCII characters other than letters and digits.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spots(text: Column) -> Column:
    """The number of distinct spots of a text, then its smallest spot hashes in order.

    Words that a hash picks, one in eight, start a spot as well, for texts that
    have hardly any common words.  A null text is empty and has no spots.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), lambda w: w != "")
    # the last bit of a word's code tells whether it is a common one, then whether one stands before it
    codes = F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(-2)).bitwiseOR(w.isin(COMMON_WORDS).cast("long")))
    pairs = F.arrays_zip(codes.alias("own"), F.concat(F.array(F.lit(1).cast("long")), codes).alias("before"))
    content = F.filter(pairs, lambda pair: F.coalesce(pair["own"], F.lit(1)).bitwiseAND(F.lit(1)) == 0)
    codes = F.transform(content, lambda pair: pair["own"].bitwiseOR(pair["before"].bitwiseAND(F.lit(1))))
    chains = F.transform(F.filter(F.arrays_zip(codes.alias("own"), F.slice(codes, 2, 2**30).alias("next")), _starts_spot),
                         lambda pair: F.shiftrightunsigned(F.xxhash64(pair["own"].bitwiseAND(F.lit(-2)),
                                                                      pair["next"].bitwiseAND(F.lit(-2))), 32))
    return F.array_sort(F.array_distinct(chains))


def _starts_spot(pair: Column) -> Column:
    return (pair["own"].bitwiseAND(F.lit(1)) == 1) | (pair["own"].bitwiseAND(F.lit(14)) == 0)


def sketch(found: Column) -> Column:
    """What a fingerprint holds of a text's spots: their number and the smallest of them."""
    return F.concat(F.array(F.size(found).cast("long")), F.slice(found, 1, KEPT))


def fingerprint(held: Column) -> Column:
    """The sketch as a string."""
    return F.array_join(F.transform(held, lambda n: F.lower(F.hex(n))), ".")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two texts' spots, from their sketches; 1 for two texts without spots.

    It is 0 where the numbers of spots alone rule out a similarity that matters.
    """
    few, many = F.least(one[0], other[0]), F.greatest(one[0], other[0])
    mine, theirs = F.slice(one, 2, KEPT), F.slice(other, 2, KEPT)
    smallest = F.slice(F.array_sort(F.array_union(mine, theirs)), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(mine, theirs), smallest))
    return (F.when(many == 0, 1.0).when(many > few * LENGTH_RATIO, 0.0)
            .otherwise(shared / F.size(smallest)))
