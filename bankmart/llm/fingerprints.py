"""Document fingerprints by one-permutation MinHash, as column expressions.

Every shingle of five words is hashed once. The high bits of the hash pick one
of ``BINS`` bins and each bin keeps its smallest hash. An empty bin borrows the
value of a filled one: every bin has a pseudo-random order of all bins of its
own and takes the first filled one in it, so that two texts with the same
filled bins borrow alike (optimal densification). Of each value the low eight
bits are kept, eight bins to a 64-bit number. Two fingerprints agree by chance
in one of 256 bins; ``likeness`` takes that out of the share of bins that agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.llm.columns import SPACE, let

BINS, WORDS = 256, 5
TRIES = 24
LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` words; a shorter text is one run, an empty one has none."""
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), "")

    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - (words - 1), F.least(F.size(w), F.lit(1)))
        return F.transform(
            F.slice(w, F.lit(1), last), lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, words)])
        )

    return let(split, runs)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: an array of BINS / 8 numbers, or an empty one without words.

    Case and white space do not count. Null counts as empty.
    """
    # Hashes sort as signed numbers, so negative ones come first: bins count from the smallest.
    bin_of = lambda h: (F.shiftright(h, 56) + BINS // 2).cast("int")

    # The largest hash of every bin, added to the hashes, stands for an empty one.
    largest = lambda i: F.shiftleft((i - BINS // 2).cast("bigint"), 56).bitwiseOR(F.lit((1 << 56) - 1))
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), largest)
    is_filled = lambda h: h.bitwiseAND(F.lit((1 << 56) - 1)) != F.lit((1 << 56) - 1)

    def smallest(hashes: Column) -> Column:
        first = F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))
        return F.transform(first, lambda h: F.when(is_filled(h), h))

    def borrowed(bins: Column, i: Column, k: int) -> Column:
        order = F.xxhash64(i, F.lit(k)).bitwiseAND(BINS - 1).cast("int")
        return F.get(bins, order)

    def first_filled(bins: Column, i: Column) -> Column:
        # After TRIES single tries: the filled bin that comes first by a hash of both bins.
        order = lambda h: F.when(h.isNotNull(), F.struct(F.xxhash64(i, bin_of(h)), h.alias("h")))
        return F.array_min(F.transform(bins, order))["h"]

    def densified(bins: Column) -> Column:
        tries = lambda i: [borrowed(bins, i, k) for k in range(TRIES)]
        return F.transform(bins, lambda v, i: F.coalesce(v, *tries(i), first_filled(bins, i)))

    def packed(bins: Column) -> Column:
        def eight(j: Column) -> Column:
            number = F.get(bins, j * 8).bitwiseAND(255)
            for k in range(1, 8):
                number = number.bitwiseOR(F.shiftleft(F.get(bins, j * 8 + k).bitwiseAND(255), 8 * k))
            return number

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), eight)

    filled = lambda hashes: let(let(let(F.sort_array(F.concat(hashes, marks)), smallest), densified), packed)
    empty = F.array().cast("array<bigint>")
    return let(shingle_hashes(text), lambda h: F.when(F.size(h) == 0, empty).otherwise(filled(h)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits a number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda n: F.lpad(F.hex(n), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1.

    Two texts without words are alike (1); one with and one without are not (0).
    """

    def bins_that_differ(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        for step in (4, 2, 1):  # gathers each byte's bits in its lowest one
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, step))
        return F.bit_count(differ.bitwiseAND(LOW_BIT_OF_EACH_BYTE))

    apart = F.aggregate(F.zip_with(a, b, bins_that_differ), F.lit(0), lambda n, x: n + x)
    same, chance = 1 - apart / BINS, 1 / 256
    estimate = F.greatest(F.lit(0.0), (same - chance) / (1 - chance))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(estimate)
