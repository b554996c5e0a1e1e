"""Compact MinHash fingerprints for estimating text similarity.

Every shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, "One Permutation Hashing"). Each empty bin follows its own
probe sequence and copies the value of the first non-empty bin (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing"). Only the lowest bits of each bin are
stored, and the estimate is corrected for random collisions (Li and König, "b-Bit
Minwise Hashing"). The computation is a single column expression, so it needs no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    bit_count,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from docmirror.functions.values import let
from docmirror.llm.corpus import sanitize_text, words

_DIRECT_PROBES = 8
# Fingerprints are packed and compared in groups of 32 bits, or 8 hexadecimal digits.
_GROUP_BITS, _GROUP_DIGITS = 32, 8


@dataclass(frozen=True)
class FingerprintScheme:
    """MinHash parameters; fingerprints are comparable only if they use the same scheme."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bins < _GROUP_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, and at least {_GROUP_BITS}")
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError("bits must be 1, 2, 4, 8 or 16, and shingles need a word")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text as a hex string.

        Case and whitespace differences are ignored. A text shorter than ``shingle_words`` forms
        a single shingle; null, empty and blank texts all have the same fingerprint.
        """
        minima = let(words(lower(sanitize_text(text))), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        n_differing = let(array(left, right), self._differing_bins)
        estimate = 1 - n_differing / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _bin_minima(self, tokens: Column) -> Column:
        """Return the minimum shingle hash per bin, or null for empty bins."""
        shift = 64 - self.bins.bit_length()
        mask = (1 << shift) - 1

        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(tokens, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(concat_ws(" ", *shingle)), 1)

        def take_first_per_bin(hashes: Column) -> Column:
            def is_bin_start(_: Column, index: Column) -> Column:
                return (index == 0) | (get(hashes, index - 1).bitwiseAND(mask) == mask)

            return F.filter(hashes, is_bin_start)

        # Each bin's maximum value is an end sentinel, which sorts first only if the bin is empty.
        sentinels = sequence(lit(mask), lit(2**63 - 1), lit(mask + 1))
        starts = sequence(lit(0), greatest(size(tokens) - self.shingle_words, lit(0)))
        sorted_hashes = sort_array(concat(transform(starts, hash_shingle), sentinels))
        return transform(
            let(sorted_hashes, take_first_per_bin),
            lambda first: when(first.bitwiseAND(mask) != mask, first),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins with values from non-empty bins.

        Each empty bin tries a few hashed probes, then falls back to scanning all bins in hash
        order. A copied value is rehashed with its destination bin index, so copies of the same
        value match or differ independently.
        """

        def fill_bin(filled_bins: Column, value: Column, index: Column) -> Column:
            probes = (
                F.hash(index, lit(-attempt - 1)) for attempt in range(_DIRECT_PROBES)
            )
            sort_keys = transform(
                filled_bins, lambda donor: _bin_pair_sort_key(index, donor, self.bins)
            )
            donors = [*probes, array_min(sort_keys)]
            donor_value = coalesce(
                *(minima[donor.bitwiseAND(self.bins - 1)] for donor in donors)
            )
            return coalesce(value, xxhash64(donor_value, index))

        filled_indices = array_compact(
            transform(minima, lambda x, i: when(x.isNotNull(), i))
        )
        return let(
            filled_indices,
            lambda filled: transform(minima, lambda x, i: fill_bin(filled, x, i)),
        )

    def _packed(self, values: Column) -> Column:
        group_size = _GROUP_BITS // self.bits
        mask = 2**self.bits - 1

        def encode_group(group: Column) -> Column:
            packed = sum(
                shiftleft(
                    values[group * group_size + index].bitwiseAND(mask),
                    index * self.bits,
                )
                for index in range(group_size)
            )
            return lpad(F.hex(packed), _GROUP_DIGITS, "0")

        return lower(concat_ws("", transform(self._groups(), encode_group)))

    def _differing_bins(self, pair: Column) -> Column:
        low_bit_mask = sum(1 << shift for shift in range(0, _GROUP_BITS, self.bits))

        def decode_group(side: int, group: Column) -> Column:
            digits = substr(pair[side], group * _GROUP_DIGITS + 1, lit(_GROUP_DIGITS))
            return conv(digits, 16, 10).cast("bigint")

        def count_mismatches(xor_bits: Column) -> Column:
            shifted = (shiftright(xor_bits, shift) for shift in range(self.bits))
            any_bit = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(any_bit.bitwiseAND(low_bit_mask))

        def add(acc: Column, group: Column) -> Column:
            return acc + let(
                decode_group(0, group).bitwiseXOR(decode_group(1, group)),
                count_mismatches,
            )

        return aggregate(self._groups(), lit(0), add)

    def _groups(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _GROUP_BITS - 1))


def add_fingerprints(
    docs: DataFrame, scheme: FingerprintScheme = FingerprintScheme()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``; see ``FingerprintScheme.fingerprint``.

    Rows are processed independently, so duplicates get equal fingerprints and empty input stays
    empty. An existing ``fingerprint`` column is replaced; all other columns are preserved.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def _bin_pair_sort_key(target_bin: Column, donor_bin: Column, n_bins: int) -> Column:
    """Build a key that sorts by the hash of both bin indices, with ``donor_bin`` in its low bits."""
    return F.hash(target_bin, donor_bin).bitwiseAND(-n_bins) + donor_bin
