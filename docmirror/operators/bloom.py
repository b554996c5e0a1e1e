"""A blocked Bloom filter stored as a table, so it can be built and probed in parallel at any size.

Each key hashes to one row, its block, and sets one bit in each of the block's eight words.
See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters".
"""

from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

if TYPE_CHECKING:
    from docmirror.sources.store import Store

_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_BLOCK_BYTES = 8 * (1 + len(_WORD_COLUMNS))
# About 1.7 bytes per key, with a false positive rate of 1 in 200.
_KEYS_PER_BLOCK = 42


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over ``bigint`` keys; may give false positives but never false negatives."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "KeyFilter":
        """Build a filter from the ``key`` column, sized for one distinct value per row."""
        block_count = df.count() // _KEYS_PER_BLOCK + 1
        blocks = df.groupBy(_block_index(key, block_count).alias("block")).agg(
            *(bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS)
        )
        return cls(blocks, block_count)

    @classmethod
    def load(cls, store: "Store") -> "KeyFilter":
        version = store.version()
        return cls(
            version.read("filter_blocks"),
            version.read("filter_shape").first().block_count,
        )

    def save(self, store: "Store") -> None:
        metadata = store.spark.sql(f"SELECT {self.block_count}L AS block_count")
        with store.transaction() as tx:
            tx.overwrite("filter_blocks", self.blocks)
            tx.overwrite("filter_shape", metadata)

    @property
    def size_bytes(self) -> int:
        """The total size of all blocks, including their indices."""
        return self.block_count * _BLOCK_BYTES

    def admit(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the set."""
        return df.join(self.blocks, self._probe(key), "left_semi")

    def refuse(self, df: DataFrame, key: str, is_false_positive: Column) -> DataFrame:
        """Return the rows whose ``key`` is definitely absent or is a known false positive."""
        return df.join(
            self.blocks, [*self._probe(key), ~is_false_positive], "left_anti"
        )

    def _probe(self, key: str) -> list[Column]:
        block_matches = _block_index(key, self.block_count) == self.blocks["block"]
        bits_set = [
            self.blocks[word].bitwiseAND(_bit_mask(key, word)) != 0
            for word in _WORD_COLUMNS
        ]
        return [block_matches, *bits_set]


def _block_index(key: str, block_count: int) -> Column:
    return expr(f"pmod(xxhash64(bigint(`{key}`)), {block_count})")


def _bit_mask(key: str, word: str) -> Column:
    return expr(f"shiftleft(1L, int(xxhash64('{word}', bigint(`{key}`)) & 63))")
