"""Compute shingle sets and min-max hash signatures for batches of texts.

Two sets have the same minimum under a random permutation with a probability equal to their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased
signature values per permutation, with a slightly lower variance than two minima (Ji, Li, Yan,
Tian and Zhang, "Min-Max Hash for Jaccard Similarity").
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docmirror.llm.arrays import lengths_to_offsets, split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes, and their offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one
    shingle; a text with no words yields none.
    """
    unique_words, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = unique_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        word_ids
    ]

    # Zero-pad each text so that shingles do not cross text boundaries.
    pad_width = shingle_size - 1
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_width), 0)
    hashes = _combine_hashes(
        [padded[i : len(padded) - pad_width + i] for i in range(pad_width + 1)]
    )

    shingle_sets = [hashes[:0]]
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        n_shingles = max(end - start - pad_width, min(end - start, 1))
        shingles = np.sort(hashes[start + row * pad_width :][:n_shingles])
        shingle_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        list(map(len, shingle_sets[1:]))
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return one signature column per set: all permutation minima, then maxima; zeros if empty."""
    seeds = [xxhash.xxh3_64_intdigest(i.to_bytes(4)) for i in range(permutations)]
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.zeros((2, permutations, len(offsets) - 1), np.uint32)
    for i, seed in enumerate(seeds if len(non_empty) else []):
        np.multiply(values, np.uint32(seed >> 32 | 1), out=permuted)
        permuted += np.uint32(seed & 0xFFFFFFFF)
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * permutations, -1)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one row of LSH keys per set, hashing each signature band with its band index."""
    values = signatures.reshape(n_bands, -1, signatures.shape[1]).swapaxes(0, 1)
    band_ids = np.broadcast_to(
        np.arange(n_bands, dtype=np.uint64)[:, None], values.shape[1:]
    )
    return _combine_hashes([band_ids, *values]).T


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine ``arrays`` element-wise into order-sensitive hashes."""
    combined = np.zeros(arrays[0].shape, np.uint64)
    for array in arrays:
        combined += array
        combined *= _MULTIPLIER
        combined ^= combined >> 32
    return combined
