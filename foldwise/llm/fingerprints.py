"""Order MinHash (Marçais et al., 2019): signatures whose similarity tracks edit distance.

Each k-mer is tagged with its occurrence number, so repeated k-mers are distinct. For each of
several random permutations, the lowest-ranked k-mers are selected, sorted by text position, and
hashed as a tuple. Two texts share a tuple only if they share its k-mers *and* their order, so
reordering passages lowers the similarity, which plain MinHash cannot detect.

Everything is a row-level Spark expression with no shuffle, and costs O(n log n) for n tokens. The
rank range is split into one bin per permutation, and each permutation ranks its own bin first. One
sort therefore serves all permutations; k-mers are rehashed only when a bin has too few of them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words, split into chunks of at most 16 characters. From the CJK blocks up, one token per character.
TOKEN_PATTERN = r"[^\x20\x09-\x0D\x{2E80}-\x{10FFFF}]{1,16}|[^\x20\x09-\x0D]"

# An entry packs a 31-bit hash and a text position into a long, so it sorts by hash, then position.
_POSITION_BITS = 32
_N_RANKS = 1 << 31


def order_minhash(
    text: Column, k: int = 2, tuple_length: int = 2, n_tuples: int = 32
) -> Column:
    """Compute the Order MinHash signature of a text as an array of ``n_tuples`` ints.

    A k-mer is ``k`` consecutive tokens, truncated at either end of the text. Tokenization is
    case-sensitive and ignores the type and amount of whitespace. A text with fewer than
    ``tuple_length`` k-mers uses all of them. Null, empty and blank texts have the same signature.
    Rank ties are broken in favour of the earlier k-mer.
    """
    if min(k, tuple_length, n_tuples) < 1:
        raise ValueError("k, tuple_length and n_tuples must be at least 1")
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)

    def build_signature(kmers: Column, ranked: Column) -> Column:
        def hash_tuple(perm_index: Column) -> Column:
            min_entries = _select_min_entries(
                ranked, perm_index, tuple_length, n_tuples
            )
            positions = F.sort_array(F.transform(min_entries, _extract_position))
            return F.hash(
                perm_index, F.transform(positions, lambda position: kmers[position])
            )

        return F.transform(F.sequence(F.lit(0), F.lit(n_tuples - 1)), hash_tuple)

    return _let(
        _let(tokens, lambda bound_tokens: _hash_kmers(bound_tokens, k)),
        lambda kmers: _let(
            _rank_kmers(kmers), lambda ranked: build_signature(kmers, ranked)
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two signatures, or null if either is null."""
    return F.array_size(
        F.filter(left, lambda value, i: value == right[i])
    ) / F.array_size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per tuple."""
    digits = F.transform(
        signature, lambda x: F.lpad(F.hex(x.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _hash_kmers(tokens: Column, k: int) -> Column:
    starts = F.sequence(F.lit(1 - k), F.greatest(F.size(tokens) - 1, F.lit(1 - k)))
    return F.transform(
        starts, lambda pos: F.xxhash64(*(F.get(tokens, pos + i) for i in range(k)))
    )


def _rank_kmers(kmers: Column) -> Column:
    """Return packed entries sorted by rank, a hash of the k-mer and its occurrence number."""

    def rank_entries(sorted_kmers: Column) -> Column:
        def rank_entry(entry: Column, index: Column) -> Column:
            kmer = _extract_hash_bits(entry)
            is_repeat = F.get(sorted_kmers, index - 1) >= kmer
            occurrence = F.when(
                is_repeat, index - _count_below(sorted_kmers, kmer)
            ).otherwise(0)
            return _pack_entry(F.xxhash64(kmer, occurrence), _extract_position(entry))

        return F.sort_array(F.transform(sorted_kmers, rank_entry))

    return _let(F.sort_array(F.transform(kmers, _pack_entry)), rank_entries)


def _select_min_entries(
    ranked: Column, perm_index: Column, count: int, n_perms: int
) -> Column:
    """Select the first ``count`` entries under a permutation.

    Entries in the permutation's bin come first, by rank, then the rest by a per-permutation hash.
    """
    bin_width = _N_RANKS // n_perms

    def is_in_bin(entry: Column) -> Column:
        return F.floor(F.shiftright(entry, _POSITION_BITS) / bin_width) == perm_index

    def rerank(entry: Column) -> Column:
        rehashed = _pack_entry(
            F.xxhash64(_extract_hash_bits(entry), perm_index), _extract_position(entry)
        )
        return F.when(is_in_bin(entry), entry + -(1 << 63)).otherwise(rehashed)

    def take_smallest(start: Column) -> Column:
        fallback = F.slice(F.sort_array(F.transform(ranked, rerank)), 1, count)
        has_enough = is_in_bin(F.get(ranked, start + count - 1))
        return F.when(has_enough, F.slice(ranked, start + 1, count)).otherwise(fallback)

    lower_bound = F.shiftleft(perm_index.cast("long") * bin_width, _POSITION_BITS)
    return _let(_count_below(ranked, lower_bound), take_smallest)


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count elements less than ``value`` by binary search in a sorted, non-empty array."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    exponents = F.sequence(
        F.log2(F.size(sorted_array) + 0.5).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.aggregate(exponents, F.lit(0), advance)


def _pack_entry(hashed: Column, position: Column) -> Column:
    return _extract_hash_bits(hashed).bitwiseOR(position)


def _extract_hash_bits(entry: Column) -> Column:
    return entry.bitwiseAND((_N_RANKS - 1) << _POSITION_BITS)


def _extract_position(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _POSITION_BITS) - 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), body)[0]
