"""Order MinHash: locality-sensitive hashing for the edit distance between texts.

Plain MinHash treats a text as a set of k-mers. Order MinHash (Marçais et al., 2019) also captures
their frequency, by numbering occurrences, and their relative order, by keeping the smallest few in
text order. Everything here is implemented as row-level Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.expressions import count_below, hex_digits, let

# Thai, Lao, kana and Han have no spaces between words, so each character is a token.
_UNSPACED = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
# The first alternative is a fast path: it adds no matches, but halves the time for most words.
WORDS = rf"[!-\u0DFF]++(?!\S)|[^\x20\x09-\x0D{_UNSPACED}]+|[{_UNSPACED}]"
CHARACTERS = r"(?s)."

# Each k-mer is packed into a long for fast sorting: hash in the high 32 bits, position in the low.
_LOWER_HALF = 0xFFFFFFFF


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of ``size`` hashes, each over the ``tuple_size`` smallest k-mers of ``kmer_tokens`` tokens.

    Tokens are the matches of ``token_pattern``. Each hash needs its own random permutation of the
    k-mers. They are hashed once onto a ring, and permutation ``i`` is the ring order starting at
    the ``i``-th evenly spaced anchor, so all permutations share a single sort.
    """

    kmer_tokens: int = 2
    tuple_size: int = 2
    size: int = 64
    token_pattern: str = WORDS

    def __post_init__(self):
        if min(self.kmer_tokens, self.tuple_size, self.size) < 1:
            raise ValueError("kmer_tokens, tuple_size and size must be at least 1")

    def signature(self, text: Column) -> Column:
        """Compute the signature of the full text as an array of ``size`` integers.

        A text shorter than a k-mer counts as one k-mer, so null, empty and blank texts hash the same.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.token_pattern), 0
        )
        sorted_kmers = F.sort_array(let(tokens, self._kmers))
        ring = F.sort_array(let(sorted_kmers, _number_occurrences))
        return let(ring, self._hash_tuples)

    def likeness(self, left_signature: Column, right_signature: Column) -> Column:
        """Estimate the fraction of k-mers that two texts share in the same order.

        A hash matches only if every k-mer in its tuple does, so this takes a root of the match rate.
        """
        matches = F.zip_with(
            left_signature, right_signature, lambda left, right: left == right
        )
        return (F.size(F.array_remove(matches, False)) / self.size) ** (
            1 / self.tuple_size
        )

    def _kmers(self, tokens: Column) -> Column:
        def encode_kmer(position: Column) -> Column:
            window_tokens = (
                F.get(tokens, position + offset) for offset in range(self.kmer_tokens)
            )
            return _pack_hash_and_position(F.xxhash64(*window_tokens), position)

        last_start = F.greatest(F.size(tokens) - self.kmer_tokens, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), encode_kmer)

    def _hash_tuples(self, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            smallest_kmers = (
                ring[(start + offset) % F.size(ring)]
                for offset in range(self.tuple_size)
            )
            sorted_by_position = F.sort_array(
                F.transform(F.array(*smallest_kmers), _swap_halves)
            )
            return F.hash(
                F.transform(
                    sorted_by_position, lambda kmer: kmer.bitwiseAND(_LOWER_HALF)
                )
            )

        anchors = [(i << 64) // self.size - 2**63 + 1 for i in range(self.size)]
        return F.transform(
            F.lit(anchors), lambda anchor: let(count_below(ring, anchor), hash_tuple)
        )


DEFAULT_SKETCH = OrderMinHash()


def fingerprint_documents(
    documents: DataFrame, sketch: OrderMinHash = DEFAULT_SKETCH
) -> DataFrame:
    """Return the ``doc_id`` and full-text ``signature`` of each row, without a shuffle.

    Texts with the same tokens have the same signature; null text is treated as empty. Rows are hashed
    independently, so null ids and duplicates pass through. The cost is O(n log n) for n tokens.
    """
    return documents.select(
        "doc_id", sketch.signature(F.col("text")).alias("signature")
    )


def signature_text(signature: Column) -> Column:
    """Format a signature as a string with eight hexadecimal digits per hash."""
    return F.array_join(
        F.transform(signature, lambda hash_value: hex_digits(hash_value, 8)), ""
    )


def _number_occurrences(by_kmer: Column) -> Column:
    """Rehash each sorted k-mer with the number of times it occurs earlier in the text."""

    def rehash_kmer(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(~_LOWER_HALF)
        is_duplicate = F.get(by_kmer, index - 1) >= kmer_hash
        occurrence = F.when(
            is_duplicate, index - count_below(by_kmer, kmer_hash)
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(kmer_hash, occurrence), kmer.bitwiseAND(_LOWER_HALF)
        )

    return F.transform(by_kmer, rehash_kmer)


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return F.shiftleft(hash_value, 32).bitwiseOR(position)


def _swap_halves(kmer: Column) -> Column:
    return F.shiftleft(kmer, 32).bitwiseOR(F.shiftrightunsigned(kmer, 32))
