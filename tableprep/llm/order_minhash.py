"""Order MinHash: order-sensitive text fingerprints.

A text is treated as a sequence of k-mers, with each occurrence of a k-mer as a distinct item. Each
signature slot ranks the items randomly, selects the first few, sorts them by text position and
hashes that tuple. Two texts match in a slot only if they share those items in the same order, so
similarity decreases with edit distance, whereas plain MinHash only compares sets (Marçais, DeBlasio,
Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).

Ranking every item for every slot would cost O(items * slots). Instead, each item probes one slot
per round in its own probe sequence, and each slot ranks its candidates in probe order. Probing
stops once slots average a dozen candidates, which for a long text is early in the first round. In
the rare case that a slot is still underfilled, the text is retried with a larger probe budget, so
the result is the same as ranking every item.

Only built-in column expressions are used, and no shuffle is needed. Each item's position is packed
into the low bits of its sort key so that items can be sorted as plain integers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.frames import array_literal, let, text_or_empty

_POSITION_BITS = 27
_POSITION = 2**_POSITION_BITS - 1
_MAX_LONG = 2**63 - 1
_DIGITS_PER_SLOT = 8
# Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han. The first range
# is only a fast path for rejecting most other characters.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\x{E00}-\x{3FFFF}&&[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]]"
)


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint settings. Fingerprints are comparable only if computed with the same settings.

    A k-mer consists of ``k`` units, and a shorter text forms a single k-mer. Units are words, or
    single characters in scripts without spaces. Set ``characters`` to use characters for all
    scripts. A text of 2^27 units or more raises an error. ``slots`` must be a power of two up to 256.
    ``spare_arrivals`` increases the initial probe budget, which affects cost but not the fingerprint.
    """

    k: int = 5
    tuple_size: int = 2
    slots: int = 64
    characters: bool = False
    seed: int = 0
    spare_arrivals: int = 8

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size) < 1 or self.slots not in [
            2**n for n in range(1, 9)
        ]:
            raise ValueError(
                "k and tuple_size must be positive, and slots a power of two to 256"
            )
        if self.spare_arrivals < 0:
            raise ValueError("spare_arrivals must not be negative")

    def fingerprint(self, text: Column) -> Column:
        """Return eight hex digits per slot. Null, empty and blank texts share one fingerprint."""

        def build_signature(kmers: Column) -> Column:
            selected = let(_hash_kmer_occurrences(kmers), self._winners)
            return let(
                self._in_text_order(selected),
                lambda positions: self._tuples(positions, kmers),
            )

        return let(self._kmers(F.coalesce(text, F.lit(""))), build_signature)

    def _kmers(self, text: Column) -> Column:
        if self.characters:
            units = F.split(text, "")
        else:
            units = F.array_remove(
                F.split(
                    F.regexp_replace(text, _UNSPACED_SCRIPT_PATTERN, " $0 "), r"\s+"
                ),
                "",
            )

        def hash_windows(hashes: Column) -> Column:
            def hash_kmer(start: Column) -> Column:
                rest = [F.get(hashes, start + offset) for offset in range(1, self.k)]
                return F.xxhash64(F.lit(self.seed), F.get(hashes, start), *rest)

            last_start = F.greatest(F.size(hashes) - self.k, F.lit(0))
            overflow_error = F.raise_error(
                "a text has too many units for their positions to be kept"
            )
            last_start = F.when(last_start < _POSITION, last_start).otherwise(
                overflow_error
            )
            return F.transform(F.sequence(F.lit(0), last_start), hash_kmer)

        return let(F.transform(units, lambda unit: F.xxhash64(unit)), hash_windows)

    @property
    def _slot_bits(self) -> int:
        return (self.slots - 1).bit_length()

    @property
    def _slot_shift(self) -> int:
        return 63 - self._slot_bits

    def _winners(self, items: Column) -> Column:
        """Select each slot's top candidates, retrying with a larger budget if any slot is underfilled."""
        empty = F.array().cast("array<bigint>")
        initial_budget = 2 * self.tuple_size + self.spare_arrivals

        def try_budget(acc: Column, probes_per_slot: Column) -> Column:
            def keep_if_complete(selected: Column) -> Column:
                is_underfilled = F.exists(
                    selected, lambda x: x.bitwiseAND(_POSITION) == _POSITION
                )
                return F.when(
                    (probes_per_slot < F.size(items)) & is_underfilled, empty
                ).otherwise(selected)

            selected = let(self._arrivals(items, probes_per_slot), self._first_arrivals)
            return F.when(F.size(acc) > 0, acc).otherwise(
                let(selected, keep_if_complete)
            )

        budgets = array_literal([initial_budget, 4 * initial_budget, 2**31], "bigint")
        return F.aggregate(budgets, empty, try_budget)

    def _arrivals(self, items: Column, probes_per_slot: Column) -> Column:
        """Return sorted candidates, bit-packed from high to low as slot, round, random rank and position.

        An item's top bits give its initial slot, and the bits later replaced by the round give its
        stride. An odd stride visits every slot once because the slot count is a power of two.
        """
        round_shift = self._slot_shift - self._slot_bits
        round_mask = (self.slots - 1) << round_shift

        def initial_probe(item: Column) -> Column:
            return item.bitwiseAND(_MAX_LONG & ~round_mask)

        def probe(item: Column, round_index: Column) -> Column:
            stride = item.bitwiseAND(round_mask).bitwiseOR(1 << round_shift)
            slot_offset = F.shiftleft(stride * round_index, self._slot_bits).bitwiseAND(
                _MAX_LONG
            )
            return (
                initial_probe(item)
                .bitwiseXOR(slot_offset)
                .bitwiseOR(F.shiftleft(round_index, round_shift))
            )

        def generate_candidates(items: Column) -> Column:
            num_rounds = F.least(
                self.slots * probes_per_slot / F.size(items), F.lit(self.slots)
            )

            def filter_by_rank(limit: Column) -> Column:
                return F.filter(
                    items, lambda item: item.bitwiseAND(2**round_shift - 1) < limit
                )

            def run_round(round_index: Column) -> Column:
                partial_items = let(
                    F.ceil((num_rounds - round_index) * float(2**round_shift)),
                    filter_by_rank,
                )
                active_items = F.when(num_rounds - round_index >= 1, items).otherwise(
                    partial_items
                )
                probes = F.transform(
                    active_items, lambda item: probe(item, round_index)
                )
                return F.when(
                    round_index == 0, F.transform(active_items, initial_probe)
                ).otherwise(probes)

            rounds = F.sequence(F.lit(0), F.ceil(num_rounds) - 1)
            return F.flatten(F.transform(rounds, run_round))

        # Padding sorts last in every slot, so each slot has a full tuple however short the text is.
        slot_max_keys = [
            ((slot + 1) << self._slot_shift) - 1 for slot in range(self.slots)
        ]
        padding = array_literal(sorted(slot_max_keys * self.tuple_size), "bigint")
        return F.sort_array(F.concat(let(items, generate_candidates), padding))

    def _first_arrivals(self, candidates: Column) -> Column:
        def take_top_per_slot(lagged_candidates: Column) -> Column:
            def is_top_candidate(candidate: Column, index: Column) -> Column:
                differing_bits = candidate.bitwiseXOR(F.get(lagged_candidates, index))
                return F.shiftright(differing_bits, self._slot_shift) != 0

            return F.filter(candidates, is_top_candidate)

        return let(
            F.concat(array_literal([-1] * self.tuple_size, "bigint"), candidates),
            take_top_per_slot,
        )

    def _in_text_order(self, selected: Column) -> Column:
        slot_position_mask = ((self.slots - 1) << self._slot_shift) | _POSITION
        return F.sort_array(
            F.transform(selected, lambda x: x.bitwiseAND(slot_position_mask))
        )

    def _tuples(self, positions: Column, kmers: Column) -> Column:
        def hash_slot(slot: Column) -> Column:
            slot_kmers = [
                F.get(
                    kmers,
                    positions[slot * self.tuple_size + n]
                    .bitwiseAND(_POSITION)
                    .cast("int"),
                )
                for n in range(self.tuple_size)
            ]
            slot_hash = F.shiftrightunsigned(
                F.xxhash64(slot, *slot_kmers), 64 - 4 * _DIGITS_PER_SLOT
            )
            return F.lpad(F.hex(slot_hash), _DIGITS_PER_SLOT, "0")

        return F.lower(
            F.array_join(
                F.transform(array_literal(range(self.slots), "int"), hash_slot), ""
            )
        )


def _clear_position_bits(item: Column) -> Column:
    return item.bitwiseAND(~_POSITION)


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Hash each k-mer with its occurrence number and pack its position into the low bits.

    The first occurrence keeps the k-mer's hash, so a text without duplicate k-mers needs no sorting.
    """

    def with_position(value: Column, position: Column) -> Column:
        return _clear_position_bits(value).bitwiseOR(
            position.cast("bigint").bitwiseAND(_POSITION)
        )

    def rehash_duplicates(sorted_items: Column) -> Column:
        def rehash(item: Column, index: Column) -> Column:
            def is_duplicate_at(distance: Column) -> Column:
                return (
                    F.get(sorted_items, index - distance)
                    .bitwiseXOR(item)
                    .between(0, _POSITION)
                )

            def binary_search_step(distance: Column, step: Column) -> Column:
                return F.when(
                    is_duplicate_at(distance + step), distance + step
                ).otherwise(distance)

            powers = F.sequence(F.log2(index).cast("int"), F.lit(0))
            steps = F.transform(
                powers, lambda power: F.call_function("shiftleft", F.lit(1), power)
            )
            occurrence_hash = F.xxhash64(
                _clear_position_bits(item),
                F.aggregate(steps, F.lit(0), binary_search_step),
            )
            return F.when(
                is_duplicate_at(F.lit(1)), with_position(occurrence_hash, item)
            ).otherwise(item)

        return F.transform(sorted_items, rehash)

    items = F.transform(kmers, with_position)
    has_duplicates = F.size(F.array_distinct(kmers)) < F.size(kmers)
    return F.when(
        has_duplicates, let(F.sort_array(items), rehash_duplicates)
    ).otherwise(items)


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    settings: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a fingerprint of each document's full text. Identical texts get identical fingerprints."""
    return docs.withColumn(output, settings.fingerprint(text_or_empty(text)))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of slots in which two fingerprints match, or null if either is null."""

    def slot_matches(start: Column) -> Column:
        left, right = (
            F.substring(fingerprint, start, _DIGITS_PER_SLOT)
            for fingerprint in (first, second)
        )
        return left == right

    slot_starts = F.sequence(F.lit(1), F.length(first), F.lit(_DIGITS_PER_SLOT))
    similarity = F.size(F.filter(slot_starts, slot_matches)) / F.size(slot_starts)
    return F.when(first.isNotNull() & second.isNotNull(), similarity)
