"""Small vectorised building blocks for the work inside a task."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Hashing goes over its values many times. This many stay in the processor's cache meanwhile.
_CACHED_VALUES = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers, as unsigned values."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_tuples(columns: np.ndarray) -> np.ndarray:
    """One hash per position of equally long integer ``columns``."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHED_VALUES):
        part = slice(start, start + _CACHED_VALUES)
        mixed = GOLDEN_RATIO_64
        for column in columns:
            mixed = mix64(column[part].view(np.uint64) + mixed)
        hashes[part] = mixed
    return hashes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive integers from each ``starts[i]``, one range after the other."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """For items laid out in consecutive groups of ``lengths``, the number of each item's group."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """True at the first position, and wherever one of the ``columns`` differs from the position before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct key, and for every position the number of its key among those."""
    leaders = np.empty(len(keys), np.int32)
    waiting = np.arange(len(keys), dtype=np.int32)
    # Keys compete for the slots of a table. Those that lose theirs to a different key try again with another hash.
    for attempt in count():
        contenders = keys.take(waiting)
        table, slots = _fill_table(contenders, waiting, attempt)
        leaders[waiting] = winners = table.take(slots)
        if not len(waiting := waiting[keys.take(winners) != contenders]):
            break
    leads = leaders == np.arange(len(keys))
    return np.flatnonzero(leads), (np.cumsum(leads) - 1).take(leaders)


def sum_by_group(numbers: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """The sum of ``values`` for each group number below ``groups``, in their own type."""
    sums = np.zeros(groups, values.dtype)
    np.add.at(sums, numbers, values)
    return sums


def sum_last_column(table: np.ndarray) -> np.ndarray:
    """One entry per distinct combination of the other columns, with the last column summed."""
    positions, numbers = group(hash_tuples(table[:-1]))
    summed = table.take(positions, axis=1)
    summed[-1] = sum_by_group(numbers, table[-1], len(positions))
    return summed


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each ``wanted`` value among ``keys``, or -1."""
    found = np.full(len(wanted), -1)
    waiting = np.arange(len(keys), dtype=np.int32)
    asking = np.arange(len(wanted))
    for attempt in count():
        if not (len(waiting) and len(asking)):
            break
        contenders = keys.take(waiting)
        table, slots = _fill_table(contenders, waiting, attempt)
        probes = _hash_slots(wanted, len(table), attempt)
        held = table.take(probes)
        is_hit = keys.take(held) == wanted
        found[asking] = np.where(is_hit, held, -1)

        has_lost = keys.take(table.take(slots)) != contenders
        is_contested = np.zeros(len(table), bool)
        is_contested[slots[has_lost]] = True
        again = np.flatnonzero(is_contested.take(probes) & ~is_hit)
        waiting = waiting[has_lost]
        asking = asking[again]
        wanted = wanted[again]
    return found


def find_with_prefilter(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Like ``find``, but with fewer questions than ``keys`` it first sifts out most keys that nobody asks for."""
    if len(wanted) >= len(keys):
        return find(keys, wanted)
    # The sieve has a hash of its own, or the keys that it lets through by chance would all contest a wanted slot.
    is_asked = np.zeros(4 << len(wanted).bit_length(), bool)
    attempt = -2
    is_asked[_hash_slots(wanted, len(is_asked), attempt)] = True
    sifted = np.flatnonzero(is_asked.take(_hash_slots(keys, len(is_asked), attempt)))
    return np.append(sifted, -1).take(find(keys.take(sifted), wanted))


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Like ``find`` for ascending ``keys``, which builds a table of them only if there are many more questions."""
    if not len(keys) or len(wanted) > len(keys) + 10_000:
        return find(keys, wanted)
    positions = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[positions] == wanted, positions, -1)


def take_or_default(
    values: np.ndarray, positions: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    """``values`` at the ``positions`` that a search gave, and ``default`` where it found nothing."""
    return np.where(positions >= 0, values[positions] if len(values) else 0, default)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Within each group, the union of the half-open spans as maximal spans, ordered by group and start."""
    first = np.sort((groups << 32) | starts)
    last = np.sort((groups << 32) | ends)
    opens = np.ones(len(first), bool)
    opens[1:] = first[1:] > last[:-1]
    return (
        first[opens] >> 32,
        first[opens] & 0xFFFFFFFF,
        last[np.roll(opens, -1)] & 0xFFFFFFFF,
    )


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """``values`` as consecutive lists of ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_span_array(
    rows: int, groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """A list of spans for each of ``rows`` groups, from spans that are ordered by group."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(np.bincount(groups, minlength=rows), spans)


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """For lists of integer structs: the row of each struct, and then one array per field."""
    fields = [field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()]
    return group_indices(pc.list_value_length(lists).fill_null(0).to_numpy()), *fields


def _fill_table(
    keys: np.ndarray, positions: np.ndarray, attempt: int
) -> tuple[np.ndarray, np.ndarray]:
    """A table with the position of one of the keys that hash to each slot, and each key's slot."""
    table = np.zeros(2 << len(keys).bit_length(), np.int32)
    slots = _hash_slots(keys, len(table), attempt)
    table[slots[::-1]] = positions[::-1]
    return table, slots


def _hash_slots(keys: np.ndarray, size: int, attempt: int) -> np.ndarray:
    return (
        keys.view(np.uint64) * pow(GOLDEN_RATIO_64, attempt + 1, 1 << 64)
        >> 65 - size.bit_length()
    ).view(np.int64)
