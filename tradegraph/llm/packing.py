"""Pack token sequences of a fixed length with a configuration linear program.

Only how many pieces have each length matters, so the plan is made from a histogram with at
most one entry per length, whatever the corpus's size.  A configuration is a set of lengths
that fits one sequence.  Multiplicative weights price the lengths that are still uncovered; a
knapsack by dynamic programming finds the configuration worth most at these prices.  The
fractional plan is rounded down, and what remains is filled in by best fit.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tradegraph.llm.encoding import WordEncoder
from tradegraph.llm.text import SharedFile, key_field, map_columns
from tradegraph.session import stored

CLASSES = 256
SMALL_PART = 16
STEP, SHARPNESS = 0.1, 8.0
RANK_BITS = 44
KEPT_PIECES = (1, 2, CLASSES)


def best_configuration(prices: np.ndarray) -> np.ndarray:
    """How often each size 1..n stands in the set of sizes summing to at most n worth most."""
    n = len(prices) - 1
    worth, chosen = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        options = prices[1 : room + 1] + worth[room - 1 :: -1][:room]
        size = int(options.argmax()) + 1
        worth[room], chosen[room] = (options[size - 1], size) if options[size - 1] > worth[room - 1] else (worth[room - 1], 0)
    counts, room = np.zeros(n + 1, int), n
    while room > 0:
        counts[chosen[room]] += chosen[room] > 0
        room -= max(chosen[room], 1)
    return counts


def fractional_plan(demand: np.ndarray) -> dict[tuple[int, ...], float]:
    """Amounts of configurations that cover ``demand`` (pieces per size class)."""
    plan: dict[tuple[int, ...], float] = {}
    covered = np.zeros(len(demand))
    wanted = np.maximum(demand, 1e-9)
    while (left := (demand > 0) & (covered < demand * (1 - 1e-9))).any():
        prices = np.where(left, np.exp(-SHARPNESS * covered / wanted) * np.arange(len(demand)), 0.0)
        counts = best_configuration(prices)
        used = counts > 0
        amount = float(np.min(np.maximum(STEP * demand[used], np.minimum(1.0, demand[used])) / counts[used]))
        amount = min(amount, float(np.max((demand - covered)[used] / counts[used])))
        covered += amount * counts
        key = tuple(np.repeat(np.arange(len(counts)), counts)[::-1].tolist())
        plan[key] = plan.get(key, 0.0) + amount
    return plan


@dataclass
class Bins:
    """``count`` sequences filled alike: ``runs`` lists (length, copies) from the start."""

    count: int
    room: int
    runs: list[tuple[int, int]] = field(default_factory=list)

    def filled(self, count: int, length: int, copies: int) -> Bins:
        return Bins(count, self.room - length * copies, [*self.runs, (length, copies)])


def plan_bins(histogram: np.ndarray) -> list[Bins]:
    """Put ``histogram[n]`` pieces of each length n into as few sequences as the plan finds.

    The fractional plan can be rounded by keeping more or fewer pieces of each configuration,
    from the largest on, before best fit adds the others; the shortest result counts.
    """
    capacity = len(histogram) - 1
    unit = max(1, -(-capacity // CLASSES))
    size_class = -(-np.arange(capacity + 1) // unit)
    large = np.arange(capacity + 1) > capacity // SMALL_PART
    large[capacity] = False  # a full piece is a sequence of its own
    demand = np.bincount(size_class[large], histogram[large], capacity // unit + 1)[: capacity // unit + 1]
    lengths_of = {number: np.flatnonzero(large & (size_class == number))[::-1].tolist() for number in range(len(demand))}
    plan = fractional_plan(demand)
    return min((round_plan(histogram, plan, lengths_of, kept) for kept in KEPT_PIECES), key=lambda bins: sum(some.count for some in bins))


def round_plan(histogram: np.ndarray, plan: dict[tuple[int, ...], float], lengths_of: dict[int, list[int]], kept: int) -> list[Bins]:
    """Whole sequences from a fractional plan: at most ``kept`` pieces of each configuration, the rest by best fit."""
    capacity, left = len(histogram) - 1, histogram.copy()
    open_bins: dict[int, list[Bins]] = {}
    rooms = 0  # bit n is set when a sequence has room for n

    def keep(bins: Bins) -> None:
        nonlocal rooms
        open_bins.setdefault(bins.room, []).append(bins)
        rooms |= 1 << bins.room

    for classes, amount in sorted(plan.items(), key=lambda item: -item[1]):
        parts = [Bins(int(amount), capacity)] if amount >= 1 else []
        for number in classes[:-1][:kept]:  # the smallest piece is left to best fit, which wastes no rounding
            split = []
            for bins in parts:
                rest = bins.count
                for length in lengths_of[number]:
                    if taken := min(rest, int(left[length])):
                        split.append(bins.filled(taken, length, 1))
                        left[length] -= taken
                        rest -= taken
                if rest:
                    split.append(Bins(rest, bins.room, bins.runs))
            parts = split
        for bins in parts:
            if bins.runs:
                keep(bins)

    for length in np.flatnonzero(left)[::-1].tolist():
        number = int(left[length])
        while number:
            fitting = rooms >> length
            if not fitting:
                keep(Bins(-(-number // (capacity // length)), capacity))
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            bins = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
            copies = min(room // length, number)
            count = min(bins.count, number // copies)
            keep(bins.filled(count, length, copies))
            if count < bins.count:
                keep(Bins(bins.count - count, room, bins.runs))
            number -= count * copies
    return [bins for some in open_bins.values() for bins in some if bins.runs]


class Placement:
    """Where the piece with a given length and rank among its length goes."""

    def __init__(self, bins: list[Bins]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for some in bins:
            offset = 0
            for length, copies in some.runs:
                rows.append((length << RANK_BITS | taken.get(length, 0), sequence, offset, copies))
                taken[length] = taken.get(length, 0) + some.count * copies
                offset += length * copies
            sequence += some.count
        self.first, self.sequence, self.offset, self.copies = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        self.sequences = sequence

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length << RANK_BITS | rank
        at = np.searchsorted(self.first, key, "right") - 1
        turn, copies = key - self.first[at], self.copies[at]
        return self.sequence[at] + turn // copies, self.offset[at] + turn % copies * length


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id``, cut into pieces of at most ``capacity`` ids."""
    vocabulary = SharedFile(docs.sparkSession, tokenizer_file)
    kinds = {"piece": IntegerType(), "start": LongType(), "length": LongType(), "ids_crc32": LongType()}
    schema = StructType([key_field(docs), *(StructField(name, kind) for name, kind in kinds.items())])
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encoder = vocabulary.build(WordEncoder)

        def step(keys: pa.Array, texts: pa.Array) -> dict:
            out: dict[str, list] = {name: [] for name in schema.names}
            for key, ids in zip(keys.to_pylist(), encoder.ids_of_all(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for name, value in zip(schema.names, (key, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        out[name].append(value)
            return out

        return step

    return map_columns(docs, ["doc_id", "text"], schema, start)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` ids.

    One row per piece: ``start`` is its place in its document, ``sequence_id`` and ``offset`` its
    place in the packed sequences.  Only documents longer than a sequence are cut.  Null and
    empty texts are their end id alone; repeated rows are packed as often as they occur.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, capacity, end_id), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[length] = count
    placement = docs.sparkSession.sparkContext.broadcast(Placement(plan_bins(histogram)))

    # Rank the pieces of each length, counting inside hashed groups first so that a very
    # common length is not sorted in one task.
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "piece", "ids_crc32"]
    ranked = pieces.withColumn("group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    earlier = ranked.groupBy("length", "group").count()
    earlier = earlier.select("length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1
    ranked = ranked.withColumn("within", within).join(earlier, ["length", "group"]).withColumn("rank", F.col("earlier") + F.col("within"))
    names = pieces.columns
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def step(*columns: pa.Array) -> dict:
        length, rank = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in (columns[names.index("length")], columns[-1]))
        return dict(zip(schema.names, (*columns[:-1], *placement.value.find(length, rank))))

    return map_columns(ranked, [*names, "rank"], schema, lambda: step)
