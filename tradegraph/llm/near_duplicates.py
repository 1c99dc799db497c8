"""Near-duplicate groups by chosen-path set similarity join.

Each text is a set of five-word shingles with a sketch of 64 minwise tokens.  A tree node
selects tokens at random and sends each text to one child per selected token that it holds, so
similar texts tend to stay together and others part.  Nodes that are small, or that do not get
smaller, are compared exhaustively by sketch.  Several independent trees find what one misses.

Texts that may be linked form clusters.  Within each cluster the full shingle sets decide which
texts are linked, so every reported link is exact.  Equal word sequences are one text from the
start, and comparisons stop as soon as texts are known to be connected: the work in a large
group of copies does not grow with its number of pairs in memory or in rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tradegraph.llm.shingles import SKETCH_SIZE, mixed, sequence_hash, shingles, sketch, word_hashes
from tradegraph.llm.text import key_field, map_columns, release_memory
from tradegraph.operators.components import connected_components
from tradegraph.session import stored

TREES = 6
# Tokens that two texts at the threshold are expected to share among those a node selects.
SHARED_AT_ROOT, SHARED_BELOW = 2.0, 4.0
SMALL_NODE = 4096
DEPTH = 3
# How often two texts at the threshold may have too few sketch tokens in common.
MISSED = 1e-5
SKETCH_BLOCK, SET_BLOCK = 2048, 1024
# Full sets of long texts are large, so their blocks are also bounded by shingles (8 bytes each).
SHINGLES_IN_BLOCK = 4_000_000
BROADCAST_ROWS = 2_000_000


def selected(node: np.ndarray | int, tokens: np.ndarray, shared: float, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of a node for a matrix of tokens: which are selected, and their node numbers."""
    places = np.arange(tokens.shape[1], dtype=np.uint64) << np.uint64(56)
    children = mixed(mixed(tokens.astype(np.uint64) ^ places) + np.asarray(node, np.uint64))
    chance = min(1.0, shared / (similarity * tokens.shape[1]))
    return mixed(children) < np.uint64(int(chance * (2**64 - 1))), children.view(np.int64)


def describe(docs: DataFrame, similarity: float) -> DataFrame:
    """Set size, sequence hash, sketch bytes and first tree nodes of each text."""
    schema = StructType([
        key_field(docs), StructField("n_shingles", LongType()), StructField("words_hash", LongType()),
        StructField("sketch", BinaryType()), StructField("nodes", ArrayType(LongType())),
    ])
    roots = mixed(np.arange(1, TREES + 1, dtype=np.uint64))

    def step(keys: pa.Array, texts: pa.Array) -> dict:
        rows = []
        for text in texts.to_pylist():
            words = word_hashes(text)
            if not len(words):
                rows.append((0, None, None, []))
                continue
            items = shingles(words)
            tokens = sketch(items)
            nodes = [children[chosen] for chosen, children in (selected(root, tokens[None, :], SHARED_AT_ROOT, similarity) for root in roots)]
            rows.append((len(items), sequence_hash(words), tokens.astype(np.uint8).tobytes(), np.concatenate(nodes)))
        return {"doc_id": keys} | dict(zip(schema.names[1:], zip(*rows))) if rows else {name: [] for name in schema.names}

    return map_columns(docs, ["doc_id", "text"], schema, lambda: step)


def branch(entries: DataFrame, similarity: float) -> DataFrame:
    """Send the texts of large nodes on to child nodes."""
    entries = entries.select("node", "id", "payload")
    arrow = to_arrow_schema(entries.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy().view(np.uint64)
            tokens = np.frombuffer(b"".join(batch.column("payload").to_pylist()), np.uint8).reshape(-1, SKETCH_SIZE)
            chosen, children = selected(node[:, None], tokens, SHARED_BELOW, similarity)
            row, place = np.nonzero(chosen)
            yield pa.RecordBatch.from_arrays([pa.array(children[row, place]), batch.column("id").take(pa.array(row)), batch.column("payload").take(pa.array(row))], schema=arrow)
            del batch
            release_memory()

    return entries.mapInArrow(run, entries.schema)


def linked(payloads: list[bytes], compare: Callable[[list[bytes]], Callable]) -> list[tuple[int, int]]:
    """Links that connect each group of linked payloads, by breadth-first search.

    Every payload is compared with those not reached yet, so none that is linked to a reached
    one stays behind, while a dense group is exhausted after a few comparisons.
    """
    against, left, found = compare(payloads), np.arange(len(payloads)), []
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        queue = [root]
        while queue and len(left):
            near = against(queue.pop(), left)
            queue += left[near].tolist()
            found += [(root, other) for other in left[near].tolist()]
            left = left[~near]
    return found


def likely_shared(similarity: float) -> int:
    """The sketch tokens that texts at ``similarity`` share but for a chance of MISSED: 32 of 64 at 0.75."""
    least, fewer = 0, 0.0
    while least < SKETCH_SIZE:
        fewer += comb(SKETCH_SIZE, least) * similarity**least * (1 - similarity) ** (SKETCH_SIZE - least)
        if fewer > MISSED:
            break
        least += 1
    return least


def by_sketch(similarity: float) -> Callable[[list[bytes]], Callable]:
    """Compare sketches by the number of tokens they share."""
    least = likely_shared(similarity)

    def compare(payloads: list[bytes]) -> Callable:
        tokens = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
        return lambda one, others: (tokens[others] == tokens[one]).sum(axis=1) >= least

    return compare


def by_full_set(similarity_percent: int) -> Callable[[list[bytes]], Callable]:
    """Compare sets of shingle hashes exactly: 100 * shared >= percent * union."""

    def compare(payloads: list[bytes]) -> Callable:
        sizes = np.array([len(payload) // 8 for payload in payloads])
        _, items = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)
        ends = np.cumsum(sizes)
        present = np.zeros(int(items.max()) + 1 if len(items) else 0, np.int32)

        def against(one: int, others: np.ndarray) -> np.ndarray:
            own = items[ends[one] - sizes[one] : ends[one]]
            fits = 100 * np.minimum(sizes[others], sizes[one]) >= similarity_percent * np.maximum(sizes[others], sizes[one])
            some, near = others[fits], np.zeros(len(others), bool)
            if len(some):
                present[own] = 1
                # Runs of the candidates' items, one after another.
                starts = np.append(0, np.cumsum(sizes[some])[:-1])
                at = np.arange(int(sizes[some].sum())) + np.repeat(ends[some] - sizes[some] - starts, sizes[some])
                shared = np.add.reduceat(present[items[at]], starts)
                present[own] = 0
                near[fits] = 100 * shared >= similarity_percent * (sizes[some] + sizes[one] - shared)
            return near

        return against

    return compare


def links_within(entries: DataFrame, compare: Callable[[list[bytes]], Callable]) -> DataFrame:
    """Pairs (``a``, ``b``) that connect the linked ids of each node.

    ``entries`` has ``node``, ``id``, ``payload`` and the node's number of ``blocks``.  Its ids
    are dealt to that many, and every two blocks meet, so no task holds more than two blocks.
    """
    parts = F.col("blocks")
    own = F.pmod(F.xxhash64("id"), parts)
    dealt = entries.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt = dealt.select("node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "payload")
    keys = ["node", "low", "high"]
    schema = StructType([StructField("a", entries.schema["id"].dataType), StructField("b", entries.schema["id"].dataType)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, payloads = None, [], []

        def close() -> list[tuple]:
            return [(ids[a], ids[b]) for a, b in linked(payloads, compare)] if len(ids) > 1 else []

        for batch in batches:
            found = []
            for *key, name, payload in zip(*(column.to_pylist() for column in batch.columns)):
                if key != group:
                    found += close()
                    group, ids, payloads = key, [], []
                ids.append(name)
                payloads.append(payload)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=arrow)
            del batch
            release_memory()
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in close()], schema=arrow)
        ids, payloads = [], []
        release_memory()

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def likely_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts that share a tree node and as many sketch tokens as texts at ``similarity`` do."""
    entries = texts.select(F.explode("nodes").alias("node"), "id")
    shared = entries.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    # Most nodes hold one text, so sketches travel only for the others.
    entries = entries.join(shared, "node").join(texts.select("id", F.col("sketch").alias("payload")), "id")
    entries, found = stored(entries.select("node", "id", "payload", "size"), "nodes"), None
    for depth in range(DEPTH):
        large = entries.where(F.col("size") > SMALL_NODE)
        last = depth == DEPTH - 1 or large.isEmpty()
        compared = entries if last else entries.where(F.col("size") <= SMALL_NODE)
        links = links_within(compared.withColumn("blocks", F.ceil(F.col("size") / SKETCH_BLOCK)), by_sketch(similarity))
        found = links if found is None else found.union(links)
        if last:
            break
        children = stored(branch(large, similarity), "nodes")
        sizes = children.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        entries = children.join(sizes, "node").select("node", "id", "payload", "size")
    return found


def duplicate_groups(docs: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """Set size, group and representative of every document.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks the
    document that has it.  A text without words is linked with nothing.  Rows without a doc_id
    are linked with nothing and kept; rows sharing a doc_id are one document.
    """
    similarity = similarity_percent / 100
    described = stored(describe(docs, similarity), "sketches")
    rows = described.where("doc_id is not null and n_shingles > 0")
    first = F.min(F.struct("doc_id", "sketch", "nodes", "n_shingles")).alias("first")
    texts = rows.groupBy("words_hash").agg(first, F.count("*").alias("copies"))
    texts = stored(texts.select("words_hash", "copies", F.col("first.doc_id").alias("id"), "first.sketch", "first.nodes", "first.n_shingles"), "texts")
    clusters = connected_components(likely_links(texts, similarity)).withColumnRenamed("component", "node")
    clusters = stored(clusters.join(texts.select("id", "n_shingles"), "id"), "clusters")
    blocks = F.ceil(F.greatest(F.count("*") / SET_BLOCK, F.sum("n_shingles") / SHINGLES_IN_BLOCK))
    clusters = stored(clusters.join(clusters.groupBy("node").agg(blocks.alias("blocks")), "node").select("node", "id", "blocks"), "clusters")

    # Only texts in a cluster are read again, for their full sets.
    members = clusters if clusters.count() > BROADCAST_ROWS else F.broadcast(clusters)
    again = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("id"))
    schema = StructType([*(clusters.schema[name] for name in ("node", "id")), StructField("payload", BinaryType()), clusters.schema["blocks"]])

    def full_sets(node: pa.Array, ids: pa.Array, blocks: pa.Array, texts: pa.Array) -> dict:
        return {"node": node, "id": ids, "blocks": blocks, "payload": [shingles(word_hashes(text)).tobytes() for text in texts.to_pylist()]}

    sets = map_columns(again, ["node", "id", "blocks", "text"], schema, lambda: full_sets)
    links = links_within(sets, by_full_set(similarity_percent))

    # Copies follow their text, so only different texts are linked, however many copies there
    # are.  A doc_id with several texts links these.
    several = rows.groupBy("doc_id").agg(F.min("words_hash").alias("least"), F.max("words_hash").alias("most")).where("least <> most")
    shared = rows.select("doc_id", "words_hash").join(several.select("doc_id"), "doc_id").join(texts.select("words_hash", "id"), "words_hash")
    groups = connected_components(links.union(shared.select("doc_id", "id")))
    placed = texts.select("words_hash", "copies", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = placed.where("copies > 1 or component <> id").select("words_hash", "component")
    moved = rows.select("words_hash", "doc_id").join(placed, "words_hash").where("component <> doc_id").groupBy("doc_id").agg(F.min("component").alias("component"))
    found = described.select("doc_id", "n_shingles").join(moved, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_first_copies(docs: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``.

    Every row counts by its own text, so repeated rows and copies without a doc_id go, and
    different texts under one doc_id are told apart.  The row with the least doc_id stays.
    Rows without words all stay.
    """
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), similarity_percent)
    groups = stored(groups.select(F.col("doc_id").alias("row"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    dropped = stored(groups.select("row").join(first.select("first.row"), "row", "left_anti"), "dropped")
    dropped = dropped if dropped.count() > BROADCAST_ROWS else F.broadcast(dropped)
    return rows.join(dropped, "row", "left_anti").select("document.*")
