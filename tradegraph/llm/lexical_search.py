"""Rank documents for short texts by the terms they share, with a document tree per block.

Each document is reduced to the terms that some item asks for, most frequent first.  Within a
block of documents these vectors form a tree: documents with the same leading terms share a
path.  Every node knows, for each term, the highest count below it, and the shortest document
below it.  Together they bound the score of everything under the node, so a depth-first search
per item leaves out the subtrees that cannot reach its best documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tradegraph.llm.text import map_columns
from tradegraph.session import stored

# Letters and digits of ASCII and every other character belong to terms; the rest parts them.
TERM_BYTES = bytes(byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
ITEMS_AT_ONCE = 1000
BLOCK_DOCS, LEAF_DOCS, DEPTH = 16384, 48, 24


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A to Z lower-cased."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def term_score(weight: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A term's share of a score: it grows with its count and falls with the document's length."""
    return weight * (10**9 * count // (1000 * count + 8 * length))


class Node:
    """Documents ``first`` to ``end`` of a block, which share their leading terms."""

    __slots__ = ("first", "end", "children", "highest", "shortest")

    def __init__(self, first: int, end: int):
        self.first, self.end, self.children = first, end, []


class DocumentTree:
    """A block of documents: ``starts`` bounds each one's slice of ``terms`` and ``counts``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, vocabulary: int):
        sizes = np.diff(starts)
        leading = np.full((len(ids), DEPTH), -1, np.int32)
        for depth in range(DEPTH):
            has = sizes > depth
            leading[has, depth] = terms[starts[:-1][has] + depth]
        order = np.lexsort(leading.T[::-1])
        self.ids, self.lengths, self.leading, sizes = ids[order], lengths[order], leading[order], sizes[order]
        self.starts = np.append(0, np.cumsum(sizes))
        moved = np.arange(len(terms)) + np.repeat(starts[:-1][order] - self.starts[:-1], sizes)
        self.terms, self.counts, self.vocabulary = terms[moved], counts[moved], vocabulary
        self.root = self.grow(0, len(ids), 0)

    def grow(self, first: int, end: int, depth: int) -> Node:
        """The subtree of documents that agree in their first ``depth`` terms."""
        node = Node(first, end)
        while end - first > LEAF_DOCS and depth < DEPTH:
            column = self.leading[first:end, depth]
            cuts = (np.flatnonzero(column[1:] != column[:-1]) + first + 1).tolist()
            depth += 1
            if cuts:  # a path without branches is one node
                node.children = [self.grow(a, b, depth) for a, b in zip([first, *cuts], [*cuts, end])]
                node.highest = np.max([child.highest for child in node.children], axis=0)
                node.shortest = min(child.shortest for child in node.children)
                return node
        node.highest = np.zeros(self.vocabulary, np.int64)
        inside = slice(self.starts[first], self.starts[end])
        np.maximum.at(node.highest, self.terms[inside], self.counts[inside])
        node.shortest = int(self.lengths[first:end].min()) if end > first else 0
        return node

    def search(self, asked: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Add this block to an item's ``best`` (scores, ids), given its terms and their weights."""
        weight_of = np.zeros(self.vocabulary, np.int64)
        weight_of[asked] = weights
        scores, ids = best
        least = lambda: scores[-1] if len(scores) == k else 1
        bound = lambda node: int(term_score(weights, node.highest[asked], node.shortest).sum())
        waiting = [(bound(self.root), self.root)]
        while waiting:
            limit, node = waiting.pop()
            if limit < least():
                continue
            if node.children:
                # The most promising child is searched first, so it goes on top.
                waiting += sorted(((bound(child), child) for child in node.children), key=lambda pair: pair[0])
                continue
            inside = slice(self.starts[node.first], self.starts[node.end])
            weight = weight_of[self.terms[inside]]
            hits = np.flatnonzero(weight)
            owner = np.repeat(np.arange(node.end - node.first), np.diff(self.starts[node.first : node.end + 1]))[hits]
            found = np.zeros(node.end - node.first, np.int64)
            np.add.at(found, owner, term_score(weight[hits], self.counts[inside][hits], self.lengths[node.first + owner]))
            good = np.flatnonzero(found >= least())
            scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[node.first + good])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
        return scores, ids


def restricted_vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Each document's number of terms, and its counts of the terms in ``vocabulary`` by their place there."""
    schema = StructType([StructField("doc_id", LongType()), StructField("n", LongType()), StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))])
    number = docs.sparkSession.sparkContext.broadcast({term: place for place, term in enumerate(vocabulary)})

    def start():
        known = number.value

        def step(ids: pa.Array, texts: pa.Array) -> dict:
            lengths, vectors = [], []
            for text in texts:
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                vectors.append(Counter(map(known.get, terms)))
                vectors[-1].pop(None, None)
            return {"doc_id": ids, "n": lengths, "terms": [list(v) for v in vectors], "counts": [list(v.values()) for v in vectors]}

        return step

    return map_columns(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", "text"], schema, start)


def rank_block_of_items(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The k best documents of each (item id, text); all items' terms are sent to every executor."""
    spark = docs.sparkSession
    asked = [Counter(terms_of(text)) for _, text in items]
    vocabulary = sorted(set().union(*asked))
    vectors = stored(restricted_vectors(docs, vocabulary), "term-vectors")
    total, terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = np.zeros(len(vocabulary), np.int64)
    for place, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term asked for
        found_in[place] = count
    weight = np.floor(1000 * np.log((2 * total + 2) / (2 * found_in + 1))).astype(np.int64)
    rank = np.empty(len(vocabulary), np.int64)  # the most frequent term comes first
    rank[np.argsort(-found_in, kind="stable")] = np.arange(len(vocabulary))
    place_of = {term: place for place, term in enumerate(vocabulary)}
    questions = []
    for number, own in enumerate(asked):
        places = np.array([place_of[term] for term in own], np.int64)
        questions.append((number, rank[places], weight[places] * np.array(list(own.values()), np.int64)))
    shared = spark.sparkContext.broadcast((rank, questions))
    schema = StructType([StructField("item", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())])
    arrow = to_arrow_schema(schema)

    def tree(table: pa.Table, rank: np.ndarray) -> DocumentTree:
        lists = table["terms"].combine_chunks()
        starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        places, counts = rank[lists.flatten().to_numpy()], table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        order = np.lexsort((places, np.repeat(np.arange(len(table)), np.diff(starts))))
        lengths = 25 + 75 * table["n"].to_numpy() * total // max(terms, 1)
        return DocumentTree(table["doc_id"].to_numpy(), lengths, starts, places[order], counts[order], len(rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, questions = shared.value
        best = {number: (np.empty(0, np.int64), np.empty(0, np.int64)) for number, *_ in questions}
        waiting: list[pa.RecordBatch] = []

        def finish() -> None:
            block = tree(pa.Table.from_batches(waiting), rank)
            for number, places, weights in questions:
                if len(places):
                    best[number] = block.search(places, weights, k, best[number])
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_DOCS:
                finish()
        if sum(map(len, waiting)):
            finish()
        for number, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)], schema=arrow)

    found = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(search, schema)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(number, key) for number, (key, _) in enumerate(items)], StructType([StructField("item", IntegerType()), StructField("item_id", LongType())]))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item, as ``item_id, rank, doc_id, score``.

    A term's weight falls with the number of documents that hold it.  Only scores above 0 count;
    of equal scores the smaller doc_id comes first.  Null and empty texts have no terms.  Of
    rows sharing an item_id the least text counts.  Documents without a doc_id count in the
    statistics but are not returned, and rows sharing a doc_id are ranked separately.  Items
    are handled in blocks of ITEMS_AT_ONCE, each with its own pass over the documents.
    """
    items = stored(items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")), "items")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    own = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [rank_block_of_items(docs, items.where(own == block).collect(), k) for block in range(blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked
