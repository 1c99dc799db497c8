"""Remove passages that an earlier document already holds word for word.

A passage counts from WINDOW words on.  Every document is cut into non-overlapping reference
blocks of about half that length, so a repeated passage always covers a whole block of its
source, wherever it begins.  Probing the blocks with every run of as many words finds the
places where texts may repeat; around these hits the full windows are compared, and those that
repeat join up to the longest exact repeats.

Texts are read in pages of bounded size.  What pages ask about a hash travels in packed arrays
to the bucket of that hash and back.  A page asks about each hash for its first document only
and settles its other documents itself, so a passage that very many documents share costs a
bucket one question a page.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tradegraph.llm.shingles import mixed

WINDOW = 13
PAGE_BYTES, PAGES_IN_BUCKET = 2**22, 2
FACTORS = np.random.default_rng(20240607).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

QUESTIONS = StructType([
    StructField("page", LongType()), StructField("bucket", LongType()), StructField("hashes", BinaryType()), StructField("docs", BinaryType()),
    StructField("places", BinaryType()), StructField("reference", BinaryType()), StructField("settled", BinaryType()),
])
HITS = StructType([StructField("page", LongType()), StructField("places", BinaryType())])
SPANS = ArrayType(StructType([StructField("first_word", IntegerType()), StructField("end_word", IntegerType())]))
CLEANED = StructType([StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("repeats", SPANS), StructField("kept_text", StringType())])


def pack(values: np.ndarray) -> bytes:
    """Steps between values, with their bytes of equal rank side by side, which compress well."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The 64-bit values of ``pack``."""
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


class Page:
    """The words of some documents, one after another, in an order that any rerun repeats."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = rows["doc_id"].to_pylist()
        texts = [text.encode().split() if text else [] for text in rows["text"].to_pylist()]
        self.ends = np.cumsum([len(words) for words in texts]).astype(np.int64)
        self.starts = np.append(0, self.ends[:-1]).astype(np.int64)
        self.words = [word for words in texts for word in words]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, documents and hashes of all runs of ``length`` words within a document that has an id."""
        row = np.repeat(np.arange(len(self.ids)), self.ends - self.starts)
        count = max(len(row) - length + 1, 0)
        keyed = np.array([key is not None for key in self.ids], bool)
        places = np.flatnonzero((row[:count] == row[len(row) - count :]) & keyed[row[:count]])
        words = np.fromiter(map(xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        total = np.zeros(count, np.uint64)
        for step in range(length):
            total += words[step : step + count] * FACTORS[step]
        docs = np.array([key or 0 for key in self.ids], np.int64)
        return places, docs[row[places]], mixed(total[places])

    def reference(self, places: np.ndarray, length: int) -> np.ndarray:
        """Which places begin one of the non-overlapping blocks of their document."""
        return (places - np.repeat(self.starts, self.ends - self.starts)[places]) % length == 0


def questions(page: int, places: np.ndarray, docs: np.ndarray, hashes: np.ndarray, reference: np.ndarray, kind: type, buckets: int, later_only: bool) -> pa.Table:
    """What a page must ask other pages about, and the hits that it can settle itself.

    ``docs`` ascend with ``places``.  Of each hash only the page's first document asks.
    """
    order = np.argsort(hashes, kind="stable")
    first = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
    group, starts = np.cumsum(first) - 1, np.flatnonzero(first)
    later = np.empty(len(order), bool)
    later[order] = docs[order] > docs[order][starts][group]
    known = later
    if len(starts):
        anywhere = lambda flags: np.logical_or.reduceat(flags[order], starts)[group]
        reference = reference.copy()
        reference[order] = anywhere(reference)
        if not later_only:
            known = np.empty(len(order), bool)
            known[order] = anywhere(later)
    asked = np.flatnonzero(~later)
    bucket = ((hashes[asked] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    asked = asked[np.argsort(bucket, kind="stable")]
    sizes = np.bincount(bucket, minlength=buckets)
    rows = []
    for number, end in enumerate(np.cumsum(sizes)):
        own = asked[end - sizes[number] : end]
        if len(own):
            rows.append((page, number, hashes[own].astype(kind).tobytes(), pack(docs[own]), pack(places[own]), np.packbits(reference[own]).tobytes(), None))
    if known.any():
        rows.append((page, page % buckets, b"", b"", b"", b"", pack(places[known])))
    return pa.Table.from_pydict({name: column for name, column in zip(QUESTIONS.names, zip(*rows))} if rows else {name: [] for name in QUESTIONS.names}, schema=to_arrow_schema(QUESTIONS))


def answer(asked: DataFrame, kind: type, later_only: bool) -> DataFrame:
    """The places, by page, whose hash is in several documents and in a reference block.

    With ``later_only`` the hash's first document is not among them.
    """
    arrow = to_arrow_schema(HITS)

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        found = [{"page": row["page"], "places": row["settled"]} for row in rows if row["settled"]]
        rows = [row for row in rows if row["hashes"]]
        if rows:
            hashes = [np.frombuffer(row["hashes"], kind) for row in rows]
            docs = np.concatenate([unpack(row["docs"]) for row in rows])
            reference = np.concatenate([np.unpackbits(np.frombuffer(row["reference"], np.uint8), count=len(own)) for row, own in zip(rows, hashes)])
            ends = np.cumsum([len(own) for own in hashes])
            hashes = np.concatenate(hashes)
            order = np.argsort(hashes, kind="stable")
            first = np.append(True, hashes[order][1:] != hashes[order][:-1])
            group, starts = np.cumsum(first) - 1, np.flatnonzero(first)
            lowest, highest = np.minimum.reduceat(docs[order], starts), np.maximum.reduceat(docs[order], starts)
            shared = (lowest < highest) & (np.maximum.reduceat(reference[order], starts) > 0)
            hit = np.empty(len(order), bool)
            hit[order] = shared[group] & (docs[order] > lowest[group]) if later_only else shared[group]
            for row, own in zip(rows, np.split(hit, ends[:-1])):
                if own.any():
                    found.append({"page": row["page"], "places": pack(unpack(row["places"])[own])})
        return pa.Table.from_pylist(found, schema=arrow)

    return asked.groupBy("bucket").applyInArrow(run, HITS)


def marked(hits: pa.Table, size: int, length: int, before: int = 0) -> np.ndarray:
    """A flag per word: whether it lies from ``before`` words ahead of a hit to ``length`` words from its place."""
    change = np.zeros(size + 1, np.int64)
    for packed in hits["places"].to_pylist():
        places = unpack(packed)
        np.add.at(change, np.maximum(places - before, 0), 1)
        np.add.at(change, np.minimum(places + length, size), -1)
    return np.cumsum(change)[:size] > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's word count, repeated passages (as spans of words) and remaining text.

    Words stand between ASCII white space.  A word goes if it lies in a run of ``window`` words
    that also stands in a document with a smaller ``doc_id``; the remaining words are joined by
    blanks.  Null and empty texts have no words.  Rows sharing a doc_id are one document: they
    don't shorten each other.  Rows without a doc_id stay whole and shorten none.  Equal 64-bit
    hashes of windows are taken for equal words.
    """
    block = (window + 1) // 2
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    pages = size // PAGE_BYTES + 1
    buckets = pages // PAGES_IN_BUCKET + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(pages)).alias("page"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    by_page = texts.groupBy("page")

    def probe(key: tuple, rows: pa.Table) -> pa.Table:
        page = Page(rows)
        places, owners, hashes = page.windows(block)
        return questions(key[0].as_py(), places, owners, hashes, page.reference(places, block), np.uint32, buckets, later_only=False)

    def extend(key: tuple, rows: pa.Table, hits: pa.Table) -> pa.Table:
        page = Page(rows) if len(hits) else Page(rows[:0])
        places, owners, hashes = page.windows(window)
        near = marked(hits, len(page.words), 1, before=window - block)[places]
        return questions(key[0].as_py(), places[near], owners[near], hashes[near], np.ones(int(near.sum()), bool), np.uint64, buckets, later_only=True)

    def remove(key: tuple, rows: pa.Table, hits: pa.Table) -> pa.Table:
        page, cleaned = Page(rows), []
        repeated = marked(hits, len(page.words), window)
        for doc_id, start, end in zip(page.ids, page.starts.tolist(), page.ends.tolist()):
            own, words, spans = repeated[start:end], page.words[start:end], []
            if own.any():
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                spans = [{"first_word": first, "end_word": last} for first, last in zip(edges[::2], edges[1::2])]
                words = compress(words, (~own).tolist())
            cleaned.append({"doc_id": doc_id, "n_words": end - start, "repeats": spans, "kept_text": b" ".join(words).decode()})
        return pa.Table.from_pylist(cleaned, schema=to_arrow_schema(CLEANED))

    likely = answer(by_page.applyInArrow(probe, QUESTIONS), np.uint32, later_only=False)
    repeated = answer(by_page.cogroup(likely.groupBy("page")).applyInArrow(extend, QUESTIONS), np.uint64, later_only=True)
    return by_page.cogroup(repeated.groupBy("page")).applyInArrow(remove, CLEANED)
