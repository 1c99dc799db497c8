"""Quality rules scored by an isolation forest over each text's rule statistics.

Random splits of a small sample isolate unusual rows after few steps, so a short mean path
marks an unusual document.  Labelled rows decide how short is too short.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tradegraph.llm.text import keep_rows, key_field, map_columns

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
MARKS = string.punctuation.encode()
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
STEADY_CHARS = 300
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# Losing one per cent of the good rows weighs as much as missing ten per cent of the bad.
LOST_WEIGHT = 10


def statistics(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one whole text; a null text has none of anything."""
    raw = (text or "").encode()
    words = raw.split()
    within = raw.translate(None, b" \t\n\r\v\f")
    lines = [line for line in raw.split(b"\n") if line.strip()]
    count = lambda some: len(within) - len(within.translate(None, some))
    return (
        len(words), len(text or "") - len(raw) + len(within), count(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), count(CAPITALS), count(MARKS),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window found more than once in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    marked = bytearray(len(words))
    for at, window in enumerate(windows):
        if found[window] > 1:
            marked[at : at + 3] = b"\1\1\1"
    return sum(marked)


def failed_rules(counts: np.ndarray) -> np.ndarray:
    """Rows too short, or with more than half of their words repeated."""
    words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def features(counts: np.ndarray) -> np.ndarray:
    """Mean word length and rates of symbols, capitals and marks, steadied for short texts.

    Repetition is left to the rules: a few repeated lines are common in sound documents.
    """
    words, chars = counts[:, :1], counts[:, 1:2]
    usual = STEADY_CHARS * np.array([[0.03, 0.05]])
    return np.hstack([chars / np.maximum(words, 1), counts[:, 2:3] / (words + 100), (counts[:, 5:7] + usual) / (chars + STEADY_CHARS)])


def mean_path(rows: np.ndarray) -> np.ndarray:
    """Mean steps of an unsuccessful search among so many rows."""
    rows = np.maximum(rows, 2)
    return np.where(rows > 2, 2 * (np.log(rows - 1.0) + 0.5772156649) - 2 * (rows - 1) / rows, 1.0)


@dataclass
class IsolationForest:
    """Trees as flat arrays: at a node, go left where the feature is below the split."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    roots: np.ndarray
    usual: float
    cut: float = np.inf

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        random = np.random.default_rng(seed)
        feature, split, child, depth, roots = [], [], [], [], []
        sample = min(sample, len(rows))
        deepest = max(1, int(np.ceil(np.log2(max(sample, 2)))))

        def grow(some: np.ndarray, level: int) -> int:
            node = len(feature)
            feature.append(0), split.append(0.0), child.append([node, node])
            low, high = some.min(axis=0), some.max(axis=0)
            varied = np.flatnonzero(high > low)
            depth.append(level + (float(mean_path(np.array(len(some)))) if len(some) > 1 else 0.0))
            if level < deepest and len(some) > 1 and len(varied):
                feature[node] = int(random.choice(varied))
                split[node] = random.uniform(low[feature[node]], high[feature[node]])
                left = some[:, feature[node]] <= split[node]
                child[node] = [grow(some[left], level + 1), grow(some[~left], level + 1)]
            return node

        for _ in range(trees if sample else 0):
            roots.append(grow(rows[random.choice(len(rows), sample, replace=False)], 0))
        return cls(np.array(feature), np.array(split), np.array(child), np.array(depth), np.array(roots), float(mean_path(np.array(sample))))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; unusual rows are near 1."""
        if not len(self.roots):
            return np.zeros(len(rows))
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while True:
                below = self.child[at, (rows[each, self.feature[at]] > self.split[at]).astype(int)]
                if (below == at).all():
                    break
                at = below
            total += self.depth[at]
        return 2.0 ** (-total / len(self.roots) / self.usual)

    def calibrate(self, scores: np.ndarray, good: np.ndarray) -> None:
        """Set the cut where the shares of bad rows caught and good rows lost differ most."""
        if good.all() or not good.any():
            return
        order = np.argsort(-scores, kind="stable")
        gain = np.cumsum(np.where(good[order], -LOST_WEIGHT / good.sum(), 1 / (~good).sum()))
        last = np.append(np.diff(scores[order]) != 0, True)  # rows of equal score go together
        best = int(np.argmax(np.where(last, gain, -np.inf)))
        if gain[best] > 0:
            after = scores[order[best + 1]] if best + 1 < len(order) else 0.0
            self.cut = (scores[order[best]] + after) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, trees: int = 200, tree_rows: int = 256, seed: int = 7) -> IsolationForest:
    """Fit the forest and its cut on at most ``sample_rows`` labelled documents.

    A document whose labels disagree is not used.  Without both good and bad labels nothing
    is unusual enough to reject.
    """
    agreed = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
    chosen = agreed.where("quality = highest").orderBy(F.xxhash64("doc_id"), "doc_id").select(F.col("doc_id").alias("labelled"), "quality").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    fields = [StructField("quality", DoubleType()), *(StructField(name, LongType()) for name in COUNTS)]

    def step(quality: pa.Array, texts: pa.Array) -> dict:
        return {"quality": quality.cast(pa.float64())} | dict(zip(COUNTS, zip(*map(statistics, texts.to_pylist())))) if len(texts) else {field.name: [] for field in fields}

    found = map_columns(texts, ["quality", "text"], StructType(fields), lambda: step)
    # Copies of a document's row could exceed the bound, so it is applied again.
    rows = found.orderBy(F.xxhash64(*COUNTS), "quality").limit(sample_rows).toPandas().to_numpy(float).reshape(-1, 1 + len(COUNTS))
    rows = rows[~failed_rules(rows[:, 1:])]
    forest = IsolationForest.fit(features(rows[:, 1:]), trees, tree_rows, seed)
    forest.calibrate(forest.score(features(rows[:, 1:])), rows[:, 0] > 0)
    return forest


def judge(forest: IsolationForest, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, scores and whether each text passes both the rules and the forest."""
    counts = np.array([statistics(text) for text in texts], np.int64).reshape(-1, len(COUNTS))
    scores = forest.score(features(counts))
    return counts, scores, ~failed_rules(counts) & (scores < forest.cut)


def quality_verdicts(docs: DataFrame, labels: DataFrame, **fitting: int) -> DataFrame:
    """Rule statistics and the verdict of every document.

    Null and empty texts have no words, so the length rule rejects them.  Repeated rows and
    null keys stay, each with its own verdict.
    """
    forest = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, **fitting))
    shown = COUNTS[:5]
    schema = StructType([key_field(docs), *(StructField(name, LongType()) for name in shown), StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("anomaly", DoubleType())])

    def step(keys: pa.Array, texts: pa.Array) -> dict:
        counts, scores, kept = judge(forest.value, texts.to_pylist())
        return {"doc_id": keys} | dict(zip(shown, counts.T)) | {"base_failed": failed_rules(counts), "kept": kept, "anomaly": scores}

    return map_columns(docs, ["doc_id", "text"], schema, lambda: step)


def keep_quality(docs: DataFrame, labels: DataFrame, **fitting: int) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    forest = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, **fitting))
    return keep_rows(docs, "text", lambda: lambda texts: judge(forest.value, texts.to_pylist())[2])
