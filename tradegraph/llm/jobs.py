"""One ready-made run of each corpus operator over the standard tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegraph.llm.hard_negatives import mine_hard_negatives
from tradegraph.llm.language import identify_languages, learn_profiles
from tradegraph.llm.lexical_search import rank_documents
from tradegraph.llm.licenses import NAMES, license_matches
from tradegraph.llm.mixing import mix_sources
from tradegraph.llm.near_duplicates import duplicate_groups
from tradegraph.llm.packing import pack_documents
from tradegraph.llm.quality import quality_verdicts
from tradegraph.llm.repeated_passages import remove_repeats
from tradegraph.llm.search import exact_top_k
from tradegraph.llm.sharding import shard_documents
from tradegraph.llm.text import tokenizer_path
from tradegraph.llm.token_files import read_token_files, write_token_files
from tradegraph.llm.tokens import token_counts
from tradegraph.session import read_table, scratch_folder

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
# English makes up half of the mixture; the other languages share the rest by weight.
LANGUAGE_WEIGHTS = {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}
DOMAINS = 4
FINITE = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix to equal domains, weighted languages within each, and equal sources within those.

    Without a catalogue of sources, a source's domain is one of four by its name's checksum.
    """
    domain = F.concat(F.lit("domain-"), F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(DOMAINS)))
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, {"lang": LANGUAGE_WEIGHTS})


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and which exceed a 1,024-token context."""
    return token_counts(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(f"not coalesce({HELD_OUT}, false)")))
    return found.select("doc_id", F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of each document and whether it is fit for training."""
    return quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and list what reading them back gives."""
    path = scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to use, and how often, for the target weights of languages and domains."""
    mixed = mix_documents(read_table(spark, root, "documents"))
    return mixed.select("document.doc_id", "path.*", "epoch")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read_table(spark, root, "embeddings").where(FINITE)
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 64))
    found = exact_top_k(vectors.select("vec_id", scaled.alias("vector")), "vec_id % 20 = 0")
    return found.select("query_id", "rank", "vec_id", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document and which document stays."""
    return duplicate_groups(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each row's place in its shard."""
    sharded = shard_documents(read_table(spark, root, "documents"), 8, scratch_folder(spark, "slot-map"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices in each document."""
    found = license_matches(read_table(spark, root, "documents"))
    names = F.array(*(F.lit(template.label) for template in NAMES))
    named = F.filter("matches", lambda match: F.array_contains(names, match["label"]))
    starts = F.transform(named, lambda match: match["first_word"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda match: match["share"])), F.lit(0.0)).alias("score"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare terms counting most."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector counts under the next label."""
    vectors = read_table(spark, root, "embeddings").where(FINITE)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256))
    return mine_hard_negatives(vectors.select("vec_id", label.alias("label"), scaled.alias("vector")), "vec_id % 100 = 0")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that an earlier one holds."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("repeats", F.lit(0), lambda total, span: total + span["end_word"] - span["first_word"])
    return cleaned.select("doc_id", "n_words", removed.cast("long").alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
