"""Quality, language, licences, mixing, sharding and search on small inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import invented
from tradegraph.llm.language import identify_languages, keep_identified, learn_min_scores, learn_profiles
from tradegraph.llm.licenses import NAMES, NOTICES, TemplateIndex, blocks_around, can_reach, license_matches, words_of
from tradegraph.llm.mixing import mix_sources
from tradegraph.llm.quality import keep_quality, quality_verdicts, statistics
from tradegraph.llm.search import exact_top_k
from tradegraph.llm.sharding import SlotMap, load_map, save_map, shard_documents
from tradegraph.session import scratch_folder


def test_statistics_of_a_text():
    text = "a b c\na b c\n \nx #y|\nx #y|"
    assert statistics(text)[:5] == (10, 14, 4, 2, 6)
    assert statistics("a b c a b c a b")[4] == 8
    assert statistics(None)[:5] == statistics(" \n")[:5] == (0, 0, 0, 0, 0)


def labelled(spark):
    junk = lambda n: " ".join(word.upper() + "$" * (n // 10 % 5 + 1) for word in invented(n, 120))
    rows = [(n, " ".join(invented(n, 120)) if n % 10 else junk(n), int(n % 10 > 0)) for n in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_learns_from_labels(spark, odd_documents, no_documents):
    rows = labelled(spark)
    docs, labels = rows.drop("quality"), rows.where("doc_id < 300").select("doc_id", "quality")
    verdicts = quality_verdicts(docs, labels).join(rows, "doc_id")
    assert verdicts.where("kept <> (quality = 1)").count() <= 8
    assert keep_quality(docs, labels).count() == verdicts.where("kept").count()
    found = quality_verdicts(odd_documents, labels)
    assert found.count() == odd_documents.count()
    assert found.where("n_words < 50 and (kept or not base_failed)").count() == 0
    assert quality_verdicts(odd_documents, labels.limit(0)).where("kept = base_failed").count() == 0
    assert keep_quality(no_documents, labels).count() == 0


def test_language_on_held_out_documents(spark, sf001, odd_documents, no_documents):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = learn_profiles(docs.where("doc_id % 4 <> 0"))
    found = identify_languages(docs.where("doc_id % 4 = 0"), profiles).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd = {(row.doc_id, row.score > 0): row.lang_pred for row in identify_languages(odd_documents, profiles).collect()}
    assert odd[4, False] == odd[5, False] == odd[6, False] == odd[9, False] == "und"
    assert (7, True) in odd
    assert keep_identified(odd_documents, profiles, {}).columns == odd_documents.columns
    assert identify_languages(no_documents, profiles).count() == 0
    assert {row.lang_pred for row in identify_languages(odd_documents, learn_profiles(no_documents)).collect()} == {"und"}


@pytest.mark.parametrize("other", ["es", "fr"])
def test_texts_in_a_language_without_profile_are_dropped(spark, sf001, other):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars > 300")
    learned = docs.where(F.col("lang") != other)
    profiles = learn_profiles(learned)
    kept = {row.lang: row["count"] for row in keep_identified(docs, profiles, learn_min_scores(learned, profiles)).groupBy("lang").count().collect()}
    assert kept.pop(other, 0) <= 0.05 * docs.where(F.col("lang") == other).count()
    assert sum(kept.values()) >= 0.995 * learned.count()


def test_license_join_equals_checking_every_block():
    rng = random.Random(4)
    pool = [word for template in NAMES + NOTICES for word in words_of(template.text)] + [b"filler"] * 60
    index = TemplateIndex(NAMES + NOTICES, {b"the": 1000, b"license": 50, b"of": 800})
    for _ in range(300):
        words = [rng.choice(pool) for _ in range(rng.randint(0, 80))]
        if rng.random() < 0.7:
            at = rng.randint(0, len(words))
            words[at:at] = words_of(rng.choice(NAMES + NOTICES).text)
        expected = []
        for template in NAMES + NOTICES:
            own = words_of(template.text)
            size = len(own)
            if template.ordered:
                expected += [(template.label, i, size) for i in range(len(words)) if words[i : i + size] == own]
                continue
            for start in range(max(len(words) - 2 * size, 0) + 1):
                block = words[start : start + 2 * size]
                if len(set(own) & set(block)) >= template.share * len(set(own)) - 1e-9:
                    expected.append((template.label, start, len(block)))
        assert sorted(match[:3] for match in index.matches(words)) == sorted(expected)


def test_notice_with_extra_words_is_found_at_every_offset():
    index = TemplateIndex(NAMES + NOTICES, {b"the": 1000, b"license": 50, b"of": 800})
    notice = words_of("Licensed under the terms of the Apache License, Version 2.0")
    for before in range(30):
        for after in (0, 1, 30):
            found = index.matches([b"filler"] * before + notice + [b"filler"] * after)
            assert {match[0] for match in found} == {"apache", "apache-2"}


def test_filters_leave_out_only_hopeless_places():
    order = [b"rare", b"less", b"common", b"the"]
    assert can_reach({b"rare", b"common", b"the"}, order, 3) and can_reach({b"less", b"common", b"the", b"x"}, order, 3)
    assert not can_reach({b"rare", b"the", b"x", b"y"}, order, 3) and not can_reach({b"rare", b"less"}, order, 3)
    lonely, notice = [b"x"] * 20 + [b"rare"] + [b"x"] * 20, [b"rare", b"x", b"common", b"the"]
    assert not list(blocks_around(lonely, order, 3, 8))
    assert max(shared for _, shared in blocks_around(lonely + notice, order, 3, 8)) == 3


def test_licenses_of_odd_documents(odd_documents, no_documents):
    found = license_matches(odd_documents)
    assert found.count() == odd_documents.count() and found.where(F.size("matches") > 0).count() == 0
    assert license_matches(no_documents).count() == 0


def test_mixture_meets_weights_and_passes_shortages_to_siblings(spark, odd_documents, no_documents):
    rows = [(n, " ".join(["w"] * 10), *place) for place, count in ((("x", "a"), 900), (("x", "b"), 10), (("y", "a"), 300)) for n in range(count)]
    docs = spark.createDataFrame([(n, *row[1:]) for n, row in enumerate(rows)], "doc_id long, text string, domain string, source string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    found = mix_sources(docs, levels, {"domain": {"x": 2.0}}, total=6000, max_epochs=2)
    used = {tuple(row.path): row["count"] for row in found.groupBy("path").count().collect()}
    # x gets 4,000 words; source b has 200 at most, so its sibling a takes 3,800.
    assert used == {("x", "a"): 380, ("x", "b"): 20, ("y", "a"): 200}
    assert found.groupBy("document.doc_id").count().agg(F.max("count")).first()[0] == 2
    odd = mix_sources(odd_documents, {"lang": F.col("lang"), "source": F.col("source")}, {})
    assert odd.select("document.*").columns == odd_documents.columns and odd.count() > 0
    assert mix_sources(no_documents, {"lang": F.col("lang")}, {}).count() == 0


def test_mixture_gives_out_the_budget_beside_sources_of_weight_zero(spark):
    places = [("x", "a")] * 100 + [("x", "b")] * 500 + [("y", "a")] * 900 + [("z", "a")] * 300
    docs = spark.createDataFrame([(n, "ten words " * 5, *place) for n, place in enumerate(places)], "doc_id long, text string, domain string, source string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    found = mix_sources(docs, levels, {"source": {"b": 0.0}, "domain": {"z": 0.0}}, total=9000, max_epochs=1)
    # x can give 1,000 words without source b, so y gives the other 8,000.
    assert {tuple(row.path): row["count"] for row in found.groupBy("path").count().collect()} == {("x", "a"): 100, ("y", "a"): 800}


@pytest.mark.parametrize("key", [0, None])
def test_mixture_keeps_the_last_pass_of_a_leaf_of_repeated_rows(spark, key):
    rows = [(key, "the same ten words in every one of these rows")] * 900 + [(n, " ".join(invented(n, 10))) for n in range(1, 101)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    found = mix_sources(docs, {"source": F.col("source")}, {}, total=6000, max_epochs=1)
    # The budget ends among the copies, which share their fate.
    assert found.where("document.text like 'the same%'").count() == 900
    assert mix_sources(docs.where("text like 'the same%'"), {"source": F.col("source")}, {}, total=5400, max_epochs=1).count() == 900


def test_slot_map_moves_little_and_balances(spark):
    sizes = np.random.default_rng(1).lognormal(3, 1, 4096)
    first = SlotMap.even(8).rebalanced(sizes, 8)
    held = np.bincount(first.shards, sizes)
    assert held.max() - held.min() < 0.001 * held.mean()
    grown = first.grown(sizes)
    moved = [(a, b) for a, b in zip(first.shards, grown.shards) if a != b]
    assert moved and {b for _, b in moved} == {8}
    assert np.bincount(grown.shards, sizes)[8] > 0.9 * sizes.sum() / 9
    path = scratch_folder(spark, "maps")
    save_map(spark, path, first)
    save_map(spark, path, grown)
    assert load_map(spark, path) == grown and load_map(spark, path, first.version) == first


def test_slot_map_shrinks(spark):
    sizes = np.random.default_rng(1).lognormal(3, 1, 4096)
    sizes[::5] = 0
    shrunk = SlotMap.even(8).rebalanced(sizes, 3)
    held = np.bincount(shrunk.shards, sizes)
    assert len(held) == 3 and held.max() - held.min() < 0.001 * held.mean()
    assert np.bincount(shrunk.shards).min() > 1000
    docs = spark.createDataFrame([(n, "x" * (n % 50)) for n in range(900)], "doc_id long, text string")
    path = scratch_folder(spark, "maps")
    assert {row.shard for row in shard_documents(docs, 8, path).collect()} == set(range(8))
    assert {row.shard for row in shard_documents(docs, 3, path).collect()} == set(range(3))


def test_shards_number_their_rows(spark, odd_documents, no_documents):
    found = shard_documents(odd_documents, 3, scratch_folder(spark, "maps")).toPandas()
    assert len(found) == odd_documents.count()
    for _, rows in found.groupby("shard"):
        assert sorted(rows.place) == list(range(len(rows)))
    assert shard_documents(no_documents, 3, scratch_folder(spark, "maps")).count() == 0


@pytest.mark.parametrize("scale,block", [(20, 64), (10**6, 8192)])
def test_search_equals_brute_force(spark, scale, block):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-scale, scale + 1, (300, 8))
    vectors[50:60] = vectors[40]
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 8), (5, vectors[5].tolist()), (400, [3, 4]), (500, None)]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 20 = 0", 5, 6, block)
    full = {int(i): v.tolist() for i, v in enumerate(vectors)} | {400: [3, 4] + [0] * 6}
    expected = set()
    for query in (key for key in full if key % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(full[query], own)), key) for key, own in full.items() if key != query)[:5]
        expected |= {(query, rank, key, -score) for rank, (score, key) in enumerate(best, 1)}
    assert {tuple(row) for row in found.collect()} == expected
    assert exact_top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), "vec_id = 0").count() == 0
