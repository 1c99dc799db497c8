"""Token counts, ids, files and packing agree with the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tradegraph.llm import elias_fano, encoding
from tradegraph.llm.encoding import WordEncoder
from tradegraph.llm.packing import Placement, cut_documents, pack_documents, plan_bins
from tradegraph.llm.text import tokenizer_path
from tradegraph.llm.token_files import read_document_ids, read_token_files, write_token_files
from tradegraph.llm.tokens import MergeCounter, token_counts
from tradegraph.session import scratch_folder

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
ODD = ["", "  a  b ", " \n\n\xa0 b", "x \x1c y", "ΣΑΣ ΟΔΟΣ Σ.", "İstanbul İ,.", "ét o ́x", "<|endoftext|> a<|endoftext|>b", "don't we'LL 'S x'S", "日本語 テキスト。", "½ ² Ⅷ a_b", "a" * 3000, " " * 500 + "x", "1,234.5!! ...", "foo.\nBar\n\n baz\t\tq\r\n", "<|startoftext|>hi"]


def texts() -> list[str]:
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("ab é'sSDt.,<|>\n\t  \xa0\x1c1²_ß😀́Σİ") for _ in range(rng.randint(1, 30))) for _ in range(3000)]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_of_many_texts_equal_the_library(path):
    library, encoder = Tokenizer.from_file(path), WordEncoder(open(path).read())
    given = pa.array([None, *texts(), "", None]).slice(1)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids_of_all(given)]
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in given.to_pylist()]


def test_ids_do_not_depend_on_the_parts(monkeypatch):
    encoder, given = WordEncoder(open(WORDS).read()), pa.array([None, *texts()])
    whole = list(encoder.ids_of_all(given))
    monkeypatch.setattr(encoding, "TOGETHER_BYTES", 5000)
    monkeypatch.setattr(encoding, "PART_BYTES", 300)
    assert list(encoder.ids_of_all(given)) == whole


def test_encoding_many_texts_takes_less_memory_than_the_texts():
    encoder, given = WordEncoder(open(WORDS).read()), pa.array(["one more plain text of short words " * 60] * 7000)
    before = pa.total_allocated_bytes()
    assert max(pa.total_allocated_bytes() - before for _ in encoder.ids_of_all(given)) < given.nbytes


def test_rare_words_are_not_remembered():
    encoder = WordEncoder(open(WORDS).read())
    rng = random.Random(5)
    rare = ["".join(rng.choices("abcdeé", k=9)) + rng.choice(["", "!", "$$$"]) for _ in range(5000)]  # made up for the test
    assert b"".join(encoder.ids_of_all(pa.array([" ".join(rare)]))) == encoder.encode(" ".join(rare))
    assert len(encoder) == 0


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_library(path):
    library, encoder = Tokenizer.from_file(path), WordEncoder(open(path).read())
    for text in texts():
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_merge_counts_equal_the_library():
    library, counter = Tokenizer.from_file(BYTES), MergeCounter(open(BYTES).read())
    for text in texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_counts_of_odd_documents(odd_documents, no_documents):
    library = Tokenizer.from_file(BYTES)
    found = sorted(map(tuple, token_counts(odd_documents, BYTES).collect()), key=str)
    expected = []
    for row in odd_documents.collect():
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 1024))
    assert found == sorted(expected, key=str)
    assert token_counts(no_documents, BYTES).count() == 0


@pytest.mark.parametrize("count,highest", [(0, 1), (1, 0), (1, 10**9), (1000, 10**6), (5000, 3), (700, 2**40)])
def test_offsets_round_trip(count, highest):
    values = np.sort(np.random.default_rng(1).integers(0, highest + 1, count))
    offsets = elias_fano.Offsets(elias_fano.encode(values))
    assert (offsets.all() == values).all()
    assert [offsets.select(i) for i in range(count)] == values.tolist()


def test_token_files_round_trip(spark, odd_documents, no_documents):
    library, path = Tokenizer.from_file(BYTES), scratch_folder(spark, "files")
    write_token_files(odd_documents, BYTES, path, block_ids=500)
    found = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    start, seen = 0, []
    for row in found:
        assert row.start == start
        start += row.n_tokens
        seen.append((row.doc_id, row.n_tokens, row.ids_crc32))
    assert [row.doc_id for row in found] == sorted((row.doc_id for row in found), key=lambda key: (key is not None, key))
    ids = [(row.doc_id, np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")) for row in odd_documents.collect()]
    assert sorted(seen, key=str) == sorted(((key, len(one), zlib.crc32(one.tobytes())) for key, one in ids), key=str)
    empty = scratch_folder(spark, "files")
    write_token_files(no_documents, BYTES, empty)
    assert read_token_files(spark, empty).count() == 0


def test_single_documents_are_read_from_token_files(spark, odd_documents, no_documents):
    library, path = Tokenizer.from_file(BYTES), scratch_folder(spark, "files")
    write_token_files(odd_documents, BYTES, path, block_ids=500)
    rows = [row for row in odd_documents.collect() if row.doc_id is not None]
    keys = sorted({row.doc_id for row in rows})
    for wanted in (keys[:1], keys[-1:], keys[::2], [max(keys) + 1], []):
        found = read_document_ids(spark, path, wanted).collect()
        expected = [(row.doc_id, [*library.encode(row.text or "", add_special_tokens=False).ids, 0]) for row in rows if row.doc_id in wanted]
        assert sorted((row.doc_id, row.ids) for row in found) == sorted(expected)
    empty = scratch_folder(spark, "files")
    write_token_files(no_documents, BYTES, empty)
    assert read_document_ids(spark, empty, keys).count() == 0


def test_packing_fills_sequences_without_gaps(odd_documents, no_documents):
    found = pack_documents(odd_documents, WORDS, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    for _, pieces in found.groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 64
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = cut_documents(odd_documents, WORDS, 64, 1).toPandas()
    assert sorted(found[names].astype(str).values.tolist()) == sorted(pieces[names].astype(str).values.tolist())
    assert pack_documents(no_documents, WORDS).count() == 0


@pytest.mark.parametrize("count", [0, 5, 3000, 100_000])
def test_plans_hold_every_piece_and_waste_little(count):
    lengths = np.minimum(np.random.default_rng(2).lognormal(6.5, 1.2, count).astype(int) + 1, 4096)
    histogram = np.bincount(lengths, minlength=4097)
    bins, held = plan_bins(histogram), np.zeros(4097, int)
    for some in bins:
        assert sum(length * copies for length, copies in some.runs) + some.room == 4096 and some.room >= 0
        for length, copies in some.runs:
            held[length] += copies * some.count
    assert (held == histogram).all()
    assert Placement(bins).sequences <= 1.005 * (lengths.sum() / 4096) + 2
