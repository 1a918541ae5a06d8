import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from comparison import data

from fundlake.llm.bpe_tree import encode_texts, round_trip_digest, tree_encoder
from fundlake.llm.encoding import BYTE_TOKENIZER, WORD_TOKENIZER, load_tokenizer, word_encoder
from fundlake.llm.token_files import read_tokens, token_file_digest, write_tokens

# Texts made up for the test: odd white space, contractions, special tokens, marks.
ODD = [
    "", " ", "a  b", " a", "a ", "don't stop,now!!", "tabs\tand\n\nlines \n x", "é e ́x",
    "x<|endoftext|>y <|startoftext|>", "1234 ²½ _a_b_ ...?!'s", "a\x1cb\x1f c", "你好　世界 \U0001f600",
    "İstanbul ΣΣ ẞ", "it's 'tis ''s", "a b c\u0085d", "semi;colon: (x) [y] {z}", "Ünïcode ŒUVRE straße ÀÉ ĳ ŉ Ǆ ªº µ", "ﬁ Ωmega Привет",
]


def library(name, text):
    return load_tokenizer(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name, spaced", [(WORD_TOKENIZER, False), (BYTE_TOKENIZER, True)])
def test_word_encoder_equals_the_library(name, spaced):
    got = word_encoder(name, spaced).encode(ODD)
    assert [np.frombuffer(b, "<u4").tolist() for b in got] == [library(name, t) for t in ODD]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abÉĲŉ' \n\t.,!_1é́\x1c<|>"), max_size=30))
def test_word_encoder_equals_the_library_on_random_text(text):
    for name, spaced in ((WORD_TOKENIZER, False), (BYTE_TOKENIZER, True)):
        assert np.frombuffer(word_encoder(name, spaced).encode([text])[0], "<u4").tolist() == library(name, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aehinorst"), min_size=1, max_size=120), st.sampled_from([1, 2, 5]))
def test_tree_concatenation_is_exact(text, leaf):
    assert tree_encoder(WORD_TOKENIZER, leaf).encode(text) == library(WORD_TOKENIZER, text)


def test_tree_concatenation_of_long_runs_in_text():
    # Runs made up for the test.
    texts = [*ODD, "the " + "thereinstation" * 900 + ", end", "=" * 5000 + "<|endoftext|>" + "ha" * 3000, "é\U0001f600" * 400]
    texts += ["." * 70 + c + tail for c in "\x1c\x1d\x1e\x1f\x85\xa0\u2028" for tail in ("", "." * 9, "x" * 70)]
    got = encode_texts(texts)
    assert [x.tolist() for x in got] == [library(WORD_TOKENIZER, t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abÉĲŉ' \n\t.,!_1é́\x1c<|>Σ"), max_size=90), st.sampled_from([1, 3, 8]))
def test_texts_joined_from_halves_equal_the_library(text, leaf):
    assert encode_texts([text], leaf=leaf, span=1)[0].tolist() == library(WORD_TOKENIZER, text)


def odd_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, None, None), (3, "twice", "x"), (3, "twice", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_token_files_round_trip(spark, tmp_path):
    docs = odd_documents(spark)
    write_tokens(docs, str(tmp_path / "t"))
    rows = read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    want = sorted((r.doc_id is not None, r.doc_id or 0, library(WORD_TOKENIZER, r.text or "") + [1]) for r in docs.collect())
    assert sorted((r.doc_id is not None, r.doc_id or 0, list(r.ids)) for r in rows) == want
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    starts = np.cumsum([0] + [r.n_tokens for r in rows])
    assert [r.start for r in rows] == starts[:-1].tolist()
    assert all(r.n_tokens == len(r.ids) for r in rows)
    digest = {(r.start, r.n_tokens, r.ids_crc32) for r in token_file_digest(docs).collect()}
    assert len(digest) == len(rows)
    assert {(n, c) for _, n, c in digest} == {(r.n_tokens, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows}


def test_token_layout_has_page_indexes_and_chosen_encodings(spark, tmp_path):
    import pyarrow.parquet as pq

    write_tokens(spark.read.parquet(data("sf0.001") + "/documents.parquet"), str(tmp_path / "t"))
    file = next(os.path.join(tmp_path, "t", f) for f in os.listdir(tmp_path / "t") if f.endswith(".parquet"))
    columns = {c.path_in_schema: c for c in (pq.ParquetFile(file).metadata.row_group(0).column(i) for i in range(5))}
    assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
    assert "DELTA_BINARY_PACKED" in columns["part_start"].encodings
    assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index


def test_empty_tables(spark):
    none = odd_documents(spark).limit(0)
    assert token_file_digest(none).count() == 0
    assert round_trip_digest(none).count() == 0


def test_round_trip_digest_of_each_row(spark):
    import hashlib

    docs = odd_documents(spark)
    got = sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in round_trip_digest(docs).collect())
    tokenizer, want = load_tokenizer(WORD_TOKENIZER), []
    for r in docs.collect():
        ids = library(WORD_TOKENIZER, r.text or "")
        text = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(want)


def test_words_set_aside_keep_their_ids(monkeypatch):
    from fundlake.llm import encoding

    monkeypatch.setattr(encoding, "KEPT_WORDS", 3)
    texts = ["One two, three", "two one. Three", "four Five six", "ONE Two! three; İx", "five, four one"] * 3
    for name, spaced in ((encoding.WORD_TOKENIZER, False), (encoding.BYTE_TOKENIZER, True)):
        encoder, library = encoding.WordEncoder(name, spaced), encoding.load_tokenizer(name)
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert encoder.encode([text]) == [b"".join(i.to_bytes(4, "little") for i in ids)]
