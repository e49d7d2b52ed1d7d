"""Tokens equal those of the tiktoken library, and decode to the same bytes."""

import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hangar.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    with open(vocabulary, "rb") as file:
        return byte_bpe._encoder(file.read())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def _texts():
    rng = random.Random(2)
    letters = "aeiounrstlß éüл中ا1 2'\n\t.,!<|>"
    out = ["", " ", "\n \n", "a" * 3000, " " * 500 + "x", "it's we'll", "<|endoftext|>", "\x1c\x85  x", "🛩️ 中文字符 слово"]
    out += ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]
    # Random letters without blanks: long pieces that are no words.
    return out + ["".join(rng.choice("abcdeinorst") for _ in range(n)) for n in (50, 500, 20_000)]


def test_whole_texts_encode_and_decode(spark, vocabulary, library):
    texts = [None, *_texts()]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id int, text string, ids string, bytes int").repartition(3)
    tokens = byte_bpe.encode(docs, vocabulary)
    got = {r.doc_id: r for r in byte_bpe.decode(tokens, vocabulary).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or "")
        assert bytes(got[i].bytes) == (text or "").encode()
    assert byte_bpe.encode(docs.filter("doc_id < 0"), vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_any_text_gives_the_tokens_of_the_library(encoder, library, text):
    assert encoder.encode(text).tolist() == library.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60))
def test_any_bytes_merge_as_by_rank(encoder, value):
    assert encoder.merged(value) == encoder.merge_by_rank(value)
