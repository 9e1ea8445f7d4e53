"""Tokens equal those of the tokenizer libraries."""

import os
import random

import pytest
import tiktoken
from texts import ODD, frame, prose
from tokenizers import Tokenizer

from audora.llm import bpe, token_histogram

ALPHABETS = ["abe", "aeinst", "ab'srel", "é'ñaße1", "日本語のab", "!?'.,s", "aÁé ", "각ᄀ", "ΑΣ", "a \xa0\x1c", "İstanbul ", "aı İ"]
# Latin capitals whose lower case is no Latin letter below U+0250.
FAR_CAPITALS = [c for c in map(chr, range(0x250)) if max(c.lower()) >= "\u0250"]
ALPHABETS.append("".join(FAR_CAPITALS) + "ab ")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(rows, texts, tokenizer):
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.encoded.ids == ids
        assert row.encoded.text == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("piece", [bpe.PIECE, 40])
def test_encode_equals_the_library(spark, tokenizer, piece):
    pick = random.Random(11)
    texts = [*ODD, prose(4, 900), "a<|endoftext|>b" * 30, "It's They'RE 'quoted' <b>"] + [
        "".join(pick.choice(letters) for _ in range(pick.choice([30, 90, 400]))) for letters in ALPHABETS for _ in range(6)
    ]
    found = bpe.encode(frame(spark, texts), piece=piece).orderBy("doc_id").collect()
    check(found, texts, tokenizer)
    assert {r.score for r in found} == {"kept"}


def test_capitals_with_a_far_lower_case(tokenizer):
    codec = bpe.Codec(tokenizer.to_str())
    assert len(FAR_CAPITALS) > 20
    for text in ["İstanbul", *(f"a{c}b {c}" for c in FAR_CAPITALS)]:
        ids, decoded = codec.encode(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_unsplit_text_joins_exactly(tokenizer):
    codec, pick = bpe.Codec(tokenizer.to_str()), random.Random(3)
    for _ in range(600):
        letters, size = pick.choice(ALPHABETS), pick.choice([17, 33, 90])
        text = "".join(pick.choice(letters) for _ in range(pick.choice([40, 150, 500])))
        ids, run = [], []
        for start, end, unsplit in codec.cuts(text, size):
            if run and not unsplit:
                ids, run = ids + bpe._tree(codec, run), []
            run.append((text[start:end], codec.spans(text[start:end])))
        assert ids + bpe._tree(codec, run) == tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_long_texts_and_empty_table(spark, tokenizer):
    texts = ["abc " * 50, "x" * 100, "abc " * 50]
    check(bpe.encode(frame(spark, texts), piece=30).orderBy("doc_id").collect(), texts, tokenizer)
    assert bpe.encode(frame(spark, [])).count() == 0


def test_histogram_answers_equal_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(token_histogram, "BUCKET", 7)
    texts = [*ODD, *(prose(i, i % 23) for i in range(60))]
    ranks = token_histogram.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=token_histogram.SPLIT, mergeable_ranks=ranks, special_tokens={})
    lengths = sorted(len(encoding.encode_ordinary(t or "")) for t in texts)
    counted = token_histogram.count_tokens(frame(spark, texts))
    assert sorted(r.n_tokens for r in counted.collect()) == lengths
    histogram = token_histogram.length_histogram(counted).persist()
    for r in histogram.collect():
        longer = [n for n in lengths if n > r.n_tokens]
        assert (r.n_docs, r.docs_longer, r.tokens_longer) == (lengths.count(r.n_tokens), len(longer), sum(longer))
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in lengths)
    for share in (0.1, 0.5, 0.9, 1.0):
        least = min(n for n in lengths if sum(m <= n for m in lengths) >= share * len(lengths) - 1e-9)
        assert token_histogram.quantile(histogram, share).first().n_tokens == least
    assert token_histogram.truncated_total(histogram, 10).first().n_tokens == sum(min(n, 10) for n in lengths)
    assert token_histogram.length_histogram(counted.limit(0)).count() == 0
