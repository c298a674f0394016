"""Tokens, languages, quality and toxicity against the public tokenizer, plain counts and held-out labels."""

import base64
import random
import re

import pytest
from tokenizers import Tokenizer

from dimforge.llm import compression, queries, tokens

# Made-up texts that are hard to cut: no spaces, special tokens, contractions, other scripts.
ODD_TEXTS = [
    "", " ", "a", "it's'll '' 's", "<|endoftext|>", "x<|endoftext|> 's", "\n\n  \t x", "漢字" * 300, "ab1" * 400,
    "z" * 5000, "🙂é" * 200, " " * 700 + "end", "'" * 99 + "re", "don't stop" * 80,
]


def test_joined_tokens_equal_the_tokens_of_the_whole_text(vocabulary_path):
    reference = Tokenizer.from_file(vocabulary_path)
    with open(vocabulary_path, encoding="utf-8") as f:
        bpe = tokens.TreeEncoder(*tokens.read_vocabulary(f.read()), leaf_chars=32, window_chars=2)
    rng = random.Random(4)
    mixed = ["".join(rng.choices("aethz 's1\n!漢<|>", k=rng.randrange(300))) for _ in range(1500)]
    for text in ODD_TEXTS + mixed:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text).tolist() == ids
        assert bpe.decode(ids) == reference.decode(ids, skip_special_tokens=False) == text


def test_encode_and_decode_tables(make_docs, vocabulary_path):
    with open(vocabulary_path, encoding="utf-8") as f:
        content = f.read()
    docs = make_docs([(i, t, None, None) for i, t in enumerate([None, *ODD_TEXTS])])
    encoded = tokens.encode_texts(docs.withColumnRenamed("lang", "tokens"), content)
    rows = {r.doc_id: r for r in tokens.decode_tokens(encoded, content).collect()}
    assert rows[0].tokens == [] and rows[0].decoded == ""
    assert all(rows[i].decoded == t for i, t in enumerate(ODD_TEXTS, 1))
    assert tokens.encode_texts(docs.limit(0), content).collect() == []


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_word_statistics_match_plain_counts(make_docs):
    rng = random.Random(2)
    texts = [None, "", "\n", "a\n\na\na ", "é ü\x0b#*", *(
        "".join(rng.choices(["ab", "é", " ", " ", "\n", "|"], k=rng.randrange(150))) for _ in range(60)
    ), "one two three four five six seven eight " * 9]
    rows = compression.compression_quality(make_docs([(i, t, None, None) for i, t in enumerate(texts)])).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_statistics(texts[r.doc_id])
    assert not rows[-1].kept and rows[-1].base_failed


def test_compression_rejects_noise_and_repetition_but_keeps_prose():
    bands = compression.CompressionBands()
    assert bands.fits(3000, 2.0) and not bands.fits(3000, 12.0) and not bands.fits(3000, 1.01)


def test_compression_judges_the_end_of_a_text(make_docs):
    # Prose and encoded data are made up for this test.
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(400)]
    prose = " ".join(rng.choices(words, k=2000))
    noise = base64.b64encode(rng.randbytes(3000)).decode()
    texts = [prose[:8096], prose[:4096] + noise, noise + prose[:4096], prose[:2500] + noise[:1500], prose[:1500]]
    rows = compression.compression_quality(make_docs([(i, t, None, None) for i, t in enumerate(texts)])).collect()
    got = {r.doc_id: r for r in rows}
    assert all(compression.CompressionBands().fits(len(texts[r.doc_id]), r.ratio) for r in rows)
    assert got[0].kept and got[0].odd_chunks == 0
    assert not got[1].kept and got[1].odd_chunks == 0.5 and not got[2].kept
    assert not got[3].kept and got[4].kept


@pytest.mark.parametrize("query, column, label, least", [
    (queries.document_languages, "lang_pred", "lang", 0.97),
    (queries.document_line_quality, "predicted", "quality", 0.95),
    (queries.document_toxicity, "predicted", "toxic", 0.93),
])
def test_held_out_accuracy(spark, data_root, query, column, label, least):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/{'documents' if label == 'lang' else 'labels'}.parquet").select("doc_id", label)
    rows = query(spark, folder).where("held_out").join(truth, "doc_id").where(f"{label} is not null").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r[column] == r[label] for r in rows) >= least * len(rows) > 0
