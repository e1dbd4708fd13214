"""Both encoders against the libraries that define their vocabularies."""

from __future__ import annotations

import os
import random
import time

import sentencepiece
import tokenizers

from fleetpulse.llm.queries import tokenizer_file
from fleetpulse.llm.token_counts import PieceMerger, TextCounter, count_tokens
from fleetpulse.llm.word_bpe import WordBpe, encode_documents, encoding_digests, sha256

PIECES, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


def texts() -> list[str]:
    """Deliberately odd texts, made up for the test."""
    rng = random.Random(1)
    odd = ["", " ", "  a", " a", "a ", "\n\n a \n", "▁x ▁▁ y", "\0 a\0\0b", "a" * 500, "日本語　x", "<s> </s> <unk> <0x0A>", "ΑΣ Σ İ ẞ ﬁ ½"]
    odd += ["<|startoftext|>Hi<|endoftext|> <|endoftext|>x", "it's I'LL don't", "x\x1cy\x1dz", "👍🏽 é"]
    odd += ["".join(rng.choice("ab c▁\n'sé日😀t \0THE") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    return [*odd, "".join(rng.choice("abcdefgh") for _ in range(5000))]


def test_token_counts_equal_the_library():
    model = tokenizer_file(PIECES)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert TextCounter(PieceMerger(model))(texts()) == [len(ids) for ids in library.encode(texts())]


def test_unbroken_words_cost_no_more_than_short_ones():
    """A made-up word of a million characters, such as embedded binary data, is counted in seconds."""
    model, rng = tokenizer_file(PIECES), random.Random(2)
    count = TextCounter(PieceMerger(model))
    word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", k=1_000_000))
    start = time.process_time()
    assert count([word]) == [len(sentencepiece.SentencePieceProcessor(model_proto=model).encode(word))]
    assert time.process_time() - start < 20


def test_word_encoding_and_decoding_equal_the_library():
    bpe = WordBpe(tokenizer_file(WORDS).decode())
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))
    for text in texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text) == " ".join(map(str, ids)), text
        assert bpe.decode(bpe.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_odd_document_gets_a_row(odd_docs):
    counts = count_tokens(odd_docs, tokenizer_file(PIECES), {"doc_id": "doc_id"}, limit=100).collect()
    assert len(counts) == odd_docs.count() and sorted(r["n_tokens"] for r in counts)[:2] == [0, 0]
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in counts)
    definition = tokenizer_file(WORDS).decode()
    whole = {(r["doc_id"], sha256(r["ids"]), sha256(r["decoded"])) for r in encode_documents(odd_docs, definition, {"doc_id": "doc_id"}).collect()}
    digests = encoding_digests(odd_docs, definition, {"doc_id": "doc_id"}).collect()
    assert {(r["doc_id"], r["ids_sha256"], r["decoded_sha256"]) for r in digests} == whole
    assert encoding_digests(odd_docs.limit(0), definition, {"doc_id": "doc_id"}).count() == 0


def test_texts_come_in_portions(make_docs):
    """A function with long results gets few bytes of text at a time, and every text once."""
    from fleetpulse.llm.texts import map_texts
    docs = make_docs(["ab" * 50, None, "é" * 400, "", *["word"] * 300]).coalesce(1)
    size = lambda texts: [[sum(len(t.encode()) for t in texts)] * len(texts)]
    got = map_texts(docs, {"doc_id": "doc_id"}, "bytes bigint", lambda: size, most=500).collect()
    assert [r["doc_id"] for r in got] == list(range(304))
    assert max(r["bytes"] for r in got) <= 500 + 800
