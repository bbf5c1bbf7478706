"""Aligning the tokens of two vocabularies, against a plain walk over texts made up for the tests."""

import json
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wardflow.llm.alignment import aligned_tokens, common_ends, merge_pieces, with_link_counts
from wardflow.llm.tokens import byte_characters

TEXTS = [None, "", " ", "Two cats sat.", "Two cats sat.", "\tdéjà vu — 天気 😀\r\n\n  x", "a<s>b</s><|endoftext|>",
         "\x00", "ﬁne ½ ÀÀ", "don't " * 300, "z" * 5000, "word" + " " * 90 + "end "]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f)
            for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def plain_groups(text, tokenizer, token_bytes, pieces, piece_bytes):
    """Groups of ids, each ending where tokens of both end."""
    if not text:
        return []
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    if b"".join(piece_bytes[i] for i in b) != (" " + text).encode():
        return []
    groups, own, other, ahead = [], [], [], 0
    while a or b:
        if ahead <= 0:
            own.append(a.pop(0))
            ahead += len(token_bytes[own[-1]])
        else:
            other.append(b.pop(0))
            ahead -= len(piece_bytes[other[-1]])
        if ahead == 0:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_groups_and_links_equal_a_plain_walk(spark, files):
    byte_file, piece_file, json_file = files
    tokenizer = Tokenizer.from_file(json_file)
    tokenizer.encode_special_tokens = True
    values = {c: b for b, c in enumerate(byte_characters())}
    with open(json_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    token_bytes = {i: bytes(values[c] for c in token) for token, i in vocabulary.items() if set(token) <= set(values)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
    piece_bytes = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
                   for i, n in enumerate(names)]
    expected = [plain_groups(t, tokenizer, token_bytes, pieces, piece_bytes) for t in TEXTS]
    count = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}

    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a long")
    found = with_link_counts(aligned_tokens(docs, byte_file, piece_file), len(names)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        groups = expected[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.count_sum) == (len(groups), sum(count[link] for link in links))
        assert row.n_best == sum(count[link] == most[link[1]] for link in links)
    assert sum(bool(groups) for groups in expected) > 6


def test_pieces_have_equal_work_and_lose_no_common_end():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, rng.integers(1, 300), rng.integers(0, 200))) for _ in range(2))
        work = int(rng.integers(1, 40))
        at_a, at_b = common_ends(a, b, work)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
        sizes = np.diff(np.add(*merge_pieces(a, b, work)))
        assert (sizes <= work + 1).all() and sizes.sum() == len(a) + len(b)


def test_tables_without_texts(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(aligned_tokens(docs, *files[:2]), 32_000).count() == 0
