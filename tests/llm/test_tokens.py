"""Token counts, byte-level BPE and packing, against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from odd_texts import ODD_TEXTS, documents
from tokenizers import Tokenizer

from tradewind.llm import packing
from tradewind.llm.byte_bpe import decode_ids, encode_texts, load_ranks, round_trip_digests
from tradewind.llm.packing import pack_documents, plan_cuts
from tradewind.llm.pretokens import SPLIT_PATTERN, load_tokenizer, split_pre_tokens, tokenizer_file
from tradewind.llm.token_counts import count_tokens_of, token_counts

PATH = tokenizer_file("byte_bpe_50k.json")
RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
ALPHABET = ["'", "s", "'re", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "​", "é", "ß", "中", "😀",
            "1", "²", "!", ".", "a", "Bc", "<|endoftext|>", "́", "\r\n", "\x00"]


def random_texts(n, longest=14):
    draw = random.Random(5)
    return ["".join(draw.choices(ALPHABET, k=draw.randint(0, longest))) for _ in range(n)]


def library_ids(text):
    return Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


def test_pre_tokens_join_to_the_text():
    for text in random_texts(2000):
        assert "".join(split_pre_tokens(text)) == text


def test_counts_and_ids_match_the_library():
    library, encoder = load_tokenizer(PATH).library, packing._encoder(PATH)
    for text in [*random_texts(5000), *(t[1] or "" for t in ODD_TEXTS)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert count_tokens_of(text, PATH) == len(ids), text[:50]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:50]


def test_token_counts_of_odd_rows(spark):
    found = token_counts(documents(spark), PATH, max_tokens=512)
    wanted = []
    for doc_id, text, *_ in ODD_TEXTS:
        n = len(library_ids(text or ""))
        wanted.append((doc_id, len((text or "").encode()), n, n > 512))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert token_counts(documents(spark, []), PATH, max_tokens=1).count() == 0


def test_merge_queue_matches_the_library():
    coder = load_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    draw = random.Random(3)
    long = ["ab" * 3000 + "a" * 5000, "".join(draw.choices("abcdeé", k=20000)), "\x00" * 999]
    for text in [*random_texts(5000, 40), *long]:
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_encoding_jobs_round_trip(spark):
    docs = documents(spark)
    back = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    texts = sorted((str(r[0]), (r[1] or "").encode()) for r in ODD_TEXTS)
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in back) == texts
    digests = round_trip_digests(docs, RANKS).collect()
    assert sorted((str(r.doc_id), r.decoded_sha256) for r in digests) == sorted(
        (i, hashlib.sha256(t).hexdigest()) for i, t in texts
    )


def padding(length, window):
    return 0 if length & (length - 1) == 0 else window - length


def cheapest(ends, penalties, window):
    """The least cost over all ways to cut, by trying every earlier end."""
    cost = {0: 0.0}
    for end, price in zip(ends[1:], penalties[1:], strict=True):
        options = []
        for start, before in cost.items():
            full, rest = divmod(end - start - 1, window)
            options.append(before + full * packing.INNER_CUT + padding(rest + 1, window))
        cost[end] = min(options) + price
    return cost[ends[-1]]


@pytest.mark.parametrize(("window", "gap"), [(16, 16), (16, 90), (100, 90), (100, 700), (128, 90), (128, 1500)])
def test_cuts_cost_the_least(window, gap):
    draw = np.random.default_rng(2)
    for _ in range(200):
        ends = np.concatenate([[0], np.cumsum(draw.integers(1, gap, draw.integers(1, 30)))])
        penalties = draw.choice([0, packing.SENTENCE_CUT], len(ends))
        cuts = plan_cuts(ends, penalties, window, last=True)
        price = dict(zip(ends.tolist(), penalties.tolist(), strict=True))
        lengths = np.diff([0, *cuts])
        assert lengths.min() > 0 and lengths.max() <= window and cuts[-1] == ends[-1]
        cost = sum(padding(int(n), window) for n in lengths) + sum(price.get(c, packing.INNER_CUT) for c in cuts)
        assert cost <= cheapest(ends.tolist(), penalties.tolist(), window) + 1e-9
        open_end = plan_cuts(ends, penalties, window, last=False)
        assert ends[-1] - max(open_end, default=0) <= window and np.diff([0, *open_end]).max(initial=1) <= window


@pytest.mark.parametrize("block", [packing.BLOCK, 3000])
def test_pieces_tile_documents_and_sequences(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK", block)
    texts = [(i, t) for i, (_, t, *_) in enumerate(ODD_TEXTS)]
    packer = packing._Packer(PATH, 1024, 0)
    pieces = [p for doc_id, text in texts for p in packer.add(doc_id, text or "")] + list(packer.close())
    by_doc, filled = defaultdict(list), defaultdict(int)
    for doc_id, start, length, crc, tokens, sequence, offset in pieces:
        assert offset == filled[sequence] and length > 0
        filled[sequence] += length
        by_doc[doc_id].append((start, length, crc, tokens))
    assert max(filled.values()) <= 1024
    for doc_id, text in texts:
        ids, at = np.array([*library_ids(text or ""), 0], "<u4"), 0
        for start, length, crc, tokens in by_doc[doc_id]:
            assert (start, tokens) == (at, len(ids)) and crc == zlib.crc32(ids[at : at + length].tobytes())
            at += length
        assert at == len(ids)
    total = sum(filled.values())
    assert sum(padding(n, 1024) for n in filled.values()) < 0.05 * total + 1024


def test_packing_job_takes_odd_rows(spark):
    found = pack_documents(documents(spark), PATH)
    assert found.selectExpr("sum(length)").first()[0] == sum(len(library_ids(r[1] or "")) + 1 for r in ODD_TEXTS)
    assert pack_documents(documents(spark, []), PATH).count() == 0
