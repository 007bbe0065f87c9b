import base64
import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import bpe

from .rows import TEXTS, documents


@pytest.fixture(scope="module")
def known():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, known):
    ranks = bpe.read_ranks()
    out = bpe.decode(bpe.encode(documents(spark, extra="ids,decoded"), ranks), ranks).collect()
    got = sorted(str((r.doc_id, bytes(r.ids), bytes(r.decoded))) for r in out)
    pack = lambda t: np.array(known.encode_ordinary(t or ""), "<u4").tobytes()
    assert got == sorted(str((i, pack(t), (t or "").encode())) for i, t in TEXTS)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"], max_codepoint=0x1FFFF), max_size=60))
def test_any_text_is_encoded_as_the_public_library_does(known, text):
    codec = bpe.codec(bpe.read_ranks())
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == known.encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(st.text("aehinorst", min_size=1, max_size=400))
def test_long_pieces(known, text):
    assert bpe.merge_piece(text.encode(), bpe.codec(bpe.read_ranks()).ranks) == known.encode_ordinary(text)


def test_a_very_long_piece_takes_no_quadratic_time(known):
    text = hashlib.sha256(b"x").hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) * 4000
    assert bpe.merge_piece(text.encode(), bpe.codec(bpe.read_ranks()).ranks) == known.encode_ordinary(text)


def test_queue_returns_lowest_rank_then_leftmost():
    queue = bpe.RankQueue()
    entries = [(70_000, 3), (5, 9), (5, 2), (64, 1), (70_000, 1), (4096, 7)]
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert queue.pop() is None


def test_one_pass_gives_what_two_give(spark):
    docs, ranks = documents(spark, extra="ids,decoded"), bpe.read_ranks()
    both = [bpe.round_trip(docs, ranks), bpe.decode(bpe.encode(docs, ranks), ranks)]
    assert len({str(sorted(map(str, map(tuple, df.collect())))) for df in both}) == 1
    assert bpe.round_trip(documents(spark, []), ranks).count() == 0
