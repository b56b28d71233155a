"""Packing and token files against the tokenizer run on whole texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedline.llm import simple8b, tokens
from feedline.llm.packing import pack_documents, pack_sizes
from feedline.llm.token_files import read_token_files, write_token_files
from feedline.llm.tokens import Encoder, default_vocabulary
from feedline.sinks.workspace import scratch
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def whole_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in odd_texts()]


def test_token_files_return_every_document_in_order(spark, whole_ids):
    path = scratch(spark, "test-token-files")
    write_token_files(documents(spark, odd_texts()), path)
    rows = sorted(read_token_files(spark, path).collect())
    starts = np.cumsum([0, *map(len, whole_ids)])
    assert [tuple(r) for r in rows] == [(i, starts[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(whole_ids)]


def test_an_empty_table_has_no_tokens(spark):
    path = scratch(spark, "test-token-files")
    write_token_files(documents(spark, []), path)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(documents(spark, [])).count() == 0


def test_packed_pieces_cover_documents_and_fill_sequences_without_gaps(spark, whole_ids):
    rows = pack_documents(documents(spark, odd_texts()), capacity=256).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(whole_ids[r.doc_id][r.start : r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(places[-1]) <= 256
    pieces = sorted((r.doc_id, r.piece, r.start, r.length) for r in rows)
    assert sum(n for *_, n in pieces) == sum(map(len, whole_ids))
    assert all(n == 256 for _, piece, _, n in pieces if piece)
    assert len(sequences) <= -(-sum(map(len, whole_ids)) // 256) + 1


def test_local_search_empties_bins_that_best_fit_leaves():
    rng = np.random.default_rng(3)
    sizes = rng.integers(20, 60, 500)
    bins = pack_sizes(sizes, 100)
    assert np.bincount(bins, sizes).max() <= 100
    assert len(np.unique(bins)) <= -(-sizes.sum() // 100) + 12


def test_the_search_goes_on_while_any_exchange_helps():
    sizes = np.where(np.arange(6000) % 3 == 0, 740, 650)  # best fit never puts the two together
    bins = pack_sizes(sizes, 2048)
    assert np.bincount(bins, sizes).max() <= 2048
    assert len(np.unique(bins)) <= 2001


def test_words_hold_ids_of_any_size():
    rng = np.random.default_rng(4)
    for n in (0, 1, 59, 60, 61, 1000):
        ids = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) >> rng.integers(0, 64, n).astype(np.uint64)
        assert (simple8b.unpack(*simple8b.pack(ids)) == ids).all()


def test_words_are_remembered_from_one_call_to_the_next():
    with open(default_vocabulary(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    first, again = (np.concatenate(list(encoder.encode(["a river, a stone", "a river"]))) for _ in range(2))
    assert (first == again).all()
    assert encoder._learn([["river,", "stone"], ["river"]]) == []


def test_words_with_signs_and_line_ends_are_encoded_in_parts():
    with open(default_vocabulary(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    text = "a river.\nStone, (by it)\n\nis café$$$ so\nfar&&\nEnd*\n it's"
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.concatenate(list(encoder.encode([text]))).tolist() == whole
    seen: list[str] = []
    encoder._encode = lambda texts: seen.extend(texts) or []
    encoder._learn([["end.\nRiver,", "wood$$$", "Two\nthree"]])
    assert seen == []  # the whole tokenizer is slow on them


def test_known_words_with_other_signs_are_not_new():
    with open(default_vocabulary(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    list(encoder.encode(["A river, a stone. (By 12\nlakes)"]))
    assert encoder._learn([["river.", "stone,"], ["river,river", "a.river"]]) == ["river"]
    assert encoder._learn([["stone.river", "river,"]]) == []


def test_cut_texts_have_the_ids_of_whole_ones(monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN", 300)  # so that pieces are forgotten on the way
    with open(default_vocabulary(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    rng = random.Random(6)
    parts = [*"aéßȿɏ×÷²½1.,($\"-/'<|>«日、яก\u0301\t\r\x00\x1c\x85\xa0\u2003\u3000", "River", "'s", "42", "<|endoftext|>", "\n", "\n\n", *"     "]
    for _ in range(20):  # texts made up of odd neighbours
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(100)]
        whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids.tolist() for ids in encoder.encode(texts)] == whole


def test_the_vocabulary_is_a_parameter():
    assert default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
