"""Token records and packed sequences: exact round trips against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickbars.llm import packing, records
from tickbars.llm.tokens import Encoder, tokenizer_path
from tickbars.session import fresh_folder

ODD = ["", " ", "don't's, it's.", "—.a ab— ΣΑΣ", "a\tb\x0bc d́ éÉ.", "<|endoftext|> x", "\u0000 a\u0000b", "5.5%%x..", "word " * 50]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    encoder, plain = Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    for text in [*ODD, *ODD]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_letters_that_come_apart_keep_their_ids():
    """Every kind of letter, before a full stop and between other letters."""
    encoder, plain = Encoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    letters = [c for c in map(chr, range(0x80, 0x30000)) if c.isalpha() and ord(c) % 7 == 0 or c in "İक़ख़ड़"]
    texts = [" ".join(f"{c}. A{c}b{c}, {c.upper()}?" for c in letters[i : i + 50]) for i in range(0, len(letters), 50)]
    for text, ids in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids.ids, text


def test_records_come_back_in_order(spark, odd_docs, no_docs):
    plain = Tokenizer.from_file(tokenizer_path())
    folder = fresh_folder(spark, "records")
    index = records.write_records(odd_docs, folder, tokenizer_path(), end_id=1, shard_bytes=500)
    got = sorted(map(tuple, records.read_records(index, folder).collect()), key=lambda r: r[1])
    want, start = [], 0
    for row in sorted(odd_docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        want.append((row.doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert got == want
    empty = fresh_folder(spark, "records")
    assert records.read_records(records.write_records(no_docs, empty, tokenizer_path(), 1), empty).count() == 0


def test_damaged_records_are_noticed():
    record = records.frame(b"payload")
    assert records.unframe(record) == b"payload"
    for place in range(len(record)):
        with pytest.raises(ValueError):
            records.unframe(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])


def test_packing_places_every_piece_once_without_gaps(odd_docs, no_docs):
    pieces = packing.token_pieces(odd_docs, tokenizer_path(), capacity=64, end_id=0)
    rows = packing.pack(pieces, 64, partition_pieces=20).toPandas()
    assert sorted(rows[["piece", "length", "ids_crc32"]].values.tolist()) == sorted(pieces.toPandas()[["piece", "length", "ids_crc32"]].values.tolist())
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum().tolist()[:-1]] and one.length.sum() <= 64
    assert packing.pack(packing.token_pieces(no_docs, tokenizer_path(), 64, 0), 64).count() == 0


def test_bounds_hold_for_known_optima():
    count = lambda *sizes: np.bincount(sizes, minlength=13)
    assert packing.lower_bound(count(7, 7, 7), 12) == 3  # no two fit together
    assert packing.lower_bound(count(4, 4, 4, 4, 4, 4), 12) == 2
    assert packing.lower_bound(count(5, 5, 5, 5, 5), 12) == 3
    draw = np.random.default_rng(2)
    for _ in range(50):
        sizes = draw.integers(1, 13, 30)
        assert packing.lower_bound(np.bincount(sizes, minlength=13), 12) <= len(packing.best_fit(sizes, 12)[2])
