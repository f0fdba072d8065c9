import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from orderhouse.llm.packing import Capacity, best_fit, pack_documents, token_ids


def expected_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_any_stretch_of_white_space_is_taken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for blank in " \n":
        text = "a" + blank * 2_000_000 + "b"
        assert [*token_ids(text, path), 0] == expected_ids(text)


def test_every_token_is_packed_once(odd_docs):
    rows = pack_documents(odd_docs).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc in odd_docs.dropDuplicates(["doc_id"]).collect():
        ids = expected_ids(doc.text)
        copies = 2 if doc.doc_id == 8 else 1
        got = sorted(pieces.pop(doc.doc_id), key=lambda r: r.start)[::copies]
        assert [r.piece for r in got] == list(range(len(got)))
        assert sum(r.length for r in got) == len(ids)
        assert all(r.length == 2048 for r in got[1:])
        for r in got:
            assert crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    assert not pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_no_documents(no_docs):
    assert pack_documents(no_docs).count() == 0


def test_every_capacity_holds_and_little_is_wasted():
    lengths = np.random.default_rng(1).integers(1, 1200, 3000)
    roomy, _ = best_fit(lengths, Capacity())
    assert roomy.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1
    tight = Capacity(documents=3, attention=1_500_000)
    sequence, _ = best_fit(np.minimum(lengths, 1000), tight)
    for s in np.unique(sequence):
        own = np.minimum(lengths, 1000)[sequence == s]
        assert len(own) <= 3 and (own**2).sum() <= 1_500_000 and own.sum() <= 2048
