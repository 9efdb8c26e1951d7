"""Piece encoding and token alignment against the libraries and a plain scan, on texts made up here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.piece_codec import PieceCodec, piece_ids, piece_text
from shoplens.llm.token_alignment import align_vocabularies

PARTS = [" ", "  ", "\n", "\t", "\r\n", "a", "the", "ing", "é", "日本", "ａ", "\x00", "<0x0A>", "</s>", "<|endoftext|>", "12", "　", "🙂", "."]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    made = ["".join(rnd.choice(PARTS) for _ in range(rnd.randint(1, 40))) for _ in range(300)]
    return made + [None, "", " ", "a▁ b", made[0], made[0], "no blank " + "x" * 5000, "word " * 3000]


def test_codec_equals_the_library(library):
    rnd = random.Random(1)
    with open(file("piece_bpe_32k.model"), "rb") as model:
        codec = PieceCodec(model.read())
    made = ["".join(rnd.choice([*PARTS, "▁"]) for _ in range(rnd.randint(0, 30))) for _ in range(5000)]
    ids = codec.encode(made)
    assert [np.frombuffer(x, np.int32).tolist() for x in ids] == library.encode(made)
    assert codec.decode(ids) == library.decode(library.encode(made))
    # Ids that no text encodes to: bytes that form no character, blanks in odd places, unknown ids.
    other = [[rnd.choice([0, 35, 198, 240, 259, 262, rnd.randrange(3, 32000)]) for _ in range(rnd.randint(1, 8))] for _ in range(5000)]
    assert codec.decode([np.array(x, np.int32).tobytes() for x in other]) == library.decode(other)


def test_piece_columns_keep_every_row(spark, library, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = file("piece_bpe_32k.model")
    encoded = docs.select("doc_id", piece_ids(spark, F.col("text"), model).alias("ids"))
    found = dict(encoded.select("doc_id", F.struct("ids", piece_text(spark, F.col("ids"), model).alias("t"))).collect())
    for i, t in enumerate(texts):
        want = None if t is None else library.encode(t)
        assert found[i]["ids"] == want and found[i]["t"] == (None if t is None else library.decode(want))
    assert encoded.where("false").count() == 0


def plain_alignment(text, a, b):
    """Links and groups of (id, bytes) tokens, from the byte ranges alone."""
    def ranges(tokens):
        ends = np.cumsum([len(x) for _, x in tokens]).tolist()
        return [(e - len(x), e, i) for e, (i, x) in zip(ends, tokens)]
    a, b = ranges(a), ranges(b)
    links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
    cuts = sorted({e for _, e, _ in a} & {f for _, f, _ in b})
    groups = ["|".join(",".join(str(i) for s, e, i in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
    return links, ";".join(groups)


def test_alignment_equals_a_plain_scan(spark, library, texts):
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [t for t in texts if t is None or len(t) < 2000 and not set(t) & set("éａ日🙂　")]  # one token, whole characters
    # Columns with the names of results must not disturb them; the last row repeats a key.
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(0, texts[0], 7, "x"), (None, "the end", 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, block string")
    documents, pairs = align_vocabularies(docs, file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    surface = lambda i: bytes([int(library.id_to_piece(i)[1:-1], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
    want, held = [], Counter()
    for key, text, *_ in rows:
        links, groups = [], ""
        if text and "▁" not in text:
            a = [(i, ByteLevel().decode([tokenizer.id_to_token(i)]).encode()) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
            links, groups = plain_alignment(text, a, [(i, surface(i)) for i in library.encode(text)])
        want.append((key, links, groups))
        held.update(set(links))
    best = {a: max(n for (x, _), n in held.items() if x == a) for a in {a for a, _ in held}}
    expected = sorted(((k, len(l), sum(held[p] == best[p[0]] for p in l), sum(held[p] for p in l), g) for k, l, g in want), key=str)
    assert sorted(map(tuple, documents.select("doc_id", "n_links", "n_best", "count_sum", "groups").collect()), key=str) == expected
    assert {(r.a_id, r.b_id): r.n_docs for r in pairs.collect()} == dict(held)
    nothing, no_pairs = align_vocabularies(docs.where("false"), file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    assert nothing.count() == 0 and no_pairs.count() == 0
