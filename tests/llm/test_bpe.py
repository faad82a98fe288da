import hashlib
import os
import random

import pytest

from barsmith.llm import bpe
from barsmith.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def test_ids_and_text_are_the_librarys(spark, tokenizer_file, library):
    rng = random.Random(7)
    # made-up texts: contractions, marks, digits, scripts, special tokens and characters newer than Python's tables
    parts = ["it", "'s", "'LL", " ", "\n", "\x1c", "\x85", " ", "É", "é", "ΟΔΟΣ", "İ", "ß", "中文", "١", "½", "🙂", "\U0003fc3b", "Ɤ", "<|endoftext|>", "<|startoftext|", "99", "__", "...", "Straße", "unbelievable"]
    texts = [None, "", " ", "x" * 50_000, "!" * 5000, "ab" * 9000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    tokenizer = open(tokenizer_file, encoding="utf-8").read()
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].ids, rows[i].text) == (want, library.decode(want, skip_special_tokens=False)), repr(text)[:200]


def test_every_character_alone(tokenizer_file, library):
    encode = bpe.Encoder(open(tokenizer_file, encoding="utf-8").read())
    chars = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    texts = [f"a{c}1{c}. {c}" for c in chars]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encode(text).tolist() == want.ids, repr(text)


def test_landed_documents(spark, root, library):
    got = {r.doc_id: r for r in bpe.encoded_and_decoded(spark, root).collect()}
    rows = read_table(spark, root, "documents", ["doc_id", "text"]).collect()
    assert len(got) == len(rows)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
        assert (got[r.doc_id].n_tokens, got[r.doc_id].ids_sha256, got[r.doc_id].decoded_sha256) == (len(ids), *digests)


def test_empty_table_repeated_rows_and_null_id(spark, tokenizer_file):
    tokenizer = open(tokenizer_file, encoding="utf-8").read()
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
    rows = bpe.encode(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"), tokenizer).collect()
    assert sorted((str(r.doc_id), len(r.ids)) for r in rows) == [("1", 1), ("1", 1), ("None", 0)]


def test_files_with_other_rules(tokenizer_file):
    from tokenizers import Tokenizer

    name = os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.json")
    encode, text = bpe.Encoder(open(name, encoding="utf-8").read()), "It's  Großes\n\n kept as it is, 2024!"
    assert encode(text).tolist() == Tokenizer.from_file(name).encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):
        bpe.strings(open(name, encoding="utf-8").read())
