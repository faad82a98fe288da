import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from barsmith.llm import tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_tokenizers_own_ids(spark, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    plain.encode_special_tokens = True
    rng = random.Random(5)
    marks = ["a", "'s", " ", "  ", "\n", " \n", "\t", "é", "Ünd", "1", "2 3", "_", "-", ".", "\x1c", "\x85", " ", "　", "中", "🙂", "<|endoftext|>", " b", "the"]
    texts = [None, "", " ", "x" * 3000, "the same words " * 9000] + ["".join(rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(500)]
    ids = rng.sample(range(-900, 9000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, start int").repartition(3)
    folder = str(tmp_path / "ids")
    manifest = tokens.write_tokens(docs, open(tokenizer_file, encoding="utf-8").read(), folder)
    got = {r.doc_id: r for r in tokens.read_tokens(manifest, folder).collect()}
    start = 0
    for i, text in sorted(zip(ids, texts)):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes())), repr(text)
        start += len(want)
    name = manifest.orderBy("place").first().file
    with open(os.path.join(folder, name), "rb") as f:  # a plain reader decompresses the whole file
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    reader = tokens.FrameReader(folder, name)
    assert whole == b"".join(reader[i].tobytes() for i in range(len(reader.doc_ids)))


def test_damage_is_noticed(tmp_path):
    writer = tokens.FrameWriter(str(tmp_path), 2)
    for i in range(3):
        writer.add(i, np.full(50, i, "<u2").tobytes())
    name = writer.close()[0]
    with open(tmp_path / name, "r+b") as f:
        f.seek(int(tokens.FrameReader(str(tmp_path), name).starts[1]) + 8)
        f.write(b"\xff\xff")
    reader = tokens.FrameReader(str(tmp_path), name)
    assert reader[2].tolist() == [2] * 50
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader[1]


def test_empty_table_repeated_rows_and_null_id(spark):
    schema = "doc_id long, text string"
    assert tokens.round_trip(spark.createDataFrame([], schema)).count() == 0
    rows = tokens.round_trip(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], schema)).collect()
    assert sorted((str(r.doc_id), r.start, r.n_tokens) for r in rows) == [("1", 1, 2), ("1", 3, 2), ("None", 0, 1)]


def test_few_texts_are_encoded_at_a_time():
    sizes = [0, 1 << 20, 3 << 20, 100, None, 9 << 20, 5] + [1 << 18] * 60
    parts = list(tokens.blocks(pa.array([None if n is None else "x" * n for n in sizes])))
    assert np.concatenate(parts).tolist() == list(range(len(sizes)))
    assert max(sum(sizes[i] or 0 for i in part[1:]) for part in parts) <= 4 << 20
