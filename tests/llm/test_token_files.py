"""Token files read back against direct encoding. All texts are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import token_files
from spendlens.llm.token_files import pack, read_token_files, unpack, write_token_files

TEXTS = [
    "A plain text, with words words words.",
    "  two  spaces \n and\n\n breaks \t, tabs and a space at the end ",
    "été naïve 東京 🙂 it's 3.14 <|endoftext|> don't stop \x1f x\x85 y",
    " ",
    "",
    None,
    "long " * 30_000 + "x" * 5_000,
]


def tokenizer(name="byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(rows, path) -> list[tuple]:
    direct, start, found = Tokenizer.from_file(path), 0, []
    direct.encode_special_tokens = True
    for key, text in rows:
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 0]
        found.append((key, start, ids))
        start += len(ids)
    return found


def read(spark, path) -> list[tuple]:
    rows = read_token_files(spark, path).collect()
    return sorted(((r["id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows), key=lambda r: r[1])


def test_numbers_of_all_lengths_come_back():
    for n in (0, 1, 4, 5, 1000):
        numbers = (np.random.default_rng(n).integers(0, 1 << 32, n) >> np.arange(n) % 4 * 8).astype("<u4")
        control, data = pack(numbers)
        assert len(control) == -(-n // 4)
        assert unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n).tolist() == numbers.tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_give_back_every_document_in_order(spark, scratch, monkeypatch, name):
    monkeypatch.setattr(token_files, "FILE_IDS", 10_000)  # several files
    rows = [(10 * i + k, t) for k in range(3) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumns({c: F.lit(1) for c in ("id", "ids", "width", "path")})
    write_token_files(docs, f"{scratch}/out", tokenizer(name))
    assert len([f for f in os.listdir(f"{scratch}/out/ids") if f.startswith("part-")]) > 1
    assert read(spark, f"{scratch}/out") == expected(sorted(rows, key=lambda r: r[0]), tokenizer(name))


def test_pieces_of_texts_are_remembered_and_give_the_same_ids():
    with open(tokenizer(), encoding="utf-8") as file:
        encoder, direct = token_files.Encoder(file.read()), Tokenizer.from_file(tokenizer())
    direct.encode_special_tokens = True
    encoder.encode("ab, ab. (ab) ab, ab.")
    assert set(encoder) == {"ab", " ab", ",", ".", " (", ")"}
    rng = np.random.default_rng(2)
    signs = [*"aabbe  \n\t\r\x0b\x1c\x1f\x85\xa0'stmd.,-12²¼ªéßǅʰ", "'", "'", "'ll", "'re", "'ve", "<|endoftext|>", "\0"]
    for more in ([], [*"東я—🙂\u0301٣"], [*"я\u3000\u2003\u2028\u200b"]):
        for text in ("".join(rng.choice([*signs, *more], 12)) for _ in range(4000)):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == direct.encode(text, add_special_tokens=False).ids, repr(text)


def test_missing_and_repeated_ids(spark, scratch):
    rows = [(None, "none"), (7, "seven"), (7, "seven"), (-1, "below"), (None, "none")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/out", tokenizer())
    assert read(spark, f"{scratch}/out") == expected([rows[0], rows[0], rows[3], rows[1], rows[1]], tokenizer())


def test_an_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/out", tokenizer())
    assert read(spark, f"{scratch}/out") == []
