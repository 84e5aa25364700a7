"""Token ids of a corpus in compact binary files, for feeding a training run."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted
from spendlens.session import materialized

#: A document in a file: its id, whether it has one, how many token ids follow, and how many data bytes they take.
HEADER = "<q?QQ"
#: Ids in one file, at most 4 bytes each; a reader holds a whole file.
FILE_IDS = 8 << 20
#: Rows of a table that every task may hold.
SMALL_TABLE = 1 << 20
#: Pieces of text whose ids a worker remembers before it starts afresh, and the characters in the longest of them.
KNOWN_PIECES, LONGEST = 1 << 20, 64
#: Characters below this one are split here; words with later ones are left to the tokenizer.
LATIN = 0x250


def _latin(kind: str) -> str:
    return re.escape("".join(c for c in map(chr, range(LATIN)) if unicodedata.category(c)[0] == kind))


_LETTER, _NUMBER, _SPACE = _latin("L"), _latin("N"), re.escape("\t\n\v\f\r \x85\xa0")
_SPACES = f"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: The pieces that a byte-level tokenizer encodes one by one.
PIECES = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|{_SPACES}")
WORDS = re.compile(f" ?[^{_SPACE}]+|{_SPACES}")
LATER = re.compile(f"[{chr(LATIN)}-{chr(0x10FFFF)}]")
LATER_SPACE = re.compile("[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: For each control byte, how many data bytes each of its four ids takes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_PLACES = np.arange(4)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes, with two bits for each number, and as few data bytes as every number needs."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    lengths = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = lengths - 1
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[_PLACES < lengths[:, None]].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    numbers = np.zeros((n, 4), np.uint8)
    numbers[_PLACES < LENGTHS[control].reshape(-1, 1)[:n]] = data
    return numbers.view("<u4").ravel()


class Encoder(dict):
    """Encodes texts with a tokenizer of the ``tokenizers`` library; its special tokens are plain text here.

    A byte-level tokenizer encodes runs of letters, digits, other characters and white space
    one by one. Each such piece is encoded once and remembered, which gives the same ids in less time.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_str(tokenizer)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        parts = json.loads(tokenizer)
        split = parts["pre_tokenizer"] or {}
        by_piece = split.get("type") == "ByteLevel" and split.get("use_regex") and not split["add_prefix_space"]
        self.by_piece = by_piece and not parts["normalizer"] and all(t["special"] for t in parts["added_tokens"])
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.bytes = {i: as_bytes(chr(i))[0][0] for i in range(LATIN)}

    def ids(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() or not LATER.search(piece):
            found = array("I", [t.id for t in self.model.tokenize(piece.translate(self.bytes))]).tobytes()
        else:
            found = self.ids(piece)
        if len(piece) <= LONGEST:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        if self.by_piece and (text.isascii() or not LATER.search(text)):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        if not self.by_piece or LATER_SPACE.search(text):
            return self.ids(text)
        return b"".join(self[p] for word in WORDS.findall(text) for p in ([word] if LATER.search(word) else PIECES.findall(word)))


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a worker, with what it remembers."""
    return Encoder(tokenizer)


def write_token_files(docs: DataFrame, out: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> None:
    """Write the token ids of every document, and ``end_id`` after each, to new files under ``out``.

    ``tokenizer`` is the path of a tokenizer file. Documents follow in ascending order of
    their integer id, NULL first; those that share one follow in an order of their own that stays the
    same. A NULL text is empty. An empty table gives files without documents.

    ``out/vocabulary`` lists the ids by how often the corpus has them; ``out/ids`` holds their
    places in that list, so common tokens take one byte. Each record there is ``HEADER``, the control
    bytes, the data bytes and a line break. Spark's own writer commits the files, so a lost
    executor leaves no partial ones.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = encoder_of(content), struct.pack("<I", end_id)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [np.frombuffer(encoder.encode(t or "") + end, "<u4") for t in part["text"].to_pylist()]
                small = [i.astype("<u2").tobytes() if i.max() < 1 << 16 else i.tobytes() for i in ids]
                width = [len(s) // len(i) for s, i in zip(small, ids, strict=True)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(width, pa.int32()), pa.array(small, pa.binary())], ["id", "width", "ids"])

    rows = docs.select(quoted(id_col).cast("long").alias("id"), quoted(text_col).alias("text"))
    tokens = materialized(rows.mapInArrow(tokenized, "id long, width int, ids binary"), "tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):  # many documents at once, as every count spans the vocabulary
                part = batch.slice(start, 256)
                for width in set(part["width"].to_pylist()):
                    same = part.filter(pc.equal(part["width"], width))["ids"].to_pylist()
                    found = np.bincount(np.frombuffer(b"".join(same), f"<u{width}"), minlength=len(total))
                    found[: len(total)] += total
                    total = found
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["token", "n"])

    counts = tokens.select("width", "ids").mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # No longer than the tokenizer's vocabulary, whatever the size of the corpus.
    ranked = sorted(counts.collect(), key=lambda r: (-r["n"], r["token"]))
    vocabulary = np.array([r["token"] for r in ranked], np.int64)
    ranks = np.zeros(vocabulary.max(initial=0) + 1, np.uint32)
    ranks[vocabulary] = np.arange(len(vocabulary))
    table = docs.sparkSession.createDataFrame([(i, int(t)) for i, t in enumerate(vocabulary)], "place long, token long")
    table.coalesce(1).write.parquet(f"{out}/vocabulary")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for key, width, ids in zip(batch["id"].to_pylist(), batch["width"].to_pylist(), batch["ids"], strict=True):
                numbers = ranks[np.frombuffer(ids.as_buffer(), f"<u{width}")]
                control, data = pack(numbers)
                made.append(struct.pack(HEADER, key or 0, key is not None, len(numbers), len(data)) + control + data)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(made, pa.binary())], ["id", "record"])

    files = max(1, -(-sum(r["n"] for r in ranked) // FILE_IDS))
    packed = tokens.mapInArrow(records, "id long, record binary").withColumn("tie", F.xxhash64("record"))
    ordered = packed.repartitionByRange(files, "id", "tie").sortWithinPartitions("id", "tie")
    ordered.select(F.col("record").cast("string")).write.text(f"{out}/ids", compression="none", lineSep="\n")


def _documents(content: memoryview) -> Iterator[tuple]:
    """Id, number of token ids, control bytes and data bytes of every document in a file."""
    at = 0
    while at < len(content):
        key, known, n, size = struct.unpack_from(HEADER, content, at)
        control = at + struct.calcsize(HEADER)
        data = control + -(-n // 4)
        yield key if known else None, n, content[control:data], content[data : data + size]
        at = data + size + 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, ids)`` of every document that ``write_token_files`` wrote to ``path``.

    ``start`` counts the ids in all documents before it; ``ids`` are little-endian 32-bit integers.
    """
    vocabulary = np.array([r["token"] for r in spark.read.parquet(f"{path}/vocabulary").orderBy("place").collect()], "<u4")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/ids").select("path", "content")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [sum(d[1] for d in _documents(memoryview(c.as_buffer()))) for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(n, pa.int64())], ["path", "n"])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, held, start = [], 0, 0
                for key, n, control, data in _documents(memoryview(content.as_buffer())):
                    ids = vocabulary[unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n)]
                    rows.append((key, start, ids.tobytes()))
                    start, held = start + n, held + n
                    if held > 1 << 20:
                        yield _batch(path, rows)
                        rows, held = [], 0
                yield _batch(path, rows)

    # One row for each file; its name starts with its place in the order.
    name = F.element_at(F.split("path", "/"), -1)
    before = Window.orderBy(F.length(name), name).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(counted, "path string, n long").select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    starts = materialized(starts, "token-file-starts")
    small = starts.count() < SMALL_TABLE
    found = files.mapInArrow(decoded, "path string, id long, start long, ids binary").join(F.broadcast(starts) if small else starts, "path")
    return found.select("id", (F.col("before") + F.col("start")).alias("start"), "ids")


def _batch(path: pa.Scalar, rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
    return pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(rows), pa.string()), *columns], ["path", "id", "start", "ids"])
