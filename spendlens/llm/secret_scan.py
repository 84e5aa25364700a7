"""Find secrets in texts, also inside nested encodings."""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

from spendlens.llm.columns import quoted

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Kind, pattern, the group that must be long, and how long. Kinds are listed in this order where spans start together.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
ORDER = {kind: i for i, kind in enumerate(PATTERNS)}
ESCAPES = {
    "url": re.compile(r"(?:%[0-9A-Fa-f]{2})+"),
    "unicode": re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"),
}
#: A line break as it is or escaped, with the indentation around it.
BREAK = re.compile(r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+")
#: Lines of base64 right below each other; only the last can be short.
BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:%s[A-Za-z0-9+/_-]{16,}+)*+(?:%s[A-Za-z0-9+/_-]++)?={0,2}" % (BREAK.pattern, BREAK.pattern)
)
#: Compressed data is read in steps of this many bytes, so that damage costs only what follows it.
STEP = 48
#: A decompressed layer is scanned in pieces of about this many bytes, each with the end of the one before.
PIECE, OVERLAP = 1 << 22, 1 << 14
#: What can go on in the next piece, read backwards: a token, and lines of base64 above it.
UNFINISHED = re.compile(rb"[ \t\r]*+[A-Za-z0-9+/_.=%\\&#;{}-]*+(?:[ \t]*+\n[ \t\r]*+[A-Za-z0-9+/_.=%\\&#;{}-]{16,}+)*+")
#: Gives the start and end in the outer text of what stands from ``a`` to ``b`` in a layer.
Place = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find in ``text`` itself."""
    low, found = text.lower(), []
    long_run = any(len(w) >= 16 for w in text.split())
    for kind, (pattern, group, least) in PATTERNS.items():
        if any(k in low for k in KEYWORDS) if kind == "assign" else long_run:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def _unescaped(text: str, pattern: re.Pattern, decode) -> tuple[str, Place] | None:
    """``text`` with its escapes decoded, and the place of its characters."""
    parts, at, length = [], 0, 0
    firsts, nexts, starts, ends = [0], [0], [0], [0]  # each escape's characters in the layer, and its own place
    for m in pattern.finditer(text):
        if (plain := decode(m)) is None:
            continue
        parts += [text[at : m.start()], plain]
        firsts.append(length + m.start() - at)
        length = firsts[-1] + len(plain)
        nexts.append(length)
        starts.append(m.start())
        ends.append(at := m.end())
    if not parts:
        return None

    def place(a: int, b: int) -> tuple[int, int]:
        i, k = bisect_right(firsts, a) - 1, bisect_right(firsts, b - 1) - 1
        return starts[i] if a < nexts[i] else ends[i] + a - nexts[i], ends[k] if b <= nexts[k] else ends[k] + b - nexts[k]

    return "".join([*parts, text[at:]]), place


def _percent(m: re.Match) -> str:
    return bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")


def _code_point(m: re.Match) -> str | None:
    digits = m[1] or m[2] or m[3] or m[4]
    code = int(digits, 16) if digits else int(m[5])
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _bytes(lines: list[str]) -> bytes:
    body = "".join(lines).rstrip("=").translate({45: 43, 95: 47})
    body = body[: len(body) - (len(body) % 4 == 1)]  # one character more holds no whole byte
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (len(data) > 2 and data[0] == 0x78 and int.from_bytes(data[:2]) % 31 == 0)


def _inflated(data: bytes) -> Iterator[tuple[bytes, int]]:
    """What ``data`` decompresses to, bit by bit, each with the number of bytes read; ends at the first damage."""
    unzip = zlib.decompressobj(47)
    try:
        for at in range(0, len(data), STEP):
            piece = unzip.decompress(data[at : at + STEP], PIECE)
            while True:
                yield piece, min(at + STEP, len(data)) - len(unzip.unused_data)
                if unzip.eof or not piece:
                    break
                piece = unzip.decompress(unzip.unconsumed_tail, PIECE)
            if unzip.eof:
                return
    except zlib.error:
        return


def _unpacked(data: bytes) -> Iterator[str]:
    """The text that ``data`` decompresses to, in pieces that no token or block of base64 lines is cut by."""
    held, enough = bytearray(), PIECE
    for piece, _ in _inflated(data):
        held += piece
        if len(held) >= enough:
            cut = len(held) - UNFINISHED.match(held[::-1]).end()
            if cut > OVERLAP:
                yield held[:cut].decode("utf-8", "replace")
                del held[: cut - OVERLAP]
            enough = len(held) + PIECE
    if held:
        yield held.decode("utf-8", "replace")


def _as_text(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c in "\r\n\t" for c in text) else None


def _wrapped(widths: list[int]) -> Iterator[list[tuple[int, int]]]:
    """Which lines can be one wrapped text: equally long ones and a shorter last one, maybe after a shorter first one.

    Each item lists the choices for one such group, the longest first: its outer lines may not belong to it.
    """
    at, alone = 0, False
    while at < len(widths):
        end = at + 1
        while end < len(widths) and widths[end] == widths[at]:
            end += 1
        end += end < len(widths) and widths[end] < widths[at]
        firsts = [at - 1, at] if alone else [at]
        yield [(a, b) for a in firsts for b in (end, end - 1) if b - a > 1]
        at, alone = end, end - at == 1


def _from_base64(text: str) -> Iterator[tuple[str, Place]]:
    """What the base64 in ``text`` holds, each line by itself and wrapped lines joined."""
    for m in BASE64.finditer(text):
        gaps = [g.span() for g in BREAK.finditer(text, *m.span())]
        starts, ends = [m.start(), *[b for _, b in gaps]], [*[a for a, _ in gaps], m.end()]
        lines = [text[a:b] for a, b in zip(starts, ends, strict=True)]
        upto = [0, *accumulate(map(len, lines))]
        done = 0
        for i, line in enumerate(lines):
            if i < done or len(line.rstrip("=")) < 16:
                continue
            data, last = _bytes([line]), i
            if _packed(data):
                if i + 1 < len(lines):
                    data, used = _bytes(lines[i:]), 0
                    for _, used in _inflated(data):
                        pass
                    last = min(bisect_left(upto, upto[i] + -(-used * 4 // 3)) - 1, len(lines) - 1) if used else i
                    data = _bytes(lines[i : last + 1])
                place = lambda a, b, span=(starts[i], ends[last]): span
                for plain in _unpacked(data):
                    done = last + 1
                    yield plain, place
            if done <= i and (plain := _as_text(_bytes([line]))):
                yield plain, lambda a, b, span=(starts[i], ends[i]): span
        for choices in _wrapped([len(line.rstrip("=")) for line in lines]) if gaps else ():
            for first, end in choices:
                if plain := _as_text(_bytes(lines[first:end])):

                    def place(a: int, b: int, plain: str = plain, first: int = first, upto=upto, starts=starts, ends=ends) -> tuple[int, int]:
                        """The lines that hold these characters."""
                        low, high = len(plain[:a].encode()) * 4 // 3, -(-len(plain[:b].encode()) * 4 // 3)
                        return starts[bisect_right(upto, upto[first] + low) - 1], ends[bisect_left(upto, upto[first] + high) - 1]

                    yield plain, place
                    break


def _inner(text: str) -> Iterator[tuple[str, Place]]:
    """The layers one decoding below ``text``, with the place of their characters in it."""
    for name, decode in (("url", _percent), ("unicode", _code_point)):
        if layer := _unescaped(text, ESCAPES[name], decode):
            yield layer
    if any(len(w) >= 16 for w in text.split()):
        yield from _from_base64(text)


def find_all(text: str) -> list[tuple[int, int, str]]:
    """Spans in ``text`` of all secrets in it and in every layer that decoding it uncovers.

    Each different layer is decoded and scanned once, so texts that decode to themselves
    end. What it holds is then reported at every place where the layer stands.
    """
    outer: dict[str, list[tuple[str, Place]]] = {text: []}
    todo = [text]
    while todo:
        layer = todo.pop()
        for plain, place in _inner(layer):
            if plain not in outer:
                outer[plain] = []
                todo.append(plain)
            outer[plain].append((layer, place))
    found: dict[str, set[tuple[int, int, str]]] = {layer: set() for layer in outer}
    spans = [(layer, span) for layer in outer for span in scan(layer)]
    while spans:
        layer, span = spans.pop()
        if span not in found[layer]:
            found[layer].add(span)
            spans += [(above, (*place(*span[:2]), span[2])) for above, place in outer[layer]]
    return sorted(found[text], key=lambda s: (s[0], ORDER[s[2]], s[1]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, plain, spans)`` for every row of ``docs``.

    Both list ``(start, end, kind)`` in characters: ``plain`` what stands in the text as
    it is, ``spans`` also what encodings hide, placed where the outermost encoding stands.
    NULL texts count as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = "array<struct<start:int,end:int,kind:string>>"

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            plain = [named(sorted(scan(t), key=lambda s: (s[0], ORDER[s[2]]))) for t in texts]
            yield pd.DataFrame({"id": batch["id"], "plain": plain, "spans": [named(find_all(t)) for t in texts]})

    return docs.select(quoted(id_col).alias("id"), quoted(text_col).cast("string").alias("text")).mapInPandas(scanned, f"id {id_type}, plain {span}, spans {span}")
