"""Credentials in whole texts, also inside nested encodings.

Every text is the first layer of a worklist. A layer is scanned for secrets, and whatever it
holds in URL, backslash, base64 or compressed form is decoded into further layers, until none
is new at its place. A layer remembers where each of its characters stands in the original text, so a
secret found deep inside is reported as the span that encodes it.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.llm import texts

KINDS = ("assign", "access", "hex")

#: Pattern, the group that is measured and its least length. Shorter matches are dropped
#: after matching, so what they cover is not searched again.
_PATTERNS = (
    (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 2, 8),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    (re.compile(r"[0-9a-f]{32,}"), 0, 32),
)

#: Unfolded bytes that are read at once, which bounds a task's memory. Longer data is read in
#: pieces; each begins with the last eighth of the one before.
UNFOLDED_BYTES = 1 << 24
#: Characters of a line from which on wrapped base64 is expected to go on in the next line.
WRAPPED = 60

#: Readable bytes in a row for which data that is no text is searched all the same.
_READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{12}")
#: Bytes that are rare in text: control characters other than white space.
_STRANGE = bytes([*range(9), *range(14, 32), 127])
_ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_UNIT = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")


@dataclass
class Layer:
    """Decoded text; character k stands for original characters starts[k] to ends[k]."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @property
    def key(self) -> tuple[bytes, int, int]:
        """The text (hashed) and the original span it was decoded from: the same text can be hidden at several places."""
        return hashlib.blake2b(self.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), int(self.starts[0]), int(self.ends[-1])


def scan(text: str) -> list[tuple[int, int, int]]:
    """Secrets that stand in ``text`` as they are: start, kind (its place in KINDS), end."""
    found = []
    for kind, (pattern, group, least) in enumerate(_PATTERNS):
        if kind == 0 and "=" not in text and ":" not in text:
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def _text(data: bytes) -> tuple[str, int] | None:
    """Decoded text and the bytes of a character, 0 where they differ (UTF-8); None if there is nothing to read.

    Data is read as UTF-8 or UTF-16. Other data that holds some readable characters in a row is
    read byte by byte, so that a secret in Latin-1 text or between binary fields is seen.
    """
    codes = np.frombuffer(data, np.uint8)
    if len(data) > 3 and len(data) % 2 == 0:
        for order, empty in (("le", codes[1::2]), ("be", codes[::2])):
            if np.count_nonzero(empty) < 0.6 * len(empty):
                text = data.decode(f"utf-16-{order}", "replace")
                if 2 * len(text) == len(data):
                    return text, 2
    if data and len(data.translate(None, _STRANGE)) >= 0.95 * len(data):
        try:
            return data.decode(), 0
        except UnicodeDecodeError:
            pass
    return (data.decode("latin-1"), 1) if _READABLE.search(data) else None


def _characters(data: bytes) -> tuple[str, np.ndarray] | None:
    """Decoded text and each character's first byte (and the end); None if there is nothing to read."""
    if not (read := _text(data)):
        return None
    text, width = read
    if width:
        return text, np.arange(0, len(data) + 1, width)
    return text, np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with all URL and backslash escapes replaced by what they stand for; None without any."""
    if "%" not in layer.text and "\\" not in layer.text:
        return None
    parts, starts, ends, at = [], [], [], 0

    def put(text, lo, hi):
        parts.append(text)
        starts.append(layer.starts[lo])
        ends.append(layer.ends[np.asarray(hi) - 1])

    for m in _ESCAPED.finditer(layer.text):
        if m[0][0] == "%":
            read = _characters(bytes.fromhex(m[0].replace("%", "")))
            if not read:
                continue
            text, edge = read
            edge = m.start() + 3 * edge
        else:
            units = list(_UNIT.finditer(m[0]))
            raw = b"".join(int(u[1] or u[2], 16).to_bytes(2, "little") for u in units)
            text = raw.decode("utf-16-le", "replace")
            if len(text) != len(units):  # surrogate pairs: the run as a whole stands for each
                edge = None
            else:
                edge = np.array([m.start() + u.start() for u in units] + [m.end()])
        rest = np.arange(at, m.start())
        put(layer.text[at : m.start()], rest, rest + 1)
        if edge is None:
            edge = np.full(len(text) + 1, m.start())
            put(text, edge[:-1], np.full(len(text), m.end()))
        else:
            put(text, edge[:-1], edge[1:])
        at = m.end()
    if not at:
        return None
    rest = np.arange(at, len(layer.text))
    put(layer.text[at:], rest, rest + 1)
    return Layer("".join(parts), np.concatenate(starts), np.concatenate(ends))


def _packed(data: bytes) -> bool:
    """Whether data begins like gzip or zlib data."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0)


def _inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompressed data, in pieces; it ends where the data is damaged."""
    unpack = zlib.decompressobj(47)
    try:
        for chunk in chunks:
            while chunk or unpack.unconsumed_tail:
                if piece := unpack.decompress(chunk, UNFOLDED_BYTES):
                    yield piece
                chunk = unpack.unconsumed_tail
                if unpack.eof:  # more compressed data can follow
                    chunk, unpack = unpack.unused_data, zlib.decompressobj(47)
        if rest := unpack.flush():
            yield rest
    except zlib.error:
        return


def _unfolded(data: bytes) -> Iterator[bytes]:
    """All that compressed data holds, however often it was compressed, in overlapping pieces."""
    chunks, first, seen = iter([data]), data, set()
    while _packed(first) and first not in seen:
        seen.add(first)
        chunks = _inflated(chain([first], chunks) if len(seen) > 1 else [data])
        first = next(chunks, b"")
    held = b""
    for chunk in chain([first], chunks):
        held += chunk
        if len(held) >= UNFOLDED_BYTES:
            yield held
            held = held[-(UNFOLDED_BYTES // 8) :]
    yield held


def _whole_characters(data: bytes) -> bytes:
    """A piece of UTF-8 data without the parts of characters at its ends."""
    start = next((k for k in range(min(4, len(data))) if data[k] & 0xC0 != 0x80), 0)
    last = next((k for k in range(1, min(4, len(data)) + 1) if data[-k] & 0xC0 != 0x80), 1)
    need = 1 if data[-last] < 0xC0 else 2 if data[-last] < 0xE0 else 3 if data[-last] < 0xF0 else 4
    return data[start : len(data) - last if need > last else len(data)]


def _decoded(layer: Layer, lines: list[tuple[int, int]]) -> tuple[Layer, Iterator[Layer]] | None:
    """The text, compressed or not, that lines of base64 hold together; None if they hold none.

    Unfolded data can be long, so only its first piece is read here; the others follow when asked for.
    """
    run = "".join(layer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        return None
    try:
        data = base64.b64decode(run + "=" * (-len(run) % 4))
    except binascii.Error:
        return None
    if _packed(data):
        start, end = layer.starts[lines[0][0]], layer.ends[lines[-1][1] - 1]
        read = (_text(_whole_characters(piece)) for piece in _unfolded(data) if piece)
        # one place stands for all characters of a piece
        pieces = (Layer(r[0], np.broadcast_to(start, len(r[0])), np.broadcast_to(end, len(r[0]))) for r in read if r)
        first = next(pieces, None)
        return first and (first, pieces)
    if not (read := _characters(data)):
        return None
    text, edge = read  # byte k begins in character 4k/3 of the run
    place = np.concatenate([np.arange(a, b) for a, b in lines])
    lo, hi = place[edge[:-1] * 4 // 3], place[np.minimum(-(-edge[1:] * 4 // 3), len(place)) - 1]
    return Layer(text, layer.starts[lo], layer.ends[hi]), iter(())


def _lines(text: str, first: tuple[int, int]) -> list[tuple[int, int]]:
    """Base64 lines that can go on from the run ``first``: of one length, the last may be shorter."""
    lines, width = [first], 0
    while text[lines[-1][1] - 1] != "=" and (m := _NEXT_LINE.match(text, lines[-1][1])):
        size = m.end(1) - m.start(1)
        if width and size > width:
            break
        short = size < (width or first[1] - first[0])
        # a short word within a line of prose is no base64
        alone = m.end() == len(text) or text[m.end()] in "\r\n"
        if short and not (alone or size >= 16 or m[1][-1] == "=" or first[1] - first[0] >= WRAPPED):
            break
        lines.append(m.span(1))
        width = size
        if short:
            break
    return lines


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """A layer for each base64 run that holds text, on one line or wrapped."""
    at = 0
    while m := _BASE64.search(layer.text, at):
        lines = _lines(layer.text, m.span())
        alone = [_decoded(layer, [line]) for line in lines if line[1] - line[0] >= 16]
        at = lines[-1][1]
        if len(lines) > 1:
            # lines that each begin with a secret are a list of them
            listed = len(alone) == len(lines) and all(a and (s := scan(a[0].text)) and s[0][0] == 0 for a in alone)
            for some in () if listed else (lines, lines[:-1]):
                if len(some) > 1 and (whole := _decoded(layer, some)):
                    alone, at = [whole], some[-1][1]
                    break
            else:
                if not listed and lines[1][1] - lines[1][0] > m.end() - m.start():
                    alone, at = alone[:1], m.end()  # the first run is no part of the lines after it
        for found in filter(None, alone):
            yield found[0]
            yield from found[1]


def find(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets that stand openly in ``text``, and these with all that its layers hide."""
    plain = scan(text)
    if not _ESCAPED.search(text) and not _BASE64.search(text):
        return plain, plain
    place = np.arange(len(text))
    first = Layer(text, place, place + 1)
    inside = lambda layer: chain(filter(None, [_unescaped(layer)]), _unpacked(layer))
    every, seen, work = set(plain), {first.key}, [inside(first)]
    while work:  # each layer's own layers come before the next one beside it, so few are held at once
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
        elif inner.text and inner.key not in seen:
            seen.add(inner.key)
            every |= {(int(inner.starts[a]), kind, int(inner.ends[b - 1])) for a, kind, b in scan(inner.text)}
            work.append(inside(inner))
    return plain, sorted(every)


def find_secrets(docs: DataFrame) -> DataFrame:
    """All secrets of every row of ``docs``.

    Adds two columns to the row: ``plain`` (secrets that stand openly in the text) and
    ``secrets`` (these and the hidden ones), arrays of structs ``kind``, ``start``, ``end`` in
    code points, end exclusive, ordered by start and kind. A null text has none. Columns of
    those names are replaced; rows are neither dropped nor merged.
    """
    keep = [c for c in docs.columns if c not in ("plain", "secrets")]
    span = "array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            found = [find(t or "") for t in batch.column("text").to_pylist()]
            columns = [
                pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f[side]] for f in found], kind) for side in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], [*keep, "plain", "secrets"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(keep).schema)
    return docs.select(keep).mapInArrow(run, f"{fields}, plain {span}, secrets {span}")


def mask(found: DataFrame, sign: str = "[secret]") -> DataFrame:
    """``found`` (from :func:`find_secrets`) with each secret in ``text`` replaced by ``sign``.

    Spans that touch or overlap are replaced as one.
    """
    first = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def step(done, s):
        fresh = s["start"] >= done["at"] - 1
        piece = F.when(fresh, F.concat(F.substring("text", done["at"], s["start"] + 1 - done["at"]), F.lit(sign)))
        return F.struct(F.greatest(done["at"], s["end"] + 1).alias("at"), F.concat(done["out"], F.coalesce(piece, F.lit(""))).alias("out"))

    masked = F.aggregate("secrets", first, step, lambda d: F.concat(d["out"], F.substring("text", d["at"], F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))
