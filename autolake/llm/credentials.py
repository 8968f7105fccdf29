"""Credentials in texts, also where they are wrapped in URL, Unicode, base64 or compressed layers.

A worklist starts with the text itself. Each layer is scanned with the same patterns, and whatever
in it can be unwrapped becomes a further layer, until nothing new appears. Layers seen before are
skipped, so texts that decode to themselves end the search. Findings are mapped back through the
layers to the characters of the original text that hold them.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import gzip
import hashlib
import io
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.sources.tables import read_table

#: Kinds of secrets in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_ESCAPES = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|((?:\\u[0-9A-Fa-f]{4})+)|((?:\\x[0-9A-Fa-f]{2})+)")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
_SIGN = re.compile(r"[/+_-]")
#: A run after a sign has at least this many characters, like any other.
_LEAST_RUN = 16
#: Compressed layers are expanded and scanned in pieces of this many bytes, each with the end of the one before.
PIECE = 4_000_000
OVERLAP = 1_000_000

Span = tuple[str, int, int]


def _scan(text: str) -> Iterator[Span]:
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= 6:
                yield "assign", match.start(), match.end()
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            if len(match[0]) >= 20:
                yield "access", match.start(), match.end()
    for match in _HEX.finditer(text):
        yield "hex", match.start(), match.end()


@dataclass(frozen=True)
class _Layer:
    """A decoded text and the way from its positions to those of the original text."""

    text: str
    locate: Callable[[int, int], tuple[int, int]]


def _unescape(match: re.Match) -> str:
    if match[1]:
        return bytes.fromhex(match[1].replace("%", "")).decode("utf-8", "replace")
    if match[2]:
        return bytes.fromhex(match[2].replace("\\u", "")).decode("utf-16-be", "replace")
    return bytes.fromhex(match[3].replace("\\x", "")).decode("utf-8", "replace")


def _unescaped(layer: _Layer) -> Iterator[_Layer]:
    """The whole layer with its URL and Unicode escapes decoded."""
    text = layer.text
    if "%" not in text and "\\" not in text:
        return
    parts: list[str] = []
    starts: list[int] = []  # where each part starts in the new text
    sources: list[tuple[int, int, bool]] = []  # what it stands for, and whether character by character
    size = end = 0

    def add(part: str, low: int, high: int, plain: bool) -> None:
        nonlocal size
        if part:
            parts.append(part)
            starts.append(size)
            sources.append((low, high, plain))
            size += len(part)

    for match in _ESCAPES.finditer(text):
        add(text[end : match.start()], end, match.start(), True)
        decoded, width = _unescape(match), len(match[0])
        step = width // len(decoded) if decoded and width % len(decoded) == 0 and decoded.isascii() else 0
        for i, letter in enumerate(decoded) if step else ():
            add(letter, match.start() + i * step, match.start() + (i + 1) * step, False)
        if not step:
            add(decoded, match.start(), match.end(), False)
        end = match.end()
    if not end:
        return
    add(text[end:], end, len(text), True)

    def locate(low: int, high: int) -> tuple[int, int]:
        first, last = bisect_right(starts, low) - 1, bisect_right(starts, high - 1) - 1
        a, _, plain = sources[first]
        start = a + (low - starts[first] if plain else 0)
        a, b, plain = sources[last]
        return layer.locate(start, a + (high - starts[last]) if plain else b)

    yield _Layer("".join(parts), locate)


class _ZlibFile:
    """Expands zlib data as they are read, as the readers of the other formats do."""

    def __init__(self, source) -> None:
        self.source, self.inner = source, zlib.decompressobj()

    def read(self, size: int) -> bytes:
        out = b""
        while len(out) < size and not self.inner.eof:
            data = self.inner.unconsumed_tail or self.source.read(PIECE)
            more = self.inner.decompress(data, size - len(out))
            if not data and not more:
                raise EOFError("the data end too early")
            out += more
        return out


class _Joined:
    """Bytes read already, then the rest of their source."""

    def __init__(self, head: bytes, source) -> None:
        self.head, self.source = io.BytesIO(head), source

    def read(self, size: int) -> bytes:
        return self.head.read(size) or self.source.read(size)


_COMPRESSED = (
    (b"\x1f\x8b", lambda source: gzip.GzipFile(fileobj=source)), (b"BZh", bz2.BZ2File), (b"\xfd7zXZ", lzma.LZMAFile),
    (b"\x78\x01", _ZlibFile), (b"\x78\x5e", _ZlibFile), (b"\x78\x9c", _ZlibFile), (b"\x78\xda", _ZlibFile),
)
_MAGIC = tuple(magic for magic, _ in _COMPRESSED)


def _printable(text: str) -> bool:
    return "".join(text.split()).isprintable()


def _expanded(data: bytes) -> Iterator[str]:
    """The text in data that are compressed once or several times, in overlapping pieces; ends where it isn't text."""
    source, seen = io.BytesIO(data), set()
    try:
        while (head := source.read(PIECE)).startswith(_MAGIC) and not _printable(head[:64].decode("utf-8", "replace")):
            mark = hashlib.sha256(head).digest()
            if mark in seen:  # some data expand to themselves
                return
            seen.add(mark)
            source = next(reader for magic, reader in _COMPRESSED if head.startswith(magic))(_Joined(head, source))
        letters, before = codecs.getincrementaldecoder("utf-8")(), ""
        while head:
            following = source.read(PIECE)
            piece = letters.decode(head, final=not following)
            if not _printable(piece):
                return
            yield before + piece
            before, head = piece[-OVERLAP:], following
    except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
        return


def _bytes_of(run: str) -> bytes:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        return b""
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _decoded(run: str) -> tuple[Iterator[str], bool] | None:
    """The text in a base64 run, in pieces, and whether it was compressed, once or several times."""
    data = _bytes_of(run)
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = ""
    if text and _printable(text):
        return iter([text]), False
    if data.startswith(_MAGIC):
        pieces = _expanded(data)
        if (first := next(pieces, None)) is not None:
            return chain([first], pieces), True
    return None


def _after_signs(run: str, end: int) -> Iterator[int]:
    """Places before ``end`` in a base64 run, each after a sign, from which it may hold text or compressed data.

    Places a multiple of four characters apart read the same bytes, so the run is decoded four times, not at every place.
    """
    starts = [m.end() for m in _SIGN.finditer(run, 0, end) if len(run) - m.end() >= _LEAST_RUN]
    likely = []
    for first in {s % 4: s for s in reversed(starts)}.values():
        data = _bytes_of(run[first : first + (len(run) - first) // 4 * 4])
        text = data.decode("utf-8", "surrogateescape")
        bad = next((i for i in range(len(text) - 1, -1, -1) if not (text[i].isprintable() or text[i].isspace())), -1)
        readable = len(data) - len(text[bad + 1 :].encode())
        for start in starts:
            at = (start - first) // 4 * 3
            if start % 4 == first % 4 and start >= first and (readable <= at < len(data) or data.startswith(_MAGIC, at)):
                likely.append(start)
    yield from sorted(likely)


def _lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The base64 run at a place and the lines that continue it: all as long as the first, only the last may be shorter."""
    lines, width = [(start, end)], end - start
    while text[end - 1] != "=" and lines[-1][1] - lines[-1][0] == width and (more := _NEXT_LINE.match(text, end)):
        if len(more[1]) > width:
            break
        lines.append(more.span(1))
        end = more.end()
    return lines


Found = tuple[list[tuple[int, int]], tuple[Iterator[str], bool]]


def _over_lines(text: str, whole: list[tuple[int, int]]) -> Found | None:
    """What several lines hold together; the last may be a word that follows them."""
    for count in sorted({len(whole), len(whole) - 1} - {0, 1}, reverse=True):
        if joined := _decoded("".join(text[a:b] for a, b in whole[:count])):
            return whole[:count], joined
    return None


def _behind_sign(text: str, start: int, end: int) -> Found | None:
    """What a base64 run holds from one of its signs on, as in a path or after a prefix, also over several lines."""
    run = text[start:end]
    if not _SIGN.search(run):
        return None
    if run[-1] != "=" and (more := _NEXT_LINE.match(text, end)):
        for place in _after_signs(run + more[1], len(run)):
            if found := _over_lines(text, _lines(text, start + place, end)):
                return found
    for place in _after_signs(run, len(run)):
        if found := _decoded(run[place:]):
            return [(start + place, end)], found
    return None


def _unpacked(layer: _Layer) -> Iterator[_Layer]:
    """Layers for each base64 run, also over several lines, that holds text or compressed text."""
    text, done, single = layer.text, 0, 0
    for match in _BASE64.finditer(text):
        if match.start() < done:
            continue
        found = _decoded(match[0])
        result = found and ([match.span()], found)
        # A line with compressed text is complete. Other lines may be parts of a longer run.
        if not (found and found[1]) and match.start() >= single:
            whole = _lines(text, *match.span())
            single = whole[-1][1]
            result = _over_lines(text, whole) or result
        result = result or _behind_sign(text, *match.span())
        if not result:
            continue
        lines, (pieces, packed) = result
        done = lines[-1][1]
        for piece in pieces:

            def locate(a: int, b: int, inner=piece, packed=packed, lines=lines) -> tuple[int, int]:
                if packed:
                    return layer.locate(lines[0][0], lines[-1][1])
                width = lines[0][1] - lines[0][0]
                first, last = len(inner[:a].encode()) * 4 // 3, -(-len(inner[:b].encode()) * 4 // 3) - 1
                low, high = (lines[at // width][0] + at % width for at in (first, last))
                return layer.locate(low, high + 1)

            yield _Layer(piece, locate)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Secrets of a text: those in plain sight, and all, each as (kind, start, end) in code points.

    Both lists are in order of start, then kind. A null text has none. Compressed layers are expanded piece by piece, so
    memory stays bounded however large they are. A compressed run inside one of them is found if it is shorter than ``OVERLAP``
    or lies in one piece.
    """
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    plain = sorted(_scan(text or ""), key=order)
    found = set(plain)
    unwrapped = lambda layer: chain(_unescaped(layer), _unpacked(layer))
    whole = _Layer(text or "", lambda a, b: (a, b))
    worklist = [(whole, unwrapped(whole))]  # layers whose inner layers are not all done
    seen: set[tuple[bytes, tuple[int, int]]] = set()
    while worklist:
        layer, inside = worklist[-1]
        inner = next(inside, None)
        if inner is None:
            worklist.pop()
            continue
        # The same text at another place is another finding; the same text inside itself is a cycle.
        mark = (hashlib.sha256(inner.text.encode("utf-8", "surrogatepass")).digest(), inner.locate(0, len(inner.text)))
        if inner.text != layer.text and mark not in seen:
            seen.add(mark)
            found.update((kind, *inner.locate(a, b)) for kind, a, b in _scan(inner.text))
            worklist.append((inner, unwrapped(inner)))
    return plain, sorted(found, key=order)


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def secret_spans(text: Column | str) -> Column:
    """Struct of the ``plain`` and the ``found`` spans of a text column, see ``find_secrets``."""

    @F.pandas_udf(f"plain {_SPANS}, found {_SPANS}")
    def spans(texts: pd.Series) -> pd.DataFrame:
        rows = [find_secrets(text) for text in texts]
        return pd.DataFrame({
            name: [[{"kind": k, "start": a, "end": b} for k, a, b in row[i]] for row in rows]
            for i, name in enumerate(("plain", "found"))
        })

    return spans(text)


def listed(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: str) -> Column:
    """The text with every span replaced by ``[secret]``; overlapping spans become one."""

    def add(done: Column, span: Column) -> Column:
        before = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        fresh = F.when(span["start"] >= done["at"], F.concat(before, F.lit("[secret]"))).otherwise("")
        return F.struct(F.concat(done["out"], fresh).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(spans, start, add, rest))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of those in plain sight, and the spans of all.

    Each row is reported on its own, repeated ones too; null and empty texts have none.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("secrets"))
    count = lambda kind: F.size(F.filter("secrets.plain", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed("secrets.plain"), 256).alias("base_sha256"),
        listed("secrets.found").alias("spans"),
    )
