"""Secrets in text, also those hidden under layers of encoding.

A document starts a worklist of layers.  Each layer is searched for secrets and
unwrapped: lines with URL or Unicode escapes are decoded, and so are runs of
base64, which may go on over several lines and hold text compressed any number
of times.  What comes out is a new layer, until
nothing new appears.  Each distinct text is searched once, and its secrets are
reported at every place where it occurs: a layer knows where its characters came
from in the text above, up to the document.

Layers too large to be held together are searched at once, in overlapping pieces
that are read from the compressed data as they are needed.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lodestar.llm.arrow import with_fields

#: Kinds of secrets in the order in which they are reported.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|(?P<wide>(?:\\u[0-9A-Fa-f]{4})+)|(?P<byte>(?:\\x[0-9A-Fa-f]{2})+)")
#: Runs of base64 with the runs that follow over line ends; the first line can be a short one.
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++[ \t]*+\r?\n[ \t]*+)?[A-Za-z0-9+/_-]{16,}+"
                    r"(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+(?:(?:[ \t]*+\r?\n[ \t]*+)?=){0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}|=+")
#: What ends a part of a path or name, though base64 has these characters too.
SEPARATOR = re.compile(r"[/_+-]")
#: Characters of a run at least.
RUN = 16
#: Characters that decoded text doesn't hold.
CONTROLS = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")
#: Characters of a document's layers that are held together; further layers are searched in pieces.
HELD = 1 << 24
#: Characters of a piece, and of the part that it shares with the next one.
PIECE, SHARED = 1 << 22, 1 << 16
#: A run of base64 up to this many characters is never cut between pieces.
LONGEST_RUN = 1 << 26
RUN_CHARACTERS = string.ascii_letters + string.digits + "+/_-=\r\n"
#: Layers of more than ``HELD`` characters inside each other at most, which stops archives that unpack without end.
LARGE_LAYERS = 20

#: Start, index of the kind and end of a secret, and the secret itself.
Found = tuple[int, int, int, str]

SPANS = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long"))


class Layer:
    """A text and, for stretches of it, the place in the text above that they came from.

    ``marks`` holds (position, start, end): with ``end`` None the characters
    from there on correspond one to one, else all of them came from [start, end).
    A ``joined`` layer comes from lines that may as well be runs of their own.
    A layer too large to be held has its secrets in ``found`` and no text.
    """

    def __init__(self, text: str | list[Found], marks: list[tuple[int, int, int | None]], joined: bool = False):
        self.text, self.found = (text, None) if isinstance(text, str) else ("", text)
        self.marks, self.joined = marks, joined

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the text above that holds the layer's [start, end)."""
        first = self._mark(start)
        last = self._mark(end - 1)
        return (first[1] if first[2] is not None else first[1] + start - first[0],
                last[2] if last[2] is not None else last[1] + end - last[0])

    def _mark(self, position: int) -> tuple[int, int, int | None]:
        return self.marks[bisect_right(self.marks, position, key=lambda mark: mark[0]) - 1]


def find(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of the secrets that stand openly in ``text``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def find_all(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The open secrets of ``text``, and these together with the ones under its layers."""
    plain = find(text)
    return plain, sorted({span[:3] for span in search(text, plain)})


def search(text: str, plain: list[tuple[int, int, int]], above: tuple[str, ...] = ()) -> list[Found]:
    """The secrets of ``text``, ``plain`` ones and those of its layers; it was unpacked from the large runs ``above``."""
    under: dict[str, list[list[Layer]]] = {}
    known: dict[str, list[Found]] = {}
    texts, budget, work = {text: text}, HELD, [text]
    while work:
        current = work[-1]
        if current in known:
            work.pop()
        elif current not in under:
            under[current] = groups = []
            for group in unwrap(current, above):
                layers = []
                for layer in group:
                    if layer.text not in texts and len(layer.text) > budget:
                        layer.found, layer.text = list(search_pieces([layer.text], above)), ""
                    if layer.found is None:
                        budget -= len(layer.text) if layer.text not in texts else 0
                        layer.text = texts.setdefault(layer.text, layer.text)
                    layers.append(layer)
                groups.append(layers)
            work += {layer.text for layers in groups for layer in layers if layer.found is None and layer.text not in under}
        else:
            # all layers below are known, but for texts that lead back to themselves
            own = plain if current is text else find(current)
            found = {(start, kind, end, current[start:end]) for start, kind, end in own}
            for layers in under[current]:
                found |= _mapped(layers, known)
            known[current] = _closest(found)
    return known[text]


def search_pieces(chunks: Iterable[str], above: tuple[str, ...]) -> Iterator[Found]:
    """The secrets of a long text that arrives in chunks."""
    for at, piece, following in pieces(chunks):
        for start, kind, end, secret in search(piece, find(piece), above):
            # what touches an edge may be a part of what the next or the last piece holds whole
            if (start or not at) and (end < len(piece) or start <= following):
                yield at + start, kind, at + end, secret


def pieces(chunks: Iterable[str]) -> Iterator[tuple[int, str, int]]:
    """Place and text of overlapping pieces, and where in each one the next begins."""
    at, held, full = 0, "", PIECE
    for chunk in chunks:
        for part in (chunk[i:i + PIECE] for i in range(0, len(chunk), PIECE)):
            held += part
            if len(held) < full:
                continue
            run = len(held.rstrip(RUN_CHARACTERS))
            if run == 0 and len(held) < LONGEST_RUN:
                full = 2 * len(held)
                continue
            # groups of four characters stay together where a longer run is cut
            following = min(run - 1, len(held) - SHARED) if run else (len(held) - SHARED) // 4 * 4
            yield at, held, following
            at, held, full = at + following, held[following:], max(PIECE, 2 * (len(held) - following))
    yield at, held, len(held)


def _mapped(layers: list[Layer], known: dict[str, list[Found]]) -> set[Found]:
    """The secrets of layers from the same place, at their places in the text above."""
    found: set[Found] = set()
    for layer in layers:
        below = known.get(layer.text, ()) if layer.found is None else layer.found
        inner = {(start, kind, end, secret) for a, kind, b, secret in below
                 for start, end in [layer.source(a, b)]}
        if layer.joined and inner:
            # only what the lines don't hold on their own, in place of the parts that they hold
            single = {span[3] for span in found}
            inner = {span for span in inner if not _made_of(span[3], single)}
            longer = "\n".join(span[3] for span in inner)
            found = {span for span in found if span[3] not in longer}
        found |= inner
    return found


def _made_of(secret: str, parts: set[str]) -> bool:
    for part in sorted(parts, key=len, reverse=True) if secret not in parts else [secret]:
        secret = secret.replace(part, "")
    return not secret


def _closest(found: set[Found]) -> list[Found]:
    """``found`` without places that hold a closer place of the same secret, reached through other layers."""
    closest, ends = [], {}
    for span in sorted(found, key=lambda span: (-span[0], span[2])):
        start, kind, end, secret = span
        if end < ends.get((kind, secret), end + 1):
            ends[kind, secret] = end
            closest.append(span)
    return closest


def unwrap(text: str, above: tuple[str, ...] = ()) -> Iterator[Iterator[Layer]]:
    """The layers right under a text, those of the same place together."""
    done = 0
    if "%" in text or "\\" in text:
        while match := ESCAPES.search(text, done):
            start = text.rfind("\n", 0, match.start()) + 1
            done = text.find("\n", match.end())
            done = len(text) if done < 0 else done
            yield iter([unescape(text, start, done)])
    for match in BASE64.finditer(text):
        lines = [line.span() for line in LINE.finditer(text, *match.span())]
        at = 0
        while at < len(lines):
            size = lambda i: lines[i][1] - lines[i][0] if i < len(lines) else 0
            # encoders fill all lines but the last; what stands before the run can shorten the first
            first = at + (size(at) < size(at + 1))
            stop = first + 1
            while size(stop) == size(first):
                stop += 1
            if size(stop) and text[lines[stop][0]] == "=":  # padding alone on the last line
                stop += 1
            end = min(stop + (size(stop) < size(first)), len(lines))
            yield decode_lines(text, lines, at, first, stop, end, above)
            at = end


def decode_lines(text: str, lines: list[tuple[int, int]], at: int, first: int, stop: int, end: int,
                 above: tuple[str, ...]) -> Iterator[Layer]:
    """Layers of the single lines from ``at`` to ``end``, then of those that may be one run.

    Lines [first, stop) are equally long; a shorter one on either side may be a part of the run or a word of the text.
    """
    single = [(i, i + 1) for i in range(at, end) if lines[i][1] - lines[i][0] >= RUN]
    joined = [(a, b) for a, b in dict.fromkeys([(first, stop), (first, end), (at, stop), (at, end)])
              if b - a > 1 and lines[first][1] - lines[first][0] >= RUN]

    def decoded(ranges: list[tuple[int, int]], unfinished: bool) -> Iterator[Layer]:
        for a, b in ranges:
            if inner := unpack("".join(text[start:close] for start, close in lines[a:b]), unfinished, above):
                covered.update(range(a, b))
                yield Layer(inner, [(0, lines[a][0], lines[b - 1][1])], joined=b - a > 1)

    covered: set[int] = set()
    yield from decoded(single + joined, False)
    # compressed text without its end: as many lines as there are, else one
    for ranges in (joined[::-1], single):
        for a, b in ranges:
            if covered.isdisjoint(range(a, b)):
                yield from decoded([(a, b)], True)
    for a, _ in single:
        start, close = lines[a]
        for skipped in glued(text[start:close]) if a not in covered else ():
            if inner := unpack(text[start + skipped:close], True, above):
                yield Layer(inner, [(0, start + skipped, close)])
                break


def unescape(text: str, start: int, end: int) -> Layer:
    """The line [start, end) with its escapes decoded once."""
    parts, marks, size, at = [], [], 0, start
    for match in ESCAPES.finditer(text, start, end):
        for part, mark in ((text[at:match.start()], (at, None)), (_decoded(match), match.span())):
            if part:
                parts.append(part)
                marks.append((size, *mark))
                size += len(part)
        at = match.end()
    return Layer("".join(parts) + text[at:end], [*marks, (size, at, None)])


def _decoded(match: re.Match) -> str:
    codes = match[0]
    if match["url"]:
        return bytes.fromhex(codes.replace("%", "")).decode("utf-8", "replace")
    if match["byte"]:
        return bytes.fromhex(codes.replace("\\x", "")).decode("utf-8", "replace")
    return bytes.fromhex(codes.replace("\\u", "")).decode("utf-16-be", "replace")


def glued(run: str) -> Iterator[int]:
    """Places where base64 may begin behind a part of a path or a name, at most one for each alignment."""
    run, tried = run.rstrip("="), set()
    for match in SEPARATOR.finditer(run, 0, max(len(run) - RUN, 0)):
        at = match.end()
        if at % 4 not in tried:
            head = base64.b64decode(run[at:at + RUN].replace("-", "+").replace("_", "/"))
            if packed(head) or as_text(head) or as_text(head[:-1]) or as_text(head[:-2]):  # a character can be cut
                tried.add(at % 4)
                yield at


def unpack(run: str, unfinished: bool = True, above: tuple[str, ...] = ()) -> str | list[Found] | None:
    """The text in a run of base64, unpacked as often as it is compressed; None if there is none.

    Of a text too large to be held, the secrets: one of each kind, as all come from the same run.
    Compressed text that lacks its end counts only if ``unfinished``.
    """
    digits = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data, seen = base64.b64decode(digits + "=" * (-len(digits) % 4)), set()
    except binascii.Error:
        return None
    while data not in seen and (inner := decompress(data, HELD, unfinished)):
        if len(inner) >= HELD:
            if run in above or len(above) == LARGE_LAYERS:
                return None
            try:
                kinds = {kind: secret for _, kind, _, secret in search_pieces(text_chunks(data, unfinished), (*above, run))}
            except (UnicodeDecodeError, EOFError):
                return None
            return [(0, kind, 1, secret) for kind, secret in kinds.items()]
        seen.add(data)  # an archive can hold itself
        data = inner
    return as_text(data)


def as_text(data: bytes) -> str | None:
    try:
        text = data.decode(encoding(data))
    except UnicodeDecodeError:
        return None
    return None if CONTROLS.search(text) else text


def encoding(data: bytes) -> str:
    """UTF-16 if every other byte is mostly zero, else UTF-8."""
    if 3 * data.count(0) < len(data) or not data:
        return "utf-8"
    return "utf-16-le" if data[1::2].count(0) > data[::2].count(0) else "utf-16-be"


def packed(data: bytes) -> bool:
    """Whether ``data`` begins like a gzip or zlib stream."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0)


def decompress(data: bytes, limit: int, unfinished: bool) -> bytes:
    """What the gzip or zlib streams at the start of ``data`` hold, one after the other; nothing if there are none."""
    parts = []
    while limit > 0 and packed(data):
        stream = zlib.decompressobj(wbits=47)
        try:
            parts.append(stream.decompress(data, limit))
        except zlib.error:  # text can begin like a zlib or gzip header
            break
        if not (unfinished or stream.eof or stream.unconsumed_tail or len(parts[-1]) == limit):
            return b""
        limit -= len(parts[-1])
        data = stream.unused_data
    return b"".join(parts)


def text_chunks(data: bytes, unfinished: bool) -> Iterator[str]:
    """The text in ``data``, unpacked as often as it is compressed, without holding all of it.

    Raises UnicodeDecodeError if it isn't text, and EOFError if it lacks its end but must not.
    """
    chunks, heads = iter([data]), set()
    while True:
        head = next(chunks, b"")
        chunks = chain([head], chunks)
        if head[:SHARED] in heads or not decompress(head[:SHARED], 1, True):
            break
        heads.add(head[:SHARED])
        chunks = inflate(chunks, unfinished)
    decoder = codecs.getincrementaldecoder(encoding(head))()
    for chunk in chunks:
        text = decoder.decode(chunk)
        if control := CONTROLS.search(text):
            raise UnicodeDecodeError("text", b"", control.start(), control.end(), "control character")
        yield text


def inflate(chunks: Iterable[bytes], unfinished: bool) -> Iterator[bytes]:
    """What gzip or zlib streams, one after the other, hold, about a megabyte at a time."""
    stream = None
    for chunk in chunks:
        for part in (chunk[i:i + SHARED] for i in range(0, len(chunk), SHARED)):
            while part:
                if stream is None:
                    if not packed(part):
                        return
                    stream = zlib.decompressobj(wbits=47)
                try:
                    inner = stream.decompress(part, 1 << 20)
                except zlib.error:
                    return
                if inner:
                    yield inner
                part = stream.unused_data if stream.eof else stream.unconsumed_tail
                stream = None if stream.eof else stream
    if stream is not None:
        yield stream.flush()
        if not (unfinished or stream.eof):
            raise EOFError


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """``text`` with ``mark`` in place of each stretch covered by spans."""
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_documents(docs: DataFrame) -> DataFrame:
    """Find the secrets of every whole text of ``docs`` (``doc_id``, ``text``).

    Adds ``open_secrets`` (as they stand in the text), ``secrets`` (with those
    under layers of encoding) and ``redacted``, the text without them; columns
    of these names are replaced, all others stay.  Places count code points,
    ends exclusive, ordered by start and kind.  A null text has no secrets and
    stays null; repeated rows stay; an empty table gives no rows.
    """
    names = ("open_secrets", "secrets", "redacted")
    docs = docs.drop(*names)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda found: [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in found]
        for batch in batches:
            plain, every, texts = [], [], []
            for text in batch.column("text").to_pylist():
                some, more = find_all(text or "")
                plain.append(named(some))
                every.append(named(more))
                texts.append(text and redact(text, more))
            for name, values, kind in zip(names, (plain, every, texts), (spans, spans, pa.string())):
                batch = batch.append_column(name, pa.array(values, kind))
            yield batch

    return docs.mapInArrow(scan, with_fields(docs.schema, dict(zip(names, (SPANS, SPANS, StringType())))))


def written(spans: str) -> Column:
    """A column of spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
