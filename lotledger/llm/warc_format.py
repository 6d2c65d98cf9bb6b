"""Parse and build WARC records (ISO 28500), and parse the HTTP responses and HTML they contain."""

import base64
import hashlib
import html
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH = re.compile(rb"content-length:\s*(\d{1,10})\s*", re.IGNORECASE)
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_NON_VISIBLE_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_TAG = re.compile(rf"<[/!?]?([a-zA-Z][a-zA-Z0-9]*+)({_ATTRIBUTES})>")
_URL_ATTRIBUTE = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)
_LINK_TAGS = frozenset("a area iframe img link".split())
# Elements that introduce a line break in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol option p pre section table td th title tr ul".split()
)


class Message(NamedTuple):
    """A WARC or HTTP message with a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def field(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)


class Page(NamedTuple):
    """An HTML page's title, visible text (one line per block element) and links."""

    title: str | None
    text: str
    links: list[dict[str, str]]


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest in the conventional WARC format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def parse_record(record: bytes) -> Message:
    """Parse a WARC record's header and block. Raises ValueError if it is malformed or truncated."""
    message = _parse_message(record, "WARC/")
    length = int(message.field("Content-Length") or "")
    if not 0 <= length <= len(message.body) or not message.field("WARC-Record-ID"):
        raise ValueError("The record is cut short or has no id.")
    return message._replace(body=message.body[:length])


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records from an uncompressed WARC stream, skipping any bytes between them."""
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines, length = [line], 0
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
                if length_match := _CONTENT_LENGTH.fullmatch(header_lines[-1]):
                    length = int(length_match[1])
            yield b"".join([*header_lines, stream.read(length), RECORD_END])


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body. Raises ValueError if it is malformed."""
    return _parse_message(block, "HTTP/")


def decode_body(response: Message, max_bytes: int) -> bytes:
    """Dechunk and decompress a response body. Raises ValueError on failure."""
    body = response.body
    if "chunked" in (response.field("Transfer-Encoding") or "").lower():
        stream, chunks = io.BytesIO(body), []
        while (
            size := int(stream.readline().partition(b";")[0].strip() or b"0", 16)
        ) > 0:
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
        body = b"".join(chunks)
    if (response.field("Content-Encoding") or "identity").lower() == "identity":
        return body
    # Try gzip or zlib first, then fall back to raw deflate, which some servers send.
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, max_bytes)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("The body cannot be inflated within the limit.")


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, falling back to the page's own and then to UTF-8."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, 1024
    )
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
        # Some codecs can produce lone surrogates, which cannot be written to a UTF-8 record.
        text.encode()
    except (LookupError, ValueError):
        text = content.decode("utf-8", "replace")
    return text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")


def parse_html(markup: str) -> Page:
    """Parse a page, stripping tags, comments, scripts and styles. Tolerates malformed markup."""
    tokens = _TAG.split(_NON_VISIBLE_MARKUP.sub("", markup))
    title, links, blocks = None, [], [[tokens[0]]]
    for tag, attributes, text in zip(
        map(str.lower, tokens[1::3]), tokens[2::3], tokens[3::3]
    ):
        if tag in _BLOCK_TAGS:
            blocks.append([])
            if tag == "title" and title is None:
                title = _normalize_text(text)
        elif tag in _LINK_TAGS and (url_match := _URL_ATTRIBUTE.search(attributes)):
            url = html.unescape(url_match[url_match.lastindex])
            links.append(
                {
                    "tag": tag,
                    "url": url,
                    "text": _normalize_text(text) if tag == "a" else "",
                }
            )
        blocks[-1].append(text)
    lines = (_normalize_text(block) for block in map("".join, blocks) if block)
    return Page(title, "\n".join(filter(None, lines)), links)


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_message(data: bytes, protocol: str) -> Message:
    separator = _BLANK_LINE.search(data)
    if not separator or not data.startswith(protocol.encode()):
        raise ValueError(f"There is no {protocol} header.")
    header = _FOLDED_LINE.sub(" ", data[: separator.start()].decode(errors="replace"))
    first_line, *lines = header.replace("\r", "").split("\n")
    fields = [
        (name.strip(), value.strip())
        for name, _, value in (x.partition(":") for x in lines)
    ]
    return Message(first_line, fields, data[separator.end() :])
