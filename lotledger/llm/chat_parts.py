"""Chat part types, a visitor that flattens them, and the chat template markers."""

import re
from dataclasses import dataclass, field, fields
from math import ceil

ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "</s>"
# Matches what follows the < or [ of a control string, in this template or [INST]-style templates.
_CONTROL_LOOKAHEAD = r"(?=\\*(?:\||/?s>|/?INST\]))"
_TO_ESCAPE = re.compile(rf"([<\[]){_CONTROL_LOOKAHEAD}")
_ESCAPED = re.compile(rf"([<\[])\\{_CONTROL_LOOKAHEAD}")


def escape(text: str) -> str:
    """Insert a backslash after each control string's first character, even if already escaped."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`, restoring the original text exactly."""
    return _ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class TokenRates:
    """Rates for expanding placeholders into tokens. A part of unknown size uses ``unsized``."""

    patch_pixels: int = 28
    per_audio_second: float = 25
    per_page: int = 256
    unsized: int = 256


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_part(row: dict) -> Text | Image | Audio | Document:
    """Parse a row into a part. An unknown ``type`` is a document if it has a ``uri``, else text."""
    part_cls = _PART_TYPES.get(row.get("type")) or (
        Document if row.get("uri") else Text
    )
    return part_cls(*(row.get(attribute.name) for attribute in fields(part_cls)))


@dataclass
class Flattener:
    """Visitor that flattens a turn's parts in order, with a text run on each side of an attachment.

    Adjacent text parts are merged into one run because a control string could span them.
    """

    rates: TokenRates
    runs: list[list[str]] = field(default_factory=lambda: [[]])
    attachments: list[dict] = field(default_factory=list)

    def visit_text(self, part: Text) -> None:
        self.runs[-1].append(part.text or "")

    def visit_image(self, part: Image) -> None:
        patch_size = self.rates.patch_pixels
        cols = _count_units(part.width, 1, patch_size)
        rows = _count_units(part.height, 1, patch_size)
        self._attach("image", part.uri, cols * rows)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio", part.uri, _count_units(part.seconds, self.rates.per_audio_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _count_units(part.pages, self.rates.per_page)
        )

    def _attach(self, kind: str, uri: str | None, num_tokens: int) -> None:
        num_tokens = num_tokens or self.rates.unsized
        self.attachments.append({"kind": kind, "uri": uri, "n_tokens": num_tokens})
        self.runs.append([])


def _count_units(size: float | None, rate: float, divisor: int = 1) -> int:
    """Return ``ceil(size * rate / divisor)``, or 0 if ``size`` is missing or out of range."""
    return (
        ceil(float(size) * rate / divisor)
        if size is not None and 0 < size < 2**31
        else 0
    )
