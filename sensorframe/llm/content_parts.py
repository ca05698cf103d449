"""Typed content parts of a chat turn, and visitors that convert a part into a column expression."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName
from sensorframe.llm.rows import text_or_empty

# A part populates only the fields for its type: text, image (width, height), audio (seconds) or document (pages).
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_TYPE = (
    "array<struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
    + ">>"
)


def text_parts(text: ColumnOrName) -> Column:
    """Build the parts array for a text-only turn. Null text is treated as an empty string."""
    values = {"type": F.lit("text"), "text": text_or_empty(text)}
    fields = [
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    ]
    return F.array(F.struct(fields))


def escape(text: Column) -> Column:
    """Escape text so it cannot contain or begin a special token, all of which start with ``<|``.

    Inserts a backslash after each ``<`` followed by a pipe, a backslash or the end of input. Other text is unchanged.
    """
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`. Also works on a concatenation of escaped strings."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


class PartVisitor(ABC):
    """Builds a column expression by dispatching on part type. Null and unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class Rendering(PartVisitor):
    """Renders a part for the transcript, as either escaped text or a placeholder."""

    PLACEHOLDER_PATTERN = r"<\|(?:image|audio|document)\|>"

    def text(self, part: Column) -> Column:
        return escape(text_or_empty(part["text"]))

    def image(self, part: Column) -> Column:
        return F.lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return F.lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return F.lit("<|document|>")


@dataclass(frozen=True)
class Expansion(PartVisitor):
    """Computes how many tokens the model's encoders expand a placeholder into; null for text parts.

    Missing, non-positive or out-of-range sizes fall back to their defaults. Every attachment has at least one token.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    audio_tokens_per_second: float = 25.0
    page_tokens: int = 256
    default_pixels: int = 448
    default_seconds: float = 30.0

    def text(self, part: Column) -> Column:
        return F.lit(None).cast("long")

    def image(self, part: Column) -> Column:
        width, height = (
            _size_or_default(part[dim], self.default_pixels)
            for dim in ("width", "height")
        )
        n_patches = F.ceil(width / self.patch_pixels) * F.ceil(
            height / self.patch_pixels
        )
        return F.least(n_patches, F.lit(self.max_image_tokens))

    def audio(self, part: Column) -> Column:
        return F.ceil(
            _size_or_default(part["seconds"], self.default_seconds)
            * self.audio_tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return _size_or_default(part["pages"], 1).cast("long") * self.page_tokens


def _size_or_default(value: Column, default: float) -> Column:
    return F.when((value > 0) & (value < 2**31), value).otherwise(default)
