"""Text helpers for Spark columns and for Arrow arrays inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at once. Scratch arrays are a small multiple of this.
SEGMENT_BYTES = 1 << 20

# Byte lookup table for the six ASCII whitespace characters.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build the key for joining results back to documents, even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(or_empty()).alias("text_hash")
    )


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at element offsets into a binary array; the zero-copy inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segments(texts: pa.Array, max_bytes: int = SEGMENT_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A longer text gets its own slice."""
    offsets, start = flatten(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
