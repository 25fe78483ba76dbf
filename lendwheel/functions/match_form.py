"""Executor-side normalisation for name matching. Spark has no built-in Unicode normalisation."""

import re
import unicodedata

import pyarrow as pa

# Match Unicode White_Space only. Python's \s also matches four ASCII separator characters.
_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]+")


def match_forms(texts: pa.Array) -> pa.Array:
    """Normalise to lowercase NFKC, then collapse and trim whitespace. Nulls become ``""``."""
    normalised = (
        unicodedata.normalize("NFKC", text or "").lower() for text in texts.to_pylist()
    )
    return pa.array(
        [_WHITESPACE_PATTERN.sub(" ", text).strip(" ") for text in normalised],
        pa.string(),
    )
