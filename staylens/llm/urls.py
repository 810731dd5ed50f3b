"""Extract the host and path of a URL. Both are empty if the URL is null or has no ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.llm.steps import text_or_empty

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url_col: str = "url") -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return lower_ascii(F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 1))


def extract_path(url_col: str = "url") -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 2)
