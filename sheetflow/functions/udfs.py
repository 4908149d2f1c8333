"""Arrow-batched Python UDFs for the few per-value steps the JVM cannot do.

HTML parsing, positional paths after browser-style repair, and RFC 3986
reference resolution run here, one Arrow batch at a time.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.functions import html as _html


@F.pandas_udf(T.ArrayType(T.StringType()))
def anchor_hrefs(pages: pd.Series) -> pd.Series:
    """``href`` of every ``<a>`` element of each page, in document order."""
    return pages.map(_html.anchor_hrefs)


@F.pandas_udf(T.StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """``href`` resolved against ``base`` (RFC 3986); other schemes are kept, malformed links are null."""
    def resolved(b: str | None, h: str | None) -> str | None:
        try:
            return urljoin(b, h) if b is not None and h is not None else None
        except ValueError:
            return None
    return pd.Series([resolved(b, h) for b, h in zip(base, href)], dtype=object)


def text_at_path(html: Column, path: str) -> Column:
    """Stripped text content of the element at a positional path, after repair."""
    steps = _html.parse_path(path)

    @F.pandas_udf(T.StringType())
    def _text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: _html.text_at_path(page, steps))

    return _text(html)
