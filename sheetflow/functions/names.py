"""Column-name rules for spreadsheet headers.

Two rules are used.  ``slug_name`` is the strict one used for the tax-bulletin
tables: only ``a-z``, ``0-9`` and ``_`` survive, and accented letters become
``_``.  ``fold_name`` is the lenient one used for price sheets: accents are
folded to ASCII and punctuation is kept.  Both run on distinct header strings
(metadata), never on cell data.
"""

from __future__ import annotations

import re
import unicodedata

_SLUG_RUN = re.compile(r"[^a-z0-9_]+")
_UNDERSCORES = re.compile(r"__+")


def slug_name(raw: str) -> str:
    """strip, lower, runs outside ``[a-z0-9_]`` to ``_``, collapse ``__+``, strip ``_``."""
    s = raw.strip().lower()
    s = _SLUG_RUN.sub("_", s)
    s = _UNDERSCORES.sub("_", s)
    return s.strip("_")


def fold_name(raw: str) -> str:
    """strip, lower, each space and ``-`` to ``_``, NFKD, drop non-ASCII."""
    s = raw.strip().lower().replace(" ", "_").replace("-", "_")
    s = unicodedata.normalize("NFKD", s)
    return s.encode("ascii", errors="ignore").decode("ascii")


def unique_names(names: list[str]) -> list[str]:
    """Empty names become ``col_<i>``; a name already taken in the list gets ``_2``, ``_3``."""
    out: list[str] = []
    taken: set[str] = set()
    for i, name in enumerate(names):
        base = name = name or f"col_{i}"
        n = 1
        while name in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name)
        out.append(name)
    return out


def reader_header(cells: list[str | None]) -> list[str]:
    """Header names as a spreadsheet reader gives them.

    A blank header cell becomes ``Unnamed: <0-based index>``; a repeated name gets
    ``.1``, ``.2`` in order, and a suffixed name that collides again is suffixed once more.
    """
    names = [c if c is not None and c != "" else f"Unnamed: {i}" for i, c in enumerate(cells)]
    counts: dict[str, int] = {}
    for i, name in enumerate(names):
        k = counts.get(name, 0)
        while k > 0:
            counts[name] = k + 1
            name = f"{name}.{k}"
            k = counts.get(name, 0)
        names[i] = name
        counts[name] = k + 1
    return names
