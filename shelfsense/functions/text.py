"""Text normalization expressions.

Feeds deliver text untrimmed, in mixed case and with stray control characters,
tabs, CR/LF, NUL and Unicode spaces. These helpers return native Spark column
expressions so cleaning runs inside whole-stage codegen, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII control characters, Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS,
# which includes U+0085, U+00A0 and U+2003) and Unicode space separators.
_SPACE_RUN = r"(?U)[\x00-\x1F\x7F\s\p{Z}]+"
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Control characters become spaces, space runs collapse to one, ends are trimmed.

    An empty result is null. Case, accents and zero-width characters are kept.
    Non-string input is cast to string first.
    """
    s = _col(c).cast("string")
    return F.nullif(F.trim(F.regexp_replace(s, _SPACE_RUN, " ")), F.lit(""))


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``F.trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")
