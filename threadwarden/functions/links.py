"""Parsing of user-supplied video URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring_index,
    url_decode,
    when,
)

_QUERY_PATTERN = r"\A[^?#]*+\?([^#]*)"
_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+://[^/?#]*+)?([^?#]*)"
_INVALID_ESCAPE_PATTERN = r"%(?!\p{XDigit}{2})"


def video_id(url: Column) -> Column:
    """Return the first non-empty ``v`` parameter, URL-decoded, or else the last path segment.

    Avoids ``parse_url``, which rejects the unescaped spaces and invalid percent-escapes found in
    pasted URLs. Invalid escapes are left unchanged.
    """
    value = regexp_extract(
        regexp_extract(url, _QUERY_PATTERN, 1), r"(?:\A|&)v=([^&]+)", 1
    )
    decoded = url_decode(regexp_replace(value, _INVALID_ESCAPE_PATTERN, "%25"))
    last_segment = substring_index(regexp_extract(url, _PATH_PATTERN, 1), "/", -1)
    return when(value != "", decoded).otherwise(last_segment)
