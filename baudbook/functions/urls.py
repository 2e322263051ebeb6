"""URL and file path helpers. Parsing is lenient because crawled URLs are often invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baudbook.functions.text import first_match

# Top-level directory for paths encoded by `escape_path`.
_ESCAPE_MARKER = "%escaped"


def directory(url: Column | str) -> Column:
    """Return the URL up to and including its last slash, or an empty string if it has none."""
    return F.regexp_extract(url, r"(?s)\A.*/", 0)


def origin(url: Column | str) -> Column:
    """Return the URL's `scheme://host` prefix, or null if it has none."""
    return first_match(url, r"\A([A-Za-z]+://[^/?#]+)")


def host(url: Column | str) -> Column:
    """Return the substring between the first `://` and the next slash, or null if `://` is absent."""
    return first_match(url, r"://([^/]*)")


def escape_path(path: Column | str) -> Column:
    """Hex-encode a relative path that a file system would reject or resolve to a different path.

    A path is encoded if it contains a NUL, is under the escape directory, or has a segment that is
    empty, `.`, `..` or over 255 bytes. Other paths are unchanged. `unescape_path` is the inverse.
    """
    is_unsafe = F.regexp_like(
        path, F.lit(rf"\x00|(?:\A|/)\.{{0,2}}(?:/|\z)|\A{_ESCAPE_MARKER}/")
    )
    has_long_segment = F.exists(
        F.split(path, "/"), lambda segment: F.octet_length(segment) > 255
    )
    hex_dirs = F.regexp_replace(F.hex(path), ".{1,200}", "$0/")
    escaped_path = F.concat(F.lit(f"{_ESCAPE_MARKER}/"), hex_dirs, F.lit("file"))
    return F.coalesce(F.when(is_unsafe | has_long_segment, escaped_path), path)


def unescape_path(path: Column | str) -> Column:
    """Restore the original path from the output of `escape_path`."""
    hex_dirs = first_match(path, rf"\A{_ESCAPE_MARKER}/(.*)file\z")
    return F.coalesce(F.unhex(F.replace(hex_dirs, F.lit("/"))).cast("string"), path)
