"""Extract and normalize the host and path of a URL for rule matching. All expressions run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

# Maps a URL column to its host and path columns.
UrlNormalizer = Callable[[Column], tuple[Column, Column]]

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_PORT_PATTERN = r":[0-9]*+\z"
_DIRECTORY_SUFFIX_PATTERN = r"/\.{0,2}\z"
# Percent-encodings of the RFC 3986 unreserved characters: letters, digits and `-._~`.
_UNRESERVED_ESCAPE_PATTERN = "(?i)^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def as_written(url: Column) -> tuple[Column, Column]:
    """Return the host after the first `://`, with A-Z lowercased, and the path without its query or fragment.

    Both are empty for a null URL or one without `://`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def normalized(url: Column) -> tuple[Column, Column]:
    """Return the `as_written` host and path, normalized so that equivalent URLs cannot bypass a rule (RFC 3986).

    Unreserved characters are percent-decoded. Userinfo, port and leading or trailing dots are stripped from the host.
    Empty path segments are removed, `.` and `..` are resolved, and the path defaults to `/` if there is a host.
    """
    authority, path = as_written(url)
    hostname = regexp_replace(substring_index(authority, "@", -1), _PORT_PATTERN, "")
    host = btrim(_ascii_lower(_decode_unreserved(hostname)), lit("."))
    normalized_path = when(
        path.rlike(r"%|/[./]"), _remove_dot_segments(_decode_unreserved(path))
    ).otherwise(path)
    return host, when((path == "") & (authority != ""), "/").otherwise(normalized_path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _decode_unreserved(text: Column) -> Column:
    def decode(part: Column, index: Column) -> Column:
        decoded = concat(
            unhex(substring(part, 1, 2)).cast("string"), substr(part, lit(3))
        )
        replacement = when(part.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded).otherwise(
            concat(lit("%"), part)
        )
        return when(index == 0, part).otherwise(replacement)

    return when(
        text.contains("%"), array_join(transform(split(text, "%"), decode), "")
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` from right to left, so that only a count of pending `..` segments has to be tracked."""

    def make_state(pending_skips: Column, tail: Column) -> Column:
        return struct(pending_skips.alias("owed"), tail.alias("tail"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", make_state(acc["owed"] + 1, acc["tail"]))
            .when(acc["owed"] > 0, make_state(acc["owed"] - 1, acc["tail"]))
            .otherwise(make_state(acc["owed"], concat(lit("/"), segment, acc["tail"])))
        )

    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    trailing_slash = when(path.rlike(_DIRECTORY_SUFFIX_PATTERN), "/").otherwise("")
    return aggregate(
        reverse(segments), make_state(lit(0), trailing_slash), merge_segment
    )["tail"]
