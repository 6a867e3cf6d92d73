"""Column expressions for parsing and normalising URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    translate,
    when,
)

# Query parameters used only for referral tracking.
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# Common second-level labels under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL = "ac|co|com|edu|gov|net|org"


def _extract_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def extract_host(url: Column) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.

    The result is empty if the URL has no ``://``.
    """
    return translate(
        _extract_part(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_part(url, "://[^/?#]*([^?#]*)")


def extract_hostname(url: Column) -> Column:
    """Return the host without user info and port, or null if there is no host."""
    return nullif(regexp_replace(extract_host(url), r"^.*@|\.?(:\d*)?$", ""), lit(""))


def extract_registered_domain(hostname: Column) -> Column:
    """Return the registered domain: the last two labels, or three in names like example.co.uk."""
    pattern = rf"(?<![^.])[^.]*+(?:\.(?:{_SECOND_LEVEL})\.[a-z]{{2}}|\.[^.]*+)?$"
    return regexp_extract(hostname, pattern, 0)


def extract_tld(hostname: Column) -> Column:
    """Return the top-level domain, or an empty string if the hostname has no dots."""
    return regexp_extract(hostname, r"\.([^.]*+)$", 1)


def resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url``, returning null if it does not refer to a page."""
    origin = regexp_extract(base_url, "^[^/?#]*//[^/?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), "^(.*)/", 1)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike("^(?:[A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
        .when(link.startswith("//"), concat(substring_index(base_url, "//", 1), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_path(base_url), link))
        .otherwise(concat(origin, base_dir, lit("/"), link))
    )


def resource_of(url: Column) -> Column:
    """Normalise a URL to a canonical resource key, or null if it has no host.

    Scheme, user info, default port, dot segments, tracking parameters and fragment are removed.
    """
    host = regexp_replace(extract_host(url), "^.*@|:(?:80|443)$", "")
    query = regexp_replace(
        _extract_part(url, r"://[^?#]*([^#]*)"), _TRACKING_PARAMETER, ""
    )
    path = _remove_dot_segments(extract_path(url))
    return concat(nullif(host, lit("")), path, regexp_replace(query, "[?&]$", ""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_extract(acc, "^(.*)/", 1))
            .otherwise(concat(acc, lit("/"), segment))
        )

    resolved = aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)
    return regexp_replace(
        when(path.contains("/."), resolved).otherwise(path), "^$", "/"
    )
