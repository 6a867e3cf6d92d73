"""Column expressions for parsing raw HTML. Each runs in time linear in the page size."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from spikesieve.llm.urls import resolve_link

# Matches a comment, script or style block after its "<". Unclosed ones run to the end of the page.
_NON_VISIBLE_PATTERN = (
    r"!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z)|style\b.*?(?:</style\s*>|\z)"
)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return replace(btrim(value, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))


def declared_aliases(html: Column, url: Column) -> Column:
    """Return an array of the page's canonical link and meta refresh URLs."""

    def extract_target_url(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(r"(?i)\bcanonical\b")
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url_pattern = r"""(?i)url\s*=\s*["']?([^"']*)"""
        return when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            regexp_extract(_extract_attribute(tag, "content"), refresh_url_pattern, 1),
        )

    tags = regexp_extract_all(
        html, lit(rf"(?is)<(?:{_NON_VISIBLE_PATTERN}|(?:link|meta)(\s[^>]*+))")
    )
    links = array_compact(transform(tags, extract_target_url))
    return array_compact(transform(links, lambda link: resolve_link(link, url)))


def declared_language(html: Column) -> Column:
    """Return the lowercase primary language subtag of the ``html`` element, or null."""
    element = regexp_extract(html, r"(?i)<html(\s[^>]*+)", 1)
    tag = regexp_extract(_extract_attribute(element, "(?:xml:)?lang"), "^[A-Za-z]*", 0)
    return nullif(lower(tag), lit(""))


def visible_text(html: Column) -> Column:
    """Replace each tag, character reference, comment, script and style block with a space."""
    return regexp_replace(
        html, rf"(?is)<(?:{_NON_VISIBLE_PATTERN}|[a-z/!?][^>]*+>?)|&#?\w++;", " "
    )
