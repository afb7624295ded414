"""Expressions over crawl records: HTTP heads, header maps, URL hosts, years and site names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomkit.functions.casts import strip_ws

# First line of an HTTP head: a status line ('HTTP/1.1 200 OK') or a request line ('GET / HTTP/1.1').
STATUS_LINE = r"^HTTP/[0-9]+(\.[0-9]+)? [0-9]{3}( .*)?$"
REQUEST_LINE = r"^[!#$%&'*+.^_`|~0-9A-Za-z-]+ \S+ HTTP/[0-9]+(\.[0-9]+)?$"
# Line separator inside an HTTP head.
HEAD_LINE_END = r"\r?\n"
# The site pattern: the last two labels, the first of at least four word characters.
SITE_PATTERN = r"\w{4,}\.\w+[\.\w+]?$"


def head_lines(http_head: Column) -> Column:
    return F.split(http_head, HEAD_LINE_END)


def is_http(http_head: Column) -> Column:
    """True when the head's first line is an HTTP status or request line; false for NULL."""
    first = F.get(head_lines(http_head), 0)
    return F.coalesce(first.rlike(STATUS_LINE) | first.rlike(REQUEST_LINE), F.lit(False))


def http_status(http_head: Column) -> Column:
    """The three digits of the status line that opens an HTTP head; NULL if none does."""
    first = F.get(head_lines(http_head), 0)
    return F.when(first.rlike(STATUS_LINE), F.regexp_extract(first, " ([0-9]{3})", 1).cast("int"))


def header_map(http_head: Column) -> Column:
    """Header lines after the first as a map of lower-cased, trimmed name to trimmed value.

    Lines without ':' are ignored; when a name repeats, the later line wins. A NULL head gives an
    empty map.
    """
    lines = head_lines(http_head)
    rest = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda l: l.contains(":"))
    entries = F.transform(
        rest,
        lambda l: F.struct(
            F.lower(strip_ws(F.substring_index(l, ":", 1))).alias("key"),
            strip_ws(F.substr(l, F.instr(l, ":") + 1)).alias("value"),
        ),
    )
    empty = F.create_map().cast("map<string,string>")

    # Fold the entries into a map in head order; a repeated name replaces its earlier entry. The
    # lambdas see only the map so far and one entry, so the head is split and parsed once.
    def put(acc: Column, e: Column) -> Column:
        earlier = F.map_filter(acc, lambda k, v: k != e["key"])
        return F.map_concat(earlier, F.create_map(e["key"], e["value"]))

    return F.when(http_head.isNull(), empty).otherwise(F.aggregate(entries, empty, put))


def url_host(url: Column) -> Column:
    """Host of a URL by strict URI rules, without one leading lower-case 'www.'; NULL if none.

    Relative and opaque URLs ('mailto:'), hosts with underscores or non-ASCII letters, and URLs
    with a space, '|' or a bad escape have no host. Protocol-relative URLs do. Case is kept.
    """
    host = F.regexp_replace(F.try_parse_url(url, F.lit("HOST")), r"^www\.", "")
    return F.when(host != F.lit(""), host)


def year_of(value: Column) -> Column:
    """The first four consecutive ASCII digits as int, else 0."""
    return F.coalesce(F.regexp_extract(value, "[0-9]{4}", 0).try_cast("int"), F.lit(0))


def page_year(headers: Column) -> Column:
    """Year from 'last-modified' when present (even junk), else from 'date', else 0."""
    return (
        F.when(F.map_contains_key(headers, "last-modified"), year_of(headers["last-modified"]))
        .when(F.map_contains_key(headers, "date"), year_of(headers["date"]))
        .otherwise(F.lit(0))
    )


def site_of(domain: Column, pattern: str = SITE_PATTERN) -> Column:
    """Leftmost match of the site pattern in a host; NULL when there is none."""
    site = F.regexp_extract(domain, pattern, 0)
    return F.when(site != F.lit(""), site)


def crawl_of(archive: Column) -> Column:
    """The crawl that an archive path belongs to: its first path segment."""
    return F.get(F.split(F.regexp_replace(archive, "^/+", ""), "/"), 0)


class UrlParts(NamedTuple):
    """The parts of a URL with their delimiters ('http:', '//host', '/path', '?query'); '' where one is absent."""

    scheme: Column
    authority: Column
    path: Column
    query: Column


def url_parts(url: Column) -> UrlParts:
    """Split any text as a URI reference, valid or not; a fragment is left out."""
    pattern = r"(?s)^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
    return UrlParts(*[F.regexp_extract(url, pattern, n) for n in range(1, 5)])


def without_dot_segments(path: Column) -> Column:
    """A path with its '.' and '..' segments resolved (RFC 3986, section 5.2.4)."""
    inner = F.regexp_replace(path, r"^(\.\.?/)+|^\.\.?$", "")
    # A dot segment at the end leaves its slash.
    segments = F.regexp_extract_all(F.regexp_replace(inner, r"/(\.\.?)$", "/$1/"), F.lit("(?s)/[^/]*|^[^/]+"), F.lit(0))

    def step(done: Column, segment: Column) -> Column:
        parent = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(segment == "/..", parent).when(segment == "/.", done).otherwise(F.concat(done, F.array(segment)))

    resolved = F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "")
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), resolved).otherwise(path)


def resolve_url(href: Column, base: Column) -> Column:
    """The URL that ``href`` leads to from the page ``base``, without fragment (RFC 3986, section 5.2.2)."""
    link, page = url_parts(href), url_parts(base)
    folder = F.when((page.authority != "") & (page.path == ""), "/").otherwise(F.regexp_extract(page.path, "(?s)^.*/", 0))
    below = F.when(link.path.startswith("/"), link.path).otherwise(F.concat(folder, link.path))
    own = F.concat(without_dot_segments(link.path), link.query)
    return (
        F.when(link.scheme != "", F.concat(link.scheme, link.authority, own))
        .when(link.authority != "", F.concat(page.scheme, link.authority, own))
        .when(link.path != "", F.concat(page.scheme, page.authority, without_dot_segments(below), link.query))
        .otherwise(F.concat(page.scheme, page.authority, page.path, F.when(link.query != "", link.query).otherwise(page.query)))
    )


def url_key(url: Column) -> Column:
    """A URL with scheme and host in small letters (A to Z only); user names, paths and all else keep their case."""
    scheme = F.regexp_extract(url, "^[^:/?#]+:", 0)
    rest = F.substr(url, F.length(scheme) + 1)
    user = F.regexp_extract(rest, "^//[^/?#]*@", 0)
    host = F.when(rest.startswith("//"), F.regexp_extract(F.substr(rest, F.length(user) + 1), "^(//)?[^/?#]*", 0)).otherwise("")
    tail = F.substr(rest, F.length(user) + F.length(host) + 1)
    return F.concat(F.translate(scheme, ascii_uppercase, ascii_lowercase), user, F.translate(host, ascii_uppercase, ascii_lowercase), tail)
