"""Anchor targets of HTML pages, read the way a browser tokenizes markup.

One pattern walks a page from left to right in the JVM. It consumes comments, declarations, elements
whose content is text (scripts, styles, titles, plain text and the like) and all tags with their quoted
attributes, and gives back the attributes of ``a`` tags. Only those reach Python, which picks the
``href`` and decodes its character references by the rules for attributes.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.entities import html5

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the UDF, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE = r"""\s*+(?:"[^"]*+(?:"|$)|'[^']*+(?:'|$)|[^\s"'>][^\s>]*+)?+"""
_ATTRIBUTES = rf"(?:[^>=]++|={_VALUE})*+"
_SCRIPT_END = r"/script(?=[\s/>])"
# Within <!-- and --> of a script, an inner <script> needs its own end tag.
_INNER = rf"<script(?=[\s/>])(?:[^<-]++|-(?!->)|<(?!{_SCRIPT_END}))*+(?:<{_SCRIPT_END})?+"
_ESCAPED = rf"<!(?=--)(?:[^<-]++|-(?!->)|{_INNER}|<(?!{_SCRIPT_END}))*+"
MARKUP = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|$))"  # comments, also empty and unclosed ones
    r"|<(?:[!?]|/(?![a-z]))[^>]*+(?:>|$)"  # declarations and other bogus comments
    rf"|<script(?=[\s/>]){_ATTRIBUTES}>(?:[^<]++|{_ESCAPED}|<(?!{_SCRIPT_END}))*+"
    rf"|<(style|title|textarea|iframe|xmp|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])|$)"
    rf"|<plaintext(?=[\s/>]){_ATTRIBUTES}>.*+"  # all the rest is text
    rf"|<a(?=[\s/>])({_ATTRIBUTES})>"
    rf"|</?[a-z][^\s/>]*+{_ATTRIBUTES}(?:>|$)"
)
_ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*)(;?)(=?))")


def anchor_tags(body: Column) -> Column:
    """The attributes, as written, of each ``a`` start tag of an HTML body; empty for NULL."""
    tags = F.regexp_extract_all(body, F.lit(MARKUP), F.lit(2))
    return F.coalesce(F.filter(tags, lambda tag: tag != ""), F.array().cast("array<string>"))


def _decoded(reference: re.Match) -> str:
    name, end, equals = reference.groups()
    if name is None or end:
        return unescape(reference[0])
    # Without a semicolon, a name counts only if it is a whole legacy name and no '=' follows.
    return html5[name] if name in html5 and not equals else reference[0]


def href_of(attributes: str) -> str | None:
    """The first ``href`` among a tag's attributes, decoded; None without one."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            return _REFERENCE.sub(_decoded, "".join(values))
    return None


@pandas_udf(T.ArrayType(T.StringType()))
def anchor_hrefs(tags: pd.Series) -> pd.Series:
    """The targets of ``anchor_tags``, in document order."""
    return tags.map(lambda page: [href for href in map(href_of, page) if href is not None])
