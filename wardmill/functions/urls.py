"""Expressions for building and rewriting URLs."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.functions.text import replace


def rewrite_link(
    href: ColumnOrName, host: str, replacements: Mapping[str, str]
) -> Column:
    """Apply literal replacements to a link, then prepend ``host`` to form an absolute URL."""
    for old, new in replacements.items():
        href = replace(href, old, new)
    return F.concat(F.lit(host), href)


def search_url(template: str, **parameters: ColumnOrName) -> Column:
    """Fill the ``{name}`` placeholders of a URL template with form-encoded column values."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(F.url_encode(as_column(parameters[name]).cast("string")))
    return F.concat(*parts)
