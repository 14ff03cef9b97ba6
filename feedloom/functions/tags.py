"""Tag strings: names joined by a literal pipe."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = "|"


def split_tags(tags: Column, sep: str = TAG_SEPARATOR) -> Column:
    """Split on the literal separator, keeping items as they are.

    ``split`` takes a regular expression, so the separator is escaped (a bare pipe
    would split between all characters). Empty items from a trailing separator or an
    empty value are kept; NULL stays NULL and so yields no items when exploded.
    """
    return F.split(tags, re.escape(sep), -1)
