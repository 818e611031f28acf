"""Column expressions for extracting links from HTML."""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    zip_with,
)

from quartermill.functions.columns import named_struct

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE}|(?!\s*+=))"

# Also consume comments, raw-text elements and other tags, so that an anchor embedded in one of them
# is not mistaken for a link. Only anchors populate the capture group.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<script(?=[\s/>]).*?(?:</script[\s/>]|\z)",
        r"<style(?=[\s/>]).*?(?:</style[\s/>]|\z)",
        rf"<a(?=[\s/>])(?:href\s*+=\s*+({_VALUE})|{_ATTRIBUTE})*+>",
        rf"<[a-z][^\s/>]*+(?:{_ATTRIBUTE})*+>",
    ]
)


def hrefs(page: Column) -> Column:
    """Extract anchor ``href`` values in document order, without decoding HTML entities."""
    raw_hrefs = array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")
    return transform(
        raw_hrefs, lambda href: regexp_replace(href, r"""(?s)\A(["'])(.*)\1\z""", "$2")
    )


def decode_entities(texts: Column) -> Column:
    """Decode named and numeric HTML entities in every item of a non-null array.

    Only items that contain an ampersand are sent to the pandas UDF.
    """

    @pandas_udf("array<string>")
    def unescape(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda items: [html.unescape(item) for item in items])

    indexed = transform(texts, lambda text, idx: named_struct(place=idx, text=text))
    plain = F.filter(indexed, lambda item: ~item.text.contains("&"))
    encoded = F.filter(indexed, lambda item: item.text.contains("&"))
    decoded = zip_with(
        encoded.place,
        unescape(encoded.text),
        lambda idx, text: named_struct(place=idx, text=text),
    )
    return sort_array(concat(plain, decoded)).text
