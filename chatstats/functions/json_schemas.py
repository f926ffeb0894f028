"""Parsing of the JSON bodies returned by the catalog and directory services.

``from_json`` yields null for bodies that are cut off, are error objects or
have the wrong shape, which is how unusable responses are recognised. Only the
fields the jobs read are declared. List elements are parsed one by one, so an
element of a wrong type costs only itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# {"emoticon_sets": {"<set id>": [{"id": N, "code": "..."}, ...], ...}}
EMOTICON_SETS_BODY = "emoticon_sets map<string, string>"

# {"emoticons": [{"id": N, "code": "...", "emoticon_set": N}, ...]}
EMOTICONS_BODY = "emoticons array<string>"


def elements(texts: Column, fields: str) -> Column:
    """The objects in an array of JSON texts; other elements have only null fields."""
    return F.transform(texts, lambda text: F.from_json(text, fields))


# {"data": [{"user_name": "...", "viewer_count": N, ...}], "pagination": {"cursor": "..."}}
DIRECTORY_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("user_name", T.StringType()),
                        T.StructField("viewer_count", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField("pagination", T.StructType([T.StructField("cursor", T.StringType())])),
    ]
)

# The same with the elements of "data" unparsed.
DIRECTORY_BODY_TEXTS = "data array<string>"
