"""Top-level members of JSON objects with their values' text as written.

Spark's JSON readers re-print numbers (``1.50`` becomes ``1.5``) and merge
repeated keys, so the raw member text cannot come from them. This Arrow-batched
helper splits an already compacted object text (see ``jsontext.compact``) into
its members with Python's C-accelerated JSON scanner; all grouping and
filtering of the members stays in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the function instead of by name, so Python
# workers can run it without this package being installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_TYPE = "array<struct<pos:int,key:string,value_type:string,value_json:string>>"

def _kind(value) -> str:
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "number"


def split_members(text: str | None, decoder: json.JSONDecoder | None = None
                  ) -> list[dict] | None:
    """Members of one compact JSON object text, in order; None if it is not one."""
    if text is None or not text.startswith("{"):
        return None
    decoder = decoder or json.JSONDecoder()
    out = []
    pos = 1
    if text.startswith("}", pos):
        return out
    while True:
        key, pos = decoder.raw_decode(text, pos)
        pos += 1  # the colon
        value, end = decoder.raw_decode(text, pos)
        # Half of a surrogate pair, written as an escape, is no character.
        key = key.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        out.append({"pos": len(out), "key": key, "value_type": _kind(value),
                    "value_json": text[pos:end]})
        if text.startswith("}", end):
            return out
        pos = end + 1  # the comma


def _split_batch(texts: pd.Series) -> pd.Series:
    decoder = json.JSONDecoder()
    return texts.map(lambda text: split_members(text, decoder))


def members(compact_object_text: Column) -> Column:
    """Array of ``pos, key, value_type, value_json`` for a compact JSON object text."""
    return F.pandas_udf(_split_batch, MEMBER_TYPE)(compact_object_text)
