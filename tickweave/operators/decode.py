"""Decode raw feed records into typed price ticks and transactions.

A record is one JSON object. Decoding follows the feeds' own reading rules:

* ``value`` must be exactly one JSON text (surrounding white space allowed);
  a byte-order mark, single quotes, truncation or trailing text make it bad.
* It must be an object; a repeated key counts by its last occurrence.
* ``event_time``, ``name`` and the payload field (``price`` or ``tx_name``)
  must all be present. Text fields and numbers are coerced as in
  ``functions.jsontext.as_text`` and ``as_number``.
* ``event_time`` must read as a lenient event time; the typed row keeps the
  original text and adds ``event_ts``.

Failures carry the first reason that applies: ``not_json``, ``not_object``,
``missing_field`` or ``bad_event_time``. Good records carry ``ok``.

Copies of a record share its ``seq``; every job counts a seq once. Copies are
whole-row copies, so every column derived from a record is equal across its
copies and ``distinct()`` drops them: it plans as a hash aggregate on the
columns, where ``dropDuplicates(["seq"])`` would keep ``first()`` of string
columns and fall back to sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions import jsontext as J
from tickweave.functions.event_time import with_lenient_event_ts

# Payload field of each feed and how it is coerced.
PAYLOAD = {"price": ("price", "number"), "tx": ("tx_name", "text")}

REASONS = ("not_json", "not_object", "missing_field", "bad_event_time")


def annotate(raw: DataFrame, feed: str) -> DataFrame:
    """Add the decoded fields and a ``reason`` column to raw feed records.

    Keeps every input column and row. The work is staged in projections so
    the JSON text is parsed once and the time text matched once per row, and
    ends in a one-row generator. Catalyst pushes filters through projections
    by inlining them, so a later filter on a decoded column (a ``reason``
    test, or the not-null keys a join infers) would otherwise parse every
    record a second time; it cannot pass a generator's output.
    """
    payload, rule = PAYLOAD[feed]
    value = F.col("value")
    checked = raw.withColumns({
        "_v0": F.try_parse_json(value),
        "_one": J.is_single_json_counts(value),
    })
    parsed = checked.withColumn("_v", F.when(F.col("_one"), F.col("_v0"))).drop("_v0", "_one")
    v = F.col("_v")
    members = parsed.withColumns({
        "_obj": J.is_object(v),
        "_m_event_time": J.member(v, "event_time"),
        "_m_name": J.member(v, "name"),
        "_m_payload": J.member(v, payload),
    })
    coerce = J.as_number if rule == "number" else J.as_text
    fields = members.withColumns({
        "event_time": J.as_text(F.col("_m_event_time")),
        "name": J.as_text(F.col("_m_name")),
        payload: coerce(F.col("_m_payload")),
    })
    timed = with_lenient_event_ts(fields, "event_time", "event_ts")
    missing = (F.col("_m_event_time").isNull() | F.col("_m_name").isNull()
               | F.col("_m_payload").isNull())
    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~F.col("_obj"), F.lit("not_object"))
              .when(missing, F.lit("missing_field"))
              .when(F.col("event_ts").isNull(), F.lit("bad_event_time"))
              .otherwise(F.lit("ok")))
    out = timed.withColumn("reason", reason)
    decoded = ["event_time", "name", payload, "event_ts", "reason"]
    kept = [c for c in raw.columns if c not in decoded]
    return out.select(*kept, F.inline(F.array(F.struct(*decoded))))


def decoded_columns(feed: str) -> list[str]:
    return ["seq", "event_time", "name", PAYLOAD[feed][0], "event_ts"]


def decode(raw: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the records that decode, one per seq.

    ``keep`` names extra raw columns to carry along (such as ``shard`` or
    ``arrival_ts``). Copies share all columns, so any copy may represent a
    seq.
    """
    good = annotate(raw, feed).filter(F.col("reason") == "ok")
    return good.select(*decoded_columns(feed), *keep).distinct()


def annotated_once(raw: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record once per seq, decoded fields and ``reason`` included."""
    cols = decoded_columns(feed) + list(keep) + ["reason"]
    return annotate(raw, feed).select(*cols).distinct()


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Records that fail decoding, one per seq, with the raw columns and reason."""
    bad = annotate(raw, feed).filter(F.col("reason") != "ok")
    return bad.select(F.lit(feed).alias("feed"), "seq", "shard", "arrival_ts", "value",
                      "reason").distinct()


def double_prices(prices: DataFrame) -> DataFrame:
    """The branch of decoded prices with each price doubled."""
    return prices.withColumn("price", F.col("price") * 2)
