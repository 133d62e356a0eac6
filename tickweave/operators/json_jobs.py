"""JSON table jobs: export, strict and tolerant loading, key/value entries,
compaction, key extraction and semi-structured round trips.

They run over the stored feeds (``value`` holds one JSON record) or any typed
table, record by record, with one shuffle at most (to count each seq once).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions import jsontext as J
from tickweave.functions.json_members import members
from tickweave.operators import decode as D
from tickweave.sources.tables import read_feed, read_table

FEEDS = ("price", "tx")

# A string that reads entirely as a whole number.
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
# Full microsecond precision for zoneless timestamps in exported JSON.
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_columns(columns: list[str], ignore_nulls: bool = True) -> Column:
    """One JSON object per row holding ``columns`` in order.

    With ``ignore_nulls`` NULL fields are left out, as the feed records'
    definitions require; otherwise they are written as JSON null.
    """
    options = {"ignoreNullFields": "true" if ignore_nulls else "false",
               "timestampNTZFormat": NTZ_FORMAT}
    return F.to_json(F.struct(*columns), options)


def encode_table(df: DataFrame, key: str, ignore_nulls: bool = True) -> DataFrame:
    """Export every row of a typed table as ``key, json``."""
    return df.select(key, encode_columns(df.columns, ignore_nulls).alias("json"))


def _once(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Raw records of a feed, one per seq (copies are whole-row copies)."""
    return read_feed(spark, folder, feed).distinct()


def _both(spark: SparkSession, folder: str, job) -> DataFrame:
    parts = [job(_once(spark, folder, f), f) for f in FEEDS]
    return parts[0].unionByName(parts[1])


# --- loading ---------------------------------------------------------------------------

def tolerant(raw: DataFrame, feed: str) -> DataFrame:
    """Typed columns when a record fits the record schema, all-NULL otherwise.

    A record fits when it is one JSON object whose ``event_time`` and ``name``
    are JSON strings and whose payload is a JSON number (price) or string
    (tx), all present. Strings are kept as they are; event_time is not parsed.
    """
    payload, rule = D.PAYLOAD[feed]
    staged = raw.withColumn("_v", J.parse_single(F.col("value")))
    v = F.col("_v")
    staged = staged.withColumns({
        "_t": J.member(v, "event_time"), "_n": J.member(v, "name"),
        "_p": J.member(v, payload), "_obj": J.is_object(v)})
    want = "number" if rule == "number" else "string"
    fits = (F.col("_obj") & (J.variant_kind(F.col("_t")) == "string")
            & (J.variant_kind(F.col("_n")) == "string")
            & (J.variant_kind(F.col("_p")) == want))
    fits = F.coalesce(fits, F.lit(False))

    def as_string(c: str) -> Column:
        return F.when(fits, F.try_variant_get(F.col(c), "$", "string"))

    price = F.when(fits, F.try_variant_get(F.col("_p"), "$", "double")) \
        if feed == "price" else F.lit(None).cast("double")
    tx_name = as_string("_p") if feed == "tx" else F.lit(None).cast("string")
    return staged.select(F.lit(feed).alias("feed"), "seq", fits.alias("ok"),
                         as_string("_t").alias("event_time"), as_string("_n").alias("name"),
                         price.alias("price"), tx_name.alias("tx_name"))


def json_decode_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds loaded into typed columns; records that do not fit become NULL rows."""
    return _both(spark, folder, tolerant)


def json_encode_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Tolerantly loaded price rows exported back to JSON, NULL fields left out."""
    rows = tolerant(_once(spark, folder, "price"), "price")
    return rows.select("seq", encode_columns(["event_time", "name", "price"]).alias("json"))


class UndecodableRecord(RuntimeError):
    """Raised by a strict load that meets a record it cannot decode."""


def strict_check(raw: DataFrame, feed: str) -> DataFrame:
    """One row: whether every record decodes, and the first (smallest seq) that does not."""
    once = D.annotated_once(raw, feed)
    bad = F.col("reason") != "ok"
    first = F.min_by(F.struct("seq", "reason"), F.when(bad, F.col("seq")))
    return once.agg(first.alias("_first")).select(
        F.lit(feed).alias("feed"),
        F.col("_first.seq").isNull().alias("ok"),
        F.col("_first.seq").alias("first_bad_seq"),
        F.col("_first.reason").alias("first_bad_reason"))


def strict_decode_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed would pass a strict run, and where it would stop."""
    return strict_check(read_feed(spark, folder, "price"), "price").unionByName(
        strict_check(read_feed(spark, folder, "tx"), "tx"))


def decode_strict(raw: DataFrame, feed: str) -> DataFrame:
    """Typed rows of a feed, or ``UndecodableRecord`` naming its first bad record.

    The check is one aggregate (partial per task, one row to the driver); only
    a clean feed is decoded.
    """
    result = strict_check(raw, feed).first()
    if not result["ok"]:
        raise UndecodableRecord(
            f"{feed} record seq {result['first_bad_seq']} cannot be decoded: "
            f"{result['first_bad_reason']}")
    return D.decode(raw, feed)


# --- text forms --------------------------------------------------------------------------

def compact_records(raw: DataFrame, feed: str) -> DataFrame:
    valid = J.is_single_json(F.col("value"))
    return raw.select(F.lit(feed).alias("feed"), "seq", valid.alias("valid"),
                      F.when(valid, J.compact(F.col("value"))).alias("compact"))


def json_compact_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record validated as JSON and minified, key order and spelling kept."""
    return _both(spark, folder, compact_records)


def _object_members(raw: DataFrame) -> DataFrame:
    """Records that are one JSON object, with their members as written."""
    staged = raw.withColumn("_v", J.parse_single(F.col("value")))
    objects = staged.filter(J.is_object(F.col("_v")))
    return objects.withColumn("_members", members(J.compact(F.col("value"))))


def map_entries(raw: DataFrame, feed: str) -> DataFrame:
    """One row per top-level key of each object record; a repeated key keeps its last value."""
    m = _object_members(raw)
    last = F.expr("transform(array_distinct(transform(_members, x -> x.key)), "
                  "k -> element_at(filter(_members, x -> x.key = k), -1))")
    return m.select(F.lit(feed).alias("feed"), "seq", F.explode(last).alias("e")).select(
        "feed", "seq", "e.key", "e.value_type", "e.value_json")


def json_to_map_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Key/value rows of every record's top-level JSON object."""
    return _both(spark, folder, map_entries)


def repeated_keys(raw: DataFrame, feed: str) -> DataFrame:
    """Keys occurring more than once in a record, with their first and last values."""
    m = _object_members(raw)
    repeated = F.expr(
        "transform(filter(array_distinct(transform(_members, x -> x.key)), "
        "k -> size(filter(_members, x -> x.key = k)) > 1), "
        "k -> named_struct('key', k, 'all', filter(_members, x -> x.key = k)))")
    e = m.select(F.lit(feed).alias("feed"), "seq", F.explode(repeated).alias("e"))
    return e.select("feed", "seq", F.col("e.key").alias("key"),
                    F.size("e.all").cast("int").alias("occurrences"),
                    F.element_at("e.all", 1)["value_json"].alias("first_json"),
                    F.element_at("e.all", -1)["value_json"].alias("last_json"))


def repeated_key_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that repeat a top-level JSON key."""
    return _both(spark, folder, repeated_keys)


# --- extraction and coercion ---------------------------------------------------------------

def extract_number(value: Column) -> Column:
    """A member as a double: a JSON number, or a string that is entirely a decimal number."""
    kind = J.variant_kind(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(kind == "number", F.try_variant_get(value, "$", "double"))
            .when((kind == "string") & text.rlike(J.DECIMAL_TEXT), text.try_cast("double")))


def extract_whole(value: Column) -> Column:
    """A member as a 64-bit whole number: a JSON number with no fractional part, or
    a string that is entirely such a number; NULL otherwise."""
    kind = J.variant_kind(value)
    text = F.try_variant_get(value, "$", "string")
    exact = F.try_variant_get(value, "$", "decimal(38,10)")
    near = F.try_variant_get(value, "$", "double")  # keeps fractions too small for the decimal
    from_number = F.when((exact == F.floor(exact)) & (near == F.floor(near)), F.try_variant_get(value, "$", "bigint"))
    from_text = F.when(text.rlike(WHOLE_TEXT),
                       F.regexp_replace(text, r"\.0*$", "").try_cast("bigint"))
    return F.when(kind == "number", from_number).when(kind == "string", from_text)


def extract_key(text: Column, key: str, convert) -> Column:
    """Top-level ``key`` of a JSON object text converted by ``convert``; NULL when the
    text is not an object or the key is missing."""
    v = J.parse_single(text)
    return F.when(J.is_object(v), convert(J.member(v, key)))


def json_extract_price(spark: SparkSession, folder: str) -> DataFrame:
    """The price key of each price record as a typed column."""
    raw = _once(spark, folder, "price")
    staged = raw.withColumn("_v", J.parse_single(F.col("value")))
    v = F.col("_v")
    return staged.select("seq", v.isNotNull().alias("well_formed"),
                         F.when(J.is_object(v), extract_number(J.member(v, "price")))
                         .alias("price"))


def events_props_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Key ``k`` of the events table's JSON ``props`` as a whole number."""
    ev = read_table(spark, folder, "events")
    staged = ev.withColumn("_v", J.parse_single(F.col("props")))
    v = F.col("_v")
    return staged.select("event_id", F.when(J.is_object(v), extract_whole(J.member(v, "k")))
                         .alias("k"))


def events_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every events row as one JSON object, NULL fields left out."""
    return encode_table(read_table(spark, folder, "events"), "event_id")


def field_coercion(raw: DataFrame, feed: str) -> DataFrame:
    ann = D.annotate(raw, feed).filter(~F.col("reason").isin("not_json", "not_object"))
    value_num = F.col("price") if feed == "price" else F.lit(None).cast("double")
    tx_name = F.col("tx_name") if feed == "tx" else F.lit(None).cast("string")
    return ann.select(F.lit(feed).alias("feed"), "seq", "event_time", "name",
                      tx_name.alias("tx_name"), value_num.alias("value_num"))


def json_field_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Each object record's fields read with the feeds' text and number coercions."""
    return _both(spark, folder, field_coercion)


def variant_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded prices packed into one variant and read back by requested type."""
    prices = D.decode(read_feed(spark, folder, "price"), "price")
    packed = prices.select("seq", F.to_variant_object(
        F.struct("event_time", "name", "price")).alias("_v"))
    v = F.col("_v")
    price = F.try_variant_get(v, "$.price", "double")
    whole = (price == F.floor(price)) & (price >= -9.223372036854775808e18) \
        & (price < 9.223372036854775808e18)
    name = F.try_variant_get(v, "$.name", "string")
    return packed.select(
        "seq",
        F.try_variant_get(v, "$.event_time", "string").alias("event_time"),
        name.alias("name"),
        price.alias("price"),
        F.when(whole, F.try_variant_get(v, "$.price", "bigint")).alias("price_int"),
        F.when(name.rlike(r"^[+-]?[0-9]+\z"), F.try_variant_get(v, "$.name", "bigint"))
        .alias("name_num"))
