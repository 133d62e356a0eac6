"""The two windowed left joins of the job, and the whole-job join.

For one symbol and minute (a *group*) with prices P (n of them) and
transactions T (m of them):

* the first join pairs each price with every transaction of its group, or
  emits it once with ``Not Found`` defaults when T is empty (n * max(m, 1) rows);
* the second join pairs each first-join row with every doubled price of P,
  so a group yields n * max(m, 1) * n rows.

Both joins are equi-joins on ``(name, window_start)``, so Spark plans them as
hash-partitioned sort-merge joins: each group meets in one partition and no
pair outside a group is ever formed.

Groups whose output would be very large are split: their prices are spread
over ``price_parts``, their transactions over ``tx_parts`` and their doubled
prices over ``double_parts``, and each combination of parts is joined on its own,
so a hot group's output is produced by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions.event_time import window_start
from tickweave.operators.small import BROADCAST_ROW_LIMIT

NOT_FOUND = "Not Found"
KEY = ["name", "window_start"]
PARTS = ["price_part", "tx_part", "double_part"]
JOINED_COLUMNS = ["name", "event_time", "tx_name", "price", "check_name",
                  "check_event_time"]
OUTPUT_COLUMNS = JOINED_COLUMNS + ["double_price"]

# Output rows one task should produce for a single group before it is split.
DEFAULT_SPLIT_ROWS = 2_000_000


def fill_unmatched(matched: F.Column, value: F.Column, default) -> F.Column:
    """``value`` for rows that found a partner, ``default`` for rows that did not.

    The test is on the match, not on the value, so a matched NULL stays NULL.
    """
    return F.when(matched, value).otherwise(F.lit(default))


def with_window(df: DataFrame, window_seconds: int = 60) -> DataFrame:
    return df.withColumn("window_start", window_start(F.col("event_ts"), window_seconds))


def _distinct(df: DataFrame, dedup_key: str | None, salted: bool,
              keep_groups: F.Column | None = None) -> DataFrame:
    """Co-locate each group (and its parts), drop copies and undecodable rows.

    Copies of one record share its key, so they fall into the same group; the
    exchange that serves the join also serves the de-duplication. Rows carrying
    a ``reason`` other than ``ok`` are dropped after it, where the filter cannot
    be pushed back into the decoding projections. ``keep_groups`` optionally
    restricts the groups by a predicate on ``window_start``.
    """
    part_cols = KEY + (PARTS if salted else [])
    # A row without a symbol or minute belongs to no group. Testing the keys
    # on every side also makes the prices' and doubled prices' exchanges
    # identical (a join infers this test only for its right side), so Spark
    # reuses one exchange and decodes the prices once.
    df = df.filter(F.col("name").isNotNull() & F.col("window_start").isNotNull())
    df = df.repartition(*part_cols)
    if dedup_key is not None:
        # Copies are whole-row copies: a hash aggregate on all columns drops
        # them inside the partitions this exchange already formed.
        df = df.distinct()
    if "reason" in df.columns:
        df = df.filter(F.col("reason") == "ok").drop("reason")
    if keep_groups is not None:
        df = df.filter(keep_groups)
    return df


def _extra(df: DataFrame, dedup_key: str | None) -> list[str]:
    return ([dedup_key] if dedup_key else []) + (["reason"] if "reason" in df.columns else [])


def _prices_side(prices: DataFrame, dedup_key: str | None,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    return prices.select(*KEY, "event_time", "price", *carry, *_extra(prices, dedup_key))


def _txs_side(txs: DataFrame, dedup_key: str | None) -> DataFrame:
    return txs.select(*KEY, F.col("event_time").alias("check_event_time"), "tx_name",
                      *_extra(txs, dedup_key)).withColumn("_tx", F.lit(True))


def price_tx_join(prices: DataFrame, txs: DataFrame, not_found: str = NOT_FOUND,
                  keys: list[str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """First join: prices left-joined to transactions of the same group.

    Inputs carry ``name, window_start`` plus ``event_time, price`` (prices) and
    ``check_event_time, tx_name, _tx`` (transactions). A price marked
    ``has_txs`` meets its transactions in parts, so one that is empty says
    nothing about the price.
    """
    keys = keys or KEY
    j = prices.join(txs, on=keys, how="left")
    matched = F.col("_tx").isNotNull()
    if "has_txs" in prices.columns:
        j = j.filter(matched | ~F.col("has_txs"))
    return j.select(
        *[c for c in keys if c != "name"],
        "name", "event_time",
        fill_unmatched(matched, F.col("tx_name"), not_found).alias("tx_name"),
        "price",
        fill_unmatched(matched, F.col("name"), not_found).alias("check_name"),
        fill_unmatched(matched, F.col("check_event_time"), not_found).alias("check_event_time"),
        *carry,
    )


def double_price_join(first: DataFrame, doubled: DataFrame, missing: float = 0.0,
                      keys: list[str] | None = None, keep_window: bool = False, how: str = "left") -> DataFrame:
    """Second join: first-join rows left-joined to every doubled price of the group.

    ``doubled`` carries the keys and ``double_price``. A row without a partner,
    or whose partner's doubled price is NULL, gets ``missing``.
    """
    keys = keys or KEY
    j = first.join(doubled.withColumn("_d", F.lit(True)), on=keys, how=how)
    return j.select(*JOINED_COLUMNS,
                    F.coalesce(F.col("double_price"), F.lit(missing)).alias("double_price"),
                    *(["window_start"] if keep_window else []))


def group_sizes(prices: DataFrame, txs: DataFrame) -> DataFrame:
    """Prices, transactions and output rows per group.

    Counted over the rows given; both counts aggregate map-side before the
    shuffle, so a hot group costs one partial count per task.
    """
    p = prices.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_prices"))
    t = txs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_txs"))
    g = p.join(t, on=KEY, how="full")
    n = F.coalesce(F.col("n_prices"), F.lit(0))
    m = F.coalesce(F.col("n_txs"), F.lit(0))
    return g.select(*KEY, n.alias("n_prices"), m.alias("n_txs"),
                    (n * F.greatest(m, F.lit(1)) * n).alias("out_rows"))


def _decoded_once(df: DataFrame) -> DataFrame:
    """Decoder output written once, so that counting groups and joining do not both parse it."""
    if "reason" not in df.columns:
        return df
    return df.filter(F.col("reason") == "ok").drop("reason").checkpoint()


def split_plan(sizes: DataFrame, split_rows: int) -> DataFrame:
    """The groups of ``group_sizes`` whose output exceeds ``split_rows``, with the parts of each side.

    A part gives about ``split_rows`` rows. Prices are split first, then
    transactions, then doubled prices, each into no more parts than it has rows.
    """
    parts = F.ceil(F.col("out_rows") / split_rows)
    return sizes.filter(F.col("out_rows") > split_rows) \
        .withColumn("price_parts", F.least("n_prices", parts)) \
        .withColumn("tx_parts", F.greatest(F.lit(1), F.least("n_txs", F.ceil(parts / F.col("price_parts"))))) \
        .withColumn("double_parts", F.ceil(parts / (F.col("price_parts") * F.col("tx_parts"))))


def hot_groups(prices: DataFrame, txs: DataFrame, split_rows: int) -> DataFrame | None:
    """The ``split_plan`` of the groups of two inputs.

    None when no group is that large. Rows without a symbol or minute belong to
    no group.
    """
    hot = split_plan(group_sizes(prices.select(*KEY).dropna(), txs.select(*KEY).dropna()), split_rows) \
        .select(*KEY, (F.col("n_txs") > 0).alias("has_txs"), *(f"{part}s" for part in PARTS)).checkpoint()
    found = hot.count()
    if not found:
        return None
    return F.broadcast(hot) if found <= BROADCAST_ROW_LIMIT else hot


def _in_parts(df: DataFrame, hot: DataFrame, own: str, source: list[str]) -> DataFrame:
    """Each row in one of its group's parts of kind ``own``, copied to all parts of other kinds."""
    df = df.join(hot, on=KEY, how="left").withColumn("has_txs", F.coalesce("has_txs", F.lit(False)))
    for part in PARTS:
        count = F.coalesce(f"{part}s", F.lit(1))
        df = df.withColumn(part, F.pmod(F.xxhash64(*source), count) if part == own
                           else F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    return df.drop(*(f"{part}s" for part in PARTS), *([] if own == "price_part" else ["has_txs"]))


def minute_join(prices: DataFrame, txs: DataFrame, *, dedup_key: str | None = "seq",
                window_seconds: int = 60, not_found: str = NOT_FOUND,
                missing_price: float = 0.0, split_rows: int | None = DEFAULT_SPLIT_ROWS,
                with_first: bool = False,
                keep_groups: F.Column | None = None,
                keep_window: bool = False,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """The whole job's joins over typed prices and transactions.

    ``prices``: ``event_time, name, price, event_ts`` (and ``dedup_key``).
    ``txs``: ``event_time, name, tx_name, event_ts`` (and ``dedup_key``).
    Rows sharing ``dedup_key`` are copies and count once; with ``dedup_key``
    None every row counts. Inputs may carry the decoder's ``reason``; rows
    that did not decode are dropped after de-duplication. ``keep_groups``
    restricts the output to groups whose ``window_start`` satisfies it;
    ``keep_window`` adds the group's ``window_start`` to the output, and
    ``carry`` names further price columns kept on first-join rows. With ``split_rows`` set, groups whose output would
    exceed it are split over several tasks (one extra aggregate pass to find
    them). Returns the seven output columns; with ``with_first`` the first
    join's rows are returned instead (six columns).
    """
    p = _prices_side(with_window(prices, window_seconds), dedup_key, carry)
    t = _txs_side(with_window(txs, window_seconds), dedup_key)
    hot = None
    if split_rows is not None:
        if keep_groups is not None:
            p, t = p.filter(keep_groups), t.filter(keep_groups)
        p, t = _decoded_once(p), _decoded_once(t)
        hot = hot_groups(p, t, split_rows)
    if hot is None:
        p_side = _distinct(p, dedup_key, salted=False, keep_groups=keep_groups)
        t_side = _distinct(t, dedup_key, salted=False, keep_groups=keep_groups)
        keys = KEY
        d_side = p_side
    else:
        keys = KEY + PARTS
        price_source = [dedup_key] if dedup_key else ["event_time", "price"]
        tx_source = [dedup_key] if dedup_key else ["check_event_time", "tx_name"]
        p_side = _distinct(_in_parts(p, hot, "price_part", price_source), dedup_key, salted=True,
                           keep_groups=keep_groups)
        t_side = _distinct(_in_parts(t, hot, "tx_part", tx_source), dedup_key, salted=True,
                           keep_groups=keep_groups)
        d_side = _distinct(_in_parts(p.drop(*carry), hot, "double_part", price_source), dedup_key, salted=True,
                           keep_groups=keep_groups)
    first = price_tx_join(p_side.drop(*([dedup_key] if dedup_key else [])),
                          t_side.drop(*([dedup_key] if dedup_key else [])),
                          not_found=not_found, keys=keys, carry=carry)
    if with_first:
        return first.select(*JOINED_COLUMNS, *carry,
                            *(["window_start"] if keep_window else []))
    doubled = d_side.select(*keys, (F.col("price") * 2).alias("double_price"))
    # Every price meets at least its own double, but equal prices may leave other parts of a split group empty.
    return double_price_join(first, doubled, missing=missing_price, keys=keys,
                             keep_window=keep_window, how="left" if hot is None else "inner")
