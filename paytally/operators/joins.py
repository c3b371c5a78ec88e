"""Joins whose broadcast side has a checked size and whose busy keys do not crowd one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from paytally.operators.frames import estimate_input_bytes
from paytally.session import materialize

BROADCAST_BYTES = 8 << 20
BROADCAST_ROWS = 500_000

# A key is hot from this many rows on.
HOT_KEY_ROWS = 20_000
# Only the heaviest hot keys are treated specially. Each of the others then holds less than a
# ten-thousandth of the rows, and takes the ordinary path to the same result.
HOT_KEY_LIMIT = 10_000
# How often a key at the hot threshold is expected to appear in the sample that looks for it.
_SAMPLE_HITS = 50
# The column by which a join around hot keys shuffles its rows.
SHUFFLE_KEY = "_key"

# The most 64-bit words in a sieve. So many hold ten million keys with 6% of false positives.
SIEVE_WORDS = 1 << 20


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a narrow table if its files are small or, failing that, its rows are few."""
    return (
        broadcast(table)
        if estimate_input_bytes(table) <= BROADCAST_BYTES
        else broadcast_if_few_rows(table)
    )


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Compute narrow ``rows`` once and broadcast them if they turn out to be few."""
    counted = materialize(rows)
    return broadcast(counted) if is_broadcastable(counted) else counted


def is_broadcastable(rows: DataFrame) -> bool:
    """Count narrow ``rows`` and tell whether they may be broadcast."""
    return rows.count() <= BROADCAST_ROWS


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """At most ``HOT_KEY_LIMIT`` values of ``keys`` that are hot, judging by a sample.

    The sample only decides which path a key's rows take. All rows are processed either way.
    """
    fraction = min(1.0, _SAMPLE_HITS / HOT_KEY_ROWS)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return _top_by_weight(counts, "count", HOT_KEY_ROWS * fraction).drop("count")


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    together: Sequence[str] = (),
) -> DataFrame:
    """Left-join an aggregate, with one row per ``key``, to rows that are skewed on that key.

    Adaptive execution cannot split a skewed join whose other side is an aggregate. So the lookup's
    ``weight`` column, a rough count of the rows with that key, tells which keys are hot.

    Args:
        together: Columns that cut a hot key's rows into small groups. Each group then stays in one
            task and shares the added column ``PLACE``, and grouping by that needs no new shuffle.
    """
    # With the same filter and columns on both paths, they share one computation of the lookup.
    shared = lookup.where(f"{key} IS NOT NULL AND {weight} >= 0")
    return _skew_join(
        rows, shared, _top_by_weight(shared, weight, HOT_KEY_ROWS), key, together
    )


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a stored table of any size, with one row per ``key``, to possibly skewed rows.

    Of a large table, only the range of the rows' keys is read and only their entries are shuffled.
    """
    if estimate_input_bytes(table) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, "left")
    least, greatest = rows.agg(F.min(key), F.max(key)).first()
    nearby = table.where(col(key).between(least, greatest))
    hot = nearby.join(broadcast(find_hot_keys(rows, [key])), key, "left_semi")
    wanted, _ = split_by_key_filter(nearby, rows.select(key))
    return _skew_join(rows, wanted, hot, key)


def split_by_key_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those that may be in ``keys`` and the others.

    Rows are compared on all columns of ``keys``. The keys are folded into a Bloom filter of at most
    ``SIEVE_WORDS`` rows, so the broadcast is bounded however many there are. More keys only let
    more surplus rows into the first part, which a join that follows then tells apart.
    """
    values = [col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    digest = xxhash64(*values)
    word = pmod(digest, lit(SIEVE_WORDS))
    one, other, third = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(digest, at).cast("int")
        )
        for at in (40, 48, 56)
    )
    bits = one.bitwiseOR(other).bitwiseOR(third)
    bloom = broadcast(
        keys.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    )
    passes = (word == bloom["_word"]) & (bloom["_bits"].bitwiseAND(bits) == bits)
    return rows.join(bloom, passes, "left_semi"), rows.join(bloom, passes, "left_anti")


def filter_by_keys(rows: DataFrame, needed: Sequence[DataFrame]) -> DataFrame:
    """Keep the rows whose values occur in each of the ``needed`` frames.

    Rows are sieved before any shuffle. The values are stored first, so that adaptive execution can
    broadcast them if they are few and split a busy value if they are not.
    """
    stored = [materialize(keys.distinct()) for keys in needed]
    columns = rows.columns
    for keys in stored:
        rows, _ = split_by_key_filter(rows, keys)
    for keys in stored:
        rows = rows.join(keys, keys.columns, "left_semi")
    return rows.select(*columns)


def _top_by_weight(rows: DataFrame, weight: str, threshold: float) -> DataFrame:
    return (
        rows.where(f"{weight} >= {threshold}")
        .orderBy(desc(weight))
        .limit(HOT_KEY_LIMIT)
    )


def _skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot: DataFrame,
    key: str,
    together: Sequence[str] = (),
) -> DataFrame:
    """Serve the ``hot`` part of the lookup by broadcast and the rest by a shuffle join.

    Rows that are served already, and rows with a null key, need nothing from the shuffle join.
    They pass through it under a scattered stand-in key, and whatever that matches is ignored.
    """
    entry = f"struct({', '.join(name for name in lookup.columns if name != key)})"
    pending = f"_hot IS NULL AND {key} IS NOT NULL"
    scattered_by = [key, *together] if together else rows.columns
    kept = [*rows.columns, SHUFFLE_KEY] if together else rows.columns
    stand_in = f"cast(xxhash64({', '.join(scattered_by)}) AS {dict(rows.dtypes)[key]})"
    return (
        rows.join(broadcast(hot.selectExpr(key, f"{entry} AS _hot")), key, "left")
        .selectExpr("*", f"if({pending}, {key}, {stand_in}) AS {SHUFFLE_KEY}")
        .join(
            lookup.selectExpr(f"{key} AS {SHUFFLE_KEY}", f"{entry} AS _other"),
            SHUFFLE_KEY,
            "left",
        )
        .selectExpr(*kept, f"if({pending}, _other, _hot) AS _entry")
        .selectExpr("* EXCEPT (_entry)", "_entry.*")
    )
