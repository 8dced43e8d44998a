"""Bitmap semi join for filtering a table by millions of ids without shuffling it.

Stored as rows, a month's ids soon become too large to broadcast, and a semi join then shuffles the
full history only to discard most of it. Packed into bitmaps of adjacent ids, they can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.operators.skew import lookup

SemiJoin = Callable[[DataFrame, DataFrame, str], DataFrame]

# Below this count, Spark can broadcast the ids without packing.
MIN_PACKED_IDS = 50_000
# Each block is a bitmap of 2**10 ids. MAX_BLOCKS blocks take a few tens of megabytes.
BLOCK_BITS = 10
MAX_BLOCKS = 250_000

_WORDS_PER_BLOCK = 2**BLOCK_BITS // 64


def _semi_lookup(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return lookup(table, ids, key, how="left_semi")


def bitmap_semi_join(
    table: DataFrame, rows: DataFrame, key: str, otherwise: SemiJoin = _semi_lookup
) -> DataFrame:
    """Return the rows of ``table`` whose id occurs in ``rows``. Null ids never match.

    Falls back to ``otherwise`` if the ids are too few to be worth packing or too sparse to
    broadcast. The result is exact either way. Note that ``rows`` is evaluated twice.
    """
    ids = rows.select(key)
    block_id = F.shiftright(key, BLOCK_BITS)
    id_count, block_count = ids.select(
        F.count(key), F.approx_count_distinct(block_id)
    ).first()
    if id_count < MIN_PACKED_IDS or block_count > MAX_BLOCKS:
        return otherwise(table, ids, key).select(table.columns)
    word_index = f"int(shiftright({key}, 6) & {_WORDS_PER_BLOCK - 1})"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    word_exprs = ", ".join(
        f"bit_or(if({word_index} = {n}, {bit_mask}, 0L))"
        for n in range(_WORDS_PER_BLOCK)
    )
    bitmaps = ids.groupBy(block_id.alias("id_block")).agg(
        F.expr(f"array({word_exprs}) AS id_words")
    )
    is_member = (block_id == F.col("id_block")) & F.expr(
        f"(id_words[{word_index}] & {bit_mask}) != 0"
    )
    return table.join(F.broadcast(bitmaps), is_member, "left_semi")
