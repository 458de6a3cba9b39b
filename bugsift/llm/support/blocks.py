"""Block joins that split oversized groups across tasks to bound per-task memory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bugsift.llm.support.rows import broadcast_if_few
from bugsift.llm.support.scratch import ScratchDir
from bugsift.operators.relational import union_all
from bugsift.runtime import shuffle_width

BlockPairFunction = Callable[[pa.Table, pa.Table], pa.Table]


class JoinSide(NamedTuple):
    """One side of a block join.

    ``rows`` has the join key ``group``, ``load`` is the fraction of a block that each row occupies, and
    ``identity`` lists the columns that identify a row.
    """

    rows: DataFrame
    load: Column
    identity: Sequence[str] = ("id",)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with an explicit partition count, so Spark does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_width(df.sparkSession), *keys).groupBy(*keys)


def _block_count(load: Column) -> Column:
    return greatest(ceil(F.round(F.sum(load), 6)), lit(1))


def _skip_empty_blocks(join_fn: BlockPairFunction, schema: str) -> BlockPairFunction:
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return lambda left, right: (
        join_fn(left, right) if len(left) and len(right) else empty_table
    )


def block_join(
    left: JoinSide,
    right: JoinSide,
    join_fn: BlockPairFunction,
    schema: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Apply ``join_fn`` to block pairs, covering every left-right row pair within a group exactly once.

    Most groups fit in one block pair. Oversized groups are hash-partitioned into a grid of pairs across tasks.
    Groups missing from either side are skipped. The result is valid until ``scratch`` is cleaned up.
    """
    sides = {"left": left, "right": right}
    loads = union_all(
        *(
            side.rows.select("group", side.load.alias(name))
            for name, side in sides.items()
        )
    )
    count_exprs = (_block_count(col(name)).alias(f"{name}_blocks") for name in sides)
    block_counts = loads.groupBy("group").agg(*count_exprs)
    oversized_groups = broadcast_if_few(
        scratch.table(block_counts.where("left_blocks > 1 OR right_blocks > 1"))
    )

    def partition_side(this_side: str, other_side: str) -> GroupedData:
        num_blocks, num_other_blocks = (
            coalesce(f"{name}_blocks", lit(1)) for name in (this_side, other_side)
        )
        df = sides[this_side].rows
        replicated = df.join(oversized_groups, "group", "left").select(
            *(col(name).alias(name) for name in df.columns),
            pmod(xxhash64(*sides[this_side].identity), num_blocks).alias(
                f"{this_side}_block"
            ),
            explode(sequence(lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return repartition_and_group(replicated, "group", "left_block", "right_block")

    return (
        partition_side("left", "right")
        .cogroup(partition_side("right", "left"))
        .applyInArrow(_skip_empty_blocks(join_fn, schema), schema)
    )


def block_self_join(
    side: JoinSide, join_fn: BlockPairFunction, schema: str, scratch: ScratchDir
) -> DataFrame:
    """Self-join the rows within each group, at half the cost of ``block_join``.

    Each unordered block pair is processed once. Each block is also paired with itself, in which case
    ``join_fn`` receives the same table object as both arguments.
    """
    block_counts = side.rows.groupBy("group").agg(
        _block_count(side.load).alias("blocks")
    )
    oversized_groups = broadcast_if_few(scratch.table(block_counts.where("blocks > 1")))
    num_blocks = coalesce("blocks", lit(1))
    replicated = side.rows.join(oversized_groups, "group", "left").select(
        *side.rows.columns,
        pmod(xxhash64(*side.identity), num_blocks).alias("own_block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    pair_columns = {
        "left_block": least("own_block", "other_block"),
        "right_block": greatest("own_block", "other_block"),
    }
    join_nonempty = _skip_empty_blocks(join_fn, schema)

    def join_block_pair(table: pa.Table) -> pa.Table:
        if table["left_block"][0] == table["right_block"][0]:
            return join_fn(table, table)
        is_left = pc.equal(table["own_block"], table["left_block"])
        return join_nonempty(table.filter(is_left), table.filter(pc.invert(is_left)))

    return repartition_and_group(
        replicated.withColumns(pair_columns), "group", *pair_columns
    ).applyInArrow(join_block_pair, schema)
