"""Build nested documents from relational tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.membership import bloom_prefilter_compact
from sparkdocs.plans.scratch import materialize


class Nested(NamedTuple):
    """Parent rows with their nested children, and the child rows that have no parent."""

    parents: DataFrame
    orphans: DataFrame


def embed_one(
    df: DataFrame, lookup: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    """Add the matching ``lookup`` row as a struct, or null if none matches. ``join_key`` must be unique in ``lookup``."""
    lookup_struct = F.struct(*lookup.drop(join_key).columns).alias(output_column)
    return join_skewed(df, lookup.select(join_key, lookup_struct), [join_key], "left")


def embed_many(
    parents: DataFrame, children: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    """Add the matching ``children`` as an array of structs, sorted ascending by their columns, keeping duplicates.

    Orphans are filtered out before aggregation, so any number of them may share a key.
    """
    child_array = F.sort_array(
        F.collect_list(F.struct(*children.drop(join_key).columns))
    ).alias(output_column)
    grouped_children = (
        join_skewed(children, parents.select(join_key), [join_key], "left_semi")
        .groupBy(join_key)
        .agg(child_array)
    )
    return parents.join(grouped_children, join_key, "left").withColumn(
        output_column, F.coalesce(output_column, F.array())
    )


def find_orphans(children: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Return the ``children`` with no matching parent. Keys are compared first, so few other rows are shuffled."""
    parent_keys = parents.select(join_key)
    orphan_keys = materialize(
        children.select(join_key).distinct().join(parent_keys, join_key, "left_anti")
    )
    return join_skewed(
        bloom_prefilter_compact(children, orphan_keys, [join_key]),
        parent_keys,
        [join_key],
        "left_anti",
    )


def build_order_documents(
    orders: DataFrame,
    lineitem: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    part: DataFrame,
) -> Nested:
    """Return each order as ``order_key`` and a ``source`` struct with its customer and lines, plus orphaned lines."""
    nations = nation.selectExpr("n_nationkey AS c_nationkey", "n_name AS nation")
    customers = join_skewed(customer, nations, ["c_nationkey"], "left")
    customers = customers.selectExpr(
        "c_custkey AS o_custkey", "c_name AS name", "nation"
    )
    parts = part.selectExpr("p_partkey AS l_partkey", "p_name")
    lines = join_skewed(lineitem, parts, ["l_partkey"], "left").selectExpr(
        "l_orderkey AS o_orderkey",
        "l_linenumber AS line_no",
        "p_name AS part_name",
        "l_quantity AS quantity",
        "l_extendedprice AS price",
    )
    nested = embed_many(
        embed_one(orders, customers, "o_custkey", "customer"),
        lines,
        "o_orderkey",
        "lines",
    )
    source = "struct(o_orderstatus AS status, o_orderdate AS ordered_at, o_totalprice AS total_price, customer, lines)"
    return Nested(
        nested.selectExpr("o_orderkey AS order_key", f"{source} AS source"),
        find_orphans(
            lineitem, orders.selectExpr("o_orderkey AS l_orderkey"), "l_orderkey"
        ),
    )
