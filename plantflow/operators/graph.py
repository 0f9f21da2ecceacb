"""Connected components of the part-code / part-name graph of the standards sheet.

Codes and names are the two node kinds; every sheet row links its code to
its name.  Components are labelled by their smallest code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.text import no_ascii_spaces, squeeze_key, trim_text
from plantflow.operators.components import connected_components


def part_nodes_and_edges(standards: DataFrame):
    keyed = standards.select(
        squeeze_key("part_code").alias("code"),
        no_ascii_spaces(F.upper(trim_text("part_name"))).alias("name"),
    )
    codes = keyed.filter(F.col("code") != "").select("code").distinct()
    names = keyed.filter(F.col("name") != "").select("name").distinct()
    edges = keyed.filter((F.col("code") != "") & (F.col("name") != "")).distinct()
    return codes, names, edges


def part_identity_components(standards: DataFrame) -> DataFrame:
    codes, names, edges = part_nodes_and_edges(standards)
    # The prefixes keep a code apart from an equal name, and put codes first.
    links = edges.select(F.concat(F.lit("code "), "code").alias("a"), F.concat(F.lit("name "), "name").alias("b"))
    kind, node = F.substring_index("tagged", " ", 1), F.substring("tagged", 6, 1 << 30)
    tagged = (codes.select(F.concat(F.lit("code "), "code").alias("tagged"))
              .unionByName(names.select(F.concat(F.lit("name "), "name").alias("tagged"))))
    found = connected_components(links).withColumnRenamed("node", "tagged")
    component = F.coalesce(F.substring("component", 6, 1 << 30), F.when(kind == "code", node))
    nodes = (tagged.join(found, "tagged", "left")
             .select(kind.alias("node_type"), node.alias("node"), component.alias("component")))
    sizes = (nodes.filter(F.col("component").isNotNull())
             .groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return (nodes.join(sizes, "component", "left")
            .select("node_type", "node", "component",
                    F.coalesce(F.col("size"), F.lit(1)).cast("bigint").alias("size")))
