"""Small corpora and shared test helpers. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and\ttrailing \n\n white   space \r\n",
    "no\u00a0break\u2003em\u0085next\x1cfile \u3000 \u00a0x",
    "İstanbul STRAßE ΟΔΟΣ J\u030c e\u0301 É. 漢字 🙂🙂 \x00 nul",
    "It's 1,234.50! <|endoftext|> <|ENDOFTEXT|> don't... A.B, x$$$",
]


def table(spark, rows, schema_ddl, num_partitions=3):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.repartition(num_partitions)


def documents(spark, rows, num_partitions=3):
    return table(spark, rows, "doc_id long, text string", num_partitions)


def add_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal columns, plus one that needs quoting."""
    extra_columns = ("version", "lane", "_result", "_facts", "_doc_id", "a.b`c", *names)
    return df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words, seed):
    """Return ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
