"""Fixity audit of web archive replicas with Merkle trees over records and offset ranges.

A leaf is the SHA-256 of one WARC record, placed by the record's id. A node hashes up to 16 neighbouring
children, up to one root per archive file, and knows the byte range that they fill. Two replicas are compared
root by root. Only the branches under a mismatch are read further down, so sound archives cost one comparison
each. Offsets are no part of the hashes: a lost or longer record moves all later ones, but damages none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

FAN_OUT_BITS = 4
RECORDS_PER_ARCHIVE = 1000
# Archives for pages without an id, which are dealt by content.
UNNAMED_ARCHIVES = 4096
WRITTEN_AT = "1970-01-01T00:00:00Z"


def warc_records(pages: DataFrame, per_archive: int = RECORDS_PER_ARCHIVE, written_at: str = WRITTEN_AT) -> DataFrame:
    """Pages as WARC/1.0 resource records: ``archive, record_id, record``.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Archive files take ``per_archive`` neighbouring page ids.
    ``written_at`` is the date in every record. A null url or page is written as an empty one. Pages without id
    are spread over archives with negative numbers by their content.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        text("page_id"),
        F.lit(f">\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "),
        text("url"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(text("html")).cast("string"),
        F.lit("\r\n\r\n"),
    )
    unnamed = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(UNNAMED_ARCHIVES))
    return pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_archive), unnamed).cast("long").alias("archive"),
        F.col("page_id").cast("long").alias("record_id"),
        F.concat(header, text("html"), F.lit("\r\n\r\n")).cast("binary").alias("record"),
    )


def _leaves(records: DataFrame) -> DataFrame:
    """One node for each record id of an archive, with the byte range of its record there."""
    leaves = records.select("archive", "record_id", F.sha2("record", 256).alias("content"), F.octet_length("record").alias("size"))
    order = Window.partitionBy("archive").orderBy("record_id", "content").rowsBetween(Window.unboundedPreceding, 0)
    # A record without id can only be recognized by its content, which also gives it a place in the tree.
    place = F.coalesce("record_id", F.conv(F.substring("content", 1, 7), 16, 10).cast("long"))
    copies = F.concat_ws("|", F.count("*"), F.min("content"), F.max("content"), F.sum(F.xxhash64("content").cast("decimal(38,0)")))
    return stored(
        leaves.withColumn("last", F.sum("size").over(order))
        .groupBy("archive", place.alias("node"), "record_id")
        .agg(
            F.min(F.col("last") - F.col("size")).alias("first"),
            F.max("last").alias("last"),
            F.when(F.count("*") == 1, F.min("content")).otherwise(F.sha2(copies.cast("binary"), 256)).alias("hash"),
        )
        .select("archive", F.lit(0).alias("level"), "node", "first", "last", "hash", "record_id"),
        "fixity-leaves",
    )


def _height(leaves: DataFrame) -> int:
    """Levels above the leaves until each archive has one root."""
    spread = leaves.groupBy("archive").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    widest = spread.agg(F.max(F.length(F.bin(F.col("low").bitwiseXOR(F.col("high")))))).first()[0] or 0
    return -(-widest // FAN_OUT_BITS)


def _tree(leaves: DataFrame, height: int) -> DataFrame:
    tree = level = leaves
    for above in range(1, height + 1):
        children = F.array_sort(F.collect_list(F.concat_ws(":", F.lpad(F.col("node").cast("string"), 20, " "), "hash")))
        level = (
            level.groupBy("archive", F.shiftright("node", FAN_OUT_BITS).alias("parent"))
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), children.alias("children"))
            .select(
                "archive",
                F.lit(above).alias("level"),
                F.col("parent").alias("node"),
                "first",
                "last",
                F.sha2(F.concat_ws("|", "children").cast("binary"), 256).alias("hash"),
                F.lit(None).cast("long").alias("record_id"),
            )
        )
        tree = tree.union(level)
    return stored(tree, "fixity-tree")


def hash_tree(records: DataFrame) -> DataFrame:
    """All nodes of every archive's tree: ``archive, level, node, first, last, hash`` and a leaf's ``record_id``.

    Level 0 holds the records; ``first`` and ``last`` bound a node's bytes in its archive, records taken in id
    order. Records of one archive that share an id are one leaf. Only hashes and lengths are shuffled.
    """
    leaves = _leaves(records)
    return _tree(leaves, _height(leaves))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which two replicas of the same archives differ.

    Both need ``archive, record_id, record``. Returns ``archive, record_id, first, last, replica_first,
    replica_last, fault``, one row per damaged record, with its byte ranges. ``fault`` is ``altered``, ``missing``
    (only the original has the record) or ``extra``. Records that share an id are judged together. An altered
    record without id is missing and extra. Equal replicas, and two empty ones, give no rows.
    """
    leaves = [_leaves(original), _leaves(replica)]
    height = max(map(_height, leaves))
    trees = [_tree(x, height) for x in leaves]
    suspects = None
    for level in range(height, -1, -1):
        a, b = (t.where(F.col("level") == level).drop("level") for t in trees)
        if suspects is not None:
            parent = F.shiftright("node", FAN_OUT_BITS).alias("parent")
            a, b = (x.select("*", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent") for x in (a, b))
        own = F.col("record_id").isNull().alias("unnamed")
        a = a.select("*", own)
        b = b.select("archive", "node", own, *(F.col(c).alias(f"replica_{c}") for c in ("first", "last", "hash", "record_id")))
        differing = a.join(b, ["archive", "node", "unnamed"], "full").where("not (hash <=> replica_hash)")
        suspects = differing.select("archive", F.col("node").alias("parent")).distinct()
    fault = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("altered")
    return differing.select(
        "archive",
        F.coalesce("record_id", "replica_record_id").alias("record_id"),
        "first",
        "last",
        "replica_first",
        "replica_last",
        fault.alias("fault"),
    )
