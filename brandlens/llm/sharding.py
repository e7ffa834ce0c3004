"""Cut a corpus into shards of bounded size by extendible hashing.

Rows hash to 64 bits.  A shard is a hash prefix; it splits on one more bit only
while it is too large, so busy parts of the hash space get deeper prefixes.
The directory has one slot for every prefix of a common depth, and neighbouring
slots share a shard that needed fewer bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.common import stored, table

SHARD_BYTES = 64 << 20
SPARE_BITS = 4  # depth of the directory beyond evenly filled shards
HASH_BITS = 64


def _prefix(bits: Column, depth: Column) -> Column:
    """The first ``depth`` bits; Spark shifts by 64 as if by 0, hence the two steps."""
    half = F.call_function("shiftrightunsigned", bits, (F.lit(HASH_BITS) - depth - F.lit(1)).cast("int"))
    return F.when(depth == 0, F.lit(0).cast("long")).when(depth == HASH_BITS, bits).otherwise(F.call_function("shiftrightunsigned", half, F.lit(1)))


def _leaves(cells: DataFrame, depths: Column, limit: int, last: int) -> DataFrame:
    """Prefixes that fit the limit while their parents don't; those of depth ``last`` may be larger.

    ``cells`` has ``bits``, ``bytes`` and ``rows``.
    """
    at = cells.select("bytes", "rows", "bits", F.explode(depths).alias("depth"))
    sums = at.groupBy("depth", _prefix(F.col("bits"), F.col("depth")).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    too_large = sums.where(F.col("bytes") > limit).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    parent = F.call_function("shiftrightunsigned", F.col("prefix"), F.lit(1))
    split = sums.where("depth > 0").withColumn("parent", parent).join(too_large, ["depth", "parent"]).drop("parent")
    whole = sums.where("depth = 0")
    return whole.unionByName(split).where((F.col("bytes") <= limit) | (F.col("depth") == last))


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Give every row of ``docs`` a shard of at most ``shard_bytes`` bytes of UTF-8 text.

    Returns one row per row of ``docs``: ``key``, ``doc_bytes``, ``shard`` (the
    hash prefix in binary digits, ``-`` for none, with ``.N`` added for the
    N-th page of a shard of equal rows), ``shard_depth`` and ``shard_bytes``.
    Only a text that is itself over the limit gets a larger shard, alone or
    with empty texts.  A null text has no bytes.  Rows with equal keys and
    texts share all their bits; where they exceed a shard, they are dealt to
    pages.  Other columns are ignored.
    """
    sized = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(F.col(key), F.col(text)).alias("bits"),
        F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long").alias("size"),
    )
    # Equal rows count once from here on, with their number.
    sized = stored(sized.groupBy("key", "bits", "size").agg(F.count("*").alias("copies")), "shard-sizes")
    total = sized.agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()[0]["n"] or 0
    slot_bits = min(HASH_BITS - 1, max(0, (total // shard_bytes).bit_length()) + SPARE_BITS)
    slot = _prefix(F.col("bits"), F.lit(slot_bits))

    cell = [F.sum(F.col("size") * F.col("copies")).alias("bytes"), F.sum("copies").alias("rows")]
    slots = sized.groupBy(slot.alias("slot")).agg(*cell)
    slots = slots.withColumn("bits", F.shiftleft("slot", HASH_BITS - slot_bits))
    leaves = stored(_leaves(slots, F.sequence(F.lit(0), F.lit(slot_bits)), shard_bytes, slot_bits), "shard-prefixes")

    # The directory: every slot of a shard points to it.
    first = F.expr(f"shiftleft(prefix, CAST({slot_bits} - depth AS INT))")
    width = F.expr(f"shiftleft(1L, CAST({slot_bits} - depth AS INT))")
    directory = leaves.select("depth", "prefix", "bytes", F.explode(F.sequence(first, first + width - 1)).alias("slot"))
    placed = sized.withColumn("slot", slot).join(directory, "slot")

    # Slots that are still too large go on splitting, row by row.
    deep = placed.where(F.col("bytes") > shard_bytes).select("key", "bits", "size", "copies")
    deeper = F.sequence(F.lit(slot_bits), F.lit(HASH_BITS))
    cells = deep.groupBy("bits").agg(*cell)
    tails = _leaves(cells, deeper, shard_bytes, HASH_BITS)
    tried = deep.withColumn("depth", F.explode(deeper)).withColumn("prefix", _prefix(F.col("bits"), F.col("depth")))
    split = tried.join(tails.select("depth", "prefix", "bytes"), ["depth", "prefix"])

    columns = ["key", "size", "copies", "depth", "prefix", "bytes"]
    shards = placed.where(F.col("bytes") <= shard_bytes).select(*columns).unionByName(split.select(*columns))
    name = F.when(F.col("depth") == 0, F.lit("-")).otherwise(F.expr("substr(lpad(bin(prefix), 64, '0'), 65 - depth)"))

    # Equal rows beyond the limit are dealt to pages of as many copies as fit.
    per_page = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(shard_bytes) / F.greatest("size", F.lit(1))))
    paged = (F.col("bytes") > shard_bytes) & (F.col("size") > 0) & (F.col("copies") > 1)
    pages = F.when(paged, F.ceil(F.col("copies") / per_page)).otherwise(1)
    dealt = shards.withColumn("page", F.explode(F.sequence(F.lit(1).cast("long"), pages.cast("long"))))
    held = F.when(paged, F.least(per_page, F.col("copies") - (F.col("page") - 1) * per_page)).otherwise(F.col("copies"))
    out = dealt.withColumn("held", held).select(
        F.col("key").alias(key),
        F.col("size").alias("doc_bytes"),
        F.when(paged, F.concat_ws(".", name, F.col("page").cast("string"))).otherwise(name).alias("shard"),
        F.col("depth").cast("int").alias("shard_depth"),
        F.when(paged, F.col("held") * F.col("size")).otherwise(F.col("bytes")).alias("shard_bytes"),
        F.sequence(F.lit(1).cast("long"), F.col("held").cast("long")).alias("each"),
    )
    return out.withColumn("each", F.explode("each")).drop("each")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, at 64 MiB of text each."""
    return assign_shards(table(spark, tables_dir, "documents"))
