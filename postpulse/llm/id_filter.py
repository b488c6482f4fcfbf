"""Pick the rows whose id may be in a set of ids, without shuffling the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def may_be_in(rows: DataFrame, id_: Column, ids: DataFrame, bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose id may be one of ``ids`` (column
    ``id``), and those whose id surely is not (null ids among them).

    The ids are hashed into a bitmap of ``bits`` bits, so what is broadcast is
    8 MB at most by default, however many ids there are. More ids than a tenth
    of the bits only move rows to the first part, which callers join exactly.
    """
    spot = F.pmod(F.xxhash64(id_), F.lit(bits))
    taken = ids.select(F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(bits)).alias("spot"))
    maps = taken.groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bitmap"))
    place = F.bitmap_bit_position(spot)
    joined = rows.select(F.struct("*").alias("row"), id_.isNotNull().alias("named"), F.bitmap_bucket_number(spot).alias("bucket"), place.alias("place"))
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright("place", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.col("named") & (F.getbit(byte, (F.col("place") % 8).cast("int")) == 1), F.lit(False))
    joined = joined.join(F.broadcast(maps), "bucket", "left")
    return joined.filter(found).select("row.*"), joined.filter(~found).select("row.*")
