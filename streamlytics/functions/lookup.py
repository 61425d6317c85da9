"""Lookup of small fixed code tables as native expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province names of the payment feed, indexed by provinceId 0 to 6.
PROVINCES = ("Beijing", "Shanghai", "Hangzhou", "Shenzhen", "Jiangxi", "Chongqing", "Xizang")


def province_name(province_id: Column) -> Column:
    """Name for a province id 0 to 6; null for any other id or for null."""
    names = F.array(*[F.lit(n) for n in PROVINCES])
    return F.when(province_id.between(0, len(PROVINCES) - 1), F.get(names, province_id.cast("int")))


def index_document_id(*keys: Column, null_text: str = "n/a", separator: str = "$") -> Column:
    """Document id of an upserted index row: key parts joined, null written ``n/a``."""
    return F.concat_ws(separator, *[F.coalesce(k.cast("string"), F.lit(null_text)) for k in keys])
