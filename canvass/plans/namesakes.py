"""Filter tables to the names found in a batch of new rows, for incremental linkage.

Candidate pairs and natural keys never span different names, so links for other names cannot
change. Names are compared by hash; a collision only causes a name to be relinked unnecessarily.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.joins import lookup_join
from canvass.plans.prepare import NAME
from canvass.sources import storage
from canvass.workspace import materialize

NAME_HASH, NAME_PART = "name_hash", "name_part"
# Target partition size for static tables. Looking up one name reads about this many bytes.
PART_BYTES = 2**25

_MAX_BUCKETS = 2**16


def with_name_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn(NAME_HASH, F.xxhash64(*NAME))


def name_part(parts: int) -> Column:
    return F.pmod(NAME_HASH, F.lit(parts)).cast("int").alias(NAME_PART)


@dataclass(frozen=True)
class BucketedStaticTable:
    """A static table partitioned by name hash into ``parts`` directories."""

    rows: DataFrame
    parts: int

    @classmethod
    def stored_once(cls, rows: DataFrame, size: int, path: str) -> BucketedStaticTable:
        """Write ``rows`` (about ``size`` bytes) unless already published, then load the table."""
        spark = rows.sparkSession
        hashed = with_name_hash(rows)
        if not storage.is_published(spark, path):
            num_buckets = min(size // PART_BYTES + 1, _MAX_BUCKETS)
            with storage.publishing(spark, path, tag=str(num_buckets)) as output_dir:
                storage.write_partitioned(
                    hashed.select("*", name_part(num_buckets)), NAME_PART, output_dir
                )
        version = storage.list_versions(spark, path)[-1]
        schema = hashed.select("*", name_part(1)).schema
        return cls(spark.read.schema(schema).parquet(version.path), int(version.tag))


class NameFilter:
    """Semi-join filter on the name hashes in ``new_rows``. ``parts`` enables partition pruning."""

    def __init__(self, new_rows: DataFrame, parts: int | None = None) -> None:
        self._names = materialize(new_rows.select(NAME_HASH).distinct())
        self.in_own_parts = F.lit(True)
        if parts:
            affected_buckets = self._names.select(name_part(parts)).distinct().collect()
            self.in_own_parts = F.col(NAME_PART).isin(
                [bucket for (bucket,) in affected_buckets]
            )

    def among(self, rows: DataFrame, row_id: str) -> DataFrame:
        pruned = rows.filter(self.in_own_parts)
        return materialize(
            lookup_join(pruned, self._names, [NAME_HASH], row_id, "left_semi")
        )
