"""Reshard stored documents with minimal data movement.

A shard is a list of Parquet files. A minimum-cost flow from the current shard sizes to the target
capacities determines how many bytes to transfer between shards. Each transfer is a contiguous block
of rows taken from the end of its source shard. Only files with an outgoing block are rewritten, and
text is never shuffled. The new manifest references all other files in place; existing files are
never modified or deleted.

Planning keeps one record per file and per transfer in memory, like Spark's own file listing.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canvass.llm.min_cost_flow import Zones, plan_transfers
from canvass.operators.frames import create_literal_df
from canvass.operators.ranking import running_totals
from canvass.operators.sizing import broadcast_if_small
from canvass.sources import files, storage
from canvass.workspace import materialize

# Number of files rewritten per batch, limited so that their block ranges can be broadcast.
FILES_PER_WAVE = 20_000

# Spark reports the same local file as file:/a or file:///a, depending on how it was listed.
_EMPTY_AUTHORITY = r"(?<=:)//(?=/)"


class ShardFile(NamedTuple):
    """Manifest entry for one file. ``size`` is the sum of its row sizes, not its size on disk."""

    shard: int
    uri: str
    rows: int
    size: int


class _Block(NamedTuple):
    """A byte range of a file and its target shard. Rows are assigned to ranges by midpoint."""

    uri: str
    start: int
    stop: int
    shard: int


def row_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one, so null and empty texts also count."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class ShardSet:
    """Manifest of a sharded table, listing its files in shard order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def from_table(cls, spark: SparkSession, path: str) -> ShardSet:
        """Create one shard per non-empty file of an unpartitioned Parquet table, in name order."""
        df = spark.read.parquet(path)
        file_stats = enumerate(_measure_files(df))
        return cls(
            spark, df.schema, [ShardFile(shard, *stats) for shard, stats in file_stats]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardSet:
        """Load the latest version that ``reshard`` wrote to ``path``."""
        version_dir = storage.latest_version_path(spark, path)
        manifest = (
            spark.read.parquet(f"{version_dir}/manifest")
            .orderBy("position")
            .drop("position")
        )
        schema = spark.read.parquet(f"{version_dir}/schema").schema
        return cls(spark, schema, [ShardFile(*row) for row in manifest.collect()])

    def sizes(self) -> dict[int, int]:
        """Return the total size of each non-empty shard."""
        totals: Counter[int] = Counter()
        for file in self.files:
            totals[file.shard] += file.size
        return dict(totals)

    def capacities(self, shares: Sequence[float], slack: float = 0.0) -> list[int]:
        """Compute capacities proportional to ``shares``. Adding ``slack`` reduces data movement."""
        bytes_per_share = (
            sum(self.sizes().values())
            * (1 + Fraction(slack))
            / sum(map(Fraction, shares))
        )
        return [math.ceil(bytes_per_share * Fraction(share)) for share in shares]

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing the ``shard`` and gapless ``slot`` columns."""
        next_slot, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, next_slot[file.shard]))
            next_slot[file.shard] += file.rows
        manifest = create_literal_df(
            self.spark, file_offsets, "uri string, shard int, first_slot long"
        )
        df = _select_with_row_location(
            self._scan(self.files), F.struct("*").alias("row")
        )
        data_cols = (
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        )
        return df.join(broadcast_if_small(manifest), "uri").select(
            *(F.col("row")[name].alias(name) for name in data_cols),
            "shard",
            (F.col("first_slot") + F.col("row_no")).alias("slot"),
        )

    def reshard(
        self, capacities: Sequence[int], output_path: str, zones: Zones | None = None
    ) -> ShardSet:
        """Fill shards 0, 1, ... up to their capacities and write the result to ``output_path``.

        Rows are never split, so a shard can deviate from its planned size by half a row at each
        block boundary. Rows are identified by file position, so null and duplicate rows are moved
        like any other, with all their columns. Raises ValueError if total capacity is insufficient.
        """
        transfers = plan_transfers(self.sizes(), dict(enumerate(capacities)), zones)
        blocks = dict(_split_into_blocks(self.files, transfers))
        affected = [
            f for f in self.files if any(block.shard != f.shard for block in blocks[f])
        ]
        unchanged = set(self.files).difference(affected)
        output_files = [file for file in self.files if file in unchanged]
        with storage.publishing(self.spark, output_path) as version_dir:
            for start in range(0, len(affected), FILES_PER_WAVE):
                batch = affected[start : start + FILES_PER_WAVE]
                batch_blocks = [block for file in batch for block in blocks[file]]
                output_files += self._rewrite(
                    batch, batch_blocks, f"{version_dir}/data-{start // FILES_PER_WAVE}"
                )
            output_files.sort(key=lambda file: file.shard)
            records = [(position, *file) for position, file in enumerate(output_files)]
            manifest_schema = (
                "position int, shard int, uri string, rows long, size long"
            )
            create_literal_df(self.spark, records, manifest_schema).write.parquet(
                f"{version_dir}/manifest"
            )
            self._scan([]).write.parquet(f"{version_dir}/schema")
        return ShardSet(self.spark, self.schema, output_files)

    def _scan(self, shard_files: Sequence[ShardFile]) -> DataFrame:
        paths = [files.escape_glob(unquote(file.uri)) for file in shard_files]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _rewrite(
        self,
        affected_files: Sequence[ShardFile],
        blocks: Sequence[_Block],
        output_dir: str,
    ) -> list[ShardFile]:
        """Rewrite the affected files partitioned by target shard and return the new files."""
        source_df = self._scan(affected_files)
        row_ranges = broadcast_if_small(self._row_ranges(source_df, blocks))
        assigned_df = (
            _select_with_row_location(source_df, F.struct("*").alias("row"))
            .join(row_ranges, "uri")
            .filter(F.col("row_no").between(F.col("first_row"), F.col("last_row")))
        )
        partition_col = "shard"
        while partition_col in map(str.lower, self.schema.names):
            partition_col += "_"
        sorted_df = assigned_df.sortWithinPartitions("shard", "uri", "row_no")
        output_df = sorted_df.select("row.*", F.col("shard").alias(partition_col))
        output_df.write.partitionBy(partition_col).parquet(output_dir)

        written_df = self.spark.read.schema(self.schema).parquet(
            files.escape_glob(output_dir)
        )
        shard_re = re.compile(r"=(\d+)/[^/]+$")
        return [
            ShardFile(int(shard_re.search(f[0])[1]), *f)
            for f in _measure_files(written_df)
        ]

    def _row_ranges(self, source_df: DataFrame, blocks: Sequence[_Block]) -> DataFrame:
        """Find each block's ``first_row`` and ``last_row`` from per-file cumulative row sizes."""
        row_sizes = materialize(
            _select_with_row_location(source_df, row_size().alias("size"))
        )
        blocks_df = create_literal_df(
            self.spark, blocks, "uri string, start long, stop long, shard int"
        )
        midpoint = F.col("size_so_far") - F.col("size") / 2
        return materialize(
            running_totals(row_sizes, ["uri"], ["row_no"], ["size"])
            .join(broadcast_if_small(blocks_df), "uri")
            .filter((midpoint >= F.col("start")) & (midpoint < F.col("stop")))
            .groupBy("uri", "shard")
            .agg(F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))
        )


def _select_with_row_location(scan_df: DataFrame, column: Column) -> DataFrame:
    """Select ``column`` from a file scan along with each row's file ``uri`` and ``row_no``."""
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.select(
        F.regexp_replace(metadata["file_path"], _EMPTY_AUTHORITY, "").alias("uri"),
        metadata["row_index"].alias("row_no"),
        column,
    )


def _measure_files(scan_df: DataFrame) -> list[tuple[str, int, int]]:
    row_sizes = _select_with_row_location(scan_df, row_size().alias("size"))
    return sorted(row_sizes.groupBy("uri").agg(F.count("*"), F.sum("size")).collect())


def _split_into_blocks(
    shard_files: Sequence[ShardFile], transfers: Mapping[tuple[int, int], int]
) -> Iterator[tuple[ShardFile, list[_Block]]]:
    """Split each shard's files into blocks: retained bytes first, then each outgoing transfer."""
    pending: defaultdict[int, deque[tuple[int, int]]] = defaultdict(deque)
    for source, target in sorted(
        transfers, key=lambda pair: (pair[0] != pair[1], pair[1])
    ):
        pending[source].append((target, transfers[source, target]))
    for file in shard_files:
        blocks, start = [], 0
        while start < file.size:
            shard, transfer_size = pending[file.shard].popleft()
            block_size = min(transfer_size, file.size - start)
            if block_size < transfer_size:
                pending[file.shard].appendleft((shard, transfer_size - block_size))
            blocks.append(_Block(file.uri, start, start + block_size, shard))
            start += block_size
        yield file, blocks
