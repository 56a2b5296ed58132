"""Atomic upserts into plain Parquet tables."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.functions import all_of
from loadloom.session import configure
from loadloom.sources.filesystem import Location
from loadloom.sources.sinks import table_writer
from loadloom.workspace import materialize, get_task_count

# A partition is compacted once per this many batches that write to it.
MAX_LAYERS = 8
# Each stretch (one series within one partition) is broadcast as a single hash.
MAX_BROADCAST_STRETCHES = 1_000_000
# A write task can sort a few times this many rows without spilling.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class ChangeSet:
    """The rows written by one merge, read back from disk, and the affected partitions.

    A merge may also record the ``layers`` it wrote and an ``outline``: the lower and upper bound
    of each series within each partition.
    """

    rows: DataFrame
    partitions: list[str]
    layers: frozenset[str] = frozenset()
    outline: DataFrame | None = None

    def keys(self, *columns: str) -> DataFrame:
        """Return the distinct values of ``columns`` in the written rows."""
        return self.rows.select(*columns).distinct()


@dataclass(frozen=True)
class KeyLookup:
    """The ``keys`` to look up, with metadata that is available without scanning them.

    ``outline`` has the same columns, bounds and stretches (see `StoredTable`) as the keys, but may
    have far fewer rows. The layers in ``covered`` contain no other keys.
    """

    keys: DataFrame
    outline: DataFrame
    covered: frozenset[str] = frozenset()

    @cached_property
    def bounds(self) -> Column:
        """A range predicate that includes all rows with these keys. Like a join, it drops nulls."""
        return _within_bounds_of(self.outline)

    def covers(self, layers: Mapping[str, list[str]]) -> bool:
        """Return whether every row in ``layers`` is known to match the keys."""
        return _layer_names(layers) <= self.covered


class StoredTable:
    """A partitioned table that supports batch upserts from one writer at a time.

    ``resolve`` reduces rows with the same key to a single row, and must be commutative and
    associative. Rows with the same key must have the same value for ``partition``, a
    low-cardinality expression, such as the month, that yields only letters, digits and dashes.

    Each batch is written to a new folder, a *layer*, and becomes visible through a small commit
    file that lists each partition's layers. Files are never modified or deleted, so readers and
    restarts always see a consistent snapshot. A partition with more than ``max_layers`` layers is
    compacted into one: 1 makes reads cheapest, while higher values reduce write amplification for
    small batches. Files are sorted by ``order_by``, so selective reads can skip most of the data.

    ``series`` optionally names columns that are also constant per key, such as the station. The
    rows of one series in one partition form a *stretch*, and a read shuffles only the stretches
    that span multiple layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column,
        resolve: Callable[[DataFrame], DataFrame],
        max_layers: int = MAX_LAYERS,
        order_by: Sequence[str] = (),
        series: Sequence[str] = (),
    ):
        self._spark = configure(spark)
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._partition = partition
        self._resolve = resolve
        self._max_layers = max_layers
        self._order_by = order_by
        self._series = series
        # A hash collision treats two stretches as one, which adds work but does not affect results.
        self._stretch = F.xxhash64(partition, *series) if series else None
        commits = (
            name for name in self._at("commits").names() if name.endswith(".json")
        )
        self._known_version = max(
            (int(name.removesuffix(".json")) for name in commits), default=0
        )

    def progress(self) -> dict[str, int]:
        """Return the input progress recorded in the latest commit."""
        return self._last_commit()["progress"]

    def read(
        self,
        partitions: Iterable[str] | None = None,
        matching: DataFrame | KeyLookup | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``partitions`` and ``matching`` keys."""
        layers = self._layers_of(partitions)
        multi_layer = {
            name: layer_ids for name, layer_ids in layers.items() if len(layer_ids) > 1
        }
        if matching is None and multi_layer:
            single_layer = {
                name: layer_ids
                for name, layer_ids in layers.items()
                if name not in multi_layer
            }
            resolved_df = self._where_contested(
                self._scan_with_layer(multi_layer), self._resolve
            )
            return self._scan(single_layer).unionByName(resolved_df)
        df = self._scan(layers)
        if matching is not None:
            lookup = _as_lookup(matching)
            df = df.filter(lookup.bounds)
            if not lookup.covers(layers):
                df = _filter_by_keys(df, lookup.keys)
        return self._resolve(df) if multi_layer else df

    def read_around(
        self, partitions: Iterable[str], keys: DataFrame | KeyLookup
    ) -> DataFrame:
        """Read the current rows matching ``keys``, plus nearby rows that require no shuffle.

        The table must define ``series``, and the columns of ``keys`` must identify a row's stretch.
        """
        layers = self._layers_of(partitions)
        lookup = _as_lookup(keys)
        candidates = self._scan_with_layer(layers).filter(lookup.bounds)
        if not lookup.covers(layers):
            stretches = lookup.outline.select(
                self._stretch.alias("_stretch")
            ).distinct()
            if (broadcast_df := _broadcast_if_small(stretches)) is not None:
                candidates = candidates.join(
                    broadcast_df, self._stretch == F.col("_stretch"), "left_semi"
                )
        if all(len(layer_ids) == 1 for layer_ids in layers.values()):
            return candidates.drop("_layer")
        return self._where_contested(
            candidates, lambda df: self._resolve(_filter_by_keys(df, lookup.keys))
        )

    def partitions_for(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return df.agg(F.collect_set(self._partition.cast("string"))).first()[0]

    def merge(self, df: DataFrame, **progress: int) -> ChangeSet:
        """Atomically upsert ``df`` and record ``progress``.

        Unaffected partitions are neither read nor written.
        """
        return self.merge_unique(self._resolve(df), **progress)

    def merge_unique(self, df: DataFrame, **progress: int) -> ChangeSet:
        """Upsert rows that are already unique by key, such as aggregated rows; see `merge`."""
        return self._commit(self._write_layer(df), progress)

    def merge_sorted(
        self,
        df: DataFrame,
        keep: Callable[[DataFrame, Sequence[str], str], DataFrame],
        keys: Sequence[str],
        order: str,
        along: str | None = None,
    ) -> ChangeSet:
        """Upsert in one shuffle; requires ``series`` and a ``resolve`` equivalent to ``keep``.

        Each stretch goes to a single write task, whose sort also groups duplicates. Stretches are
        counted first: if one is too large for a task, rows are deduplicated before the shuffle.
        The same pass records each stretch's min and max of ``along`` as the change set's outline.
        """
        partitioned_df = df.to(self._schema).withColumn("part", self._partition)
        if along is None:
            stretch_stats = partitioned_df.groupBy("part", self._stretch).count()
            outline = None
        else:
            stretches = partitioned_df.groupBy("part", *self._series)
            bounds = F.array(F.min(along), F.max(along)).alias("_ends")
            stretch_stats = materialize(
                stretches.agg(F.count("*").alias("count"), bounds)
            )
            outline = stretch_stats.select(
                *self._series, F.explode("_ends").alias(along)
            )
        partition_stats = stretch_stats.groupBy("part").agg(
            F.sum("count").alias("n"), F.max("count").alias("top")
        )
        n_rows, max_partition_rows, max_stretch_rows = partition_stats.agg(
            F.sum("n"), F.max("n"), F.max("top")
        ).first()
        if not n_rows or max_stretch_rows > TASK_ROWS:
            return self.merge_unique(keep(df, keys, order))
        bucketed_df = partitioned_df.withColumn(
            "_piece", F.pmod(self._stretch, math.ceil(max_partition_rows / TASK_ROWS))
        )
        shuffled_df = bucketed_df.repartition(
            get_task_count(self._spark, n_rows, TASK_ROWS), "part", "_piece"
        )
        dedup_keys = dict.fromkeys(
            ["part", *(k for k in self._order_by if k in keys), *keys, "_piece"]
        )
        deduplicated_df = keep(shuffled_df, list(dedup_keys), order).drop("_piece")
        new_layers = self._write_placed(deduplicated_df, rebalance=False)
        return replace(
            self._commit(new_layers, {}),
            layers=_layer_names(new_layers),
            outline=outline,
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit, for a retention job to expire.

        Call this only when no merge is running, because uncommitted layers are listed too.
        """
        all_folders = {
            f"{self._folder}/data/{layer}/part={name}"
            for layer in self._at("data").names()
            for name in self._partitions_of(layer)
        }
        return sorted(all_folders - set(self._folders(self._last_commit()["layers"])))

    def _commit(
        self, new_layers: dict[str, list[str]], progress: dict[str, int]
    ) -> ChangeSet:
        commit = self._last_commit()
        updated_layers = {
            name: commit["layers"].get(name, []) + layer_ids
            for name, layer_ids in new_layers.items()
        }
        to_compact = {
            name: layer_ids
            for name, layer_ids in updated_layers.items()
            if len(layer_ids) > self._max_layers
        }
        if to_compact:
            updated_layers |= dict.fromkeys(to_compact, [])
            updated_layers |= self._write_layer(self._resolve(self._scan(to_compact)))

        version = commit["version"] + 1
        state = {
            "version": version,
            "progress": commit["progress"] | progress,
            "layers": commit["layers"] | updated_layers,
        }
        self._commit_file(version).create_text(json.dumps(state))
        return ChangeSet(self._scan(new_layers), list(new_layers))

    def _at(self, path: str) -> Location:
        return Location(self._spark, f"{self._folder}/{path}")

    def _commit_file(self, version: int) -> Location:
        return self._at(f"commits/{version:012d}.json")

    def _last_commit(self) -> dict:
        """Find the latest commit, probing from the cached version to avoid a listing per batch."""
        version = self._known_version
        while self._commit_file(version + 1).exists():
            version += 1
        self._known_version = version
        if version == 0:
            return {"version": 0, "progress": {}, "layers": {}}
        return json.loads(self._commit_file(version).read_text())

    def _layers_of(self, partitions: Iterable[str] | None) -> dict[str, list[str]]:
        layers = self._last_commit()["layers"]
        if partitions is None:
            return layers
        return {name: layers[name] for name in partitions if name in layers}

    def _where_contested(
        self, layered_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``resolve`` to multi-layer stretches, or to all rows if too many to broadcast."""
        df = layered_df.drop("_layer")
        if self._stretch is None:
            return resolve(df)
        stretches = layered_df.groupBy(self._stretch.alias("_stretch"))
        flagged_df = stretches.agg(
            (F.min("_layer") != F.max("_layer")).alias("contested")
        )
        multi_layer_stretches = _broadcast_if_small(
            flagged_df.filter("contested").select("_stretch")
        )
        if multi_layer_stretches is None:
            return resolve(df)
        multi_layer_df, single_layer_df = (
            df.join(
                multi_layer_stretches, self._stretch == F.col("_stretch"), join_type
            )
            for join_type in ("left_semi", "left_anti")
        )
        return single_layer_df.unionByName(resolve(multi_layer_df))

    def _write_layer(self, df: DataFrame) -> dict[str, list[str]]:
        return self._write_placed(
            df.to(self._schema).withColumn("part", self._partition)
        )

    def _write_placed(
        self, partitioned_df: DataFrame, rebalance: bool = True
    ) -> dict[str, list[str]]:
        layer = uuid.uuid4().hex
        folder = f"{self._folder}/data/{layer}"
        writer = table_writer(
            partitioned_df, folder, ["part"], self._order_by, rebalance=rebalance
        )
        writer.parquet(folder, compression="zstd")
        return {name: [layer] for name in self._partitions_of(layer)}

    def _partitions_of(self, layer: str) -> list[str]:
        entries = self._at(f"data/{layer}").names()
        return [
            entry.removeprefix("part=")
            for entry in entries
            if entry.startswith("part=")
        ]

    def _folders(self, layers: Mapping[str, list[str]]) -> list[str]:
        return [
            f"{self._folder}/data/{layer}/part={name}"
            for name, layer_ids in layers.items()
            for layer in layer_ids
        ]

    def _scan(self, layers: Mapping[str, list[str]]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._folders(layers))

    def _scan_with_layer(self, layers: Mapping[str, list[str]]) -> DataFrame:
        """Scan and add a hash of each row's layer, parsed from ``<layer>/part=<name>/<file>``."""
        layer = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 1
        )
        return self._scan(layers).withColumn("_layer", F.xxhash64(layer))


def _as_lookup(keys: DataFrame | KeyLookup) -> KeyLookup:
    return keys if isinstance(keys, KeyLookup) else KeyLookup(keys, outline=keys)


def _layer_names(layers: Mapping[str, list[str]]) -> frozenset[str]:
    return frozenset(layer for layer_ids in layers.values() for layer in layer_ids)


def _broadcast_if_small(stretches: DataFrame) -> DataFrame | None:
    materialized_df = materialize(stretches)
    return (
        materialized_df.hint("broadcast")
        if materialized_df.count() <= MAX_BROADCAST_STRETCHES
        else None
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns, "left_semi").select(*df.columns)


def _within_bounds_of(keys: DataFrame) -> Column:
    """Build a min/max predicate on the key columns, which unlike a join can be pushed down."""
    min_max_exprs = (
        F.array(F.min(name), F.max(name)).cast("array<string>") for name in keys.columns
    )
    return all_of(
        F.col(field.name).between(
            *(F.lit(bound).cast(field.dataType) for bound in bounds)
        )
        for field, bounds in zip(
            keys.schema, keys.agg(*min_max_exprs).first(), strict=True
        )
    )
