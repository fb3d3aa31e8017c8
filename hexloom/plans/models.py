"""Decoded table lifecycle: full build, incremental run, backfill and repair of late-arriving rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import parse_json
from pyspark.sql.types import VariantType

from hexloom.functions.sql import nulls_last, without_whole_stage_codegen
from hexloom.operators import decoding, merge
from hexloom.operators.copies import deduplicate_hot_keys
from hexloom.operators.joins import (
    CompressedFrame,
    MeasuredFrame,
    broadcast_if_small,
    is_small,
    lookup_join,
    scanned_bytes,
    union_all,
)
from hexloom.sources.heights import above, height_partitioning, prune_to_latest_bucket
from hexloom.sources.lake import Lake
from hexloom.sources.registry import MODELS, Entity, Model, find_model
from hexloom.sources.scratch import output_folder
from hexloom.sources.settings import Settings
from hexloom.sources.tables import LayoutChangedError, Table, Version

_MAX_CODEGEN_COLUMNS = 16
_PENDING = "pending"

# Input of this size is a fraction of one scan task, so it is safe even if all rows shuffle to a single task.
_BYTES_THAT_FIT_ONE_TASK = 32 << 20


def _is_pending(entity: Entity) -> str:
    return f"coalesce({entity.decoded_column} IS NULL AND {entity.has_payload}, false)"


class Warehouse:
    """Root directory holding one table per chain and model. Defaults to a new directory in the shared folder.

    ``settings`` control table names, storage options and which tables are published to the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.root = output_folder(spark, root)
        self.settings = settings or Settings()

    def table(self, model: Model) -> Table:
        """Return a decoded table, partitioned by block height with separate partitions for rows pending backfill."""
        return Table(
            self.spark,
            f"{self.root}/{model.chain}/{self.settings.table_name(model)}",
            cluster_by=model.entity.cluster_by,
            spread_by=model.entity.spread_by,
            partition_by=height_partitioning(self.spark),
            set_apart=(
                {_PENDING: _is_pending(model.entity)} if model.entity.catalogue else {}
            ),
            published_as=self.settings.published_name(model),
            bucket_by=model.entity.merge_key,
            buckets=self.settings.storage(model.chain).buckets.get(model.name, 0),
        )

    def derived_table(self, chain: str, name: str, **layout) -> Table:
        """Return a user model's table, forwarding any extra options to :class:`Table`."""
        database = self.settings.storage(chain).models_database
        published_as = database and f"{database}.{name}"
        return Table(
            self.spark,
            f"{self.root}/{chain}/{name}",
            published_as=published_as,
            **layout,
        )

    def read(
        self, chain: str, entity: str, above_block: int | None = None
    ) -> DataFrame:
        """Read a decoded table, optionally only above a block height. Adds ``is_decoded`` except for blocks."""
        model = find_model(chain, entity)
        version = self.table(model).current()
        return flag_decoded(
            (version if above_block is None else above(version, above_block)).read(),
            model.entity,
        )

    def read_chains(self, chains: tuple[str, ...], entity: str) -> DataFrame:
        """Union an entity's decoded tables across chains, adding a ``chain`` column."""
        return union_all(
            self.read(chain, entity).selectExpr(f"'{chain}' AS chain", "*")
            for chain in chains
        )

    def create_views(self) -> None:
        """Register the current version of each existing decoded table as temp view ``<chain>_decoded_<entity>``."""
        for model in MODELS:
            if self.table(model).exists():
                self.read(model.chain, model.name).createOrReplaceTempView(
                    f"{model.chain}_decoded_{model.name}"
                )


def flag_decoded(rows: DataFrame, entity: Entity) -> DataFrame:
    """Add an ``is_decoded`` column if the entity has payloads."""
    return (
        rows.selectExpr("*", f"{entity.decoded_column} IS NOT NULL AS is_decoded")
        if entity.catalogue
        else rows
    )


def cast_raw_rows(model: Model, raw: DataFrame) -> DataFrame:
    """Filter a model's raw rows and cast them to its schema. A malformed quantity fails the job."""
    cast_exprs = [convert(f"`{name}`") for name, convert in model.layout.items()]
    if len(cast_exprs) > _MAX_CODEGEN_COLUMNS:
        cast_exprs[-1] = without_whole_stage_codegen(cast_exprs[-1])
    columns = (
        f"{expr} AS `{name}`"
        for name, expr in zip(model.layout, cast_exprs, strict=True)
    )
    return raw.filter(model.entity.keeps).selectExpr(*columns)


def fragment_layouts(lake: Lake, entity: Entity) -> DataFrame | None:
    """Return the layouts of the lake's ABI fragments for an entity, or ``None`` for blocks."""
    if not entity.catalogue:
        return None
    return decoding.layouts(
        lake.fragments(entity.catalogue), decoding.CATALOGUES[entity.catalogue]
    )


def decode_rows(rows: DataFrame, entity: Entity, layouts: DataFrame) -> DataFrame:
    """Add the entity's decoded column. Each input row yields one row per matching fragment, or one if unmatched."""
    return decoding.decode(
        rows, layouts, decoding.CATALOGUES[entity.catalogue], entity.decoded_column
    )


def prepare_for_write(
    typed_df: DataFrame,
    entity: Entity,
    layouts: DataFrame | None,
    table: Table,
    few_copies: bool = False,
) -> DataFrame:
    """Deduplicate and decode typed rows, repartitioned to match the table's clustering. Blocks are left unchanged.

    Deduplication needs its own shuffle unless ``few_copies`` guarantees that each row's duplicates fit in
    one task. In that case ``typed_df`` is read twice, to sample range boundaries, but shuffled only once.
    """
    if not entity.catalogue:
        return typed_df
    columns = [
        f"`{name}`"
        for name in (*typed_df.columns, "hashable_signature", entity.decoded_column)
    ]
    if is_small(layouts):
        # A broadcast join preserves the range partitioning, so decoded objects and fan-out rows are never shuffled.
        partitioned_df = (
            table.spread_distinct(typed_df)
            if few_copies
            else table.spread(typed_df.distinct())
        )
        return decode_rows(partitioned_df, entity, layouts).selectExpr(*columns)
    return table.spread(
        decode_rows(typed_df.distinct(), entity, layouts).selectExpr(*columns)
    )


def high_water_mark(version: Version) -> int | None:
    """Return the highest stored block number, or ``None`` for an empty table."""
    return (
        prune_to_latest_bucket(version)
        .read()
        .selectExpr("bigint(max(block_number))")
        .first()[0]
    )


@dataclass(frozen=True)
class DecodedTable:
    """A model's stored table and the fragment layouts used for decoding in this run.

    ``objects`` is the decoded column's storage format: ``json`` text, or a ``variant`` that SQL can query by path.
    """

    model: Model
    table: Table
    layouts: DataFrame | None
    objects: str = "json"

    @classmethod
    def open(cls, model: Model, lake: Lake, warehouse: Warehouse) -> "DecodedTable":
        object_format = warehouse.settings.storage(model.chain).objects
        return cls(
            model,
            warehouse.table(model),
            fragment_layouts(lake, model.entity),
            object_format,
        )

    def in_stored_form(self, decoded: DataFrame) -> DataFrame:
        column = self.model.entity.decoded_column
        return (
            decoded.withColumn(column, parse_json(column))
            if column and self.objects == "variant"
            else decoded
        )

    def storable(self, typed_df: DataFrame, few_copies: bool = False) -> DataFrame:
        return self.in_stored_form(
            prepare_for_write(
                typed_df, self.model.entity, self.layouts, self.table, few_copies
            )
        )

    def _without_crowds(self, rows: DataFrame) -> DataFrame:
        if (
            self.model.entity.catalogue
            and scanned_bytes(rows) > _BYTES_THAT_FIT_ONE_TASK
        ):
            return deduplicate_hot_keys(rows, self.model.entity.identity)
        return rows

    def built_from(self, raw: DataFrame) -> DataFrame:
        """Return the rows for a full build. They are shuffled once, after hot keys are deduplicated to limit skew."""
        return self.storable(
            cast_raw_rows(self.model, self._without_crowds(raw)), few_copies=True
        )

    def current(self) -> Version:
        """Return the current version, raising if its decoded column's format differs from this run's."""
        version = self.table.current()
        column = self.model.entity.decoded_column
        if column and version.schema:
            if (version.schema[column].dataType == VariantType()) != (
                self.objects == "variant"
            ):
                raise LayoutChangedError(
                    f"{self.table.path} needs a full refresh to store objects as {self.objects}"
                )
        return version

    def build(self, raw: DataFrame) -> None:
        """Overwrite the table with a full build from the raw rows."""
        self.table.replace(self.built_from(raw))

    def extend(self, lake: Lake, load_if_empty: bool = False) -> None:
        """Merge in the raw rows above the high-water mark.

        Late-arriving rows at or below the mark are skipped until :meth:`add_missing` runs. An empty table
        has no high-water mark, so nothing is loaded unless ``load_if_empty`` is set.
        """
        version = self.current()
        if (watermark := high_water_mark(version)) is not None:
            incremental_df = lake.source_above(self.model, watermark)
        else:
            incremental_df = lake.source(self.model) if load_if_empty else None
        if incremental_df is None:
            return
        if not lake.rereads_cheaply:
            with CompressedFrame(
                cast_raw_rows(self.model, incremental_df)
            ) as materialized:
                if materialized.metrics["size"]:
                    self._merge(version, materialized.rows)
        elif not incremental_df.filter(self.model.entity.keeps).isEmpty():
            self._merge(version, cast_raw_rows(self.model, incremental_df))

    def _merge(self, version: Version, typed_df: DataFrame) -> None:
        entity = self.model.entity
        if not entity.catalogue:
            merge.upsert(version, typed_df, entity.merge_key)
            return
        merge.merge_columns(
            version,
            self._without_crowds(typed_df),
            entity.merge_key,
            *self._update_rule(),
            as_updates=lambda rows: self.in_stored_form(
                decode_rows(rows, entity, self.layouts)
            ),
            as_inserts=lambda rows: self.storable(rows, few_copies=True),
        )

    def backfill(self) -> None:
        """Retry decoding the undecoded rows. A successful decode updates every row with the same merge key.

        Only pending partitions are decoded, and only partitions with changed values are rewritten.
        """
        entity = self.model.entity
        version = self.current()
        undecoded_df = (
            version.having(_PENDING, lambda value: value == "true")
            .read()
            .filter(_is_pending(entity))
        )
        decoded_df = decoding.decode_successes(
            undecoded_df.drop("hashable_signature", entity.decoded_column),
            self.layouts,
            decoding.CATALOGUES[entity.catalogue],
            entity.decoded_column,
        )
        merge.update_columns(
            version,
            self.in_stored_form(decoded_df),
            entity.merge_key,
            *self._update_rule(),
        )

    def add_missing(self, raw: DataFrame) -> DataFrame:
        """Insert the raw rows missing from the table, at any block height, and return them as stored."""
        identity_columns = self.model.entity.identity
        version = self.current()
        typed_df = cast_raw_rows(self.model, raw)
        missing_keys_df = merge.filter_new_rows(
            version, typed_df.select(*identity_columns).distinct(), identity_columns
        )
        with MeasuredFrame(missing_keys_df) as missing:
            if missing.metrics["size"]:
                # Deduplicate first if the join requires a shuffle.
                rows = typed_df if is_small(missing.rows) else typed_df.distinct()
                version.change(
                    add=self.storable(
                        lookup_join(
                            rows,
                            broadcast_if_small(missing.rows),
                            identity_columns,
                            "left_semi",
                        )
                    )
                )
        return self.table.current().rows_not_in(version)

    def _update_rule(self) -> tuple[list[str], list[str]]:
        """Return the columns that a merge updates and the sort order that picks one source row per merge key."""
        entity = self.model.entity
        tie_breakers = [
            column for column in entity.identity if column not in entity.merge_key
        ]
        order_by = [
            f"{entity.decoded_column} IS NULL",
            *nulls_last("hashable_signature"),
            *nulls_last("abi"),
        ]
        return ["hashable_signature", entity.decoded_column], order_by + tie_breakers
