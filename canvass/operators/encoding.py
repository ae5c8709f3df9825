"""One-hot encoding.

A *layout* is a DataFrame with one row per feature matrix column: its index (``slot``),
``feature``, ``kind`` and, for an indicator, the ``level_text`` it encodes. Null is treated as a
regular level, while unseen levels encode as all zeros. MLlib's indexer cannot distinguish the two.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.recoding import nan_as_null
from canvass.operators.frames import (
    create_feature_names_df,
    unpivot_categorical,
    union_all,
)
from canvass.operators.joins import lookup_join
from canvass.operators.ranking import number_rows
from canvass.operators.sizing import collect_bounded, fits_broadcast
from canvass.operators.statistics import level_order

NUMERIC, INDICATOR = "numeric", "indicator"
MISSING_LEVEL = "nan"
# Limit on slots held in memory: those a model's trees split on, or the columns of a dense matrix.
MAX_SLOTS = 1_000_000

Packing = dict[int, tuple[int, int | None]]


def fit_one_hot(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str] = ()
) -> DataFrame:
    """Build the layout: numeric features, then each categorical's levels ascending, nulls last."""
    columns = create_feature_names_df(df.sparkSession, numeric).withColumns(
        {"kind": F.lit(NUMERIC), "level_text": F.lit(None).cast("string")}
    )
    if categorical:
        levels = unpivot_categorical(df, categorical).distinct()
        columns = union_all([levels.withColumn("kind", F.lit(INDICATOR)), columns])
    position = F.array_position(F.lit([*numeric, *categorical]), F.col("feature"))
    numbered = number_rows(
        columns, [], [position, *map(F.asc_nulls_last, level_order(df))]
    )
    slot = (F.col("row_no") - 1).cast("int")
    return numbered.select(slot.alias("slot"), "feature", "kind", "level_text")


def with_column_names(layout: DataFrame) -> DataFrame:
    """Add ``column_name``: the feature name, suffixed with the level for indicators."""
    level = F.when(
        F.col("kind") == INDICATOR, F.coalesce("level_text", F.lit(MISSING_LEVEL))
    )
    return layout.withColumn("column_name", F.concat_ws("_", "feature", level))


def sparse_matrix(df: DataFrame, layout: DataFrame, row_id: str) -> DataFrame:
    """Return the feature matrix with one row per cell, omitting zero-valued indicators.

    Implemented as a join, so it works for a layout of any width.
    """

    def build_cell(feature: str, kind: str) -> Column:
        level = F.lit(None) if kind == NUMERIC else F.col(feature)
        value = nan_as_null(F.col(feature)) if kind == NUMERIC else F.lit(1.0)
        return F.struct(
            _slot_key(F.lit(feature), F.lit(kind), level), value.alias("slot_value")
        )

    features = layout.select("feature", "kind").distinct().collect()
    cells = df.select(
        row_id, F.inline(F.array(*(build_cell(*row) for row in features)))
    )
    slots = _key_layout_by_slot(with_column_names(layout), "slot", "column_name")
    encoded = lookup_join(cells, slots, ["address"], row_id, "inner")
    return encoded.select(row_id, "slot", "column_name", "slot_value")


def with_level_slots(
    df: DataFrame, layout: DataFrame, categorical: Sequence[str], row_id: str
) -> DataFrame:
    """Add ``level_slots``: the slot of each feature's level, or -1 for an unseen level.

    Uses a map-side lookup if the layout is small enough to broadcast. Otherwise, explodes the
    features and joins them to the layout, so the levels need not fit in memory.
    """
    indicators = layout.filter(F.col("kind") == INDICATOR).select(
        "feature", "level_text", "slot"
    )
    if categorical and fits_broadcast(indicators):
        return df.withColumn(
            "level_slots", _lookup_level_slots(categorical, indicators.toArrow())
        )
    slot_keys = (
        _slot_key(F.lit(name), F.lit(INDICATOR), F.col(name)) for name in categorical
    )
    exploded_keys = F.posexplode_outer(F.array(*slot_keys).cast("array<string>"))
    levels = df.select(row_id, exploded_keys.alias("position", "address"))
    joined = lookup_join(
        levels, _key_layout_by_slot(layout, "slot"), ["address"], row_id
    )
    slot = F.coalesce("slot", F.lit(-1)).alias("slot")
    ordered_slots = F.sort_array(F.collect_list(F.struct("position", slot)))["slot"]
    slots = joined.groupBy(row_id).agg(
        F.slice(ordered_slots, 1, len(categorical)).alias("level_slots")
    )
    return df.join(slots, row_id)


def _lookup_level_slots(categorical: Sequence[str], indicators: pa.Table) -> Column:
    """Look up slots with Arrow's hash lookup, since Spark's map lookup is a linear scan."""
    lookups = [
        indicators.filter(pc.equal(indicators["feature"], name)) for name in categorical
    ]

    @F.arrow_udf("array<int>")
    def find_slots(*features: pa.Array) -> pa.Array:
        slots = [
            lookup["slot"]
            .take(pc.index_in(levels, lookup["level_text"]))
            .fill_null(-1)
            .to_numpy()
            for levels, lookup in zip(features, lookups)
        ]
        offsets = np.arange(len(features[0]) + 1, dtype=np.int32) * len(slots)
        return pa.ListArray.from_arrays(offsets, np.column_stack(slots).ravel())

    return find_slots(*(F.col(name).cast("string") for name in categorical))


def _slot_key(feature: Column, kind: Column, level: Column) -> Column:
    # Keys are unambiguous: feature names contain no colons and a null level adds no trailing colon.
    return F.concat_ws(":", kind, feature, level.cast("string")).alias("address")


def _key_layout_by_slot(layout: DataFrame, *keep: str) -> DataFrame:
    return layout.select(
        _slot_key(F.col("feature"), F.col("kind"), F.col("level_text")), *keep
    )


def compare_layouts(new_layout: DataFrame, saved_layout: DataFrame) -> DataFrame:
    """Return every matrix column in either layout, with both slots and a comparison status."""
    # Joining on a struct makes the comparison null-safe.
    join_key = F.struct("feature", "kind", "level_text").alias("column")
    joined = new_layout.select(join_key, F.col("slot").alias("fresh_slot")).join(
        saved_layout.select(join_key, F.col("slot").alias("saved_slot")),
        "column",
        "full",
    )
    status = (
        F.when(F.isnull("saved_slot"), "fresh_only")
        .when(F.isnull("fresh_slot"), "saved_only")
        .when(F.col("fresh_slot") == F.col("saved_slot"), "same")
        .otherwise("moved")
    )
    return joined.select("column.*", "fresh_slot", "saved_slot", status.alias("status"))


class Slot(NamedTuple):
    """One row of a layout."""

    slot: int
    feature: str
    kind: str
    level_text: str | None

    @property
    def column_name(self) -> str:
        if self.kind == NUMERIC:
            return self.feature
        return f"{self.feature}_{MISSING_LEVEL if self.level_text is None else self.level_text}"


@dataclass(frozen=True)
class Encoder:
    """An in-memory copy of a layout, or of the subset that a model uses."""

    slots: tuple[Slot, ...]

    @classmethod
    def of(cls, layout: DataFrame, slots: Collection[int] | None = None) -> Encoder:
        """Collect a layout into an encoder, optionally restricted to the given slots."""
        if slots is not None:
            layout = layout.filter(f"slot IN ({', '.join(map(str, slots)) or 'NULL'})")
        rows = collect_bounded(
            layout.select(*Slot._fields), MAX_SLOTS, "matrix columns"
        )
        return cls(tuple(Slot(**row) for row in rows.sort_by("slot").to_pylist()))

    def only(self, slots: Collection[int]) -> Encoder:
        """Return an encoder restricted to the given slots, preserving their indices."""
        selected = set(slots)
        return Encoder(tuple(slot for slot in self.slots if slot.slot in selected))

    def by_input(self) -> list[list[Slot]]:
        """Group the slots by input feature, in the same order as ``packed``."""
        groups: dict[tuple[str, str], list[Slot]] = {}
        for slot in self.slots:
            groups.setdefault((slot.feature, slot.kind), []).append(slot)
        return list(groups.values())

    def packed(self) -> Column:
        """Encode a row as an array of one double per feature, regardless of matrix width.

        Numeric features keep their value and categorical features use their level code.
        Missing values and unseen levels both become NaN.
        """
        entries = (
            F.coalesce(_pack_feature(slots), F.lit(float("nan")))
            for slots in self.by_input()
        )
        return F.array(*entries).cast("array<double>")

    def packing(self) -> Packing:
        """Map each slot to its index in ``packed`` and, for an indicator, its level code."""
        packing = {}
        for index, slots in enumerate(self.by_input()):
            codes = {} if slots[0].kind == NUMERIC else level_codes(slots)
            packing |= {
                slot.slot: (index, codes.get(slot.level_text)) for slot in slots
            }
        return packing


def level_codes(slots: Sequence[Slot]) -> dict[str | None, int]:
    """Assign zero-based codes to the distinct levels of one feature's indicators."""
    levels = dict.fromkeys(slot.level_text for slot in slots)
    return {level: code for code, level in enumerate(levels)}


def _pack_feature(slots: Sequence[Slot]) -> Column:
    value = F.col(slots[0].feature)
    if slots[0].kind == NUMERIC:
        return value.cast("double")
    codes = level_codes(slots)
    missing_code = codes.pop(None, None)
    code_map = F.from_json(F.lit(json.dumps(codes)), "map<string,double>")
    return F.when(value.isNull(), missing_code).otherwise(
        code_map[value.cast("string")]
    )


def _slot_value(slot: Slot) -> Column:
    if slot.kind == NUMERIC:
        return F.col(slot.feature).cast("double")
    return F.col(slot.feature).cast("string").eqNullSafe(slot.level_text).cast("double")


def apply_one_hot(
    df: DataFrame, encoder: Encoder, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and the dense feature matrix, with one named column per slot.

    Dots and backticks are stripped from names because Spark parses them as syntax. Spark is also
    case-insensitive, so names that collide ignoring case are suffixed with their slot index.
    """
    names = [re.sub("[.`]", "", slot.column_name) for slot in encoder.slots]
    name_counts = Counter(map(str.lower, names))
    inputs, slot_exprs = {}, {}
    # Compare strings once per feature, so each indicator column only needs an integer comparison.
    for index, slots in enumerate(encoder.by_input()):
        name, value = f"_input_{index}", F.col(slots[0].feature)
        if slots[0].kind == NUMERIC:
            inputs[name] = value.cast("double")
            slot_exprs |= {slot: name for slot in slots}
        else:
            levels = [level for level in level_codes(slots) if level is not None]
            level_position = F.array_position(
                F.lit(levels).cast("array<string>"), value.cast("string")
            )
            inputs[name] = F.coalesce(level_position, F.lit(-1))
            positions = {None: -1} | {
                level: position for position, level in enumerate(levels, start=1)
            }
            slot_exprs |= {
                slot: f"double({name} = {positions[slot.level_text]})" for slot in slots
            }
    unique_names = (
        name if name_counts[name.lower()] == 1 else f"{name}_{slot.slot}"
        for slot, name in zip(encoder.slots, names)
    )
    columns = (F.expr(slot_exprs[slot]) for slot in encoder.slots)
    return df.withColumns(inputs).select(*keep, *columns).toDF(*keep, *unique_names)


def assemble_features(
    df: DataFrame, encoder: Encoder, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and an MLlib ``features`` vector, with NaN for missing values."""
    # Levels may contain dots and spaces, which MLlib does not support in column names.
    values = {f"_slot_{slot.slot}": _slot_value(slot) for slot in encoder.slots}
    assembler = VectorAssembler(
        inputCols=list(values), outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df.withColumns(values)).select(*keep, "features")
