"""Column-level cleaning steps that convert scraped text to typed listings.

No step shuffles the ads. Only the minimum district size filter depends on other rows; all other
steps also support streaming.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from hearthmark.functions import parsing
from hearthmark.functions.text import strip
from hearthmark.operators.locations import LOCATION_COLUMN, LocationLookup, with_places
from hearthmark.operators.spellings import (
    Reading,
    Spellings,
    read_each_row,
    source_columns,
)
from hearthmark.schema import MEASURES, PRICE_COLUMN, RAW_TEXT_COLUMNS, TYPED_COLUMNS
from hearthmark.session import with_codegen_barrier, run_concurrently
from hearthmark.sources.rules import ValueRules
from hearthmark.sources.scratch import checkpointed

log = logging.getLogger(__name__)

# District sizes are counted between the early and the late steps, so their order matters.
EARLY_STEPS = (
    "heating",
    "property_type",
    "bathroom_count",
    "gross_area",
    "net_area",
    "floor_number",
    "total_floors",
    "building_age",
    "room_count",
    LOCATION_COLUMN,
)
RARE_DISTRICT = "rare_district"
LATE_STEPS = (PRICE_COLUMN, "furnished", "deed_status", "credit_eligible")
CONVERSION_STAGES = (*EARLY_STEPS, RARE_DISTRICT, *LATE_STEPS)

RECODED_COLUMNS = (
    "heating",
    "property_type",
    "furnished",
    "deed_status",
    "credit_eligible",
)
MIN_DISTRICT_ROWS = 100


@dataclass(frozen=True)
class ConversionPolicy:
    """Thresholds and options for converting ads; ``None`` disables a threshold."""

    price_floor: int | None = parsing.PRICE_FLOOR
    min_district_rows: int | None = MIN_DISTRICT_ROWS
    lower_case_places: bool = True
    age_midpoints: bool = False


def _build_rejection_reasons(rules: ValueRules, steps: Sequence[str]) -> list[Column]:
    return [when(rules.blocks(step), step) for step in steps]


def blocked_columns(rules: ValueRules) -> Column:
    """Return the names of the columns that contain a blocked value, in step order."""
    return array_compact(
        array(*_build_rejection_reasons(rules, EARLY_STEPS + LATE_STEPS))
    )


def first_blocked(
    rules: ValueRules, steps: Sequence[str] = EARLY_STEPS + LATE_STEPS
) -> Column:
    """Return the first of ``steps`` whose column contains a blocked value, or null if none does."""
    return coalesce(*_build_rejection_reasons(rules, steps))


def apply_rules(df: DataFrame, rules: ValueRules, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a blocked value in any of ``columns``, then recode those columns."""
    if not columns:
        return df
    valid_df = df.where(first_blocked(rules, columns).isNull())
    return valid_df.withColumns({name: rules.recoded(name) for name in columns})


def add_missing_columns(raw_df: DataFrame) -> DataFrame:
    """Add each missing raw text column as nulls, which the rules never block."""
    missing_columns = [name for name in RAW_TEXT_COLUMNS if name not in raw_df.columns]
    return raw_df.withColumns(
        {name: lit(None).cast("string") for name in missing_columns}
    )


def _parse_low_cardinality_measures(
    rules: ValueRules, policy: ConversionPolicy
) -> list[Reading]:
    """Build a ``read_<measure>`` parse spec for each low-cardinality measure (all except price)."""
    parse_age = (
        parsing.building_age_midpoint if policy.age_midpoints else parsing.building_age
    )
    rooms, living_rooms = parsing.parse_room_counts("room_count")
    parse_exprs = {
        "gross_area": parsing.parse_gross_area("gross_area"),
        "net_area": parsing.net_area("net_area"),
        "room_count": rooms,
        "bathroom_count": parsing.parse_integer(rules.recoded("bathroom_count")),
        "floor_number": parsing.floor_number(
            "floor_number", rules.replacement("floor_number")
        ),
        "total_floors": parsing.all_digits("total_floors"),
        "building_age": parse_age("building_age"),
    }
    parse_specs = [
        Reading(f"read_{name}", name, expr) for name, expr in parse_exprs.items()
    ]
    return [*parse_specs, Reading("read_living_room_count", "room_count", living_rooms)]


def _scan_distinct_values(
    ads: DataFrame, columns: Sequence[str], count_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Count ads matching ``count_filter`` per location and find the distinct values of ``columns`` in one scan."""
    values_df = ads.select(
        count_filter.alias("counted"), array(LOCATION_COLUMN, *columns).alias("cells")
    )
    counts = checkpointed(
        values_df.selectExpr("counted", "posexplode(cells) AS (place, text)")
        .groupBy(F.expr("place = 0 AS is_location"), "text")
        .agg(count_if("counted").alias("ads"))
    )
    return counts.where("is_location").select("text", "ads"), counts.where(
        "NOT is_location"
    ).select("text")


class Conversion:
    """Applies the column-level cleaning steps to a batch or streaming DataFrame of scraped ads.

    Steps whose input column is missing are skipped, and their typed columns are null. ``measures``
    lists the measures available in the input.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        rules: ValueRules,
        policy: ConversionPolicy = ConversionPolicy(),
    ):
        if raw_df.isStreaming and policy.min_district_rows is not None:
            raise ValueError(
                "The size of a district is unknown while its ads are still arriving"
            )
        for step in EARLY_STEPS + LATE_STEPS:
            if step not in raw_df.columns:
                log.warning(
                    "The input has no column %s; skipping its cleaning step", step
                )
        self._rules = rules
        self._policy = policy
        self._has_places = LOCATION_COLUMN in raw_df.columns
        self._early_block = first_blocked(rules, EARLY_STEPS)

        ads = add_missing_columns(raw_df)
        parse_specs = _parse_low_cardinality_measures(rules, policy)
        self._ads = ads
        sources = {PRICE_COLUMN: PRICE_COLUMN} | {
            name.removeprefix("read_"): source for name, source, _ in parse_specs
        }
        self.measures = [name for name in MEASURES if sources[name] in raw_df.columns]
        if raw_df.isStreaming:
            self._placed = with_places(ads, policy.lower_case_places)
            self._read_coded = partial(read_each_row, readings=parse_specs)
        else:
            locations, raw_values = _scan_distinct_values(
                ads, source_columns(parse_specs), isnull(self._early_block)
            )
            self._gazetteer, value_lookup = run_concurrently(
                raw_df.sparkSession,
                lambda: LocationLookup.of_counts(locations, policy.lower_case_places),
                lambda: Spellings(raw_values, parse_specs),
            )
            self._placed = self._gazetteer.with_places(ads)
            self._read_coded = value_lookup.read

    def judged(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return all ads with typed columns and the first rejecting stage, if any, in ``removed_at``.

        The ``carry`` columns are passed through.
        """
        ads = self._placed
        rules = self._rules
        policy = self._policy
        rejection_reasons = [self._early_block]
        if self._has_places:
            rejection_reasons.append(when(isnull("written_district"), LOCATION_COLUMN))
        if self._has_places and policy.min_district_rows is not None:
            large_districts = self._gazetteer.districts(policy.min_district_rows)
            ads = large_districts.join(ads, ["written_district"], "left")
            rejection_reasons.append(when(isnull("district_rows"), RARE_DISTRICT))
        rejection_reasons.append(first_blocked(rules, LATE_STEPS))
        flagged_df = ads.withColumn("removed_at", coalesce(*rejection_reasons))

        typed_exprs = {name: col(f"read_{name}") for name in MEASURES}
        typed_exprs |= {name: rules.recoded(name) for name in RECODED_COLUMNS}
        typed_exprs["gross_area"] = parsing.repair_gross_area(typed_exprs["gross_area"])
        if policy.price_floor is not None:
            typed_exprs[PRICE_COLUMN] = parsing.null_unless_above(
                typed_exprs[PRICE_COLUMN], policy.price_floor
            )
        typed_df = self._with_numbers(flagged_df).withColumns(typed_exprs)
        return with_codegen_barrier(
            typed_df.select("row_id", *TYPED_COLUMNS, *carry, "removed_at")
        )

    def listings(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return typed listings for the ads that pass all column-level steps."""
        return filter_accepted_ads(self.judged(carry))

    def unblocked_ads(self) -> DataFrame:
        """Return the raw ads that no rule blocks, a superset of the accepted ads that requires no parsing."""
        return self._ads.where(first_blocked(self._rules).isNull())

    def unreadable_cells(self) -> DataFrame:
        """Return one row per non-null, unblocked value that fails to parse, for later correction."""
        parsed_columns = {
            name: f"read_{name}" for name in MEASURES if name in RAW_TEXT_COLUMNS
        }
        parsed_columns[LOCATION_COLUMN] = "written_district"
        unparsed_values = [
            when(isnull(parsed_column) & ~self._rules.blocks(name), col(name)).alias(
                name
            )
            for name, parsed_column in parsed_columns.items()
        ]
        return (
            self._with_numbers(self._placed)
            .select("row_id", *unparsed_values)
            .unpivot("row_id", list(parsed_columns), "field_name", "raw_value")
            .where("raw_value IS NOT NULL")
            .withColumn(
                "reason",
                when(strip("raw_value") == "", "blank").otherwise("unreadable"),
            )
        )

    def _with_numbers(self, ads: DataFrame) -> DataFrame:
        return self._read_coded(ads).withColumn(
            f"read_{PRICE_COLUMN}", parsing.amount(PRICE_COLUMN)
        )


def filter_accepted_ads(flagged_df: DataFrame) -> DataFrame:
    """Filter the output of ``Conversion.judged`` to the ads that pass every stage."""
    return flagged_df.where("removed_at IS NULL").drop("removed_at")
