"""Data-driven cleaning rules that define which raw values reject an ad and which are recoded."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit, try_element_at

from hearthmark.functions.literals import string_array, string_map
from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.sources import default_rules
from hearthmark.sources.tables import read_table, create_small_table

MAX_RULES = 10_000


@dataclass(frozen=True)
class ValueRules:
    """Maps ``(column, exact raw value)`` to a replacement, or to ``None`` if the value rejects the ad.

    Rules are maintained by hand and do not grow with the scraped data. They are compiled into column
    expressions, so applying them needs no join and works the same in batch and streaming.
    """

    actions: Mapping[tuple[str, str], str | None]

    @classmethod
    def defaults(cls) -> ValueRules:
        """Return the library's built-in rules."""
        recode_rules = {
            (field, spelling): value
            for field, variants in default_rules.SPELLING_VARIANTS.items()
            for value, spellings in variants.items()
            for spelling in spellings
        }
        block_rules = {
            (field, value): None
            for field, values in default_rules.BLOCKED_VALUES.items()
            for value in values
        }
        return cls(recode_rules | block_rules)

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> ValueRules:
        """Build rules from a DataFrame of ``field_name``, ``raw_value`` and ``new_value``."""
        rows = rules_df.select("field_name", "raw_value", "new_value").take(
            MAX_RULES + 1
        )
        if len(rows) > MAX_RULES:
            raise ValueError(f"A rule table may hold at most {MAX_RULES} rules")
        return cls(
            {(field, raw_value): new_value for field, raw_value, new_value in rows}
        )

    @classmethod
    def read(cls, spark: SparkSession, location: str | None) -> ValueRules:
        """Read the rules at ``location``, or return the defaults if it is ``None``."""
        if location is None:
            return cls.defaults()
        return cls.from_table(read_table(spark, location, TABLE_SCHEMAS["value_rules"]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the rules to a DataFrame (the inverse of ``from_table``)."""
        records = [
            {"field_name": field, "raw_value": raw_value, "new_value": new_value}
            for (field, raw_value), new_value in self.actions.items()
        ]
        return create_small_table(
            spark, records, "field_name string, raw_value string, new_value string"
        )

    def blocks(self, field: str) -> Column:
        """Return a predicate that is true where ``field`` holds a blocked value. Nulls are never blocked."""
        values = [raw for raw, new in self._of(field).items() if new is None]
        return (
            array_contains(string_array(values), col(field)).eqNullSafe(True)
            if values
            else lit(False)
        )

    def replacement(self, field: str) -> Column:
        """Return the replacement value for ``field``, or null where no recode rule matches."""
        replacements = {
            raw: new for raw, new in self._of(field).items() if new is not None
        }
        return try_element_at(string_map(replacements), field)

    def recoded(self, field: str) -> Column:
        """Apply the recode rules to ``field``, leaving unmatched values unchanged."""
        return coalesce(self.replacement(field), field)

    def blocking(self, field: str, values: Collection[str]) -> ValueRules:
        """Return a copy that also blocks ``values`` in ``field``."""
        return ValueRules(
            {**self.actions, **{(field, value): None for value in values}}
        )

    def ignoring(self, field: str, values: Collection[str]) -> ValueRules:
        """Return a copy without the rules for ``values`` in ``field``."""
        excluded_keys = {(field, value) for value in values}
        return ValueRules(
            {key: new for key, new in self.actions.items() if key not in excluded_keys}
        )

    def without(self, fields: Collection[str]) -> ValueRules:
        """Return a copy without any rules for ``fields``."""
        return ValueRules(
            {key: new for key, new in self.actions.items() if key[0] not in fields}
        )

    def _of(self, field: str) -> dict[str, str | None]:
        return {
            raw: new for (column, raw), new in self.actions.items() if column == field
        }
