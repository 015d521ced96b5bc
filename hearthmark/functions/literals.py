"""Array and map literals.

Each is passed to Spark as a single JSON string and constant-folded by the optimiser, which is much
faster than building an expression per element.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a ``map<string, string>`` literal."""
    return from_json(lit(json.dumps(entries)), "map<string, string>")
