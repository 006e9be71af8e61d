"""Map country names, aliases and codes to alpha-2 codes."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    lower,
    max_by,
    pmod,
    regexp_replace,
    replace,
    transform,
    try_element_at,
)

from gleanery.functions.country_names import iso_country_lines
from gleanery.operators.lookups import with_lookup_entries

# Lookup tables with up to this many keys are inlined as a literal; larger ones are joined.
MAX_INLINE_SPELLINGS = 100_000
_BUCKETS = 512
_ROW_CODES_COLUMN = "_country_codes"


def _spelling(country: Column) -> Column:
    """Normalize a value to its lookup key: lowercase, with any leading or inner 'the' removed."""
    return replace(
        regexp_replace(lower(country), r"\Athe ", ""), lit(" the "), lit(" ")
    )


def _bucket(spelling: Column) -> Column:
    return pmod(F.hash(spelling), lit(_BUCKETS))


class CountryCodes:
    """Lookup backed by a table of ``line_no``, ``country_name``, ``alpha2`` and ``alpha3`` (default: the ISO list).

    Matching is case-insensitive and does not trim whitespace. If several rows match, the highest ``line_no`` is used.
    """

    def __init__(self, lines: DataFrame | None = None) -> None:
        self.lines = lines

    def _by_spelling(self) -> DataFrame:
        lookup_keys = array(lower("country_name"), lower("alpha2"), lower("alpha3"))
        countries_df = self.lines or iso_country_lines(SparkSession.active())
        spellings_df = countries_df.select(
            "line_no", "alpha2", explode(lookup_keys).alias("spelling")
        ).dropna()
        return spellings_df.groupBy("spelling").agg(
            max_by("alpha2", "line_no").alias("code")
        )

    @cached_property
    def _inline(self) -> Column | None:
        """The lookup as a literal array of maps, or None if too large. Bucketed because Spark scans maps linearly."""
        lookup_rows = (
            self._by_spelling()
            .select("*", _bucket(col("spelling")))
            .take(MAX_INLINE_SPELLINGS + 1)
        )
        if len(lookup_rows) > MAX_INLINE_SPELLINGS:
            return None
        buckets: list[dict[str, str]] = [{} for _ in range(_BUCKETS)]
        for spelling, code, bucket in lookup_rows:
            buckets[bucket][spelling] = code
        return from_json(lit(json.dumps(buckets)), "array<map<string, string>>")

    def prepare(self, rows: DataFrame, countries: Column) -> DataFrame:
        """Attach the lookup entries that ``code`` needs for each row's ``countries``, unless the lookup is inlined."""
        if self._inline is not None:
            return rows
        return with_lookup_entries(
            rows,
            transform(countries, _spelling),
            self._by_spelling(),
            _ROW_CODES_COLUMN,
        )

    def code(self, country: Column) -> Column:
        """Return the alpha-2 code, or null if unmatched. Requires ``prepare``; usable inside array expressions."""
        spelling = _spelling(country)
        code_map = (
            col(_ROW_CODES_COLUMN)
            if self._inline is None
            else get(self._inline, _bucket(spelling))
        )
        return try_element_at(code_map, spelling)

    def join(self, rows: DataFrame, country: Column, name: str) -> DataFrame:
        """Add the code for ``country`` as column ``name`` using a left join. Supports lookup tables of any size."""
        codes_df = self._by_spelling().toDF("_spelling", name)
        return rows.join(codes_df, _spelling(country) == col("_spelling"), "left").drop(
            "_spelling"
        )
