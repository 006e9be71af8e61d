"""Queries that apply named transformations to the staff collections through extraction specs."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.text import mask
from gleanery.operators.nesting import ADDRESS_FIELDS
from gleanery.plans.extraction import extract
from gleanery.plans.spec import Attribute, ExtractionSpec, TransformationStep
from gleanery.plans.transformations import (
    OPTIONAL_TRANSFORMATIONS,
    Registry,
    Transformation,
    build_standard_registry,
)
from gleanery.queries import sql_fragments as sql
from gleanery.sources.catalog import build_staff_catalog
from gleanery.sources.tables import read_table

_NAME_COLUMNS = ("first_name", "last_name", "email")


def _build_transformed_attribute(
    name: str, *steps: TransformationStep | str, alias: str | None = None
) -> Attribute:
    return Attribute(name, transformations=steps, alias=alias)


def _load_registry_with_countries(spark: SparkSession, data_dir: str) -> Registry:
    return build_standard_registry(read_table(spark, data_dir, "country_codes"))


def transform_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace and control characters from employee names and email addresses."""
    spec = ExtractionSpec(
        "hr",
        "Employees",
        ["id", *(_build_transformed_attribute(name, "Trim") for name in _NAME_COLUMNS)],
    )
    return extract(spec, build_staff_catalog(spark, data_dir))


TRIMMED_NAMES_SQL = f"""
    SELECT id, {", ".join(f"{sql.trimmed(name)} AS {name}" for name in _NAME_COLUMNS)} FROM employees"""


def transform_upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert employee names and email addresses to uppercase using full Unicode case mapping."""
    spec = ExtractionSpec(
        "hr",
        "Employees",
        [
            "id",
            *(
                _build_transformed_attribute(name, "UpperCase")
                for name in _NAME_COLUMNS
            ),
        ],
    )
    return extract(spec, build_staff_catalog(spark, data_dir))


UPPER_CASE_NAMES_SQL = f"""
    SELECT id, {", ".join(f"{sql.upper_case(name)} AS {name}" for name in _NAME_COLUMNS)} FROM employees"""


def transform_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two-letter country code to each address, or null if the country is unknown."""
    code_attribute = _build_transformed_attribute(
        "country", "CountryCode", alias="country_code"
    )
    spec = ExtractionSpec("hr", "Addresses", ["id", "country", code_attribute])
    return extract(
        spec,
        build_staff_catalog(spark, data_dir),
        _load_registry_with_countries(spark, data_dir),
    )


ADDRESS_COUNTRY_CODES_SQL = (
    f"SELECT id, country, {sql.country_code('country')} AS country_code FROM addresses"
)


def transform_address_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the fields of each nested address into one line and alias the result as ``address_lines``."""
    lines_attribute = _build_transformed_attribute(
        "addresses",
        TransformationStep("JoinFields", (", ", *ADDRESS_FIELDS)),
        alias="address_lines",
    )
    spec = ExtractionSpec("hr-nested", "Employees", ["id", lines_attribute])
    return extract(
        spec, build_staff_catalog(spark, data_dir), Registry(OPTIONAL_TRANSFORMATIONS)
    )


ADDRESS_LINES_SQL = """
    SELECT id, [CASE WHEN a IS NOT NULL THEN concat_ws(', ', a.street, a.city, a.region, a.postal_code, a.country) END
                FOR a IN addresses] AS address_lines
    FROM employee_profiles"""


def transform_nested_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the phone numbers, cities and countries in each profile, preserving its nested structure."""
    address_attributes = [
        _build_transformed_attribute("city", "Trim", "UpperCase"),
        _build_transformed_attribute("country", "Trim", "CountryCode"),
    ]
    attributes = [
        "id",
        _build_transformed_attribute("nationality", "CountryCode"),
        _build_transformed_attribute("phone_numbers", "Trim"),
        Attribute("addresses", address_attributes),
    ]
    spec = ExtractionSpec("hr-nested", "Employees", attributes)
    return extract(
        spec,
        build_staff_catalog(spark, data_dir),
        _load_registry_with_countries(spark, data_dir),
    )


CLEANED_PROFILES_SQL = f"""
    WITH codes AS (
        SELECT map(list(spelling), list(code)) AS by_spelling
        FROM (SELECT spelling, arg_max(alpha2, line_no) AS code
              FROM (SELECT *, lower(unnest([country_name, alpha2, alpha3])) AS spelling FROM country_codes)
              GROUP BY spelling))
    SELECT id, {sql.country_code("p.nationality")} AS nationality,
           [{sql.trimmed("number")} FOR number IN phone_numbers] AS phone_numbers,
           [CASE WHEN a IS NOT NULL THEN struct_pack(
                city := {sql.upper_case(sql.trimmed("a.city"))},
                country := by_spelling[replace(regexp_replace(lower({sql.trimmed("a.country")}), '^the ', ''),
                                               ' the ', ' ')]) END
            FOR a IN addresses] AS addresses
    FROM (SELECT *, (SELECT by_spelling FROM codes) AS by_spelling FROM employee_profiles) p"""


def transform_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a custom Mask transformation and chain it with standard ones on SSNs and email addresses."""
    registry = build_standard_registry().register(
        Transformation(
            "Mask",
            "Hides all but the last characters. Parameters: how many stay, and the character that hides the rest.",
            lambda text, num_visible, mask_char: mask(
                text, int(num_visible), mask_char
            ),
        )
    )
    attributes = [
        "id",
        _build_transformed_attribute(
            "ssn", "Trim", TransformationStep("Mask", ("4", "*"))
        ),
        _build_transformed_attribute(
            "email", TransformationStep("Mask", ("12", "x")), "UpperCase"
        ),
    ]
    return extract(
        ExtractionSpec("hr", "Employees", attributes),
        build_staff_catalog(spark, data_dir),
        registry,
    )


MASKED_EMPLOYEES_SQL = f"""
    SELECT id, repeat('*', greatest(length(bare) - 4, 0)) || right(bare, 4) AS ssn,
           {sql.upper_case("repeat('x', greatest(length(email) - 12, 0)) || right(email, 12)")} AS email
    FROM (SELECT *, {sql.trimmed("ssn")} AS bare FROM employees)"""


def transform_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the city of each address to title case."""
    spec = ExtractionSpec(
        "hr", "Addresses", ["id", _build_transformed_attribute("city", "TitleCase")]
    )
    return extract(
        spec, build_staff_catalog(spark, data_dir), Registry(OPTIONAL_TRANSFORMATIONS)
    )


TITLE_CASE_CITIES_SQL = f"""
    SELECT id, array_to_string([{sql.upper_case("word[1]")} || lower(word[2:]) FOR word IN string_split(city, ' ')],
                               ' ') AS city
    FROM addresses"""


def transform_street_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ordinal suffixes to numbered street names."""
    spec = ExtractionSpec(
        "hr",
        "Addresses",
        ["id", _build_transformed_attribute("street", "StreetOrdinals")],
    )
    return extract(
        spec, build_staff_catalog(spark, data_dir), Registry(OPTIONAL_TRANSFORMATIONS)
    )


ORDINAL_STREETS_SQL = f"""
    SELECT id, array_to_string(list_transform(string_split({sql.trimmed("street")}, ' '), lambda word, place:
               word || CASE WHEN place = 1 OR NOT regexp_full_match(word, '[0-9]+') THEN ''
                            WHEN word[-1] = '1' THEN 'st' WHEN word[-1] = '2' THEN 'nd'
                            WHEN word[-1] = '3' THEN 'rd' ELSE 'th' END), ' ') AS street
    FROM addresses"""
