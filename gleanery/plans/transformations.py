"""Named transformations that a spec can chain on any attribute."""

import inspect
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, isnotnull, transform, upper, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from gleanery.functions import text
from gleanery.functions.countries import CountryCodes
from gleanery.plans.spec import (
    INVALID_SPEC,
    REQUIRES_OBJECT,
    REQUIRES_STRING,
    UNKNOWN_TRANSFORMATION,
    SpecProblem,
    TransformationStep,
)


@dataclass(frozen=True)
class Transformation:
    """A named function that maps a column and the step's string parameters to a new column.

    The input is a string, or a struct if ``takes_object`` is set. Arrays are transformed element-wise.
    The optional ``prepare`` hook runs first, receiving the DataFrame and a per-row array of all the function's input
    values. It may add helper columns for work that can't be done in a column expression, such as a join.
    """

    name: str
    description: str
    function: Callable[..., Column]
    takes_object: bool = False
    returns: DataType = field(default_factory=StringType)
    prepare: Callable[[DataFrame, Column], DataFrame] | None = None

    def apply(
        self, value: Column, data_type: DataType, step: TransformationStep
    ) -> tuple[Column, DataType]:
        """Return the transformed value and its type. Raise ``SpecProblem`` for an invalid input type or parameters."""
        if isinstance(data_type, ArrayType):
            elements = transform(
                value,
                lambda element: self.apply(element, data_type.elementType, step)[0],
            )
            return elements, self._result_type(data_type)
        if not isinstance(data_type, StructType if self.takes_object else StringType):
            code, expected_type = (
                (REQUIRES_OBJECT, "an object")
                if self.takes_object
                else (REQUIRES_STRING, "a String")
            )
            message = f"The {self.name} transformation requires {expected_type} input, not {data_type.simpleString()}"
            raise SpecProblem(code, message)
        # Ignore the step's parameters if the transformation doesn't accept any.
        parameters = (
            step.parameters
            if len(inspect.signature(self.function).parameters) > 1
            else ()
        )
        try:
            return self.function(value, *parameters), self.returns
        except (TypeError, ValueError) as error:
            raise SpecProblem(
                INVALID_SPEC,
                f"The {self.name} transformation can't be applied: {error}",
            ) from error

    def _result_type(self, data_type: DataType) -> DataType:
        is_array = isinstance(data_type, ArrayType)
        return (
            ArrayType(self._result_type(data_type.elementType))
            if is_array
            else self.returns
        )


class Registry:
    """A registry of the transformations that specs can reference by name."""

    def __init__(self, transformations: Iterable[Transformation] = ()) -> None:
        self._by_name: dict[str, Transformation] = {}
        for transformation in transformations:
            self.register(transformation)

    def register(self, transformation: Transformation) -> "Registry":
        if transformation.name in self._by_name:
            raise ValueError(
                f"A transformation named '{transformation.name}' is already registered"
            )
        self._by_name[transformation.name] = transformation
        return self

    def descriptions(self) -> dict[str, str]:
        """Return each transformation's description, keyed by name."""
        return {
            name: transformation.description
            for name, transformation in sorted(self._by_name.items())
        }

    def find(self, name: str) -> Transformation | None:
        return self._by_name.get(name)

    def require(self, name: str) -> Transformation:
        if name not in self._by_name:
            raise SpecProblem(
                UNKNOWN_TRANSFORMATION, f"Unknown transformation '{name}'"
            )
        return self._by_name[name]


def _join_fields(value: Column, separator: str, *names: str) -> Column:
    return when(
        isnotnull(value), concat_ws(separator, *(value[name] for name in names))
    )


TRIM = Transformation(
    "Trim", "Strips white space and control characters from both ends.", text.trim
)
UPPER_CASE = Transformation(
    "UpperCase", "Converts to upper case, regardless of locale.", upper
)
COUNTRY_CODE = "CountryCode"
STANDARD_NAMES = (TRIM.name, UPPER_CASE.name, COUNTRY_CODE)

JOIN_FIELDS = Transformation(
    "JoinFields",
    "Joins the non-null fields of an object into one text. Parameters: the separator, then the field names.",
    _join_fields,
    takes_object=True,
)
TITLE_CASE = Transformation(
    "TitleCase", "Capitalizes every word and lowers the rest.", text.title_case
)
STREET_ORDINALS = Transformation(
    "StreetOrdinals",
    "Gives numbered streets their ordinal suffix.",
    text.street_ordinals,
)
OPTIONAL_TRANSFORMATIONS = (JOIN_FIELDS, TITLE_CASE, STREET_ORDINALS)


def build_standard_registry(
    country_lines_df: DataFrame | None = None, *extra_transformations: Transformation
) -> Registry:
    """Build a registry of Trim, UpperCase, CountryCode and ``extra_transformations``.

    CountryCode defaults to the ISO countries if no country table is given.
    """
    description = "Converts a country's name, alias or code to its two-letter code."
    countries = CountryCodes(country_lines_df)
    country_code = Transformation(
        COUNTRY_CODE, description, countries.code, prepare=countries.prepare
    )
    return Registry([TRIM, UPPER_CASE, country_code, *extra_transformations])
