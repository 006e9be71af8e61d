"""The data model for extraction requests and their validation errors."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

ALL = "all"
SAMPLE = "sample"

# Error codes exposed to clients of the extraction service.
UNKNOWN_SOURCE = "unknownDataSource"
UNKNOWN_COLLECTION = "unknownCollection"
UNKNOWN_COLUMN = "unknownColumn"
INVALID_SPEC = "invalidDataExtractionSpec"
UNKNOWN_TRANSFORMATION = "transformsNotSupported"
REQUIRES_STRING = "requiresString"
REQUIRES_OBJECT = "requiresObject"


class SpecProblem(ValueError):
    """Raised for an invalid request, before any data is written."""

    def __init__(self, code: str, message: str) -> None:
        super().__init__(message)
        self.code = code


@dataclass(frozen=True)
class TransformationStep:
    """A single invocation of a registered transformation."""

    function: str
    parameters: Sequence[str] = ()


@dataclass(frozen=True)
class Attribute:
    """A requested attribute. If ``children`` is empty, all of its nested content is selected.

    Children and steps may be given by name alone. ``alias`` renames the attribute in the output.
    """

    name: str
    children: Sequence[Attribute | str] = ()
    transformations: Sequence[TransformationStep | str] = ()
    alias: str | None = None

    def __post_init__(self) -> None:
        steps = tuple(
            TransformationStep(step) if isinstance(step, str) else step
            for step in self.transformations
        )
        object.__setattr__(self, "transformations", steps)
        object.__setattr__(self, "children", as_attributes(self.children))

    @property
    def delivered_name(self) -> str:
        return self.alias or self.name

    @classmethod
    def from_request(cls, request: Mapping[str, Any]) -> Attribute:
        steps = request.get("transformations") or ()
        return cls(
            request["name"],
            [cls.from_request(child) for child in request.get("children") or ()],
            [
                TransformationStep(
                    step["function"], tuple(step.get("parameters") or ())
                )
                for step in steps
            ],
            request.get("alias"),
        )


def as_attributes(attributes: Iterable[Attribute | str]) -> tuple[Attribute, ...]:
    return tuple(
        Attribute(attribute) if isinstance(attribute, str) else attribute
        for attribute in attributes
    )


def validate_scope(scope: str, sample_size: int | None) -> None:
    if scope not in (ALL, SAMPLE):
        raise SpecProblem(
            INVALID_SPEC, f"The scope must be '{ALL}' or '{SAMPLE}', not '{scope}'"
        )
    if not isinstance(sample_size, int | None):
        raise SpecProblem(
            INVALID_SPEC, f"The sample size must be an integer, not {sample_size!r}"
        )


@dataclass(frozen=True)
class ExtractionSpec:
    """Specifies which attributes to extract from a collection.

    Scope 'sample' takes ``sample_size`` objects, or all of them if it is unset or less than 1. By default, it takes the
    objects with the lowest keys. With ``random``, each run draws a new sample; set ``seed`` to make it reproducible.
    """

    source: str
    collection: str
    attributes: Sequence[Attribute | str]
    scope: str = ALL
    sample_size: int | None = None
    random: bool = False
    seed: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "attributes", as_attributes(self.attributes))

    @classmethod
    def from_request(cls, request: Mapping[str, Any]) -> ExtractionSpec:
        """Parse a JSON request with ``dataSource``, ``collection``, ``attributes``, ``scope`` and ``sampleSize``."""
        try:
            return cls(
                request["dataSource"],
                request["collection"],
                [
                    Attribute.from_request(attribute)
                    for attribute in request["attributes"] or ()
                ],
                request["scope"],
                request.get("sampleSize"),
                request.get("random", False),
                request.get("seed"),
            )
        except KeyError as missing_key:
            raise SpecProblem(
                INVALID_SPEC, f"The request lacks {missing_key}"
            ) from None
