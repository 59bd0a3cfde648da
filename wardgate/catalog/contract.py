"""Data contracts that define a source's schema, cleaning rules and value constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from typing import Any, Self

from wardgate.errors import ConfigurationError


class LogicalType(StrEnum):
    """The data type that a raw string column represents."""

    STR = "str"
    INT = "int"
    FLOAT = "float"
    BOOL = "bool"
    DATETIME = "datetime"


class Policy(StrEnum):
    """Policy for validating rows and routing those that violate the contract.

    AUTO_COERCE cleans values first and quarantines rows that still fail. QUARANTINE and REJECT validate
    the raw strings, and differ only in the output that receives the failed rows.
    """

    AUTO_COERCE = "AUTO_COERCE"
    QUARANTINE = "QUARANTINE"
    REJECT = "REJECT"


@dataclass(frozen=True)
class Field:
    """A column definition. Cleaning uppercases values if `upper` is set, then replaces `bad_tokens` with null."""

    name: str
    type: LogicalType = LogicalType.STR
    required: bool = False
    allowed: Sequence[str] = ()
    upper: bool = False
    bad_tokens: Sequence[str] = ()

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        field = cls(**document)
        return replace(
            field,
            type=LogicalType(field.type),
            allowed=tuple(field.allowed),
            bad_tokens=tuple(field.bad_tokens),
        )


@dataclass(frozen=True)
class UnitRule:
    """The units allowed in `column` for each value of column `by`. Unlisted values of `by` are not validated."""

    column: str
    by: str
    allowed: Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Contract:
    """A source's column definitions in schema order, with the policy for handling invalid rows."""

    contract_id: str
    fields: tuple[Field, ...]
    policy: Policy = Policy.AUTO_COERCE
    units: UnitRule | None = None

    def __post_init__(self) -> None:
        if not self.fields or len(set(self.columns)) < len(self.fields):
            raise ConfigurationError(
                f"Contract {self.contract_id} needs fields with distinct names"
            )
        if self.units:
            self.field(self.units.column)
            self.field(self.units.by)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def coerces(self) -> bool:
        return self.policy is Policy.AUTO_COERCE

    def field(self, name: str) -> Field:
        if name not in self.columns:
            raise ConfigurationError(
                f"Contract {self.contract_id} has no column {name!r}"
            )
        return self.fields[self.columns.index(name)]

    def accepted_type(self, field: Field) -> LogicalType:
        """Return the logical type of a column in accepted rows.

        Without coercion, timestamps are not validated and remain strings, and int columns may hold fractions.
        """
        uncoerced_types = {
            LogicalType.DATETIME: LogicalType.STR,
            LogicalType.INT: LogicalType.FLOAT,
        }
        return (
            field.type if self.coerces else uncoerced_types.get(field.type, field.type)
        )

    def columns_of_type(self, logical_type: LogicalType) -> list[str]:
        return [field.name for field in self.fields if field.type is logical_type]

    def under(self, policy: Policy) -> Self:
        """Return a copy of this contract with the given policy."""
        return replace(self, policy=policy)

    @classmethod
    def from_document(cls, contract_id: str, document: Mapping[str, Any]) -> Self:
        settings = {
            **document,
            "fields": tuple(Field.from_document(field) for field in document["fields"]),
            "policy": Policy(document.get("policy", Policy.AUTO_COERCE)),
            "units": UnitRule(**document["units"]) if document.get("units") else None,
        }
        return cls(contract_id, **settings)

    def to_document(self) -> dict[str, Any]:
        """Serialize this contract to the entry stored under its ID in a catalog's contracts file."""
        return {
            name: value for name, value in asdict(self).items() if name != "contract_id"
        }
