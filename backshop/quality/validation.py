"""Validation rules for command arguments."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, expr, length

from backshop.functions.logic import case_when
from backshop.functions.text import is_blank, is_email

MAX_NAME_LENGTH = 255
MAX_DESCRIPTION_LENGTH = 2_000
MIN_PASSWORD_LENGTH, MAX_PASSWORD_LENGTH = 8, 128

# (failure condition, rule name, error message text that follows the field name)
Check = tuple[Column, str, str]


@dataclass(frozen=True)
class TextArgument:
    """Constraints on a text argument. Lengths are measured in code points."""

    name: str
    required: bool = True
    max_length: int | None = None
    email: bool = False

    def checks(self) -> list[Check]:
        """Return the validation checks in reporting order."""
        checks = (
            [(is_blank(self.name), "REQUIRED", "must not be blank")]
            if self.required
            else []
        )
        if self.email:
            checks.append((~is_email(self.name), "FORMAT", "must be an email address"))
        if self.max_length is not None:
            is_too_long = length(self.name) > self.max_length
            checks.append(
                (
                    is_too_long,
                    "RANGE",
                    f"must have at most {self.max_length} characters",
                )
            )
        return checks


@dataclass(frozen=True)
class NumericArgument:
    """Constraints on a numeric argument."""

    name: str
    required: bool = True
    above: int | None = None
    at_least: int | None = None
    at_most: int | None = None

    def checks(self) -> list[Check]:
        """Return the validation checks in reporting order."""
        value = col(self.name)
        checks = (
            [(value.isNull(), "REQUIRED", "must be given")] if self.required else []
        )
        if self.above is not None:
            checks.append((value <= self.above, "RANGE", f"must be above {self.above}"))
        if self.at_least is not None:
            checks.append(
                (value < self.at_least, "RANGE", f"must be at least {self.at_least}")
            )
        if self.at_most is not None:
            checks.append(
                (value > self.at_most, "RANGE", f"must be at most {self.at_most}")
            )
        return checks


# Arguments to validate for each operation. Unlisted operations always pass.
ARGUMENTS_BY_OP = {
    "create_order": (
        TextArgument("product_id"),
        NumericArgument("quantity", at_least=1),
    ),
    "set_stock": (NumericArgument("quantity", at_least=0),),
    "create_product": (
        TextArgument("name", max_length=MAX_NAME_LENGTH),
        TextArgument("description", required=False, max_length=MAX_DESCRIPTION_LENGTH),
        NumericArgument("price", above=0),
        TextArgument("category"),
    ),
    "patch_product": (
        TextArgument("name", required=False, max_length=MAX_NAME_LENGTH),
        TextArgument("description", required=False, max_length=MAX_DESCRIPTION_LENGTH),
        NumericArgument("price", required=False, above=0),
    ),
    "register": (
        TextArgument("email", email=True),
        NumericArgument(
            "password_length", at_least=MIN_PASSWORD_LENGTH, at_most=MAX_PASSWORD_LENGTH
        ),
    ),
    "login": (
        TextArgument("email", email=True),
        NumericArgument("password_length", at_least=1),
    ),
    "refresh": (TextArgument("token"),),
    "logout": (TextArgument("token"),),
    "verify_email": (TextArgument("token"),),
    "add_role": (TextArgument("role"),),
}


def findings() -> Column:
    """Return a call's validation errors as an array of (field, rule, message) structs, one per invalid argument."""

    def build_argument_error(argument: TextArgument | NumericArgument) -> Column:
        return case_when(
            (
                is_invalid,
                expr(
                    f"struct('{argument.name}' field, '{rule}' rule, '{argument.name} {message}' message)"
                ),
            )
            for is_invalid, rule, message in argument.checks()
        )

    errors = case_when(
        (col("op") == op, array(*map(build_argument_error, ARGUMENTS_BY_OP[op])))
        for op in ARGUMENTS_BY_OP
    )
    return array_compact(errors.otherwise(array()))


def first_validation_error(*ops: str) -> Column:
    """Return a call's first validation error message, or null if it is valid or its operation is not in `ops`."""

    def build_error_message(op: str) -> Column:
        return case_when(
            (is_invalid, f"{argument.name} {message}")
            for argument in ARGUMENTS_BY_OP[op]
            for is_invalid, _, message in argument.checks()
        )

    return case_when((col("op") == op, build_error_message(op)) for op in ops)
