from tests.replay.common import blank


def _validate_email(value):
    well_formed = value.count("@") == 1 and all(value.split("@")) and min(value) > " "
    return None if well_formed else "FORMAT"


def _make_range_validator(predicate):
    return lambda value: None if predicate(value) else "RANGE"


ANY = _make_range_validator(lambda value: True)
POSITIVE = _make_range_validator(lambda value: value > 0)
NAME = _make_range_validator(lambda text: len(text) <= 255)
DESCRIPTION = _make_range_validator(lambda text: len(text) <= 2000)
REQUIRED = {
    "create_order": {"product_id": ANY, "quantity": POSITIVE},
    "set_stock": {"quantity": _make_range_validator(lambda value: value >= 0)},
    "create_product": {"name": NAME, "price": POSITIVE, "category": ANY},
    "register": {
        "email": _validate_email,
        "password_length": _make_range_validator(lambda value: 8 <= value <= 128),
    },
    "login": {"email": _validate_email, "password_length": POSITIVE},
    "refresh": {"token": ANY},
    "logout": {"token": ANY},
    "verify_email": {"token": ANY},
    "add_role": {"role": ANY},
}
OPTIONAL_ARGUMENTS = {
    "create_product": {"description": DESCRIPTION},
    "patch_product": {"name": NAME, "description": DESCRIPTION, "price": POSITIVE},
}


def validate_commands(tables):
    """Yield the expected validation errors, without their message text."""
    for call in tables.service_calls:
        required = REQUIRED.get(call.op, {})
        for field, validator in (
            required | OPTIONAL_ARGUMENTS.get(call.op, {})
        ).items():
            value = getattr(call, field)
            if field in required and (value is None or blank(str(value))):
                yield call.seq, field, call.op, "REQUIRED"
            elif value is not None and validator(value):
                yield call.seq, field, call.op, validator(value)
