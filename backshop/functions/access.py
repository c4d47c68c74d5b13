"""Role-based access checks. Roles are not hierarchical."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col

from backshop.functions.logic import any_of, is_true

# Roles that can be assigned to a profile.
USER = "ROLE_USER"
MANAGER = "ROLE_MANAGER"
ADMIN = "ROLE_ADMIN"
ROLES = (USER, MANAGER, ADMIN)
STAFF_ROLES = (MANAGER, ADMIN)


def is_staff(roles: Column | str = "caller_roles") -> Column:
    """Return true if the array contains a manager or admin role. A null array is treated as empty."""
    return is_true(any_of(array_contains(roles, role) for role in STAFF_ROLES))


def may_access_order() -> Column:
    """Return true if `caller_id` matches the order's `user_id` or `caller_roles` contains a staff role."""
    return is_true(col("caller_id") == col("user_id")) | is_staff()
