"""Accounts, profiles, roles and tokens. Password check results and new tokens are supplied by the input calls."""
