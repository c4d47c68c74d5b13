import re
from collections import Counter, defaultdict
from datetime import timedelta
from types import SimpleNamespace

from tests.replay.common import (
    blank,
    calls,
    get_complete_records,
    digest,
    interleave_by_seq,
)
from tests.replay.traffic import parse_claims, deduplicate_requests


def _format_roles(roles):
    return None if roles is None else ",".join(sorted(set(roles) - {None}))


def _stored_tokens(tables):
    return {
        token["token_hash"]: SimpleNamespace(
            **token, user_id=account.user_id, origin="STORED", revoked_seq=None
        )
        for account in tables.accounts
        for token in account.refresh_tokens
    }


def _revoke(tokens, call):
    if call.op == "revoke_all":
        targets = [token for token in tokens.values() if token.user_id == call.user_id]
    else:
        targets = [tokens[digest(call.token)]] if digest(call.token) in tokens else []
    to_revoke = [token for token in targets if not token.revoked]
    for token in to_revoke:
        token.revoked, token.revoked_seq = True, call.seq
    return len(to_revoke)


def revoke_tokens(tables):
    tokens = _stored_tokens(tables)
    return [
        (call.seq, call.op, _revoke(tokens, call))
        for call in calls(tables, "logout", "revoke_all")
    ]


def session_ledger(tables):
    tokens = _stored_tokens(tables)
    eligible_users_by_email = {
        row.email: row.user_id
        for row in tables.accounts
        if row.enabled and row.email_verified
    }
    seen_hashes = {None, *tokens}
    for call in calls(tables, "login", "refresh", "logout", "revoke_all"):
        if call.op in ("logout", "revoke_all"):
            _revoke(tokens, call)
            continue
        new_hash = digest(call.new_token)
        old_token = tokens.get(digest(call.token))
        user_id = None
        if new_hash in seen_hashes:
            continue
        seen_hashes.add(new_hash)
        if call.op == "login" and call.password_ok:
            user_id = eligible_users_by_email.get(call.email)
        elif (
            call.op == "refresh"
            and old_token
            and call.ts <= old_token.expires_at
            and _revoke(tokens, call)
        ):
            user_id = old_token.user_id
        if user_id is not None:
            expires_at = call.ts + timedelta(days=7)
            tokens[new_hash] = SimpleNamespace(
                user_id=user_id,
                expires_at=expires_at,
                origin=call.op.upper(),
                revoked=False,
                revoked_seq=None,
            )
    return [
        (key, t.user_id, t.expires_at, t.origin, t.revoked, t.revoked_seq)
        for key, t in tokens.items()
    ]


def token_families(tables):
    lineage = {}
    use_counts = Counter()
    refreshes_by_root = defaultdict(list)
    for call in calls(tables, "refresh"):
        if None in (call.token, call.new_token) or call.token == call.new_token:
            continue
        use_counts[call.token] += 1
        root, depth = lineage.setdefault(call.token, (call.token, 0))
        if call.new_token not in lineage:
            lineage[call.new_token] = (root, depth + 1)
            refreshes_by_root[root].append(call)
    for root, refreshes in refreshes_by_root.items():
        members, timestamps = [root, *(call.new_token for call in refreshes)], [
            call.ts for call in refreshes
        ]
        depth = max(lineage[token][1] for token in members)
        reused_count = sum(use_counts[token] > 1 for token in members)
        yield digest(root), len(members), depth, reused_count, min(timestamps), max(
            timestamps
        )


def verify_emails(tables):
    accounts = {
        row.verification["token"]: row for row in tables.accounts if row.verification
    }
    used_tokens = {
        token for token, row in accounts.items() if row.verification["confirmed_at"]
    }
    for call in calls(tables, "verify_email"):
        account = accounts.get(call.token)
        if blank(call.token) or not account:
            yield call.seq, "INVALID" if blank(call.token) else "NOT_FOUND", None, None
        elif call.token in used_tokens or call.ts > account.verification["expires_at"]:
            yield call.seq, (
                "ALREADY_USED" if call.token in used_tokens else "EXPIRED"
            ), account.user_id, None
        else:
            used_tokens.add(call.token)
            yield call.seq, "VERIFIED", account.user_id, call.ts


def create_profiles_stream(tables):
    profiles = [row for row in tables.accounts if row.profile_roles is not None]
    user_ids = {row.user_id for row in profiles}
    emails = {row.email for row in profiles}
    for row in get_complete_records(tables, "user.created"):
        outcome = (
            "EXISTS"
            if row.user_id in user_ids
            else "EMAIL_TAKEN" if row.email in emails else "CREATED"
        )
        if outcome == "CREATED":
            user_ids.add(row.user_id)
            emails.add(row.email)
        yield row.seq, row.user_id, row.email, outcome


def change_roles(tables):
    profiles = {
        row.user_id: set(row.profile_roles)
        for row in tables.accounts
        if row.profile_roles is not None
    }
    for call in calls(tables, "add_role", "remove_role"):
        roles = profiles.get(call.user_id)
        is_add = call.op == "add_role"
        if blank(call.role):
            outcome, roles = "INVALID", None
        elif roles is None:
            outcome = "UNKNOWN_USER"
        elif (call.role in roles) == is_add:
            outcome = "NO_OP"
        elif is_add and call.role not in ("ROLE_USER", "ROLE_MANAGER", "ROLE_ADMIN"):
            outcome = "BAD_ROLE"
        else:
            outcome = "CHANGED"
            roles ^= {call.role}
        yield call.seq, call.user_id, outcome, _format_roles(roles)


def role_replication(tables):
    history = defaultdict(list)
    for _, user_id, outcome, roles in change_roles(tables):
        if outcome == "CHANGED":
            history[user_id].append(roles)
    notified_ids = {
        row.reference_id for row in tables.notifications if row.type == "ROLE_CHANGED"
    }
    for row in tables.accounts:
        if versions := history[row.user_id]:
            lost_user_role = "ROLE_USER" in row.roles and "ROLE_USER" not in versions[
                -1
            ].split(",")
            yield row.user_id, len(versions), versions[-1], versions[
                -1
            ], lost_user_role, (None if row.user_id in notified_ids else versions[0])
        else:
            yield row.user_id, 0, _format_roles(row.profile_roles), _format_roles(
                row.roles
            ), False, None


def stale_access_audit(tables):
    accounts = {account.user_id: account for account in tables.accounts}
    changes = sorted(
        get_complete_records(tables, "user.role-changed"),
        key=lambda row: (row.ts, row.seq),
        reverse=True,
    )
    for request in deduplicate_requests(tables):
        if not (claims := parse_claims(request)[1]):
            continue
        account = accounts.get(claims["sub"])
        if not (account and account.enabled):
            yield request.request_id, claims["sub"], (
                "DISABLED" if account else "UNKNOWN_USER"
            ), None, None
            continue
        change = next(
            (
                row
                for row in changes
                if row.user_id == account.user_id and row.ts <= request.ts
            ),
            None,
        )
        if stale_roles := {
            role for role in claims["roles"] if isinstance(role, str)
        } - set((change or account).roles):
            yield request.request_id, account.user_id, "STALE_ROLE", ",".join(
                sorted(stale_roles)
            ), change and change.ts


def linked_user_streams(tables):
    accounts = {row.user_id: [row.email, set(row.roles)] for row in tables.accounts}
    accounts_with_profile = (
        row for row in tables.accounts if row.profile_roles is not None
    )
    profiles = {
        row.user_id: [row.email, set(row.profile_roles)]
        for row in accounts_with_profile
    }
    change_counts = Counter()
    pending_notifications = defaultdict(set)

    def insert_if_unique(table, row, roles):
        is_unique = row.user_id not in table and all(
            row.email != email for email, _ in table.values()
        )
        return is_unique and table.setdefault(row.user_id, [row.email, roles])

    def try_register(call):
        is_valid = (
            None not in (call.user_id, call.new_token)
            and 8 <= (call.password_length or 0) <= 128
        )
        return (
            is_valid
            and re.fullmatch("[^@\0- ]+@[^@\0- ]+", call.email or "")
            and insert_if_unique(accounts, call, {"ROLE_USER"})
        )

    service_calls = calls(tables, "register", "add_role", "remove_role")
    for source, row in interleave_by_seq(
        get_complete_records(tables, "user.created"), service_calls
    ):
        if source == "user.created" or source == "register" and try_register(row):
            insert_if_unique(profiles, row, set())
            pending_notifications[row.user_id].add("USER_CREATED")
        elif source != "register" and row.user_id in profiles and row.role is not None:
            current_roles = profiles[row.user_id][1]
            grantable_roles = {"ROLE_USER", "ROLE_MANAGER", "ROLE_ADMIN"}
            new_roles = (
                current_roles | ({row.role} & grantable_roles)
                if source == "add_role"
                else current_roles - {row.role}
            )
            if new_roles != current_roles:
                change_counts[row.user_id] += 1
                pending_notifications[row.user_id] |= (
                    {"ROLE_CHANGED"} if pending_notifications[row.user_id] else set()
                )
                profiles[row.user_id][1] = accounts.get(row.user_id, [None, None])[
                    1
                ] = new_roles

    for row in tables.notifications:
        pending_notifications[row.reference_id].discard(row.type)
    for user_id in accounts | profiles:
        role_sets = (
            _format_roles(table[user_id][1]) if user_id in table else None
            for table in (accounts, profiles)
        )
        yield user_id, *role_sets, change_counts[user_id], len(
            pending_notifications[user_id]
        )
