from collections import defaultdict

from tests.replay.common import (
    WHITE_SPACE,
    blank,
    calls,
    get_complete_records,
    interleave_by_seq,
    can_access,
)
from tests.replay.inventory import InventoryState
from tests.replay.traffic import deduplicate_requests

STATUSES = ("NEW", "RESERVED", "PAID", "SHIPPED", "COMPLETED", "CANCELLED")


def _is_valid_order(call):
    return (
        None not in (call.order_id, call.caller_id)
        and not blank(call.product_id)
        and (call.quantity or 0) > 0
    )


def order_saga(tables):
    initial_stock = {
        item.product_id: item.quantity - item.reserved
        for item in tables.inventory_items
    }
    available_stock = dict(initial_stock)
    cancellations = defaultdict(list)
    user_created_seqs = {}
    seen_order_ids = {row.order_id for row in tables.shop_orders + tables.reservations}
    for call in calls(tables, "cancel_order"):
        cancellations[call.order_id].append(call)
    for row in get_complete_records(tables, "user.created"):
        user_created_seqs.setdefault(row.user_id, row.seq)

    for order in filter(_is_valid_order, calls(tables, "create_order")):
        if order.order_id in seen_order_ids:
            continue
        seen_order_ids.add(order.order_id)
        if (
            order.quantity > initial_stock.get(order.product_id, 0)
            and not order.check_unavailable
        ):
            status, cause, mail_count = "REJECTED", None, 0
        elif order.quantity > available_stock.get(order.product_id, 0):
            status = "CANCELLED"
            cause = "NO_STOCK"
            mail_count = 2
        else:
            available_stock[order.product_id] -= order.quantity
            status, cause, mail_count = "RESERVED", None, 2
            if any(
                c.seq > order.seq and can_access(c, order.caller_id)
                for c in cancellations[order.order_id]
            ):
                status = "CANCELLED"
                cause = "CALLER"
                mail_count = 3
        has_email = user_created_seqs.get(order.caller_id, order.seq) < order.seq
        yield order.order_id, order.caller_id, order.product_id, order.quantity, status, cause, mail_count * has_email


def order_saga_stream(tables):
    items = {
        row.product_id: [row.quantity, row.reserved] for row in tables.inventory_items
    }
    orders, state = {}, {}
    for call in calls(tables, "set_stock", "create_order", "cancel_order"):
        item = items.get(call.product_id, [0, 0])
        if call.op == "set_stock":
            if None not in (call.product_id, call.quantity) and call.quantity >= max(
                0, item[1]
            ):
                items[call.product_id] = [call.quantity, item[1]]
        elif call.op == "create_order":
            if not _is_valid_order(call) or call.order_id in orders:
                continue
            orders[call.order_id] = call
            if item[0] - item[1] >= call.quantity:
                item[1] += call.quantity
                state[call.order_id] = ("RESERVED", None, call.seq)
            elif call.check_unavailable:
                state[call.order_id] = ("CANCELLED", "NO_STOCK", call.seq)
            else:
                state[call.order_id] = ("REJECTED", None, call.seq)
        elif (order := orders.get(call.order_id)) and state[call.order_id][
            0
        ] == "RESERVED":
            if can_access(call, order.caller_id):
                items[order.product_id][1] -= order.quantity
                state[call.order_id] = ("CANCELLED", "CALLER", call.seq)
    return [
        (order_id, order.product_id, *state[order_id])
        for order_id, order in orders.items()
    ]


def apply_reservation_results(tables):
    status = {
        row.order_id: "NEW" for row in get_complete_records(tables, "order.created")
    }
    status |= {row.order_id: row.status for row in tables.shop_orders}
    for row in get_complete_records(tables, "inventory.reserved"):
        outcome = {None: "UNKNOWN_ORDER", "NEW": "APPLIED"}.get(
            status.get(row.order_id), "IGNORED"
        )
        if outcome == "APPLIED":
            status[row.order_id] = "RESERVED" if row.success else "CANCELLED"
        status_after = status.get(row.order_id)
        yield row.seq, row.order_id, outcome, status_after, outcome == "IGNORED" and row.success and status_after == "CANCELLED"


def cancel_orders(tables):
    orders = {row.order_id: [row.user_id, row.status] for row in tables.shop_orders}
    for call in calls(tables, "cancel_order"):
        owner_id, status = orders.get(call.order_id, (None, None))
        if owner_id is None or not can_access(call, owner_id):
            yield call.seq, call.order_id, (
                "NOT_FOUND" if owner_id is None else "FORBIDDEN"
            ), None, False
        elif status not in ("NEW", "RESERVED"):
            yield call.seq, call.order_id, (
                "NO_OP" if status == "CANCELLED" else "REFUSED"
            ), None, False
        else:
            orders[call.order_id][1] = "CANCELLED"
            yield call.seq, call.order_id, "CANCELLED", owner_id, status == "RESERVED"


def order_status_stream(tables):
    orders = {row.order_id: row for row in tables.shop_orders}
    status = {row.order_id: row.status for row in tables.shop_orders}
    pending_results, changes = defaultdict(list), []

    def apply_transition(event, new_status):
        order = orders[event.order_id]
        releases_stock = status[event.order_id] == "RESERVED"
        status[order.order_id] = new_status
        order_fields = (order.user_id, order.product_id, order.quantity)
        changes.append(
            (
                order.order_id,
                new_status,
                *order_fields,
                event.seq,
                event.ts,
                releases_stock,
            )
        )

    topic_records = get_complete_records(tables, "order.created", "inventory.reserved")
    for source, row in interleave_by_seq(topic_records, calls(tables, "cancel_order")):
        if source == "order.created" and row.order_id not in orders:
            orders[row.order_id], status[row.order_id] = row, "NEW"
        elif source == "inventory.reserved":
            pending_results[row.order_id].append(row)
        elif source == "cancel_order" and status.get(row.order_id) in (
            "NEW",
            "RESERVED",
        ):
            if can_access(row, orders[row.order_id].user_id):
                apply_transition(row, "CANCELLED")
        for result in (
            pending_results.pop(row.order_id, []) if row.order_id in orders else []
        ):
            if status[row.order_id] == "NEW":
                apply_transition(result, "RESERVED" if result.success else "CANCELLED")
    return changes


def order_upsert_stream(tables):
    orders = {
        row.order_id: [
            row.user_id,
            row.product_id,
            row.quantity,
            row.status,
            0,
            row.created_at,
            row.updated_at,
        ]
        for row in tables.shop_orders
    }
    for row in get_complete_records(tables, "order.created", "order.status-changed"):
        status = "NEW" if row.topic == "order.created" else row.status
        if row.quantity < 1 or status not in STATUSES:
            continue
        order = orders.setdefault(
            row.order_id,
            [row.user_id, row.product_id, row.quantity, status, 0, row.ts, row.ts],
        )
        if row.topic == "order.status-changed" and order[3] != status:
            order[3], order[4], order[6] = status, order[4] + 1, row.ts
    return [(order_id, *order) for order_id, order in orders.items()]


def linked_order_streams(tables):
    initial_stock = {
        item.product_id: item.quantity - item.reserved
        for item in tables.inventory_items
    }
    available_stock = dict(initial_stock)
    seen_order_ids = {order.order_id for order in tables.shop_orders}
    reserved_order_ids = {row.order_id for row in tables.reservations}
    sent_keys = {(n.reference_id, n.type) for n in tables.notifications}
    user_events = get_complete_records(tables, "user.created")
    for call in filter(_is_valid_order, calls(tables, "create_order")):
        is_new = call.order_id not in seen_order_ids
        seen_order_ids.add(call.order_id)
        if not (
            is_new
            and (
                call.check_unavailable
                or initial_stock.get(call.product_id, 0) >= call.quantity
            )
        ):
            continue
        if call.order_id in reserved_order_ids:
            result = "DUPLICATE"
        elif call.product_id not in available_stock:
            result = "UNKNOWN_PRODUCT"
        elif available_stock[call.product_id] < call.quantity:
            result = "INSUFFICIENT_STOCK"
        else:
            result = "RESERVED"
            available_stock[call.product_id] -= call.quantity
        status = "RESERVED" if result in ("DUPLICATE", "RESERVED") else "CANCELLED"
        known_emails = [
            row.email
            for row in user_events
            if row.user_id == call.caller_id and row.seq < call.seq
        ]
        email = known_emails[-1] if known_emails else None
        mail_count = sum(
            email is not None and (call.order_id, f"ORDER_{kind}") not in sent_keys
            for kind in ("CREATED", status)
        )
        yield call.order_id, call.seq, call.product_id, call.quantity, result, status, email, mail_count


def order_compensation_streams(tables):
    inventory = InventoryState(tables)
    orders = {row.order_id: row for row in tables.shop_orders}
    result = {}
    status = {row.order_id: row.status for row in tables.shop_orders}
    for source, row in interleave_by_seq(
        get_complete_records(tables, "order.created"), calls(tables, "cancel_order")
    ):
        order_id = row.order_id
        if source == "order.created":
            if row.quantity > 0 and order_id not in orders:
                is_reserved = inventory.apply(source, row)[0] in ("OK", "DUPLICATE")
                orders[order_id], status[order_id] = row, (
                    "RESERVED" if is_reserved else "CANCELLED"
                )
                result[order_id] = (
                    status[order_id],
                    None if is_reserved else "NO_STOCK",
                    row.seq,
                    0,
                )
        elif status.get(order_id) in ("NEW", "RESERVED") and can_access(
            row, orders[order_id].user_id
        ):
            is_released = (
                status[order_id] == "RESERVED"
                and inventory.apply("cancel_reservation", row)[0] == "OK"
            )
            status[order_id] = "CANCELLED"
            result[order_id] = (
                status[order_id],
                "CALLER",
                row.seq,
                inventory.held[order_id][1] if is_released else 0,
            )
    return [
        (order_id, orders[order_id].product_id, *outcome)
        for order_id, outcome in result.items()
    ]


def serve_order_pages(tables):
    orders = {
        order.order_id: (order.user_id, order.created_at)
        for order in tables.shop_orders
    }
    for row in get_complete_records(tables, "order.created"):
        orders.setdefault(row.order_id, (row.user_id, row.ts))
    newest_first = sorted(
        sorted(orders), key=lambda order_id: orders[order_id][1], reverse=True
    )
    access_rules = {
        "/api/v1/orders/my": ("MY", {"ROLE_USER"}),
        "/api/v1/orders/all": ("ALL", {"ROLE_MANAGER", "ROLE_ADMIN"}),
    }
    for request in deduplicate_requests(tables):
        if request.method != "GET" or request.path not in access_rules:
            continue
        scope, allowed_roles = access_rules[request.path]
        caller_roles = {
            role.strip(WHITE_SPACE) for role in (request.roles_header or "").split(",")
        }
        if request.user_id is None or not caller_roles & allowed_roles:
            yield request.request_id, scope, False, None, None
            continue
        visible_ids = [
            order_id for order_id in newest_first if orders[order_id][1] <= request.ts
        ]
        visible_ids = [
            order_id
            for order_id in visible_ids
            if scope == "ALL" or orders[order_id][0] == request.user_id
        ]
        yield request.request_id, scope, True, len(visible_ids), ",".join(
            visible_ids[:20]
        )
