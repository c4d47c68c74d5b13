from tests.replay.common import (
    calls,
    get_complete_records,
    interleave_by_seq,
    is_complete,
    records,
)


def reserve_stock(tables):
    for row, outcome, available in _replay_reservations(tables):
        yield row.seq, row.order_id, row.product_id, outcome, outcome in (
            "RESERVED",
            "DUPLICATE",
        ), available


def reservation_stream(tables):
    for row, outcome, available in _replay_reservations(tables):
        product_label = f"[productId={row.product_id}]"
        responses = {
            "RESERVED": (True, ""),
            "DUPLICATE": (True, "duplicate - already reserved"),
            "UNKNOWN_PRODUCT": (False, f"Inventory item not found {product_label}"),
            "INSUFFICIENT_STOCK": (
                False,
                f"Insufficient stock {product_label}: requested={row.quantity}, available={available}",
            ),
        }
        if outcome in responses:
            yield row.seq, row.order_id, row.product_id, row.quantity, *responses[
                outcome
            ]


def _replay_reservations(tables):
    available_stock = {
        item.product_id: item.quantity - item.reserved
        for item in tables.inventory_items
    }
    reserved_order_ids = {row.order_id for row in tables.reservations}
    for row in records(tables, "order.created"):
        if not is_complete(row) or row.quantity < 1:
            yield row, "INVALID", None
        elif row.order_id in reserved_order_ids:
            yield row, "DUPLICATE", None
        elif row.product_id not in available_stock:
            yield row, "UNKNOWN_PRODUCT", None
        elif available_stock[row.product_id] < row.quantity:
            yield row, "INSUFFICIENT_STOCK", available_stock[row.product_id]
        else:
            yield row, "RESERVED", available_stock[row.product_id]
            available_stock[row.product_id] -= row.quantity
            reserved_order_ids.add(row.order_id)


class InventoryState:
    """Track stock as [quantity, reserved] by product, and reservations as [product_id, quantity, status] by order."""

    def __init__(self, tables):
        self.items = {
            row.product_id: [row.quantity, row.reserved]
            for row in tables.inventory_items
        }
        self.held = {
            row.order_id: [row.product_id, row.quantity, row.status]
            for row in tables.reservations
        }

    def apply(self, source, row):
        """Apply an event or call and return (outcome, quantity, reserved), with updated counts if OK, else None."""
        if source == "set_stock":
            outcome = self._count(row)
            product_id = row.product_id
        elif source == "order.created":
            outcome = self._reserve(row)
            product_id = row.product_id
        elif row.order_id in self.held:
            outcome = self._close(
                self.held[row.order_id], source == "confirm_reservation"
            )
            product_id = self.held[row.order_id][0]
        else:
            outcome, product_id = "NOT_FOUND", None
        return outcome, *(self.items[product_id] if outcome == "OK" else (None, None))

    def _count(self, call):
        item = self.items.setdefault(call.product_id, [0, 0])
        if call.quantity < item[1]:
            return "BELOW_RESERVED"
        item[0] = call.quantity
        return "OK"

    def _reserve(self, row):
        item = self.items.get(row.product_id)
        if row.order_id in self.held:
            return "DUPLICATE"
        if item is None:
            return "UNKNOWN_PRODUCT"
        if item[1] + row.quantity > item[0]:
            return "INSUFFICIENT_STOCK"
        item[1] += row.quantity
        self.held[row.order_id] = [row.product_id, row.quantity, "RESERVED"]
        return "OK"

    def _close(self, reservation, is_confirmation):
        product_id, quantity, status = reservation
        item = self.items.get(product_id)
        if status == "CANCELLED":
            return "REFUSED" if is_confirmation else "NO_OP"
        if status == "CONFIRMED" and is_confirmation:
            return "NO_OP"
        if item is None:
            return "UNKNOWN_PRODUCT"
        if item[1] - quantity < 0:
            return "CONSTRAINT_VIOLATION"
        item[0] -= quantity * is_confirmation
        item[1] -= quantity
        reservation[2] = "CONFIRMED" if is_confirmation else "CANCELLED"
        return "OK"


def inventory_ledger(tables, inventory=None):
    inventory = inventory or InventoryState(tables)
    product_by_order = {row.order_id: row.product_id for row in tables.reservations}
    orders = [
        row
        for row in get_complete_records(tables, "order.created")
        if row.quantity > 0
        and product_by_order.setdefault(row.order_id, row.product_id) == row.product_id
    ]
    for source, row in interleave_by_seq(
        orders, calls(tables, "set_stock", "confirm_reservation", "cancel_reservation")
    ):
        if source != "set_stock" or (
            row.product_id is not None
            and row.quantity is not None
            and row.quantity >= 0
        ):
            yield source, row.seq, *inventory.apply(source, row)


def confirm_reservations(tables):
    inventory = InventoryState(tables)
    for call in calls(tables, "confirm_reservation"):
        outcome, *stock_levels = inventory.apply(call.op, call)
        yield call.seq, call.order_id, outcome.replace("OK", "CONFIRMED"), *stock_levels


def cancel_reservations(tables):
    inventory = InventoryState(tables)
    confirmed_order_ids = {
        row.order_id for row in tables.reservations if row.status == "CONFIRMED"
    }
    for call in calls(tables, "cancel_reservation"):
        outcome, _, reserved = inventory.apply(call.op, call)
        release_outcome = (
            "RELEASED_AFTER_CONFIRM"
            if call.order_id in confirmed_order_ids
            else "RELEASED"
        )
        yield call.seq, call.order_id, outcome.replace("OK", release_outcome), reserved


def release_leaked_stock(tables):
    inventory = InventoryState(tables)
    uncancelled_ids = {
        row.order_id for row in tables.shop_orders if row.status != "CANCELLED"
    }
    for row in sorted(
        tables.reservations, key=lambda row: (row.created_at, row.order_id)
    ):
        if row.status == "RESERVED" and row.order_id not in uncancelled_ids:
            outcome, _, reserved = inventory.apply("cancel_reservation", row)
            yield row.order_id, row.product_id, row.quantity, outcome, reserved
