"""Per-product stock state machine, applied to commands that Spark has partitioned and sorted.

Whether a command succeeds depends on which earlier ones did: with 10 in stock, requests for 6, 5
and 4 are accepted, rejected and accepted. A running sum cannot express that, so this step uses a loop.
"""

from collections.abc import Iterator

import pyarrow as pa

from backshop.operators.slicing import SLICE

# Command actions. Commands with equal `seq` are applied in this order.
# RELEASE is a cancellation that the order flow has already decided, so it bypasses the reserved-units check.
RESERVE, SET_STOCK, CONFIRM, CANCEL, RELEASE = range(5)

RESULT_SCHEMA = "outcome string, on_hand bigint, reserved bigint, prior_status string, prior_units bigint"
_RESULT_TYPES = {
    "outcome": pa.string(),
    "on_hand": pa.int64(),
    "reserved": pa.int64(),
    "prior_status": pa.string(),
    "prior_units": pa.int64(),
}


class ProductStockState:
    """One product's counters, and the (status, units) of the reservations changed so far."""

    def __init__(self, stocked: bool, on_hand: int, reserved: int):
        self.stocked = stocked
        self.on_hand = on_hand
        self.reserved = reserved
        self.holds: dict[str, tuple[str, int]] = {}

    def set_stock(self, quantity: int) -> str:
        """Set the on-hand quantity, unless it would fall below the reserved quantity."""
        if quantity < self.reserved:
            return "BELOW_RESERVED"
        self.stocked, self.on_hand = True, quantity
        return "OK"

    def reserve(self, order_id: str, quantity: int, status: str | None) -> str:
        """Reserve the full quantity or nothing, at most once per order."""
        if status is not None:
            return "DUPLICATE"
        if not self.stocked:
            return "UNKNOWN_PRODUCT"
        if self.on_hand - self.reserved < quantity:
            return "INSUFFICIENT_STOCK"
        self.reserved += quantity
        self.holds[order_id] = ("RESERVED", quantity)
        return "OK"

    def close(self, action: int, order_id: str, status: str | None, units: int) -> str:
        """Close a reservation, deducting its units from on-hand stock if confirmed and releasing them otherwise."""
        target_status = "CONFIRMED" if action == CONFIRM else "CANCELLED"
        if status is None:
            return "NOT_FOUND"
        if status in (target_status, "CANCELLED"):
            return "NO_OP" if status == target_status else "REFUSED"
        if not self.stocked:
            return "UNKNOWN_PRODUCT"
        if self.reserved < units and action != RELEASE:
            return "CONSTRAINT_VIOLATION"
        self.reserved -= units
        self.on_hand -= units if action == CONFIRM else 0
        self.holds[order_id] = (target_status, units)
        return "OK"


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evaluate commands sorted by product and arrival order, appending the `RESULT_SCHEMA` columns.

    Every row includes `_stock` and `_hold`: its product and reservation state at the start of its slice.
    """
    current_key, state = None, None
    for batch in batches:
        columns = [
            *batch.select(["product_id", SLICE, "action", "order_id"]).columns,
            batch["quantity"].fill_null(0),
        ]
        columns += [batch["_hold"].field(name) for name in ("status", "units")]
        columns += [
            batch["_stock"].field(name) for name in ("stocked", "on_hand", "reserved")
        ]
        rows = zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        )
        results = []
        for (
            product_id,
            slice_id,
            action,
            order_id,
            quantity,
            status,
            units,
            stocked,
            on_hand,
            reserved,
        ) in rows:
            if (product_id, slice_id) != current_key:
                current_key = (product_id, slice_id)
                state = ProductStockState(stocked, on_hand, reserved)
            if order_id in state.holds:
                status, units = state.holds[order_id]
            if action == RESERVE:
                outcome = state.reserve(order_id, quantity, status)
            elif action == SET_STOCK:
                outcome = state.set_stock(quantity)
            else:
                outcome = state.close(action, order_id, status, units)
            results.append((outcome, state.on_hand, state.reserved, status, units))
        for (name, arrow_type), values in zip(_RESULT_TYPES.items(), zip(*results)):
            batch = batch.append_column(name, pa.array(values, arrow_type))
        yield batch
