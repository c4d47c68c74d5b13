"""Schedule speculative evaluation of a hot product's slices and estimate their initial counters.

Speculation works when a product has ample stock or is sold out, and fails when it stays near its stock limit.
To bound the work, evaluating a slice costs one credit, and only a converged slice earns more. When credit
runs out, a pass covers just the earliest pending slices, and widens again once estimates are correct. The
total work per product is at most `MAX_WORK` full passes.
"""

from typing import NamedTuple

_OPENING_CREDIT, _REWARD = 3, 2
MAX_WORK = _OPENING_CREDIT + _REWARD


class StockCounters(NamedTuple):
    """A product's stock counters."""

    stocked: bool
    on_hand: int
    reserved: int


class SliceResult(NamedTuple):
    """The result of evaluating a slice in pass `made_in`, from the initial counters `start`.

    `counted` is true if the slice set the stock, and `misled` if the reservations carried over in that pass
    differ from those it assumed. `reach` is the last slice that depends on its reservations.
    """

    made_in: int
    product: str
    slice: int
    start: StockCounters
    end: StockCounters
    counted: bool
    misled: bool
    reach: int

    def after(self, stock: StockCounters) -> StockCounters:
        """Apply the slice's net effect to `stock`. Exact if `stock` equals `start`, otherwise a clamped estimate."""
        on_hand = self.end.on_hand + (
            0 if self.counted else stock.on_hand - self.start.on_hand
        )
        min_reserved = min(self.end.reserved, 0)
        max_reserved = max(
            min_reserved, on_hand, on_hand + self.end.reserved - self.end.on_hand
        )
        reserved = stock.reserved + self.end.reserved - self.start.reserved
        return StockCounters(
            stock.stocked or self.counted,
            on_hand,
            min(max(reserved, min_reserved), max_reserved),
        )


class ConvergenceTracker:
    """Track the convergence of one product's slices. `trials` holds the latest result for each slice."""

    def __init__(self, stock: StockCounters, slice_ids: list[int]):
        self.trials: dict[int, SliceResult] = {}
        self._stock = stock
        self._open = slice_ids
        self._credit = _OPENING_CREDIT * len(slice_ids)

    def guesses(self) -> list[tuple[int, StockCounters]]:
        """Return (slice ID, estimated initial counters) pairs for the next pass; empty once all have converged."""
        stock, estimates = self._stock, []
        for slice_id in self._open[: self._credit]:
            estimates.append((slice_id, stock))
            stock = (
                self.trials[slice_id].after(stock) if slice_id in self.trials else stock
            )
        return estimates

    def senders(self) -> list[SliceResult]:
        """Return the results whose reservations may carry over to the slices of the next pass."""
        scheduled = self._open[: self._credit]
        return [
            result
            for result in self.trials.values()
            if scheduled
            and result.slice < scheduled[-1]
            and result.reach >= scheduled[0]
        ]

    def learn(self, results: list[SliceResult]) -> None:
        """Record a pass's results and mark slices as converged, stopping at the first with a wrong initial state."""
        self._credit -= len(results)
        self.trials.update((result.slice, result) for result in results)
        for result in sorted(results):
            if result.start != self._stock or result.misled:
                break
            self._stock, self._open, self._credit = (
                result.after(self._stock),
                self._open[1:],
                self._credit + _REWARD,
            )
