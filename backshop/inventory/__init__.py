"""Stock on hand and the reservations against it."""
