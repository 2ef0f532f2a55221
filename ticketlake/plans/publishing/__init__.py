"""Ticket publishing and the delivery log."""
