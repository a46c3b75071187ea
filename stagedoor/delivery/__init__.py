"""Delivery of models to the analytics destination: validation, import records, senders and receipts."""
