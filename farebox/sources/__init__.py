"""Readers for raw trip exports, the payment code table and the warehouse."""
