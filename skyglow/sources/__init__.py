"""Readers of landed inputs with fixed, checked schemas."""

from skyglow.sources.landed import (
    read_input,
    read_messages,
    read_tables,
    validate_schema,
)

__all__ = ["read_input", "read_messages", "read_tables", "validate_schema"]
