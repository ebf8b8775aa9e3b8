"""Positional schemas for the headerless export files."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A field at a zero-based position. A line is invalid if a required field fails to parse."""

    name: str
    position: int
    data_type: str
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """The fields to read from the database table ``table``, or from its export ``export``."""

    table: str
    export: str
    fields: tuple[Field, ...]

    @property
    def width(self) -> int:
        """The minimum number of fields in a valid line."""
        return max(
            (field.position + 1 for field in self.fields if field.required), default=0
        )

    def plus(self, *extra_fields: Field) -> Layout:
        """Return a copy of this layout with ``extra_fields`` added, sorted by position."""
        fields = sorted((*self.fields, *extra_fields), key=lambda field: field.position)
        return replace(self, fields=tuple(fields))


ORDER_ITEMS = Layout(
    "order_items",
    "order_item_lines",
    (
        Field("id", 0, "bigint"),
        Field("order_id", 1, "bigint"),
        Field("fee", 7, "bigint"),
        Field("quantity", 15, "int"),
        Field("status", 17, "int"),
        Field("created_on", 21, "date"),
    ),
)

# Optional order item fields that only some jobs use.
ITEM_BUYER = Field("buyer_id", 2, "bigint", required=False)
ITEM_SHOP = Field("shop_id", 3, "bigint", required=False)
ITEM_PRODUCT_NAME = Field("product_name", 5, "string", required=False)
ITEM_BUYER_NOTE = Field("buyer_note", 18, "string", required=False)

INVITATIONS = Layout(
    "register_refs",
    "register_ref_lines",
    (
        Field("status", 9, "int"),
        Field("ref_type", 10, "int"),
        Field("created_on", 13, "date"),
    ),
)

USERS = Layout(
    "shop_users",
    "user_lines",
    (
        Field("id", 0, "bigint"),
        Field("status", 6, "int"),
        Field("created_on", 7, "date"),
    ),
)

PROFILES = Layout(
    "user_profiles",
    "user_profile_lines",
    (
        Field("id", 0, "bigint"),
        Field("user_id", 1, "bigint"),
        Field("channel_code", 14, "int"),
    ),
)

SUMMARY_INPUTS = (ORDER_ITEMS, INVITATIONS, USERS, PROFILES)
