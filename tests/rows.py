"""Small source tables built from dictionaries, with the declared source schemas."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

T0 = datetime(2026, 1, 10, 3, 0, 0)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


# Made-up channel list: point of sale, a social page and a marketplace.
CHANNELS = [
    {"sales_id": 1, "code": "POS", "name": "Front counter", "updated_at": datetime(2024, 1, 1)},
    {"sales_id": 3, "code": " fb ", "name": "Social page", "updated_at": datetime(2024, 1, 1)},
    {"sales_id": 8, "code": "MKT", "name": "Marketplace", "updated_at": datetime(2024, 1, 1)},
]
PRODUCTS = [
    {"id": 10, "name": "Tea", "is_active": True, "updated_at": datetime(2024, 1, 1), "category_id": 100,
     "category_name": "Drinks", "category_is_active": True, "category_updated_at": datetime(2024, 1, 1)},
    {"id": 11, "name": "Cup", "is_active": True, "updated_at": datetime(2024, 1, 1), "category_id": 101,
     "category_name": "Ware", "category_is_active": True, "category_updated_at": datetime(2024, 1, 1)},
    {"id": 12, "name": "Loose item", "is_active": True, "updated_at": datetime(2024, 1, 1)},
]
SKUS = [
    {"id": 1000, "sku_code": "TEA-S", "products_id": 10, "stock_quantity": 5, "reserved_quantity": 7,
     "min_stock_level": 1, "is_active": True, "updated_at": datetime(2024, 1, 1), "cost": money(1), "selling_price": money(2)},
    {"id": 1001, "sku_code": "TEA-L", "products_id": 10, "stock_quantity": 9, "reserved_quantity": 2,
     "min_stock_level": 1, "is_active": True, "updated_at": datetime(2024, 1, 1)},
    {"id": 1100, "sku_code": "CUP", "products_id": 11, "stock_quantity": 3, "reserved_quantity": 0,
     "min_stock_level": 5, "is_active": True, "updated_at": datetime(2024, 1, 1)},
    {"id": 1200, "sku_code": "LOOSE", "products_id": 12, "stock_quantity": 1, "reserved_quantity": 0,
     "min_stock_level": 0, "is_active": True, "updated_at": datetime(2024, 1, 1)},
]


def order(id, status, channel=1, at=T0, updated=None, total=100, customer=None, **kw):
    row = {
        "id": id, "order_number": f"N{id}", "order_date": at, "status": status, "sales_channels_sales_id": channel,
        "customer_id": customer, "customer_name": kw.pop("customer_name", None), "subtotal": money(total),
        "discount_amount": money(0), "shipping_fee": money(0), "tax_amount": money(0), "total_price": money(total),
        "updated_at": updated or at,
    }
    row.update(kw)
    return row
