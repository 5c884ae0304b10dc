"""Column expressions shared by the models: money, ratios, keys and segment rules."""

from turnstile.functions.columns import (
    broadcast_if_small,
    buyer_segment,
    interest_segment,
    net_revenue,
    safe_divide,
    seller_segment,
    surrogate_key,
    zero_fill,
)

__all__ = ["broadcast_if_small", "buyer_segment", "interest_segment", "net_revenue", "safe_divide",
           "seller_segment", "surrogate_key", "zero_fill"]
