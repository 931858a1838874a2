"""Reusable DataFrame operators: keep-first and top-n with total orders,
conditional measures and guarded ratios, and bucket matrices."""
