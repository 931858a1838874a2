"""Code tables used by the status reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of ad-account disable reason codes 0..15, in code order.
DISABLE_REASONS = (
    "NONE", "ADS_INTEGRITY_POLICY", "ADS_IP_REVIEW", "RISK_PAYMENT",
    "GRAY_ACCOUNT_SHUT_DOWN", "ADS_AFC_REVIEW", "BUSINESS_INTEGRITY_RAR",
    "PERMANENT_CLOSE", "UNUSED_RESELLER_ACCOUNT", "UNUSED_ACCOUNT",
    "UMBRELLA_AD_ACCOUNT", "BUSINESS_MANAGER_INTEGRITY_POLICY",
    "MISREPRESENTED_AD_ACCOUNT", "AOAB_DESHARE_LEGAL_ENTITY",
    "CTX_THREAD_REVIEW", "COMPROMISED_AD_ACCOUNT",
)

ACTIVE_STATUS = 1


def disable_reason_label(code: Column) -> Column:
    """Name of a disable reason code; null for unknown codes and null.

    A constant array lookup inside the expression: no join, no shuffle.
    """
    names = F.array(*[F.lit(n) for n in DISABLE_REASONS])
    known = code.isNotNull() & (code >= 0) & (code < len(DISABLE_REASONS))
    return F.when(known, F.element_at(names, (code + 1).cast("int")))
