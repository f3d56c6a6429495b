"""Role-based access control reports, derived from role memberships and grants."""

from reelmart.access.audits import (
    denied_requests,
    effective_privileges,
    revoke_impact,
    role_closure,
    unused_privileges,
)

__all__ = [
    "effective_privileges",
    "role_closure",
    "denied_requests",
    "revoke_impact",
    "unused_privileges",
]
