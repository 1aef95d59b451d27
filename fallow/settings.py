"""Configuration for a retention campaign."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from fallow.functions.dates import add_years

ADMIN_USER_ID = 1

# Account columns that erasure resets to the database defaults, and their standard default values.
COLUMN_DEFAULTS = {
    "standing": 1,
    "net_access_level": 1,
    "master_account": False,
    "super_user": False,
    "juvenile": False,
    "claims_returned_count": 0,
    "credit_forward_balance": 0,
    "last_xact_id": "none",
}


class CampaignError(ValueError):
    """Raised when a campaign is unsafe to run as configured."""


@dataclass(frozen=True)
class Campaign:
    """Settings for selecting and staging accounts and for reassigning their records.

    The defaults describe the February 2024 campaign. No job reads the system clock, so a run can
    be repeated or resumed with the same result.

    Attributes:
        as_of: The reference timestamp used in place of the current time.
        review_deadline: Only bucket edits made before this timestamp are applied.
        default_years: The default retention period, in years of inactivity.
        overrides: Retention period overrides, keyed by exact library short name. Child units of
            a library do not inherit its override.
        patron_group: Accounts qualify if their profile is a direct child of this group.
        lost_status: The copy status that means "lost".
        marker: The placeholder that erasure writes to an account's name fields.
        bucket_prefix: The name prefix that identifies the campaign's buckets.
        bucket_owner: The account that owns newly created buckets.
        heir: The account to which records created or handled by erased accounts are reassigned.
            Defaults to the administrator if None.
        column_defaults: Site-specific overrides for ``COLUMN_DEFAULTS``.
    """

    as_of: datetime = datetime(2024, 2, 29, 12, tzinfo=timezone.utc)
    review_deadline: datetime = datetime(2024, 2, 1, tzinfo=timezone.utc)
    default_years: int = 5
    overrides: Mapping[str, int] = field(default_factory=lambda: {"ROCKVL": 8})
    patron_group: int = 2
    lost_status: int = 3
    marker: str = "PURGED"
    bucket_prefix: str = "Purge Eligible - "
    bucket_owner: int = 1916108
    heir: int | None = None
    column_defaults: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("as_of", "review_deadline"):
            timestamp = getattr(self, name)
            if timestamp.tzinfo is None:
                raise CampaignError(f"{name} needs a time zone")
            object.__setattr__(self, name, timestamp.astimezone(timezone.utc))
        if min(self.periods) < 0:
            raise CampaignError("a retention period cannot be negative")
        if not self.marker or not self.bucket_prefix:
            raise CampaignError(
                "an empty marker or bucket prefix would match every name"
            )
        if self.heir is None:
            object.__setattr__(self, "heir", ADMIN_USER_ID)
        if unknown := sorted(self.column_defaults.keys() - COLUMN_DEFAULTS.keys()):
            raise CampaignError(f"erasure resets no column called {', '.join(unknown)}")
        object.__setattr__(
            self, "column_defaults", {**COLUMN_DEFAULTS, **self.column_defaults}
        )

    @property
    def periods(self) -> set[int]:
        """All configured retention periods, in years."""
        return {self.default_years, *self.overrides.values()}

    @property
    def protected_accounts(self) -> list[int]:
        """Accounts that are never erased, even if they are added to a bucket."""
        return sorted({ADMIN_USER_ID, self.heir})

    @property
    def earliest_cutoff(self) -> datetime:
        """The cutoff at or before which activity is outside every library's retention period."""
        return self.cutoff(max(self.periods))

    def cutoff(self, years: int) -> datetime:
        """Return a retention period's cutoff. Accounts active strictly after it are retained."""
        return add_years(self.as_of, -years)


DEFAULT_CAMPAIGN = Campaign()
