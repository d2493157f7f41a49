"""Options of one migration run.

Every constant the exports depend on (cohort statuses, change cutoff, tenant, locale, link
tolerance, target path roots) is a field here, so a run is described by data, not by code.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime


@dataclass(frozen=True)
class MigrationOptions:
    """What one migration run exports and how.

    ``cohort_filter`` restricts the exports to the requisitions with a listed status or a
    recent status change, and to the profiles that applied to them.  ``mask`` replaces
    personal fields by ids or sample text for test loads.  ``attachments`` adds the file
    manifest to the bundle.
    """

    statuses: tuple[int, ...] = (1, 2, 4, 9)
    changed_after: datetime | None = datetime(2020, 8, 31)
    status_change_log_type: int = 1
    placeholder_req_id: int = 1
    locale_id: int = 1
    tenant_organization_id: int = 1
    mask: bool = False
    cohort_filter: bool = True
    attachments: bool = True
    link_tolerance_seconds: int = 300
    attachment_root: str = "CandAttachments"
    resume_root: str = "Resumes"
    recruiter_role_type: int = 3
    manager_role_type: int = 4
    excluded_sublist_parent: str = "BackgroundCheckPackage"
    excluded_autopop_parent: str = "BackgroundCheckPackage"
    unknown_gender_id: int = 1
    unknown_race_id: int = 1
    unknown_ofccp_id: int = 0
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **changes) -> "MigrationOptions":
        return replace(self, **changes)

    def fingerprint(self) -> str:
        """Stable text form, used to tell whether two runs share their options."""
        data = asdict(self)
        data.pop("extra", None)
        return json.dumps(data, default=str, sort_keys=True)
